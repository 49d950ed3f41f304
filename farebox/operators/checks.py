"""Data checks over the staging and mart relations.

Row-level checks (not NULL, ranges, relationships, custom predicates) of one
relation are counted together in a single pass: the zone relation is
broadcast as a membership flag, so a relationship check adds no shuffle.
Uniqueness checks need one aggregation each on the checked key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small
from farebox.settings import LENGTH_BUCKETS, MART_TOTAL_RANGE, PAYMENT_LABELS, UNKNOWN_PAYMENT

PAYMENT_TYPE_LABELS = tuple(dict.fromkeys([*PAYMENT_LABELS.values(), UNKNOWN_PAYMENT]))
SEVERITY_ERROR = "error"
SEVERITY_WARN = "warn"


def not_null_failure(column: str) -> Column:
    return F.col(column).isNull()


def range_failure(column: str, low: float | None = None, high: float | None = None) -> Column:
    """Outside inclusive bounds; NULL passes, NaN lies above every bound."""
    c = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (c < low)
    if high is not None:
        outside = outside | (c > high)
    return F.coalesce(outside, F.lit(False))


def accepted_failure(column: str, values: tuple[str, ...]) -> Column:
    """A non-NULL value outside the list (exact comparison)."""
    return F.coalesce(~F.col(column).isin(*values), F.lit(False))


def with_parent_flag(child: DataFrame, column: str, parent: DataFrame, field: str) -> tuple[DataFrame, Column]:
    """Mark each child row whose key has a parent; the parent is broadcast when small."""
    flag = f"__has_{column}"
    keys = broadcast_if_small(parent.select(F.col(field).alias(column)).distinct().withColumn(flag, F.lit(True)))
    return child.join(keys, column, "left"), F.col(column).isNotNull() & F.col(flag).isNull()


@dataclass(frozen=True)
class RowCheck:
    """A check whose failures are rows satisfying ``failing``."""

    kind: str
    column: str
    failing: Column
    severity: str = SEVERITY_ERROR

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}" if self.kind else self.column


def count_failures(model: str, df: DataFrame, checks: list[RowCheck]) -> DataFrame:
    """(model, check_name, column_name, severity, failures) for row checks, in one pass."""
    counts = df.agg(*[F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(checks)])
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f"c{i}", model, c.name, c.column, c.severity) for i, c in enumerate(checks)],
        "slot string, model string, check_name string, column_name string, severity string",
    )
    long = counts.unpivot([], [f"c{i}" for i in range(len(checks))], "slot", "failures")
    return meta.join(F.broadcast(long), "slot").select(
        "model", "check_name", "column_name", "severity", F.col("failures").cast("bigint")
    )


def duplicate_values(model: str, df: DataFrame, column: str) -> DataFrame:
    """(model, column_name, value, n) for non-NULL values occurring more than once."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.col("n").cast("bigint"),
    )


def repeated_combinations(df: DataFrame, columns: list[str]) -> Column:
    """Number of distinct combinations occurring in more than one row (NULLs group together)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def offending_values(model: str, df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """(model, column_name, value, n) for each value outside the accepted list."""
    bad = df.where(accepted_failure(column, values)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return bad.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.col("n").cast("bigint"),
    )


@dataclass
class Marts:
    """The relations the checks look at."""

    stg_trips: DataFrame
    stg_zones: DataFrame
    fct_trips: DataFrame
    dim_zone: DataFrame
    dim_date: DataFrame
    agg_daily_zone: DataFrame
    agg_hourly_demand: DataFrame


NOT_NULL = {
    "stg_trips": ("trip_key", "year_month", "pickup_at", "pickup_zone_id", "total_amount"),
    "stg_zones": ("zone_id",),
    "fct_trips": ("trip_key", "year_month", "pickup_date", "pickup_zone_id"),
    "dim_zone": ("zone_id",),
    "dim_date": ("date_day",),
}
UNIQUE = (
    ("stg_trips", "trip_key"),
    ("stg_zones", "zone_id"),
    ("fct_trips", "trip_key"),
    ("dim_zone", "zone_id"),
    ("dim_date", "date_day"),
)
# Duplicate trips exist in real feeds, so trip key uniqueness only warns.
WARN_ONLY_UNIQUE = {("stg_trips", "trip_key"), ("fct_trips", "trip_key")}
UNIQUE_COMBINATIONS = (
    ("agg_daily_zone", ("pickup_date", "pickup_zone_id")),
    ("agg_hourly_demand", ("pickup_hour", "is_weekend")),
)
RELATIONSHIPS = (
    ("stg_trips", "pickup_zone_id", "stg_zones"),
    ("fct_trips", "pickup_zone_id", "dim_zone"),
    ("fct_trips", "dropoff_zone_id", "dim_zone"),
)
ACCEPTED_VALUES = (
    ("stg_trips", "payment_type", PAYMENT_TYPE_LABELS),
    ("fct_trips", "trip_length_bucket", LENGTH_BUCKETS),
)
ACCEPTED_RANGES = (
    ("stg_trips", "total_amount", MART_TOTAL_RANGE[0], MART_TOTAL_RANGE[1]),
    ("fct_trips", "trip_duration_min", 1.0, 360.0),
    ("fct_trips", "total_amount", MART_TOTAL_RANGE[0], MART_TOTAL_RANGE[1]),
    ("agg_daily_zone", "trips", 1, None),
)


def _row_checks(marts: Marts, kinds: set[str]) -> DataFrame:
    """Counts of every selected row-level check, one aggregation per relation."""
    results = []
    for model in ("stg_trips", "stg_zones", "fct_trips", "dim_zone", "dim_date", "agg_daily_zone"):
        df = getattr(marts, model)
        checks: list[RowCheck] = []
        if "not_null" in kinds:
            checks += [RowCheck("not_null", c, not_null_failure(c)) for c in NOT_NULL.get(model, ())]
        if "relationships" in kinds:
            for child, column, parent in RELATIONSHIPS:
                if child == model:
                    df, failing = with_parent_flag(df, column, getattr(marts, parent), "zone_id")
                    checks.append(RowCheck("relationships", column, failing))
        if "accepted_range" in kinds:
            checks += [
                RowCheck("accepted_range", c, range_failure(c, lo, hi))
                for m, c, lo, hi in ACCEPTED_RANGES
                if m == model
            ]
        if "custom" in kinds and model == "fct_trips":
            checks.append(RowCheck("", "tip_lower_than_total", F.coalesce(F.col("tip_amount") > F.col("total_amount"), F.lit(False))))
        if "custom" in kinds and model == "agg_daily_zone":
            checks.append(RowCheck("", "no_negative_revenue", F.coalesce(F.col("revenue") < 0, F.lit(False))))
        if checks:
            results.append(count_failures(model, df, checks))
    return reduce(DataFrame.unionByName, results)


def check_not_null(marts: Marts) -> DataFrame:
    """NULL count of each column the marts declare required."""
    return _row_checks(marts, {"not_null"}).select("model", "column_name", "failures")


def check_relationships(marts: Marts) -> DataFrame:
    """Trips whose non-NULL zone id has no row in the zone relation."""
    return _row_checks(marts, {"relationships"}).select("model", "column_name", "failures")


def check_accepted_range(marts: Marts) -> DataFrame:
    """Rows outside the declared ranges; NULL passes, NaN fails."""
    return _row_checks(marts, {"accepted_range"}).select("model", "column_name", "failures")


def check_unique(marts: Marts) -> DataFrame:
    """Values repeated in columns declared unique, one row per value."""
    return reduce(
        DataFrame.unionByName, [duplicate_values(m, getattr(marts, m), c) for m, c in UNIQUE]
    )


def check_unique_combination(marts: Marts) -> DataFrame:
    """Per aggregate table, how many grain keys occur more than once."""
    parts = []
    for model, columns in UNIQUE_COMBINATIONS:
        repeated = repeated_combinations(getattr(marts, model), list(columns))
        parts.append(
            repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(model).alias("model"), F.lit(",".join(columns)).alias("columns"), "failures"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(marts: Marts) -> DataFrame:
    """Values outside the allowed label sets, one row per value."""
    return reduce(
        DataFrame.unionByName,
        [offending_values(m, getattr(marts, m), c, v) for m, c, v in ACCEPTED_VALUES],
    )


def check_negative_revenue(daily_zone: DataFrame) -> DataFrame:
    """Daily zone groups whose revenue is negative."""
    return daily_zone.where(F.col("revenue") < 0).select("pickup_date", "pickup_zone_id", "revenue")


def check_tip_over_total(fact: DataFrame) -> DataFrame:
    """Trips whose tip exceeds the total (equality passes)."""
    return fact.where(F.col("tip_amount") > F.col("total_amount")).select("trip_key", "tip_amount", "total_amount")


def check_suite(marts: Marts) -> DataFrame:
    """All thirty checks: (model, check_name, severity, failures, status).

    Uniqueness and accepted-value checks count offending values (or key
    combinations); the others count failing rows. The two trip key
    uniqueness checks warn; everything else is an error.
    """
    spark = marts.stg_trips.sparkSession
    rows = _row_checks(marts, {"not_null", "relationships", "accepted_range", "custom"}).select(
        "model", "check_name", "severity", "failures"
    )
    unique_parts = []
    for model, column in UNIQUE:
        severity = SEVERITY_WARN if (model, column) in WARN_ONLY_UNIQUE else SEVERITY_ERROR
        dup = duplicate_values(model, getattr(marts, model), column)
        unique_parts.append(
            dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(model).alias("model"),
                F.lit(f"unique_{column}").alias("check_name"),
                F.lit(severity).alias("severity"),
                "failures",
            )
        )
    combo = check_unique_combination(marts).select(
        "model",
        F.concat(F.lit("unique_combination_"), F.regexp_replace("columns", ",", "_")).alias("check_name"),
        F.lit(SEVERITY_ERROR).alias("severity"),
        "failures",
    )
    values = check_accepted_values(marts).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("n"))
    accepted = spark.createDataFrame(
        [(m, c) for m, c, _ in ACCEPTED_VALUES], "model string, column_name string"
    ).join(values, ["model", "column_name"], "left").select(
        "model",
        F.concat(F.lit("accepted_values_"), F.col("column_name")).alias("check_name"),
        F.lit(SEVERITY_ERROR).alias("severity"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"),
    )
    everything = reduce(DataFrame.unionByName, [rows, *unique_parts, combo, accepted])
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == SEVERITY_WARN, "warn")
        .otherwise("fail")
    )
    return everything.withColumn("status", status)
