"""Trip validity rules, and the per-month counts that explain rejections.

Each rule is a named boolean Column. A rule that evaluates to NULL (a missing
operand) rejects the row, so every rule is wrapped in ``coalesce(rule, false)``
and "rejected" is exactly "not valid". Vendor, payment code, tolls and speed
are not checked.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.settings import LIMITS, REJECT_RATE_WARNING, ValidityLimits
from farebox.sources.landing import months_with_files
from farebox.sources.trips import CONFORMED_COLUMNS

RULE_NAMES = tuple(f"R{i}" for i in range(1, 14))


def validity_rules(limits: ValidityLimits = LIMITS) -> dict[str, Column]:
    """The thirteen rules, in order, each true only when it decidedly holds.

    Rows are checked against the month of the file they came in
    (``source_year_month``), so a trip delivered in another month's file is
    rejected rather than written into the wrong month.
    """
    c = F.col
    source = c("source_year_month")
    raw = {
        "R1": c("pickup_at").isNotNull(),
        "R2": c("dropoff_at").isNotNull(),
        "R3": c("dropoff_at") > c("pickup_at"),
        "R4": F.year("pickup_at") == F.floor(source / 100),
        "R5": F.month("pickup_at") == source % 100,
        "R6": c("trip_duration_min").between(limits.min_trip_minutes, limits.max_trip_minutes),
        "R7": c("trip_distance_miles").between(limits.min_distance_miles, limits.max_distance_miles),
        "R8": c("total_amount").between(limits.min_total_amount, limits.max_total_amount),
        "R9": c("fare_amount") >= 0,
        "R10": c("tip_amount") >= 0,
        "R11": c("passenger_count").isNull()
        | c("passenger_count").between(limits.min_passengers, limits.max_passengers),
        "R12": c("pickup_zone_id").isNotNull(),
        "R13": c("dropoff_zone_id").isNotNull(),
    }
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in raw.items()}


def is_valid(limits: ValidityLimits = LIMITS) -> Column:
    rules = list(validity_rules(limits).values())
    condition = rules[0]
    for rule in rules[1:]:
        condition = condition & rule
    return condition


def valid_trips(derived: DataFrame, limits: ValidityLimits = LIMITS) -> DataFrame:
    """Rows that pass all thirteen rules, unchanged; repeated rows stay repeated."""
    return derived.where(is_valid(limits))


MONTH_RULES = ("R4", "R5")


def late_trips(derived: DataFrame, limits: ValidityLimits = LIMITS) -> DataFrame:
    """Rows that only their month keeps from being valid: picked up in another one than their file's."""
    rules = validity_rules(limits)
    in_month = reduce(and_, [rules[name] for name in MONTH_RULES])
    return derived.where(reduce(and_, [rule for name, rule in rules.items() if name not in MONTH_RULES]) & ~in_month)


QUARANTINE_COLUMNS = (*CONFORMED_COLUMNS, "source_year_month", "trip_duration_min", "failed_rules")


def rejected_trips(derived: DataFrame, limits: ValidityLimits = LIMITS) -> DataFrame:
    """The rows that ``valid_trips`` leaves out, each with the names of all rules that it fails, in order."""
    failed = F.array_compact(F.array(*[F.when(~rule, F.lit(name)) for name, rule in validity_rules(limits).items()]))
    rejected = derived.where(~is_valid(limits)).withColumn("failed_rules", failed)
    return rejected.select(*QUARANTINE_COLUMNS)


def reject_reasons(derived: DataFrame, limits: ValidityLimits = LIMITS) -> DataFrame:
    """Per source month and rule, how many rows fail it (one pass, one small shuffle).

    A row failing several rules counts under each; every rule appears for
    every month that has rows, with 0 failures allowed.
    """
    rules = validity_rules(limits)
    counts = derived.groupBy(F.col("source_year_month").alias("year_month")).agg(
        *[F.count_if(~rule).alias(name) for name, rule in rules.items()]
    )
    return counts.unpivot("year_month", list(rules), "rule", "failures").select(
        F.col("year_month").cast("int"), "rule", F.col("failures").cast("bigint")
    )


def quality_report(
    derived: DataFrame, landing: DataFrame, limits: ValidityLimits = LIMITS
) -> DataFrame:
    """Per month with a current data file: rows in, rows out, rejected and the reject rate.

    Input and output are counted in the same pass over the rows. A month whose
    files hold no rows reports zeros and a rate of 0.0.
    """
    counts = derived.groupBy("source_year_month").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(is_valid(limits)).alias("rows_out")
    )
    months = months_with_files(landing).select(F.col("year_month").cast("int").alias("source_year_month"))
    report = months.join(counts, "source_year_month", "left").fillna(0, ["rows_in", "rows_out"])
    return report_columns(report, F.col("source_year_month"))


def report_columns(counts: DataFrame, year_month: Column) -> DataFrame:
    """Shape per-month counts into the published report columns."""
    rows_in = F.col("rows_in").cast("bigint")
    rows_out = F.col("rows_out").cast("bigint")
    rejected = rows_in - rows_out
    rate = F.when(rows_in > 0, F.round(rejected / rows_in.cast("double"), 4)).otherwise(F.lit(0.0))
    return counts.select(
        F.floor(year_month / 100).cast("int").alias("year"),
        (year_month % 100).cast("int").alias("month"),
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        rejected.alias("rows_rejected"),
        rate.alias("reject_rate"),
    )


def reject_rate_gate(report: DataFrame, threshold: float = REJECT_RATE_WARNING) -> DataFrame:
    """A warning flag per month: input present and the rounded rate strictly above the threshold."""
    return report.select(
        (F.col("year") * 100 + F.col("month")).cast("int").alias("year_month"),
        "reject_rate",
        ((F.col("rows_in") > 0) & (F.col("reject_rate") > threshold)).alias("warn"),
    )


def empty_month_gate(report: DataFrame, months: list[int]) -> DataFrame:
    """Per listed month: its clean row count and whether loading it must be blocked.

    A month without files counts 0 clean rows; a blocked month must never be
    loaded, because replacing its partition with nothing would erase it.
    """
    spark = report.sparkSession
    listed = spark.createDataFrame([(int(m),) for m in months], "year_month int")
    counts = report.select(
        (F.col("year") * 100 + F.col("month")).cast("int").alias("year_month"), "rows_out"
    )
    return (
        listed.join(counts, "year_month", "left")
        .select("year_month", F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"))
        .withColumn("blocked", F.col("rows_out") == 0)
    )
