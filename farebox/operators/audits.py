"""Audits of deliveries and layers: late rows, corrected deliveries, row counts.

Every audit aggregates the trip rows first (partial aggregation inside each
task) and only then joins the small per-file or per-month results, so a file
or a month holding a large share of all rows never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small
from farebox.operators.derive import derive_trip_columns
from farebox.operators.validity import is_valid
from farebox.settings import LIMITS, ValidityLimits
from farebox.sources.landing import data_files
from farebox.sources.trips import CONFORMED_COLUMNS, FILE_ID, conform_feeds, conformed_expressions, require_columns


def month_start(year_month: Column) -> Column:
    """First instant (UTC session) of a YYYYMM month."""
    return F.to_date(F.format_string("%06d01", year_month.cast("int")), "yyyyMMdd").cast("timestamp")


def next_month_start(year_month: Column) -> Column:
    first = F.to_date(F.format_string("%06d01", year_month.cast("int")), "yyyyMMdd")
    return F.add_months(first, 1).cast("timestamp")


def late_rows_by_file(feeds: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Per delivered data file: rows, rows without pickup, and pickups before or after its month."""
    files = broadcast_if_small(data_files(landing).select(FILE_ID, "year_month", "delivery"))
    per_feed = []
    for feed in feeds.values():
        rows = feed.select(FILE_ID, F.col("tpep_pickup_datetime").try_cast("timestamp").alias("pickup_at"))
        per_feed.append(rows.join(files, FILE_ID, "inner"))
    rows = reduce(DataFrame.unionByName, per_feed)
    pickup = F.col("pickup_at")
    ym = F.col("year_month")
    return rows.groupBy(FILE_ID, "year_month", "delivery").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup.isNull()).alias("no_pickup"),
        F.count_if(pickup < month_start(ym)).alias("earlier"),
        F.count_if(pickup >= next_month_start(ym)).alias("later"),
    ).select(
        F.col(FILE_ID).cast("bigint"),
        F.col("year_month").cast("int"),
        F.col("delivery").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("no_pickup").cast("bigint"),
        F.col("earlier").cast("bigint"),
        F.col("later").cast("bigint"),
    )


def compared_deliveries(landing: DataFrame) -> DataFrame:
    """Files of the two highest deliveries of every month delivered more than once.

    Columns: file_id, year_month, side ('after' for the highest delivery,
    'before' for the next lower one), delivery.
    """
    files = data_files(landing)
    deliveries = files.select("year_month", "delivery").distinct()
    rank = F.dense_rank().over(Window.partitionBy("year_month").orderBy(F.desc("delivery")))
    ranked = deliveries.withColumn("rank", rank).where(F.col("rank") <= 2)
    twice = ranked.groupBy("year_month").agg(F.max("rank").alias("n")).where(F.col("n") == 2)
    chosen = ranked.join(twice.select("year_month"), "year_month").withColumn(
        "side", F.when(F.col("rank") == 1, "after").otherwise("before")
    )
    return files.join(chosen, ["year_month", "delivery"]).select(FILE_ID, "year_month", "side", "delivery")


def delivery_changes(
    feeds: dict[str, DataFrame], landing: DataFrame, limits: ValidityLimits = LIMITS
) -> DataFrame:
    """Per month delivered more than once: what the highest delivery changed against the one before.

    Rows of the two deliveries are compared as multisets on every column
    except file_id: identical rows are grouped (NULL matches NULL, NaN matches
    NaN) and each group's surplus on either side is what changed. Each row's
    validity is known from its own values, so clean counts come from the same
    grouping.
    """
    chosen = compared_deliveries(landing)
    files = broadcast_if_small(chosen.select(FILE_ID, "year_month", "side"))
    parts = []
    for feed in feeds.values():
        rows = feed.join(files, FILE_ID, "inner")
        require_columns(feed)
        values = [f"v{i}" for i, c in enumerate(feed.columns) if c != FILE_ID]
        stored = [F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(feed.columns) if c != FILE_ID]
        conformed = rows.select(
            *conformed_expressions(),
            *stored,
            F.col("year_month").alias("compared_month"),
            "side",
            F.col("year_month").cast("int").alias("source_year_month"),
        )
        flagged = derive_trip_columns(conformed).select(
            *values, "compared_month", "side", is_valid(limits).alias("is_clean")
        )
        before = F.col("side") == "before"
        after = F.col("side") == "after"
        grouped = flagged.groupBy("compared_month", *values).agg(
            F.count_if(before).alias("b"),
            F.count_if(after).alias("a"),
            F.count_if(before & F.col("is_clean")).alias("cb"),
            F.count_if(after & F.col("is_clean")).alias("ca"),
        )
        parts.append(grouped.select(F.col("compared_month").alias("year_month"), "b", "a", "cb", "ca"))
    grouped = reduce(DataFrame.unionByName, parts)
    per_month = grouped.groupBy("year_month").agg(
        F.sum("b").alias("rows_before"),
        F.sum("a").alias("rows_after"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("only_before"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("only_after"),
        F.sum("cb").alias("clean_before"),
        F.sum("ca").alias("clean_after"),
    )
    numbers = chosen.groupBy("year_month").agg(
        F.min("delivery").alias("delivery_before"), F.max("delivery").alias("delivery_after")
    )
    counts = ["rows_before", "rows_after", "only_before", "only_after", "clean_before", "clean_after"]
    return numbers.join(per_month, "year_month", "left").select(
        F.col("year_month").cast("int"),
        F.col("delivery_before").cast("int"),
        F.col("delivery_after").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


TRIP_IDENTITY = ("vendor_id", "pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id")


def correction_log(feeds: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Every trip that a month's highest delivery added, removed or changed against the one before it.

    A trip is all rows of a month with the same vendor, times and zones. Equal
    rows are counted first, on both sides, so repeats are one row when trips are
    put together. NULL equals NULL, and NaN equals NaN.
    """
    files = broadcast_if_small(compared_deliveries(landing).select(FILE_ID, "year_month", "side"))
    side = lambda name: F.count_if(F.col("side") == name)
    rows = conform_feeds(feeds).join(files, FILE_ID).groupBy("year_month", *CONFORMED_COLUMNS)
    rows = rows.agg(side("before").alias("before"), side("after").alias("after"))

    values = [c for c in CONFORMED_COLUMNS if c not in TRIP_IDENTITY]
    one = lambda name: F.max(F.when(F.col(name) > 0, F.struct(*values))).alias(f"{name}_values")
    trips = rows.groupBy("year_month", *TRIP_IDENTITY).agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"), one("before"), one("after"),
    )
    single = {name: F.col(f"rows_{name}") == 1 for name in ("before", "after")}
    changed = [F.when(~F.col(f"before_values.{c}").eqNullSafe(F.col(f"after_values.{c}")), F.lit(c)) for c in values]
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return trips.where("differs").select(
        F.col("year_month").cast("int"), *TRIP_IDENTITY, change.alias("change"), "rows_before", "rows_after",
        *[F.when(single[name], F.col(f"{name}_values.total_amount")).alias(f"total_{name}") for name in single],
        F.when(single["before"] & single["after"], F.array_compact(F.array(*changed))).alias("changed_columns"),
    )


def count_month(table: DataFrame, year_month: int) -> DataFrame:
    """One row: the month and its row count in the table (0 when absent).

    The filter is on the partition column, so only that month's files are read.
    """
    n = table.where(F.col("year_month") == F.lit(year_month)).agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.lit(year_month).cast("bigint").alias("year_month"), F.col("n").cast("bigint"))


def rows_per_month(table: DataFrame) -> DataFrame:
    """Row count of every month present in the table."""
    return table.groupBy(F.col("year_month").cast("bigint").alias("year_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def compare_counts(named: dict[str, DataFrame]) -> DataFrame:
    """Full outer join of per-month counts (year_month, n) under their names; absent is 0."""
    frames = [df.select(F.col("year_month").cast("bigint"), F.col("n").alias(name)) for name, df in named.items()]
    joined = reduce(lambda a, b: a.join(b, "year_month", "full_outer"), frames)
    names = list(named)
    filled = joined.select(
        "year_month", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
    agree = reduce(lambda a, b: a & b, [F.col(names[0]) == F.col(n) for n in names[1:]])
    return filled.withColumn("ok", agree)


def verify_load(expected: DataFrame, loaded: DataFrame, in_table: DataFrame) -> DataFrame:
    """Per month: report's clean count, rows the loader wrote, rows in the table, and agreement."""
    return compare_counts({"expected": expected, "loaded": loaded, "in_table": in_table})


def reconcile_layers(clean_files: DataFrame, table: DataFrame, fact: DataFrame, daily_zone: DataFrame) -> DataFrame:
    """Per month: clean files, trips table, fact table and daily aggregate trip counts must agree."""
    agg_month = (F.year("pickup_date") * 100 + F.month("pickup_date")).cast("bigint")
    return compare_counts(
        {
            "clean_rows": rows_per_month(clean_files),
            "table_rows": rows_per_month(table),
            "fact_rows": rows_per_month(fact),
            "agg_trips": daily_zone.groupBy(agg_month.alias("year_month")).agg(
                F.sum("trips").cast("bigint").alias("n")
            ),
        }
    )


