"""Changes of the delivered files' columns, and of the values in them, from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small, written_copy
from farebox.sources.landing import current_files
from farebox.sources.trips import FILE_ID

MEASURES = (
    "passenger_count", "trip_distance_miles", "trip_duration_min", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
)
CODES = ("vendor_id", "payment_type_id", "pickup_zone_id", "dropoff_zone_id")


def month_columns(feeds: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Per month with rows: their count and the columns of its feed, each with stored type and NULLs."""
    files = broadcast_if_small(current_files(landing).select(FILE_ID, F.col("year_month").cast("int")))
    months = []
    for feed in feeds.values():
        # Places instead of names: a feed may have a column that is called as the month is.
        stored = [field for field in feed.schema.fields if field.name != FILE_ID]
        placed = feed.select(FILE_ID, *[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(stored)])
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count_if(F.col(f"c{i}").isNull()).alias("nulls"),
            )
            for i, f in enumerate(stored)
        ]
        months.append(
            placed.join(files, FILE_ID).groupBy("year_month").agg(F.count("*").alias("rows"), F.array(*columns).alias("columns"))
        )
    return reduce(DataFrame.unionByName, months)


def schema_drift(feeds: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Each month's columns against those of the previous month that has rows.

    Names match case-sensitively. ``change`` is first, added, removed, retyped or
    same. One pass counts every month; what is compared is one row per month.
    """
    months = month_columns(feeds, landing)
    before = F.lag("columns").over(Window.orderBy("year_month")).alias("before")
    compared = months.select("year_month", "rows", "columns", before)
    names = lambda columns: F.transform(columns, lambda c: c["column_name"])
    every = F.array_union(names("columns"), F.coalesce(names("before"), F.array().cast("array<string>")))
    listed = compared.withColumn("column_name", F.explode(every))
    named = lambda columns: F.filter(columns, lambda c: c["column_name"] == F.col("column_name"))
    now, then = F.get(named("columns"), F.lit(0)), F.get(named("before"), F.lit(0))
    change = (
        F.when(F.col("before").isNull(), "first")
        .when(F.col("previous_type").isNull(), "added")
        .when(F.col("data_type").isNull(), "removed")
        .when(F.col("data_type") != F.col("previous_type"), "retyped")
        .otherwise("same")
    )
    return listed.select(
        "year_month", "column_name", now["data_type"].alias("data_type"), then["data_type"].alias("previous_type"),
        "before", "rows", now["nulls"].alias("nulls"),
    ).select("year_month", "column_name", "data_type", "previous_type", change.alias("change"), "rows", "nulls")


def value_drift(derived: DataFrame) -> DataFrame:
    """How far each column's values moved since the previous month that has rows, from 0 to 1.

    For a measure: the largest difference between the two months' shares of values
    up to any value. For a code: half the summed differences of its shares. Values
    are counted first; what is compared is one row per distinct value. NaN is a
    value above all numbers; drift is NULL if a month has only NULLs.
    """
    columns = [F.col(c).cast("double").alias(c) for c in (*MEASURES, *CODES)]
    long = derived.select(F.col("source_year_month").alias("year_month"), *columns)
    long = long.unpivot("year_month", list((*MEASURES, *CODES)), "column_name", "value")
    counts = written_copy(long.groupBy("year_month", "column_name", "value").agg(F.count("*").alias("n")), "value-counts")

    months = counts.select("year_month").distinct()
    pairs = months.select("year_month", F.lead("year_month").over(Window.orderBy("year_month")).alias("next")).where("next IS NOT NULL")
    pairs = broadcast_if_small(pairs)
    sides = [
        counts.join(pairs.select(F.col(month).alias("year_month"), F.col("next").alias("month")), "year_month").select(
            F.col("month").alias("year_month"), "column_name", "value", *[(F.col("n") * int(i == j)).alias(c) for j, c in enumerate(("now", "before"))]
        )
        for i, month in enumerate(("next", "year_month"))
    ]
    both = sides[0].unionByName(sides[1]).groupBy("year_month", "column_name", "value").agg(
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(c)).otherwise(0)).alias(c) for c in ("now", "before")]
    )
    column = Window.partitionBy("year_month", "column_name")
    up_to = column.orderBy("value")
    total = {c: F.sum(c).over(column) for c in ("now", "before")}
    gap = lambda counted: F.abs(F.try_divide(counted("now"), total["now"]) - F.try_divide(counted("before"), total["before"]))
    apart = both.select(
        "year_month", "column_name", "now", "before",
        gap(F.col).alias("of_value"), gap(lambda c: F.sum(c).over(up_to)).alias("up_to_value"),
    )
    drift = F.when(F.col("column_name").isin(*CODES), F.sum("of_value") / 2).otherwise(F.max("up_to_value"))
    return apart.groupBy("year_month", "column_name").agg(
        F.sum("now").alias("value_count"), F.sum("before").alias("previous_count"), drift.alias("drift")
    )
