"""The star schema: staging relations, the trip fact, two dimensions, two aggregates.

Everything here is a lazy DataFrame -> DataFrame function, so a mart can be
built from the loaded trips table or composed straight from the raw files.
Aggregates are computed before the zone labels are joined (the dimension is
one row per id, so this is equivalent), which keeps the join small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.keys import trip_key_sql
from farebox.functions.numeric import exact_mean, exact_sum
from farebox.functions.sizing import broadcast_if_small
from farebox.operators.enrich import CLEAN_COLUMNS
from farebox.settings import MEDIUM_TRIP_MILES, SHORT_TRIP_MILES, UNKNOWN_LABEL

# Integer columns of clean trips that the trips table stores as 64-bit.
WIDENED_COLUMNS = (
    "vendor_id",
    "pickup_hour",
    "pickup_dow",
    "passenger_count",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_type_id",
    "year_month",
)
TABLE_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c not in ("year", "month"))
REQUIRED_TABLE_COLUMNS = ("pickup_at", "dropoff_at", "pickup_date", "year_month")

FACT_COLUMNS = (
    "trip_key",
    "year_month",
    "pickup_date",
    "pickup_at",
    "dropoff_at",
    "pickup_hour",
    "is_weekend",
    "pickup_zone_id",
    "dropoff_zone_id",
    "vendor_id",
    "payment_type",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_min",
    "avg_speed_mph",
    "fare_amount",
    "tip_amount",
    "tip_rate",
    "tolls_amount",
    "total_amount",
    "trip_length_bucket",
)
ZONE_LABELS = ("borough", "zone_name", "service_zone")


def table_columns() -> list[F.Column]:
    """The columns of the trips table out of clean trips, integers widened."""
    return [F.col(c).cast("bigint").alias(c) if c in WIDENED_COLUMNS else F.col(c) for c in TABLE_COLUMNS]


def table_rows(clean: DataFrame) -> DataFrame:
    """Clean trips in the trips-table layout: no year/month parts, integers widened."""
    return clean.select(*table_columns())


def zone_table_rows(zones: DataFrame) -> DataFrame:
    """De-duplicated zones in the zone-table layout (zone_id widened)."""
    return zones.select(F.col("zone_id").cast("bigint").alias("zone_id"), *ZONE_LABELS)


# The staging relations are stated in SQL, so that a warehouse can store them as views.
STAGED_TRIPS = "total_amount > 0 AND trip_duration_min > 0"
STAGED_TRIP_COLUMNS = (f"{trip_key_sql()} AS trip_key", "year_month", *(c for c in TABLE_COLUMNS if c != "year_month"))
STAGED_ZONE_COLUMNS = ("zone_id", *(f"coalesce({c}, '{UNKNOWN_LABEL}') AS {c}" for c in ZONE_LABELS))


def stg_trips(trips_table: DataFrame) -> DataFrame:
    """Loaded trips with a surrogate key, keeping positive totals and durations."""
    return trips_table.where(STAGED_TRIPS).selectExpr(*STAGED_TRIP_COLUMNS)


def stg_zones(zone_table: DataFrame) -> DataFrame:
    """Zones in which a missing label reads Unknown (empty text stays empty)."""
    return zone_table.selectExpr(*STAGED_ZONE_COLUMNS)


def length_bucket(miles: str = "trip_distance_miles") -> F.Column:
    """short below 2 miles, medium below 10, otherwise (10, more, or NULL) long."""
    m = F.col(miles)
    return F.when(m < SHORT_TRIP_MILES, "short").when(m < MEDIUM_TRIP_MILES, "medium").otherwise("long")


def fct_trips(staged: DataFrame) -> DataFrame:
    """One row per staged trip, without zone labels, with its length bucket."""
    return staged.withColumn("trip_length_bucket", length_bucket()).select(*FACT_COLUMNS)


def dim_zone(staged_zones: DataFrame) -> DataFrame:
    """Zones with a display name ``borough - zone_name`` (NULL if either part is)."""
    full = F.concat(F.col("borough"), F.lit(" - "), F.col("zone_name"))
    return staged_zones.withColumn("zone_full_name", full)


def dim_date(staged: DataFrame) -> DataFrame:
    """Every day from the first to the last pickup date, days without trips included.

    The bounds are one tiny aggregate; the days are generated from them, so
    the calendar's size depends on the date range, not on the trip count.
    """
    bounds = staged.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_day"))
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        dow.cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def agg_daily_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup day and zone: trips, exact revenue, rounded means and weekend trips.

    The aggregate runs partial-then-final, so a zone holding a large share of
    all trips is combined inside each task before the shuffle. Labels come
    from the zone dimension afterwards (NULL for ids not in it).
    """
    daily = fact.groupBy("pickup_date", "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        F.round(exact_mean("total_amount"), 2).alias("avg_ticket"),
        F.round(exact_mean("trip_distance_miles"), 2).alias("avg_distance_miles"),
        F.round(exact_mean("trip_duration_min"), 2).alias("avg_duration_min"),
        F.round(exact_mean("tip_rate"), 4).alias("avg_tip_rate"),
        F.count_if(F.col("is_weekend")).alias("weekend_trips"),
    )
    labels = broadcast_if_small(
        zones.select(F.col("zone_id").alias("pickup_zone_id"), "borough", "zone_name")
    )
    return daily.join(labels, "pickup_zone_id", "left").select(
        "pickup_date",
        "pickup_zone_id",
        "borough",
        "zone_name",
        "trips",
        "revenue",
        "avg_ticket",
        "avg_distance_miles",
        "avg_duration_min",
        "avg_tip_rate",
        "weekend_trips",
    )


def agg_hourly_demand(fact: DataFrame) -> DataFrame:
    """Per pickup hour and weekend flag: trips, mean speed, mean ticket and revenue."""
    return fact.groupBy("pickup_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(exact_mean("avg_speed_mph"), 2).alias("avg_speed_mph"),
        F.round(exact_mean("total_amount"), 2).alias("avg_ticket"),
        F.round(exact_sum("total_amount"), 2).alias("revenue"),
    )
