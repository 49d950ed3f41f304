"""Derived trip columns: duration, speed, tip rate and calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.numeric import rounded

DERIVED_COLUMNS = (
    "trip_duration_min",
    "avg_speed_mph",
    "tip_rate",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "is_weekend",
    "year",
    "month",
    "year_month",
)
# Spark numbers days of the week from Sunday = 1 to Saturday = 7.
WEEKEND_DAYS = (1, 7)


def trip_duration_min():
    """Whole epoch seconds of dropoff minus pickup, in minutes to 2 places; may be negative."""
    seconds = F.unix_seconds("dropoff_at") - F.unix_seconds("pickup_at")
    return rounded(seconds / 60.0, 2)


def avg_speed_mph():
    """Miles over the rounded duration in hours, 2 places; NULL unless the duration is positive."""
    minutes = F.col("trip_duration_min")
    return F.when(minutes > 0, rounded(F.col("trip_distance_miles") / (minutes / 60.0), 2))


def tip_rate():
    """Tip over fare, 4 places; NULL unless the fare is positive. May exceed 1."""
    fare = F.col("fare_amount")
    return F.when(fare > 0, rounded(F.col("tip_amount") / fare, 4))


def derive_trip_columns(conformed: DataFrame) -> DataFrame:
    """Add the derived columns to every conformed row (all in one projection)."""
    with_duration = conformed.withColumn("trip_duration_min", trip_duration_min())
    pickup = F.col("pickup_at")
    dow = F.dayofweek(pickup)
    return with_duration.withColumns(
        {
            "avg_speed_mph": avg_speed_mph(),
            "tip_rate": tip_rate(),
            "pickup_date": F.to_date(pickup),
            "pickup_hour": F.hour(pickup),
            "pickup_dow": dow,
            "is_weekend": dow.isin(*WEEKEND_DAYS),
            "year": F.year(pickup),
            "month": F.month(pickup),
            "year_month": F.year(pickup) * 100 + F.month(pickup),
        }
    )
