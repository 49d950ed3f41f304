"""Zone and payment labels for valid trips.

The zone dimension is one row per zone id, so the two lookups (pickup and
dropoff role) are left joins that keep every trip exactly once. The dimension
has a few hundred rows and is broadcast after a size check; the trip rows are
never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small
from farebox.settings import PAYMENT_LABELS, UNKNOWN_PAYMENT

# Published column order of clean trips.
CLEAN_COLUMNS = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "is_weekend",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_min",
    "avg_speed_mph",
    "pickup_zone_id",
    "pickup_borough",
    "pickup_zone_name",
    "dropoff_zone_id",
    "dropoff_borough",
    "dropoff_zone_name",
    "payment_type_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tip_rate",
    "tolls_amount",
    "total_amount",
    "year_month",
    "year",
    "month",
)


def payment_label(code: str = "payment_type_id") -> F.Column:
    """Published label of a payment code; other codes and NULL read Unknown."""
    labels = F.create_map(*[x for k, v in PAYMENT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, F.col(code)), F.lit(UNKNOWN_PAYMENT))


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The zone labels renamed for one role of the dimension (pickup or dropoff)."""
    return zones.select(
        F.col("zone_id").alias(f"{role}_zone_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone_name").alias(f"{role}_zone_name"),
    )


def add_zone_labels(trips: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    return trips.join(zone_role(zones, role), f"{role}_zone_id", "left")


def enrich_trips(valid: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid trips with both zone roles and the payment label, in the published order.

    ``zones`` must hold one row per zone_id (see ``dedup_zones``).
    year_month is the month of the trip's file; year and month are its parts.
    Columns named in ``keep`` come last.
    """
    dim = broadcast_if_small(zones.select("zone_id", "borough", "zone_name"))
    labelled = add_zone_labels(add_zone_labels(valid, dim, "pickup"), dim, "dropoff")
    source = F.col("source_year_month")
    return labelled.withColumns(
        {
            "payment_type": payment_label(),
            "year_month": source.cast("int"),
            "year": F.floor(source / 100).cast("int"),
            "month": (source % 100).cast("int"),
        }
    ).select(*CLEAN_COLUMNS, *keep)
