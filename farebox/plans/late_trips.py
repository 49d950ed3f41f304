"""Adds valid trips that came in another month's file to the month they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small, written_copy
from farebox.operators import derive, enrich, marts, validity
from farebox.plans.jobs import build_marts, clean_zones
from farebox.plans.lake import TripWarehouse
from farebox.settings import LIMITS, ValidityLimits
from farebox.sources import trips
from farebox.sources.tables import RawTables

#: A late trip with the same values here as a stored one is that trip, delivered again.
SAME_TRIP = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_zone_id",
    "dropoff_zone_id",
    "passenger_count",
    "trip_distance_miles",
    "total_amount",
)


def not_stored_yet(late: DataFrame, table: DataFrame) -> DataFrame:
    """The late trips that equal no row of their month in the trips table; NULL equals NULL.

    The table is cut down to the rows that a late trip equals first, so that only
    the few late trips are sent around, not the table.
    """
    keys = ("year_month", *SAME_TRIP)
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in keys]
    wanted = broadcast_if_small(late.select(*keys).distinct())
    stored = table.select(*keys)
    known = stored.join(wanted, same(stored, wanted), "left_semi").distinct()
    return late.join(known, same(late, known), "left_anti")


def recover_late_trips(warehouse: TripWarehouse, raw: RawTables, limits: ValidityLimits = LIMITS) -> DataFrame:
    """Add the late trips of all loaded months to the trips table and rebuild the marts; the trips added.

    A late trip was picked up in another month than its file's and is valid
    otherwise. The rows come back as the table holds them, with the file's month
    as ``source_year_month``. A second run adds nothing; loading a month again
    removes its recovered trips until the next run.
    """
    derived = derive.derive_trip_columns(trips.conform_trips(raw.trip_feeds, raw.landing))
    months = [r["year_month"] for r in warehouse.rows_per_month().collect()]
    late = validity.late_trips(derived, limits).where(F.col("year_month").isin(months))
    late = late.withColumns({"file_month": F.col("source_year_month"), "source_year_month": F.col("year_month")})
    clean = enrich.enrich_trips(late, clean_zones(warehouse.spark, raw), keep=("file_month",))
    rows = clean.select(*marts.table_columns(), F.col("file_month").cast("bigint").alias("source_year_month"))
    rows = written_copy(rows, "late-trips")
    added = written_copy(not_stored_yet(rows, warehouse.trips()), "recovered-trips")
    warehouse.add_trips(added)
    build_marts(warehouse)
    return added
