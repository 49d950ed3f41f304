"""Every relation of the trip job, composed lazily from the raw tables.

Nothing is computed or written here: each property is a DataFrame whose plan
starts at the raw Parquet scans, so Catalyst prunes columns and pushes filters
into the scans of whichever relation is finally asked for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import derive, enrich, marts, validity
from farebox.functions.sizing import written_copy
from farebox.operators.checks import Marts
from farebox.settings import LIMITS, ValidityLimits, configure
from farebox.sources import landing, trips, zones
from farebox.sources.tables import RawTables


class TripModel:
    """Raw files -> clean trips -> trips table -> star schema, as lazy DataFrames."""

    def __init__(self, raw: RawTables, limits: ValidityLimits = LIMITS):
        self.raw = raw
        self.limits = limits

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, limits: ValidityLimits = LIMITS) -> "TripModel":
        return cls(RawTables(configure(spark), folder), limits)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @cached_property
    def landing(self) -> DataFrame:
        return self.raw.landing

    @cached_property
    def current_files(self) -> DataFrame:
        return landing.current_files(self.landing)

    @cached_property
    def conformed(self) -> DataFrame:
        return trips.conform_trips(self.raw.trip_feeds, self.landing)

    @cached_property
    def derived(self) -> DataFrame:
        return derive.derive_trip_columns(self.conformed)

    @cached_property
    def valid(self) -> DataFrame:
        return validity.valid_trips(self.derived, self.limits)

    @cached_property
    def scanned_zones(self) -> DataFrame:
        return zones.scan_zones(self.spark, self.raw.zones_path)

    @cached_property
    def conformed_zones(self) -> DataFrame:
        return zones.conform_zones(self.scanned_zones)

    @cached_property
    def zones(self) -> DataFrame:
        return zones.dedup_zones(self.conformed_zones)

    @cached_property
    def clean(self) -> DataFrame:
        return enrich.enrich_trips(self.valid, self.zones)

    @cached_property
    def trips_table(self) -> DataFrame:
        return marts.table_rows(self.clean)

    def month_table(self, year_month: int) -> DataFrame:
        """One month's rows of the trips table; only that month's files are read."""
        rows = trips.conform_month(self.raw.trip_feeds, self.landing, year_month // 100, year_month % 100)
        valid = validity.valid_trips(derive.derive_trip_columns(rows), self.limits)
        return marts.table_rows(enrich.enrich_trips(valid, self.zones))

    @cached_property
    def zone_table(self) -> DataFrame:
        return marts.zone_table_rows(self.zones)

    @cached_property
    def quality_report(self) -> DataFrame:
        return validity.quality_report(self.derived, self.landing, self.limits)

    def star(self, trips_table: DataFrame | None = None, zone_table: DataFrame | None = None) -> Marts:
        """The staging relations and marts over a trips table and a zone table."""
        stg_trips = marts.stg_trips(self.trips_table if trips_table is None else trips_table)
        stg_zones = marts.stg_zones(self.zone_table if zone_table is None else zone_table)
        fct = marts.fct_trips(stg_trips)
        dim_zone = marts.dim_zone(stg_zones)
        return Marts(
            stg_trips=stg_trips,
            stg_zones=stg_zones,
            fct_trips=fct,
            dim_zone=dim_zone,
            dim_date=marts.dim_date(stg_trips),
            agg_daily_zone=marts.agg_daily_zone(fct, dim_zone),
            agg_hourly_demand=marts.agg_hourly_demand(fct),
        )

    @cached_property
    def marts(self) -> Marts:
        return self.star()

    @cached_property
    def written_marts(self) -> Marts:
        """The star over a copy of the trips table written once to the shared folder.

        The whole check suite passes over every relation many times. It reads
        the copy, so the raw files are cleaned and validated once. Writing the copy runs a job when this is first asked for.
        """
        return self.star(trips_table=written_copy(self.trips_table, "trips-table"))
