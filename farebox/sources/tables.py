"""The raw inputs of the monthly job, as read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Trip feeds, one table per schema generation of the delivered monthly files.
TRIP_FEEDS = ("trip_records", "trip_records_2023")
LANDING_LOG = "landing_files"
ZONE_REFERENCE = "zone_lookup"
RUN_REQUESTS = "run_requests"


@dataclass
class RawTables:
    """Lazy readers over the raw tables; nothing is read until an action runs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A glob naming the table whether it is stored as one file or as a folder,
        as the streaming file source needs a folder or a pattern rather than a file."""
        return f"{self.folder.rstrip('/')}/{name}.parque[t]"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def trip_feeds(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TRIP_FEEDS}

    @property
    def landing(self) -> DataFrame:
        return self.table(LANDING_LOG)

    @property
    def landing_stream_path(self) -> str:
        return self.stream_path(LANDING_LOG)

    @property
    def zones_path(self) -> str:
        return self.path(ZONE_REFERENCE)

    @property
    def run_requests(self) -> DataFrame:
        return self.table(RUN_REQUESTS)
