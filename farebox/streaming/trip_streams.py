"""Streaming jobs over landing trip files: continuous intake and zone-hour counts.

Both jobs read the landing log as a stream (``landing_stream``) and recompute
only the months whose current delivery changed, replacing those months'
partitions. Each keeps its own checkpoint and intake log under the
warehouse's ``streams/<name>`` folder, so either can be stopped and started
again at any point and still end with the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import validity
from farebox.plans import jobs
from farebox.plans.lake import TripWarehouse
from farebox.settings import LIMITS, ValidityLimits
from farebox.sources.tables import RawTables
from farebox.streaming.landing_stream import BatchChange, IntakeLog, MonthRefresh, run_until_caught_up

log = logging.getLogger(__name__)

INGEST_STREAM = "ingest_trips"
COUNTS_STREAM = "zone_hour_counts"
COUNTS_TABLE = "zone_hour_counts"
COUNT_COLUMNS = ("pickup_zone_id", "window_start", "window_end", "trips")


def intake_log(warehouse: TripWarehouse, stream: str) -> IntakeLog:
    return IntakeLog(warehouse.spark, f"{warehouse.stream_path(stream)}/intake")


def checkpoint(warehouse: TripWarehouse, stream: str) -> str:
    return f"{warehouse.stream_path(stream)}/checkpoint"


# Intake of trip files into the trips table ----------------------------------------------


def ingest_month(warehouse: TripWarehouse, raw: RawTables, known: DataFrame, year_month: int) -> None:
    """Clean a month from its current known files, store its report, and replace it in the table.

    A month whose current files give no clean rows is held back by the empty
    month gate: its report is stored, but its loaded rows stay as they were.
    """
    year, month = divmod(year_month, 100)
    report = jobs.clean_month(warehouse, raw, year, month, landing_log=known)
    if report.rows_out == 0:
        log.warning("month %s has no clean rows; the loaded month is left as it is", year_month)
        return
    jobs.load_month(warehouse, year, month)


def ingest_new_files(warehouse: TripWarehouse, raw: RawTables, notices: DataFrame) -> list[BatchChange]:
    """Take in every trip file announced on ``notices`` so far, each once across restarts.

    The zone table is loaded first, so enriched trips and the marts can join it.
    """
    jobs.load_zones(warehouse, raw)
    handler = MonthRefresh(
        intake_log(warehouse, INGEST_STREAM), lambda known, ym: ingest_month(warehouse, raw, known, ym)
    )
    return run_until_caught_up(notices, handler, checkpoint(warehouse, INGEST_STREAM), f"{warehouse.database}_ingest")


def reingest_month(warehouse: TripWarehouse, raw: RawTables, year_month: int) -> None:
    """Forced run: clean and load a month again from the files already taken in."""
    ingest_month(warehouse, raw, intake_log(warehouse, INGEST_STREAM).files(), year_month)


# Valid trips per pickup zone and hour --------------------------------------------------


def zone_hour_counts(valid: DataFrame) -> DataFrame:
    """Trips per pickup zone and one-hour tumbling window of the pickup time (UTC)."""
    hour = F.window("pickup_at", "1 hour")
    return (
        valid.groupBy("pickup_zone_id", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            "pickup_zone_id",
            F.col("hour.start").alias("window_start"),
            F.col("hour.end").alias("window_end"),
            "trips",
        )
    )


def count_month(
    warehouse: TripWarehouse, raw: RawTables, known: DataFrame, year_month: int, limits: ValidityLimits = LIMITS
) -> None:
    """Replace a month's zone-hour counts with those of its current known files."""
    year, month = divmod(year_month, 100)
    rows = validity.valid_trips(jobs.month_rows(raw, year, month, landing_log=known), limits)
    warehouse.replace_month(COUNTS_TABLE, zone_hour_counts(rows), year_month)


def stream_zone_hour_counts(warehouse: TripWarehouse, raw: RawTables, notices: DataFrame) -> list[BatchChange]:
    """Keep the zone-hour counts table current with every trip file announced so far."""
    handler = MonthRefresh(
        intake_log(warehouse, COUNTS_STREAM), lambda known, ym: count_month(warehouse, raw, known, ym)
    )
    return run_until_caught_up(notices, handler, checkpoint(warehouse, COUNTS_STREAM), f"{warehouse.database}_counts")


def counts_table(warehouse: TripWarehouse) -> DataFrame:
    """Counts over all months; a valid trip's pickup lies in its file's month, so keys never repeat."""
    return warehouse.table(COUNTS_TABLE).select(*COUNT_COLUMNS)
