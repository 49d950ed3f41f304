"""Jobs that write, run end to end on a fresh warehouse, each a function of (spark, folder).

Each function reads the raw tables in ``folder``, runs a job against a new
warehouse in the session's shared folder (``spark.checkpoint.dir``), and
returns what the job produced, read back from storage. They are the runnable
form of the monthly operations: clean, load, build, verify, replay and drop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import audits
from farebox.operators.enrich import CLEAN_COLUMNS
from farebox.operators.marts import TABLE_COLUMNS
from farebox.operators.validity import QUARANTINE_COLUMNS
from farebox.plans import jobs, late_trips, requests
from farebox.plans.lake import MART_TABLES, TRIPS_TABLE, ZONES_TABLE, TripWarehouse
from farebox.plans.model import TripModel
from farebox.settings import configure, scratch_folder
from farebox.sources import landing
from farebox.sources.tables import RawTables
from farebox.streaming import landing_stream, trip_streams

# Default load sequence: every month once, then a replay of February.
LOAD_SEQUENCE = (202401, 202402, 202403, 202312, 202402)


def new_warehouse(spark: SparkSession, purpose: str) -> TripWarehouse:
    """A warehouse in a new folder under the shared folder, with its own database."""
    return TripWarehouse(configure(spark), scratch_folder(spark, purpose), f"farebox_{uuid.uuid4().hex[:12]}")


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(configure(spark), folder)


def trips_table(warehouse: TripWarehouse) -> DataFrame:
    return warehouse.trips().select(*TABLE_COLUMNS)


def clean_month(spark: SparkSession, folder: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Clean one month and return its partition of the clean folder."""
    warehouse, raw = new_warehouse(spark, "clean-month"), raw_tables(spark, folder)
    jobs.clean_month(warehouse, raw, year, month)
    return warehouse.clean_month(year, month).select(*CLEAN_COLUMNS)


def write_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every month into one folder, then February again; the folder read back."""
    warehouse, raw = new_warehouse(spark, "write-trips"), raw_tables(spark, folder)
    for ym in (202312, 202401, 202402, 202403, 202402):
        jobs.clean_month(warehouse, raw, ym // 100, ym % 100)
    return warehouse.clean_trips().select(*CLEAN_COLUMNS)


def report_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store every month's quality report and read each month's clean count back."""
    warehouse = new_warehouse(spark, "report-store")
    report = TripModel.from_folder(spark, folder).quality_report
    warehouse.store_reports(report)
    stored = warehouse.reports()
    months = [(r.year, r.month) for r in stored.select("year", "month").collect()]
    counts = [(y, m, warehouse.expected_rows(y, m)) for y, m in months]
    return spark.createDataFrame(counts, "year int, month int, rows_out bigint")


def sample_limit(spark: SparkSession, folder: str, year: int = 2024, month: int = 1, n: int = 1000) -> DataFrame:
    """Clean a month on its first n raw rows only; the quality report of that run."""
    warehouse, raw = new_warehouse(spark, "sample-limit"), raw_tables(spark, folder)
    report = jobs.clean_month(warehouse, raw, year, month, sample=n)
    return jobs.report_frame(spark, [report]).select(
        "year", "month", "rows_in", "rows_out", "rows_rejected", "reject_rate"
    )


def load_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the zone table with the cleaned lookup; the table read back."""
    warehouse, raw = new_warehouse(spark, "load-zones"), raw_tables(spark, folder)
    jobs.load_zones(warehouse, raw)
    return warehouse.zones()


def load_month(spark: SparkSession, folder: str, months: tuple[int, ...] = LOAD_SEQUENCE) -> DataFrame:
    """Clean and load months one after another into an empty table; the table afterwards."""
    warehouse, raw = new_warehouse(spark, "load-month"), raw_tables(spark, folder)
    for ym in months:
        jobs.clean_month(warehouse, raw, ym // 100, ym % 100)
        jobs.load_month(warehouse, ym // 100, ym % 100)
    return trips_table(warehouse)


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every month with files, then compare report, loader and table counts per month."""
    warehouse, raw = new_warehouse(spark, "verify-load"), raw_tables(spark, folder)
    loaded = []
    for ym in jobs.months_with_data(raw):
        jobs.clean_month(warehouse, raw, ym // 100, ym % 100)
        loaded.append((ym, jobs.load_month(warehouse, ym // 100, ym % 100)))
    reports = warehouse.reports().select((F.col("year") * 100 + F.col("month")).alias("year_month"), F.col("rows_out").alias("n"))
    written = spark.createDataFrame(loaded, "year_month bigint, n bigint")
    return audits.verify_load(reports, written, warehouse.rows_per_month())


def rebuild_months(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load every month with files in one job, build the marts; the trips table."""
    warehouse, raw = new_warehouse(spark, "rebuild"), raw_tables(spark, folder)
    jobs.rebuild_months(warehouse, raw)
    return trips_table(warehouse)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every month, build the staging views and marts, and return the check results."""
    warehouse, raw = new_warehouse(spark, "build-marts"), raw_tables(spark, folder)
    jobs.rebuild_months(warehouse, raw, build=False)
    return jobs.build_marts(warehouse)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, trip counts of the clean files, trips table, fact table and daily aggregate."""
    warehouse, raw = new_warehouse(spark, "reconcile"), raw_tables(spark, folder)
    jobs.rebuild_months(warehouse, raw)
    return audits.reconcile_layers(
        warehouse.clean_trips(), warehouse.trips(), warehouse.table("fct_trips"), warehouse.table("agg_daily_zone")
    )


def run_month(spark: SparkSession, folder: str, run_id: int = 500) -> DataFrame:
    """One scheduled run on an empty warehouse; its period and row counts."""
    warehouse, raw = new_warehouse(spark, "run-month"), raw_tables(spark, folder)
    result = jobs.run_month(warehouse, raw, run_id)
    return spark.createDataFrame(
        [(result.run_id, result.year_month, result.rows_out, result.rows_in_table)],
        "run_id bigint, year_month bigint, rows_out bigint, rows_in_table bigint",
    )


def process_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Work off all run requests on an empty warehouse; what each did."""
    warehouse, raw = new_warehouse(spark, "requests"), raw_tables(spark, folder)
    results = [(r.run_id, r.year_month, r.status, r.delivery, r.rows_in_table) for r in requests.process_requests(warehouse, raw)]
    return spark.createDataFrame(results, "run_id bigint, year_month bigint, status string, delivery int, rows_in_table bigint")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rejected trips of every month; the rows read back."""
    warehouse, raw = new_warehouse(spark, "quarantine"), raw_tables(spark, folder)
    jobs.quarantine_rejects(warehouse, raw)
    return warehouse.quarantined().select(*QUARANTINE_COLUMNS)


def table_by_date(spark: SparkSession, folder: str) -> TripWarehouse:
    """A warehouse that holds every month's trips in an outdated layout, partitioned by pickup_date."""
    loaded, raw = new_warehouse(spark, "by-month"), raw_tables(spark, folder)
    jobs.rebuild_months(loaded, raw, build=False)
    outdated = new_warehouse(spark, "by-date")
    outdated.replace_table(TRIPS_TABLE, loaded.trips(), "pickup_date")
    return outdated


def migrate_trips_table(spark: SparkSession, folder: str) -> DataFrame:
    """Convert a trips table partitioned by date to one partition per month; the table afterwards."""
    warehouse = table_by_date(spark, folder)
    warehouse.migrate_trips_table()
    return trips_table(warehouse)


def recover_late_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load every month, then add the trips that came in another month's file; the trips added."""
    warehouse, raw = new_warehouse(spark, "late-trips"), raw_tables(spark, folder)
    jobs.rebuild_months(warehouse, raw, build=False)
    return late_trips.recover_late_trips(warehouse, raw)


def undo_load(spark: SparkSession, folder: str, year_month: int = 202402) -> DataFrame:
    """Load every month's first delivery and one month's latest, then take that load back; the trips table."""
    raw, empty = raw_tables(spark, folder), new_warehouse(spark, "undo")
    warehouse = TripWarehouse(spark, empty.root, empty.database, keep_replaced=True)
    first = {r.year_month: r.delivery for r in landing.complete_deliveries(raw.landing).groupBy("year_month").agg(F.min("delivery").alias("delivery")).collect()}
    jobs.load_zones(warehouse, raw)
    for month, delivery in [*sorted(first.items()), (year_month, None)]:
        jobs.clean_month(warehouse, raw, month // 100, month % 100, delivery=delivery)
        jobs.load_month(warehouse, month // 100, month % 100)
    warehouse.undo_load(year_month)
    jobs.build_marts(warehouse)
    return trips_table(warehouse)


def count_relations(warehouse: TripWarehouse) -> dict[str, int]:
    """Rows of every table and view of a warehouse."""
    tables = {name: warehouse.table(name).count() for name in (TRIPS_TABLE, ZONES_TABLE, *MART_TABLES)}
    return tables | {name: warehouse.view(name).count() for name in ("stg_trips", "stg_zones")}


def resume_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, then carry it on through a catalog that knows nothing of it; rows per relation.

    The second catalog database is empty, as a new process finds it: tables and
    views are opened from what the first one stored under the warehouse's root.
    """
    first, raw = new_warehouse(spark, "resume"), raw_tables(spark, folder)
    jobs.rebuild_months(first, raw, [202312, 202401, 202402])
    second = TripWarehouse(spark, first.root, f"{first.database}_resumed")
    found = count_relations(second)
    jobs.rebuild_months(second, raw, [202402, 202403], build=False)
    jobs.drop_month(second, 202312)
    after = count_relations(second)
    rows = [(name, found[name], after[name]) for name in found]
    return spark.createDataFrame(rows, "relation string, rows_found bigint, rows_after bigint")


def drop_month(spark: SparkSession, folder: str, year_month: int = 202312) -> DataFrame:
    """Load every month, drop one and rebuild the marts; rows per remaining month."""
    warehouse, raw = new_warehouse(spark, "drop-month"), raw_tables(spark, folder)
    jobs.rebuild_months(warehouse, raw, build=False)
    return jobs.drop_month(warehouse, year_month)


def refresh_month_marts(spark: SparkSession, folder: str, year_month: int = 202402) -> DataFrame:
    """Build marts on first deliveries, reload one month's latest delivery, refresh that month only."""
    warehouse, raw = new_warehouse(spark, "refresh-marts"), raw_tables(spark, folder)
    jobs.load_zones(warehouse, raw)
    for ym in jobs.months_with_data(raw):
        jobs.clean_month(warehouse, raw, ym // 100, ym % 100, delivery=1)
        jobs.load_month(warehouse, ym // 100, ym % 100)
    jobs.build_marts(warehouse)
    jobs.clean_month(warehouse, raw, year_month // 100, year_month % 100)
    jobs.load_month(warehouse, year_month // 100, year_month % 100)
    jobs.refresh_month_marts(warehouse, year_month)
    return warehouse.table("agg_daily_zone")


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Take in every landed trip file through the landing stream, then restart it; the trips table.

    The second run resumes from the first one's checkpoint and finds nothing
    new, so the table it leaves is the one the first run wrote.
    """
    warehouse, raw = new_warehouse(spark, "ingest"), raw_tables(spark, folder)
    for _ in range(2):
        trip_streams.ingest_new_files(warehouse, raw, landing_stream.notice_stream(spark, raw.landing_stream_path))
    return trips_table(warehouse)


def streaming_zone_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid trips per pickup zone and hour over the landing stream; the counts table."""
    warehouse, raw = new_warehouse(spark, "zone-hour-counts"), raw_tables(spark, folder)
    trip_streams.stream_zone_hour_counts(warehouse, raw, landing_stream.notice_stream(spark, raw.landing_stream_path))
    return trip_streams.counts_table(warehouse)
