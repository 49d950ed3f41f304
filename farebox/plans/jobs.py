"""The monthly jobs: clean a month, load it, build the marts, and the runs that chain them.

Each job reads the raw tables through ``RawTables`` and writes through a
``TripWarehouse``. A month's rows are counted before the trips table changes, so a
month without valid rows is known before it could replace a good one.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farebox.functions.numeric import exact_count, exact_total
from farebox.functions.sizing import broadcast_if_small, written_copy
from farebox.operators import checks, derive, enrich, marts, validity
from farebox.plans.lake import TRIPS_TABLE, ZONES_TABLE, EmptyMonthError, TripWarehouse
from farebox.settings import LIMITS, REJECT_RATE_WARNING, ValidityLimits
from farebox.sources import landing, runs, trips, zones
from farebox.sources.tables import RawTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthReport:
    """The quality report of one cleaned month."""

    year: int
    month: int
    rows_in: int
    rows_out: int

    @property
    def year_month(self) -> int:
        return self.year * 100 + self.month

    @property
    def rows_rejected(self) -> int:
        return self.rows_in - self.rows_out

    @property
    def reject_rate(self) -> float:
        if self.rows_in == 0:
            return 0.0
        return float(
            self._spark_round(self.rows_rejected / self.rows_in)
        )

    @staticmethod
    def _spark_round(x: float) -> float:
        from decimal import ROUND_HALF_UP, Decimal

        return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))

    @property
    def warn(self) -> bool:
        return self.rows_in > 0 and self.reject_rate > REJECT_RATE_WARNING


class ChecksFailedError(RuntimeError):
    """Raised by a marts build asked to stop when an error-severity check fails."""


def clean_zones(spark, raw: RawTables) -> DataFrame:
    """The de-duplicated zone lookup, with conformed labels."""
    return zones.dedup_zones(zones.conform_zones(zones.scan_zones(spark, raw.zones_path)))


def report_frame(spark, reports: list[MonthReport]) -> DataFrame:
    rows = [(r.year, r.month, r.rows_in, r.rows_out) for r in reports]
    counts = spark.createDataFrame(rows, "year int, month int, rows_in bigint, rows_out bigint")
    return validity.report_columns(counts, F.col("year") * 100 + F.col("month"))


def month_rows(
    raw: RawTables,
    year: int,
    month: int,
    sample: int | None = None,
    delivery: int | None = None,
    landing_log: DataFrame | None = None,
) -> DataFrame:
    """One month's raw rows, conformed, tagged with the month and derived (not yet validated)."""
    log = raw.landing if landing_log is None else landing_log
    scanned = trips.scan_trips(raw.trip_feeds, log, year, month, delivery)
    if sample:
        scanned = scanned.limit(sample)
    conformed = scanned.select(
        *trips.conformed_expressions(), F.lit(year * 100 + month).cast("int").alias("source_year_month")
    )
    return derive.derive_trip_columns(conformed)


def clean_month(
    warehouse: TripWarehouse,
    raw: RawTables,
    year: int,
    month: int,
    sample: int | None = None,
    limits: ValidityLimits = LIMITS,
    delivery: int | None = None,
    landing_log: DataFrame | None = None,
) -> MonthReport:
    """Clean one month: scan its current files, validate, enrich, write, report.

    Replaces the month's partition of the clean folder, also when no row is
    valid (it is then empty, and its report says 0), overwrites the clean zone
    folder and stores the month's report. ``sample`` keeps any ``sample`` raw
    rows before validation (a quick trial, not a random sample); its rows go to
    a staging folder, and neither the month nor its report is touched. 0 or None
    means all rows. ``delivery`` cleans an earlier delivery of the month instead
    of its latest one. ``landing_log`` replaces the landing log, e.g. with the
    files a stream has taken in so far. The rows are counted in the pass that
    writes them.
    """
    spark = warehouse.spark
    derived = month_rows(raw, year, month, sample=sample, delivery=delivery, landing_log=landing_log)
    if sample:  # any rows will do, but the same ones must be counted and written
        derived = written_copy(derived, "sample")
    seen = Observation()
    counted = derived.observe(seen, F.count(F.lit(1)).alias("rows_in"), F.count_if(validity.is_valid(limits)).alias("rows_out"))
    zone_rows = clean_zones(spark, raw)
    clean = enrich.enrich_trips(validity.valid_trips(counted, limits), zone_rows)
    if sample:
        clean.write.parquet(warehouse.staging_path(f"sample-{uuid.uuid4().hex}"))
    else:
        warehouse.write_month(clean, year, month)
    report = MonthReport(year, month, seen.get["rows_in"], seen.get["rows_out"])
    if sample:
        return report
    warehouse.write_zones(zone_rows)
    warehouse.store_reports(report_frame(spark, [report]))
    if report.warn:
        log.warning("month %s rejects %.4f of its rows", report.year_month, report.reject_rate)
    return report


def load_month(warehouse: TripWarehouse, year: int, month: int) -> int:
    """Load one cleaned month from the clean folder into the trips table.

    The expected count comes from the month's stored report; an empty month is
    refused before the table is touched.
    """
    expected = warehouse.expected_rows(year, month)
    if expected == 0:
        raise EmptyMonthError(f"month {year * 100 + month} has no clean rows; its partition is left as it is")
    rows = marts.table_rows(warehouse.clean_month(year, month))
    return warehouse.load_month(rows, year * 100 + month, expected)


def load_zones(warehouse: TripWarehouse, raw: RawTables) -> int:
    """Replace the zone table with the cleaned lookup; needs no trip load."""
    return warehouse.load_zones(marts.zone_table_rows(clean_zones(warehouse.spark, raw)))


def quarantine_rejects(
    warehouse: TripWarehouse, raw: RawTables, months: list[int] | None = None, limits: ValidityLimits = LIMITS
) -> None:
    """Keep the rejected rows of some months, or of all with files, with the rules that they fail.

    A month's rows replace those that an earlier run quarantined, also when none are left.
    """
    delivered = months_with_data(raw) if months is None else months
    derived = derive.derive_trip_columns(trips.conform_trips(raw.trip_feeds, raw.landing))
    chosen = derived.where(F.col("source_year_month").isin(delivered))
    warehouse.write_quarantine(validity.rejected_trips(chosen, limits), delivered)


# Marts ------------------------------------------------------------------------

DAILY_PARTS = "daily_zone_month_parts"
HOURLY_PARTS = "hourly_month_parts"


def daily_zone_parts(fact: DataFrame) -> DataFrame:
    """Exact per-month building blocks of agg_daily_zone: sums and counts, not means."""
    return fact.groupBy("year_month", "pickup_date", "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_total("total_amount").alias("total_sum"),
        exact_count("total_amount").alias("total_n"),
        exact_total("trip_distance_miles").alias("distance_sum"),
        exact_count("trip_distance_miles").alias("distance_n"),
        exact_total("trip_duration_min").alias("duration_sum"),
        exact_count("trip_duration_min").alias("duration_n"),
        exact_total("tip_rate").alias("tip_rate_sum"),
        exact_count("tip_rate").alias("tip_rate_n"),
        F.count_if(F.col("is_weekend")).alias("weekend_trips"),
    )


def hourly_parts(fact: DataFrame) -> DataFrame:
    """Exact per-month building blocks of agg_hourly_demand."""
    return fact.groupBy("year_month", "pickup_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_total("avg_speed_mph").alias("speed_sum"),
        exact_count("avg_speed_mph").alias("speed_n"),
        exact_total("total_amount").alias("total_sum"),
        exact_count("total_amount").alias("total_n"),
    )


def _mean(total: str, n: str, places: int):
    return F.round(F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double")), places)


def daily_zone_from_parts(parts: DataFrame, dim: DataFrame) -> DataFrame:
    """agg_daily_zone merged from monthly parts; equal to computing it from the fact table."""
    merged = parts.groupBy("pickup_date", "pickup_zone_id").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("total_sum").cast("double").alias("revenue"),
        _mean("total_sum", "total_n", 2).alias("avg_ticket"),
        _mean("distance_sum", "distance_n", 2).alias("avg_distance_miles"),
        _mean("duration_sum", "duration_n", 2).alias("avg_duration_min"),
        _mean("tip_rate_sum", "tip_rate_n", 4).alias("avg_tip_rate"),
        F.sum("weekend_trips").cast("bigint").alias("weekend_trips"),
    )
    labels = broadcast_if_small(dim.select(F.col("zone_id").alias("pickup_zone_id"), "borough", "zone_name"))
    return merged.join(labels, "pickup_zone_id", "left").select(
        "pickup_date", "pickup_zone_id", "borough", "zone_name", "trips", "revenue", "avg_ticket",
        "avg_distance_miles", "avg_duration_min", "avg_tip_rate", "weekend_trips",
    )


def hourly_from_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pickup_hour", "is_weekend").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        _mean("speed_sum", "speed_n", 2).alias("avg_speed_mph"),
        _mean("total_sum", "total_n", 2).alias("avg_ticket"),
        F.round(F.sum("total_sum").cast("double"), 2).alias("revenue"),
    )


def _write_fact(warehouse: TripWarehouse, fact: DataFrame) -> None:
    """Fact table partitioned by year_month, files sorted by pickup zone then payment type.

    Half of a row is its key, hex text that snappy cannot shorten; zstd halves it.
    """
    rows = fact.sortWithinPartitions("year_month", "pickup_zone_id", "payment_type")
    warehouse.replace_table("fct_trips", rows, "year_month", compression="zstd")


def _write_table(warehouse: TripWarehouse, df: DataFrame, name: str, partition: str | None = None) -> None:
    warehouse.replace_table(name, df, partition)


def define_staging_views(warehouse: TripWarehouse) -> None:
    """Store the staging relations as views over the trips and zone tables."""
    for name, table, columns, condition in (
        ("stg_trips", TRIPS_TABLE, marts.STAGED_TRIP_COLUMNS, marts.STAGED_TRIPS),
        ("stg_zones", ZONES_TABLE, marts.STAGED_ZONE_COLUMNS, "true"),
    ):
        warehouse.define_view(name, f"SELECT {', '.join(columns)} FROM {{{table}}} WHERE {condition}")


def built_marts(warehouse: TripWarehouse) -> checks.Marts:
    """The staging views and stored marts as DataFrames."""
    return checks.Marts(
        stg_trips=warehouse.view("stg_trips"),
        stg_zones=warehouse.view("stg_zones"),
        fct_trips=warehouse.table("fct_trips"),
        dim_zone=warehouse.table("dim_zone"),
        dim_date=warehouse.table("dim_date"),
        agg_daily_zone=warehouse.table("agg_daily_zone"),
        agg_hourly_demand=warehouse.table("agg_hourly_demand"),
    )


def run_checks(warehouse: TripWarehouse, stop_on_error: bool = False) -> DataFrame:
    """Run the thirty checks over the built relations; returns the stored results."""
    suite = checks.check_suite(built_marts(warehouse))
    path = warehouse.staging_path(f"check_suite-{uuid.uuid4().hex}")
    suite.write.mode("overwrite").parquet(path)
    results = warehouse.spark.read.parquet(path)
    if stop_on_error:
        failed = results.where(F.col("status") == "fail").select("model", "check_name").collect()
        if failed:
            raise ChecksFailedError(", ".join(f"{r.model}.{r.check_name}" for r in failed))
    return results


def build_marts(warehouse: TripWarehouse, stop_on_error: bool = False) -> DataFrame:
    """Build the staging views and the five marts from every loaded month, then run the checks.

    The fact table is written once; everything downstream reads the written
    fact (or its small monthly parts), never the raw files again.
    """
    define_staging_views(warehouse)
    _write_fact(warehouse, marts.fct_trips(warehouse.view("stg_trips")))
    _write_table(warehouse, marts.dim_zone(warehouse.view("stg_zones")), "dim_zone")
    fact = warehouse.table("fct_trips")
    _write_table(warehouse, daily_zone_parts(fact), DAILY_PARTS, "year_month")
    _write_table(warehouse, hourly_parts(fact), HOURLY_PARTS, "year_month")
    _write_table(warehouse, marts.dim_date(warehouse.table(DAILY_PARTS)), "dim_date")
    dim = warehouse.table("dim_zone")
    _write_table(warehouse, daily_zone_from_parts(warehouse.table(DAILY_PARTS), dim), "agg_daily_zone")
    _write_table(warehouse, hourly_from_parts(warehouse.table(HOURLY_PARTS)), "agg_hourly_demand")
    return run_checks(warehouse, stop_on_error)


def _overwrite_partition(warehouse: TripWarehouse, df: DataFrame, table: str, year_month: int) -> None:
    view = f"refresh_{warehouse.database}_{table}"
    columns = [c for c in warehouse.table(table).columns if c != "year_month"]
    df.where(F.col("year_month") == year_month).select(*columns).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    warehouse.spark.sql(
        f"INSERT OVERWRITE TABLE {warehouse.qualified(table)} PARTITION (year_month = {int(year_month)}) "
        f"SELECT {cols} FROM {view}"
    )
    warehouse.spark.catalog.dropTempView(view)


def refresh_month_marts(warehouse: TripWarehouse, year_month: int) -> None:
    """Refresh only one month's share of the marts after that month was reloaded.

    Rewrites the month's fact partition and its monthly parts, then re-merges
    the two aggregates from the parts (small tables) instead of rescanning
    the whole fact table. The result equals a full rebuild.
    """
    stg = marts.stg_trips(warehouse.trips().where(F.col("year_month") == year_month))
    fact_rows = marts.fct_trips(stg).sortWithinPartitions("pickup_zone_id", "payment_type")
    _overwrite_partition(warehouse, fact_rows, "fct_trips", year_month)
    month_fact = warehouse.table("fct_trips").where(F.col("year_month") == year_month)
    _overwrite_partition(warehouse, daily_zone_parts(month_fact), DAILY_PARTS, year_month)
    _overwrite_partition(warehouse, hourly_parts(month_fact), HOURLY_PARTS, year_month)
    _write_table(warehouse, marts.dim_date(warehouse.table(DAILY_PARTS)), "dim_date")
    dim = warehouse.table("dim_zone")
    _write_table(warehouse, daily_zone_from_parts(warehouse.table(DAILY_PARTS), dim), "agg_daily_zone")
    _write_table(warehouse, hourly_from_parts(warehouse.table(HOURLY_PARTS)), "agg_hourly_demand")


# Runs ---------------------------------------------------------------------------


@dataclass(frozen=True)
class RunResult:
    run_id: int
    year_month: int
    rows_out: int
    rows_in_table: int


def run_month(warehouse: TripWarehouse, raw: RawTables, run_id: int, stop_on_error: bool = False) -> RunResult:
    """A scheduled run: resolve the period, clean, gate, load, verify, rebuild the marts."""
    periods = runs.resolve_run_period(raw.run_requests).where(F.col("run_id") == run_id).collect()
    if not periods:
        raise ValueError(f"no run request {run_id}")
    period = periods[0]
    if not period.is_valid:
        raise runs.InvalidPeriodError(f"run {run_id}: month {period.month} is outside 1 to 12")
    report = clean_month(warehouse, raw, period.year, period.month)
    load_zones(warehouse, raw)
    load_month(warehouse, period.year, period.month)
    build_marts(warehouse, stop_on_error)
    in_table = warehouse.count_month(report.year_month)
    return RunResult(run_id, report.year_month, report.rows_out, in_table)


def months_with_data(raw: RawTables) -> list[int]:
    """Every month with a current data file, ascending (a short list of months)."""
    rows = landing.months_with_files(raw.landing).orderBy("year_month").collect()
    return [int(r.year_month) for r in rows]


def rebuild_months(
    warehouse: TripWarehouse,
    raw: RawTables,
    months: list[int] | None = None,
    stop_on_error: bool = False,
    limits: ValidityLimits = LIMITS,
    build: bool = True,
) -> list[MonthReport]:
    """Clean and load several months in one job, then build the marts once.

    The result is that of cleaning and loading the months one after another: a
    month listed twice is loaded once, and the job stops at the first month
    that has no files or no clean rows, with the months before it loaded and
    those after it untouched. All months are counted in one pass over the raw
    feeds and cleaned in another, however many are listed; each row is checked
    against its own file's month.
    """
    spark = warehouse.spark
    months = list(dict.fromkeys(months if months is not None else months_with_data(raw)))
    delivered = set(months_with_data(raw))
    present = list(takewhile(delivered.__contains__, months))
    source = F.col("source_year_month")
    derived = derive.derive_trip_columns(trips.conform_trips(raw.trip_feeds, raw.landing)).where(source.isin(present))
    counted = derived.groupBy(source).agg(
        F.count("*").alias("rows_in"), F.count_if(validity.is_valid(limits)).alias("rows_out")
    )
    counts = {r["source_year_month"]: (r["rows_in"], r["rows_out"]) for r in counted.collect()}
    reports = [MonthReport(ym // 100, ym % 100, *counts.get(ym, (0, 0))) for ym in present]
    good = list(takewhile(lambda report: report.rows_out > 0, reports))
    if good:
        zone_rows = clean_zones(spark, raw)
        kept = derived.where(source.isin([report.year_month for report in good]))
        warehouse.write_trips(enrich.enrich_trips(validity.valid_trips(kept, limits), zone_rows))
        warehouse.write_zones(zone_rows)
        warehouse.store_reports(report_frame(spark, good))
        load_zones(warehouse, raw)
    for report in good:
        load_month(warehouse, report.year, report.month)
    if len(good) < len(months):  # cleaning and loading the next month alone raises what stops the job
        failing = months[len(good)]
        clean_month(warehouse, raw, failing // 100, failing % 100, limits=limits)
        load_month(warehouse, failing // 100, failing % 100)
    if build:
        build_marts(warehouse, stop_on_error)
    return good


def drop_month(warehouse: TripWarehouse, year_month: int, stop_on_error: bool = False) -> DataFrame:
    """Remove a month loaded by mistake and rebuild the marts without it."""
    warehouse.drop_month(year_month)
    build_marts(warehouse, stop_on_error)
    return warehouse.rows_per_month()

