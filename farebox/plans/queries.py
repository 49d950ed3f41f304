"""Read-only reports over a folder of raw tables, each a function of (spark, folder).

Each function composes the operators lazily from the raw Parquet tables in
``folder`` and returns an unevaluated DataFrame; the caller decides when to run
it. Reports that need tables written first (loads, marts builds, streams) live
in ``farebox.plans.jobs`` and ``farebox.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import analytics, audits, checks, demand, drift, repeats, validity
from farebox.plans.model import TripModel
from farebox.sources import landing as landing_source
from farebox.sources import runs, trips

# Months the pre-load gate report covers by default.
GATE_MONTHS = (202311, 202312, 202401, 202402, 202403, 202404)


def model(spark: SparkSession, folder: str) -> TripModel:
    return TripModel.from_folder(spark, folder)


# Sources -----------------------------------------------------------------

def month_file_list(spark: SparkSession, folder: str, year_month: int = 202402) -> DataFrame:
    """Files one month's load reads, in load order, with their write mode."""
    return landing_source.month_file_list(model(spark, folder).landing, year_month)


def scan_trips(spark: SparkSession, folder: str, year: int = 2024, month: int = 1) -> DataFrame:
    """One month's current trip rows, twelve source columns as stored."""
    m = model(spark, folder)
    return trips.scan_trips(m.raw.trip_feeds, m.landing, year, month)


def conform_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every current trip row, renamed and cast, tagged with its file's month."""
    return model(spark, folder).conformed


def scan_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone reference with its fixed schema, values unchanged."""
    return model(spark, folder).scanned_zones


def conform_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone labels trimmed, boroughs in word capitals."""
    return model(spark, folder).conformed_zones


def dedup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """One zone row per zone id."""
    return model(spark, folder).zones


def resolve_run_period(spark: SparkSession, folder: str) -> DataFrame:
    """The period each run request processes."""
    return runs.resolve_run_period(model(spark, folder).raw.run_requests)


# Cleaning ----------------------------------------------------------------

def derive_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed trips with duration, speed, tip rate and calendar parts."""
    return model(spark, folder).derived


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Derived trips that pass all thirteen validity rules of their file's month."""
    return model(spark, folder).valid


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and rule, the rows failing it."""
    m = model(spark, folder)
    return validity.reject_reasons(m.derived, m.limits)


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips of every month with zone and payment labels."""
    return model(spark, folder).clean


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rows in, rows out, rejected and reject rate."""
    return model(spark, folder).quality_report


def reject_rate_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose reject rate warrants a warning."""
    return validity.reject_rate_gate(model(spark, folder).quality_report)


def empty_month_gate(spark: SparkSession, folder: str, months: tuple[int, ...] = GATE_MONTHS) -> DataFrame:
    """Per month, whether loading it must be blocked for lack of clean rows."""
    return validity.empty_month_gate(model(spark, folder).quality_report, list(months))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, rows whose pickup lies outside the file's month."""
    m = model(spark, folder)
    return audits.late_rows_by_file(m.raw.trip_feeds, m.landing)


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each corrected delivery changed against the one it replaces."""
    m = model(spark, folder)
    return audits.delivery_changes(m.raw.trip_feeds, m.landing, m.limits)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's source columns against the month before."""
    m = model(spark, folder)
    return drift.schema_drift(m.raw.trip_feeds, m.landing)


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values moved from month to month."""
    return drift.value_drift(model(spark, folder).derived)


def correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip that a corrected delivery added, removed or changed."""
    m = model(spark, folder)
    return audits.correction_log(m.raw.trip_feeds, m.landing)


# Trips table -------------------------------------------------------------

def count_month(spark: SparkSession, folder: str, year_month: int = 202402) -> DataFrame:
    """Rows of one month in the trips table holding every month."""
    return audits.count_month(model(spark, folder).month_table(year_month), year_month)


def rows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every month in the trips table holding every month."""
    return audits.rows_per_month(model(spark, folder).trips_table)


# Marts -------------------------------------------------------------------

def stg_trips(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.stg_trips


def stg_zones(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.stg_zones


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.fct_trips


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.dim_zone


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.dim_date


def agg_daily_zone(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.agg_daily_zone


def agg_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).marts.agg_hourly_demand


# Analytics ---------------------------------------------------------------

def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pickup zones with the most revenue, grouped by labels."""
    return analytics.top_zones(model(spark, folder).marts.agg_daily_zone)


def top_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's ten pickup zones with the most revenue, ranked."""
    return analytics.top_zones_by_month(model(spark, folder).marts.agg_daily_zone)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_profile(model(spark, folder).marts.agg_hourly_demand)


def tip_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tip_by_payment(model(spark, folder).marts.fct_trips)


def speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.speed_by_hour(model(spark, folder).marts.fct_trips)


def length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.length_distribution(model(spark, folder).marts.fct_trips)


def weighted_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weighted_ticket(model(spark, folder).marts.agg_daily_zone)


def hourly_demand_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per hour and kind of day, per such day of the calendar."""
    return analytics.hourly_demand_per_day(model(spark, folder).marts.fct_trips)


def weighted_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weighted_tip_rate(model(spark, folder).marts.agg_daily_zone)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_trend(model(spark, folder).marts.agg_daily_zone)


def top_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_duplicate_keys(model(spark, folder).marts.fct_trips)


def exact_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.exact_tip_rate(model(spark, folder).marts.fct_trips)


def trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_duration_quantiles(model(spark, folder).marts.fct_trips)


def approx_distinct_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_trip_keys(model(spark, folder).marts.fct_trips)


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs, per month."""
    star = model(spark, folder).marts
    return analytics.borough_flows(star.fct_trips, star.dim_zone)


def airport_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the trips and revenue that start or end at an airport zone."""
    star = model(spark, folder).marts
    return analytics.airport_share(star.fct_trips, star.dim_zone)


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and their monthly shares per payment type."""
    return analytics.payment_mix_by_month(model(spark, folder).marts.fct_trips)


def vendor_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and their monthly shares per vendor."""
    return analytics.vendor_share_by_month(model(spark, folder).marts.fct_trips)


def zone_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's monthly trips and revenue against the month before."""
    return analytics.zone_revenue_change(model(spark, folder).marts.fct_trips)


def zone_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    star = model(spark, folder).marts
    return analytics.zone_hour_heatmap(star.fct_trips, star.dim_zone, star.dim_date)


def tip_rate_by_zone_hour(spark: SparkSession, folder: str) -> DataFrame:
    star = model(spark, folder).marts
    return analytics.tip_rate_by_zone_hour(star.fct_trips, star.dim_zone)


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    star = model(spark, folder).marts
    return analytics.zone_pair_flows(star.fct_trips, star.dim_zone)


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips under way at once per day, by pickup zone and city-wide."""
    return demand.trips_under_way(model(spark, folder).marts.fct_trips)


def unusual_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a zone had far more or fewer trips than usual."""
    return demand.unusual_demand(model(spark, folder).marts.fct_trips)


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips per zone and hour for the last week on record, beside the real ones."""
    return demand.forecast_zone_demand(model(spark, folder).marts.fct_trips)


def near_repeated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that were probably reported more than once."""
    return repeats.near_repeated_trips(model(spark, folder).marts.fct_trips)


# Checks ------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(model(spark, folder).marts)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(model(spark, folder).marts)


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_combination(model(spark, folder).marts)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_relationships(model(spark, folder).marts)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_accepted_values(model(spark, folder).marts)


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_accepted_range(model(spark, folder).marts)


def check_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_negative_revenue(model(spark, folder).marts.agg_daily_zone)


def check_tip_over_total(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_tip_over_total(model(spark, folder).marts.fct_trips)


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_suite(model(spark, folder).written_marts)


