"""The writing jobs end in the same tables as the lazy model of the same raw tables.

Each job runs against a new warehouse under the session's checkpoint folder;
its tables are then compared row for row (repeated rows counted) with the
plans of ``TripModel``, which state what every month's latest delivery yields.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans import job_reports, jobs
from farebox.plans.lake import EmptyMonthError
from farebox.plans.model import TripModel
from farebox.streaming import landing_stream, trip_streams


def assert_same_rows(got: DataFrame, want: DataFrame) -> None:
    want = want.select(*[F.col(f.name).cast(f.dataType) for f in got.schema.fields])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, small_dir, odd_dir):
    return {"sf0.001": small_dir, "odd": odd_dir}[request.param]


def test_load_with_replay_equals_latest_deliveries(spark, folder):
    got = job_reports.load_month(spark, folder)
    want = TripModel.from_folder(spark, folder).trips_table
    assert_same_rows(got, want.select(*got.columns))


def test_rebuild_equals_month_by_month_loads(spark, small_dir):
    assert_same_rows(job_reports.rebuild_months(spark, small_dir), job_reports.load_month(spark, small_dir))


def test_stream_intake_equals_latest_deliveries(spark, folder):
    got = job_reports.ingest_new_files(spark, folder)
    want = TripModel.from_folder(spark, folder).trips_table
    assert_same_rows(got, want.select(*got.columns))


def test_stream_restart_takes_nothing_twice(spark, small_dir):
    warehouse, raw = job_reports.new_warehouse(spark, "restart"), job_reports.raw_tables(spark, small_dir)
    notices = landing_stream.notice_stream(spark, raw.landing_stream_path)
    first = trip_streams.stream_zone_hour_counts(warehouse, raw, notices)
    before = trip_streams.counts_table(warehouse)
    rows_before = before.count()
    again = trip_streams.stream_zone_hour_counts(warehouse, raw, notices)
    assert sum(c.new_files for c in first) > 0
    assert sum(c.new_files for c in again) == 0
    assert trip_streams.counts_table(warehouse).count() == rows_before


def test_stream_counts_equal_batch_counts(spark, folder):
    got = job_reports.streaming_zone_hour_counts(spark, folder)
    want = trip_streams.zone_hour_counts(TripModel.from_folder(spark, folder).valid)
    assert_same_rows(got, want)
    assert got.groupBy("pickup_zone_id", "window_start").count().where("count > 1").count() == 0


def test_month_refresh_equals_full_rebuild(spark, small_dir):
    got = job_reports.refresh_month_marts(spark, small_dir)
    want = TripModel.from_folder(spark, small_dir).marts.agg_daily_zone
    assert_same_rows(got, want.select(*got.columns))


def test_drop_month_leaves_the_other_months(spark, small_dir):
    kept = {r.year_month: r.n for r in job_reports.drop_month(spark, small_dir, 202312).collect()}
    model = TripModel.from_folder(spark, small_dir).trips_table
    want = {r.year_month: r["count"] for r in model.groupBy("year_month").count().collect()}
    want.pop(202312, None)
    assert kept == want


def test_sample_reads_only_the_first_rows(spark, small_dir):
    report = job_reports.sample_limit(spark, small_dir, n=100).collect()
    assert len(report) == 1
    assert report[0].rows_in == 100
    assert report[0].rows_out + report[0].rows_rejected == 100


def test_empty_month_is_refused_before_the_table_is_touched(spark, small_dir):
    warehouse, raw = job_reports.new_warehouse(spark, "empty-gate"), job_reports.raw_tables(spark, small_dir)
    jobs.clean_month(warehouse, raw, 2024, 1)
    jobs.load_month(warehouse, 2024, 1)
    before = warehouse.count_month(202401)
    rows = warehouse.trips().where("year_month = 202401").limit(0)
    with pytest.raises(EmptyMonthError):
        warehouse.load_month(rows, 202401, expected=0)
    assert warehouse.count_month(202401) == before > 0
