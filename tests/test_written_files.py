"""Jobs write trips in the tasks that read them, so that large months are not shuffled on the way."""

from __future__ import annotations

from collections import Counter

import pytest

from farebox.plans import job_reports, jobs, requests
from farebox.sources.tables import TRIP_FEEDS

SHUFFLED_PARTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def small_shuffled_parts(spark):
    """Rows that went through a shuffle are written to many small files."""
    for key, value in SHUFFLED_PARTS.items():
        spark.conf.set(key, value)
    yield
    for key in SHUFFLED_PARTS:
        spark.conf.unset(key)


def most_files_of_a_month(rows):
    return max(Counter(path.rpartition("/")[0] for path in rows.inputFiles()).values())


def test_months_are_cleaned_loaded_and_modelled_without_a_shuffle(spark, small_dir, small_shuffled_parts):
    warehouse, raw = job_reports.new_warehouse(spark, "files"), job_reports.raw_tables(spark, small_dir)
    jobs.rebuild_months(warehouse, raw)
    for rows in (warehouse.clean_trips(), warehouse.trips(), warehouse.table("fct_trips")):
        assert most_files_of_a_month(rows) <= len(raw.trip_feeds)


def test_a_single_month_is_cleaned_without_a_shuffle(spark, small_dir, small_shuffled_parts):
    warehouse, raw = job_reports.new_warehouse(spark, "files"), job_reports.raw_tables(spark, small_dir)
    report = jobs.clean_month(warehouse, raw, 2024, 1)
    assert most_files_of_a_month(warehouse.clean_trips()) <= len(raw.trip_feeds)
    assert report.rows_in > report.rows_out == warehouse.clean_month(2024, 1).count()


def test_requested_months_are_loaded_and_dropped_without_a_shuffle(spark, small_dir, small_shuffled_parts):
    warehouse, raw = job_reports.new_warehouse(spark, "files"), job_reports.raw_tables(spark, small_dir)
    requests.process_requests(warehouse, raw)
    assert most_files_of_a_month(warehouse.trips()) <= len(TRIP_FEEDS)
    jobs.drop_month(warehouse, 202312)
    assert most_files_of_a_month(warehouse.table("fct_trips")) <= len(TRIP_FEEDS)


def test_a_load_is_undone_without_a_shuffle(spark, small_dir, small_shuffled_parts):
    assert most_files_of_a_month(job_reports.undo_load(spark, small_dir)) <= len(TRIP_FEEDS)


def test_fact_files_shorten_their_keys(spark, small_dir):
    """Keys are hex text, of which zstd keeps half; it also holds for a month refreshed later."""
    warehouse, raw = job_reports.new_warehouse(spark, "files"), job_reports.raw_tables(spark, small_dir)
    jobs.rebuild_months(warehouse, raw)
    jobs.refresh_month_marts(warehouse, 202402)
    files = warehouse.table("fct_trips").inputFiles()
    assert files and all(path.endswith(".zstd.parquet") for path in files)
