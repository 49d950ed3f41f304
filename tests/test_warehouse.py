"""Months without valid rows, repeated months, trial runs, and warehouses that outlive their process."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from farebox.functions.numeric import exact_sum
from farebox.plans import job_reports, jobs
from farebox.plans.lake import EmptyMonthError
from farebox.settings import scratch_folder
from farebox.sources.tables import RawTables


@pytest.fixture
def refunded(spark, small_dir):
    """The raw tables with every total of one month turned negative (made up for the test)."""

    def changed(year_month: int) -> RawTables:
        raw = RawTables(spark, small_dir)
        files = [r.file_id for r in raw.landing.where(F.col("year_month") == year_month).select("file_id").collect()]
        folder = scratch_folder(spark, "refunded")
        for name in ("trip_records", "trip_records_2023"):
            total = F.when(F.col("file_id").isin(files), F.lit(-1.0)).otherwise(F.col("total_amount"))
            raw.table(name).withColumn("total_amount", total).write.parquet(f"{folder}/{name}.parquet")
        for name in ("landing_files", "zone_lookup", "run_requests"):
            raw.table(name).write.parquet(f"{folder}/{name}.parquet")
        return RawTables(spark, folder)

    return changed


def test_a_month_without_valid_rows_is_reported_and_never_loaded(spark, small_dir, refunded):
    warehouse, raw = job_reports.new_warehouse(spark, "empty"), RawTables(spark, small_dir)
    jobs.clean_month(warehouse, raw, 2024, 1)
    loaded = jobs.load_month(warehouse, 2024, 1)
    report = jobs.clean_month(warehouse, refunded(202401), 2024, 1)
    assert (report.rows_out, warehouse.expected_rows(2024, 1)) == (0, 0)
    assert warehouse.clean_month(2024, 1).count() == 0
    with pytest.raises(EmptyMonthError):
        jobs.load_month(warehouse, 2024, 1)
    assert warehouse.count_month(202401) == loaded > 0


def test_rebuild_stops_at_an_empty_month_and_leaves_later_ones(spark, refunded):
    warehouse = job_reports.new_warehouse(spark, "stop")
    with pytest.raises(EmptyMonthError):
        jobs.rebuild_months(warehouse, refunded(202401), [202312, 202401, 202402], build=False)
    assert [r.year_month for r in warehouse.rows_per_month().collect()] == [202312]
    assert warehouse.clean_month(2024, 2).count() == 0


def test_a_month_listed_twice_is_loaded_once(spark, small_dir):
    raw = RawTables(spark, small_dir)
    once, twice = job_reports.new_warehouse(spark, "once"), job_reports.new_warehouse(spark, "twice")
    jobs.rebuild_months(once, raw, [202401, 202402], build=False)
    jobs.rebuild_months(twice, raw, [202401, 202402, 202402], build=False)
    assert sorted(once.rows_per_month().collect()) == sorted(twice.rows_per_month().collect())


def test_a_trial_run_leaves_the_month_as_it_was(spark, small_dir):
    warehouse, raw = job_reports.new_warehouse(spark, "trial"), RawTables(spark, small_dir)
    report = jobs.clean_month(warehouse, raw, 2024, 1)
    assert jobs.clean_month(warehouse, raw, 2024, 1, sample=10).rows_in == 10
    assert warehouse.clean_month(2024, 1).count() == warehouse.expected_rows(2024, 1) == report.rows_out


def test_exact_sums_keep_large_values(spark):
    rows = spark.createDataFrame([(1e14,), (5.0,), (float("nan"),), (None,)], "x double")
    assert rows.agg(exact_sum("x").alias("s")).first().s == 1e14 + 5
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e30,)], "x double").agg(exact_sum("x")).collect()


OTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from farebox.plans import jobs
from farebox.plans.job_reports import count_relations
from farebox.plans.lake import TripWarehouse
from farebox.sources.tables import RawTables
root, folder, shared = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.checkpoint.dir", shared).config("spark.sql.shuffle.partitions", "4").getOrCreate()
warehouse, raw = TripWarehouse(spark, root), RawTables(spark, folder)
print("FOUND", count_relations(warehouse) if warehouse.exists("trips_clean") else None, "END")
jobs.load_zones(warehouse, raw)
for month in (1, 2):
    jobs.clean_month(warehouse, raw, 2024, month)
    jobs.load_month(warehouse, 2024, month)
jobs.build_marts(warehouse)
warehouse.drop_month(202401)
print("LEFT", count_relations(warehouse), "END")
print("ROWS", sorted((r.year_month, r.n) for r in warehouse.rows_per_month().collect()))
"""


def test_a_new_process_carries_on_the_warehouse(spark, small_dir, tmp_path):
    script = tmp_path / "carry_on.py"
    script.write_text(OTHER_PROCESS)
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said, found, left = [], [], []
    for _ in range(2):
        run = subprocess.run(
            [sys.executable, str(script), str(tmp_path / "root"), small_dir, str(tmp_path / "shared")],
            env=os.environ | {"PYTHONPATH": here},
            cwd=tmp_path,
            capture_output=True,
            text=True,
        )
        assert run.returncode == 0, run.stderr[-2000:]
        said.append(run.stdout.rpartition("ROWS")[2])
        found.append(run.stdout.partition("FOUND")[2].partition("END")[0])
        left.append(run.stdout.partition("LEFT")[2].partition("END")[0])
    assert said[0] == said[1]
    assert found[1] == left[0] == left[1]
    assert "stg_trips" in found[1] and "agg_hourly_demand" in found[1]
    assert "202402" in said[0] and "202401" not in said[0]
