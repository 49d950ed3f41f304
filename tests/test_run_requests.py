"""The request queue, converted tables, resumed warehouses, quarantined trips and changed columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import validity
from farebox.operators.drift import schema_drift
from farebox.plans import job_reports, jobs, lake, requests
from farebox.plans.lake import TRIPS_TABLE, TripWarehouse
from farebox.plans.model import TripModel
from farebox.functions.sizing import written_copy
from farebox.settings import scratch_folder
from farebox.sources.tables import RawTables
from tests.test_jobs import assert_same_rows

TABLES = ("trip_records", "trip_records_2023", "landing_files", "zone_lookup", "run_requests")


def altered(spark, folder: str, **changes) -> RawTables:
    """The raw tables with some of them replaced."""
    target = scratch_folder(spark, "altered")
    for name in TABLES:
        changes.get(name, spark.read.parquet(f"{folder}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return RawTables(spark, target)


def test_requests_take_what_had_arrived_when_they_were_made(spark, small_dir):
    raw = RawTables(spark, small_dir)
    arrivals = {
        (r.year_month, r.delivery): r.complete_at for r in requests.landing.complete_deliveries(raw.landing).collect()
    }
    first, second = arrivals[202402, 1], arrivals[202402, 2]
    files = raw.landing.where("year_month = 202402 AND delivery = 1").select("file_id").distinct()
    refunded = raw.table("trip_records").join(files.withColumn("refund", F.lit(True)), "file_id", "left")
    refunded = refunded.withColumn("total_amount", F.when(F.col("refund"), F.lit(-1.0)).otherwise(F.col("total_amount")))
    later, moment = dt.timedelta(days=90), dt.timedelta(microseconds=1)
    made = [  # requests made up for the test: run_id, year, month, force, requested_at
        (1, 2024, 13, False, first),
        (2, 2024, 2, False, first - moment),
        (3, 2024, 2, False, first),
        (4, 2023, 12, False, second - moment),
        (5, 2023, 12, False, second - moment),
        (6, 2023, 12, True, second - moment),
        (8, 2024, 2, False, second + later),
        (7, 2024, 2, False, second + later),
        (7, 2024, 2, False, second + later),
    ]
    rows = [(run, at, year, month, force, at) for run, year, month, force, at in made]
    queue = spark.createDataFrame(rows, raw.run_requests.select("run_id", "data_interval_end", "year", "month", "force", "requested_at").schema)
    raw = altered(spark, small_dir, trip_records=refunded.drop("refund"), run_requests=queue)

    warehouse = job_reports.new_warehouse(spark, "requests")
    results = requests.process_requests(warehouse, raw)
    want = TripModel(raw).trips_table.where("year_month IN (202312, 202402)")
    rows = {r.year_month: r["count"] for r in want.groupBy("year_month").count().collect()}
    assert [(r.run_id, r.status, r.delivery, r.rows_in_table) for r in results] == [
        (2, "missing", None, 0),
        (1, "invalid", None, 0),
        (3, "empty", None, 0),
        (4, "loaded", 1, rows[202312]),
        (5, "skipped", 1, rows[202312]),
        (6, "loaded", 1, rows[202312]),
        (7, "loaded", 2, rows[202402]),
        (8, "skipped", 2, rows[202402]),
    ]
    assert_same_rows(job_reports.trips_table(warehouse), want)
    assert warehouse.expected_rows(2024, 2) == rows[202402]
    assert warehouse.table("fct_trips").count() == warehouse.view("stg_trips").count() == sum(rows.values())
    jobs.load_month(warehouse, 2024, 2)  # by other means, so what the table holds is no longer known
    assert warehouse.held_deliveries() == {202312: 1}


def test_a_converted_table_keeps_its_rows_and_takes_monthly_loads(spark, small_dir, monkeypatch):
    raw, loaded = RawTables(spark, small_dir), job_reports.new_warehouse(spark, "by-month")
    jobs.rebuild_months(loaded, raw, [202312, 202401], build=False)
    want = job_reports.trips_table(loaded)
    want = want.union(want.limit(5)).withColumn("tip_rate", F.when(F.col("pickup_hour") > 3, F.col("tip_rate")).otherwise(F.lit(float("nan"))))
    warehouse = job_reports.new_warehouse(spark, "by-date")
    warehouse.replace_table(TRIPS_TABLE, want.transform(lambda df: lake.require_not_null(df, ("pickup_date",))), "pickup_date")
    before = job_reports.trips_table(warehouse).collect()
    with pytest.raises(lake.TablePartitioningError):
        warehouse.ensure_trips_table(want.schema)

    with monkeypatch.context() as patched:  # a row lost on the way
        counts = iter([lake.rows_per_month(want), lake.rows_per_month(want.limit(7))])
        patched.setattr(lake, "rows_per_month", lambda table: next(counts))
        with pytest.raises(lake.MigrationError):
            warehouse.migrate_trips_table()
    assert warehouse.partition_columns(TRIPS_TABLE) == ["pickup_date"]
    assert sorted(map(repr, job_reports.trips_table(warehouse).collect())) == sorted(map(repr, before))

    assert warehouse.migrate_trips_table()
    assert not warehouse.migrate_trips_table()
    elsewhere = TripWarehouse(spark, warehouse.root, f"{warehouse.database}_again")
    for opened in (warehouse, elsewhere):
        assert opened.exists(TRIPS_TABLE) and opened.partition_columns(TRIPS_TABLE) == ["year_month"]
        assert sorted(map(repr, job_reports.trips_table(opened).collect())) == sorted(map(repr, before))
    jobs.clean_month(warehouse, raw, 2024, 1)
    jobs.load_month(warehouse, 2024, 1)
    assert warehouse.count_month(202401) == loaded.count_month(202401)
    assert warehouse.count_month(202312) == sum(r.year_month == 202312 for r in before)


def test_a_resumed_warehouse_equals_one_built_in_one_go(spark, small_dir):
    raw, whole = RawTables(spark, small_dir), job_reports.new_warehouse(spark, "one-go")
    jobs.rebuild_months(whole, raw, [202401, 202402])
    first = job_reports.new_warehouse(spark, "resumed")
    jobs.rebuild_months(first, raw, [202312, 202401])
    second = TripWarehouse(spark, first.root, f"{first.database}_resumed")
    assert job_reports.count_relations(second) == job_reports.count_relations(first)
    jobs.rebuild_months(second, raw, [202401, 202402], build=False)
    jobs.drop_month(second, 202312)
    for name in job_reports.count_relations(whole):
        read = lambda warehouse: warehouse.view(name) if name.startswith("stg") else warehouse.table(name)
        assert_same_rows(read(second), read(whole).select(*read(second).columns))


def test_valid_and_quarantined_trips_are_all_trips(spark, odd_dir, small_dir):
    warehouse, raw = job_reports.new_warehouse(spark, "quarantine"), RawTables(spark, odd_dir)
    jobs.quarantine_rejects(warehouse, raw)
    model = TripModel(raw)
    kept = written_copy(warehouse.quarantined(), "kept")
    columns = [c for c in validity.QUARANTINE_COLUMNS if c != "failed_rules"]
    assert_same_rows(kept.select(*columns).union(model.valid.select(*columns)), model.derived.select(*columns))
    rules = kept.select(F.col("source_year_month").alias("year_month"), F.explode("failed_rules").alias("rule"))
    failures = validity.reject_reasons(model.derived).where("failures > 0")
    assert_same_rows(rules.groupBy("year_month", "rule").agg(F.count("*").alias("failures")), failures)
    assert kept.where("size(failed_rules) = 0 OR failed_rules IS NULL").count() == 0

    warehouse.write_quarantine(kept.where("source_year_month = 202312"), [202312, 202401])
    left = {r[0] for r in warehouse.quarantined().select("source_year_month").distinct().collect()}
    assert left == {r[0] for r in failures.select("year_month").collect()} - {202401}


def test_every_kind_of_column_change_is_told(spark):
    # Two feeds made up for the test; the second one serves two months.
    old = spark.createDataFrame([(1, 5, "a", 1.0, None), (1, None, "b", 2.0, 1)], "file_id long, n int, gone string, fee double, same int")
    new = spark.createDataFrame([(2, 5, 1.0, 1, float("nan")), (3, 5, None, None, None)], "file_id long, n long, Fee double, same int, more double")
    notices = [(i, f"m/{i}.parquet", month, 1, "data") for i, month in ((1, 202312), (2, 202402), (3, 202403), (4, 202404))]
    landing = spark.createDataFrame(notices, "file_id long, file_path string, year_month int, delivery int, kind string")
    got = {(r.year_month, r.column_name): tuple(r[2:]) for r in schema_drift({"old": old, "new": new}, landing).collect()}
    assert got == {
        (202312, "n"): ("int", None, "first", 2, 1),
        (202312, "gone"): ("string", None, "first", 2, 0),
        (202312, "fee"): ("double", None, "first", 2, 0),
        (202312, "same"): ("int", None, "first", 2, 1),
        (202402, "n"): ("bigint", "int", "retyped", 1, 0),
        (202402, "gone"): (None, "string", "removed", 1, None),
        (202402, "fee"): (None, "double", "removed", 1, None),
        (202402, "Fee"): ("double", None, "added", 1, 0),
        (202402, "same"): ("int", "int", "same", 1, 0),
        (202402, "more"): ("double", None, "added", 1, 0),
        (202403, "n"): ("bigint", "bigint", "same", 1, 0),
        (202403, "Fee"): ("double", "double", "same", 1, 1),
        (202403, "same"): ("int", "int", "same", 1, 1),
        (202403, "more"): ("double", "double", "same", 1, 1),
    }
