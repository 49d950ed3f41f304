"""Trips delivered in another month's file, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from farebox.plans import job_reports, jobs
from farebox.plans.late_trips import recover_late_trips
from farebox.settings import scratch_folder
from farebox.sources.tables import RawTables

JANUARY, FEBRUARY, MARCH = (dt.datetime(2024, month, 9, 8) for month in (1, 2, 3))
# Month of the file, pickup, total, passengers.
TRIPS = [
    (202401, JANUARY, 10.0, 1),
    (202401, JANUARY, 11.0, None),
    (202402, FEBRUARY, 20.0, 1),
    (202402, JANUARY, 10.0, 1),  # stored already
    (202402, JANUARY, 11.0, None),  # stored already, NULL included
    (202402, JANUARY, 12.0, 1),
    (202402, JANUARY, 12.0, 1),
    (202401, FEBRUARY, 21.0, None),
    (202401, FEBRUARY, -1.0, 1),  # not valid in any month
    (202401, MARCH, 30.0, 1),  # its month is not in the table
]
ADDED = Counter({(202401, 202402, 12.0): 2, (202402, 202401, 21.0): 1})


def made_up_tables(spark, small_dir) -> RawTables:
    """The raw tables of ``small_dir`` with two delivered files, which hold ``TRIPS``."""
    given, folder = RawTables(spark, small_dir), scratch_folder(spark, "late")
    records, notices = given.table("trip_records"), given.table("landing_files")
    notice = notices.where("kind = 'data'").limit(1)
    files = [notice.withColumns({"file_id": F.lit(m), "year_month": F.lit(m), "delivery": F.lit(1), "file_path": F.lit(f"x/{m}.parquet")}) for m in (202401, 202402)]
    landing = files[0].unionByName(files[1])
    landing.select([F.col(f.name).cast(f.dataType) for f in notices.schema]).write.parquet(f"{folder}/landing_files.parquet")
    valid = records.where("fare_amount > 0 and tip_amount >= 0 and trip_distance between 1 and 9 and PULocationID > 0 and DOLocationID > 0").limit(1)
    rows = spark.createDataFrame(TRIPS, "m long, at timestamp, total double, people long")
    new = {
        "file_id": F.col("m"), "tpep_pickup_datetime": F.col("at"), "total_amount": F.col("total"), "passenger_count": F.col("people"),
        "tpep_dropoff_datetime": F.col("at") + F.expr("interval 9 minutes"),
    }
    trips = valid.crossJoin(rows).withColumns(new).select([F.col(f.name).cast(f.dataType) for f in records.schema])
    trips.write.parquet(f"{folder}/trip_records.parquet")
    given.table("trip_records_2023").limit(0).write.parquet(f"{folder}/trip_records_2023.parquet")
    given.table("zone_lookup").write.parquet(f"{folder}/zone_lookup.parquet")
    return RawTables(spark, folder)


def test_late_trips_join_their_own_month_once(spark, small_dir):
    raw, warehouse = made_up_tables(spark, small_dir), job_reports.new_warehouse(spark, "late")
    jobs.rebuild_months(warehouse, raw, build=False)
    stored = lambda: Counter((r.year_month, r.total_amount) for r in warehouse.trips().collect())
    first = stored()
    assert first == {(202401, 10.0): 1, (202401, 11.0): 1, (202402, 20.0): 1}
    added = recover_late_trips(warehouse, raw)
    assert Counter((r.year_month, r.source_year_month, r.total_amount) for r in added.collect()) == ADDED
    everything = first + Counter({(month, total): n for (month, _, total), n in ADDED.items()})
    assert stored() == everything
    assert warehouse.table("fct_trips").count() == 6
    assert recover_late_trips(warehouse, raw).count() == 0
    jobs.load_month(warehouse, 2024, 1)
    assert stored() == everything - Counter({(202401, 12.0): 2})
    assert recover_late_trips(warehouse, raw).count() == 2
    assert stored() == everything
