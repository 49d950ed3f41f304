"""What changed between deliveries and months, and loads taken back, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators.audits import correction_log
from farebox.operators.drift import CODES, MEASURES, value_drift
from farebox.plans import job_reports, jobs
from farebox.plans.lake import TripWarehouse
from farebox.sources.tables import RawTables
from farebox.sources.trips import SOURCE_COLUMNS

NAN = float("nan")
MORNING = dt.datetime(2024, 2, 1, 8)


def trip(file_id, vendor, total, distance=1.0, passengers=1, tip=0.0):
    """A trip made up for the test: the twelve source columns and the file."""
    return (vendor, MORNING, MORNING, passengers, distance, 4, None, 1, 9.0, tip, 0.0, total, file_id)


def test_every_correction_is_listed_once(spark):
    before = [trip(1, 1, 10.0), trip(1, 2, 10.0), trip(1, 3, NAN, passengers=None), trip(1, 4, 5.0), trip(1, 4, 5.0), trip(1, 6, 1.0, tip=-0.0)]
    after = [trip(2, 1, 11.0, distance=NAN), trip(2, 3, NAN, passengers=None), trip(2, 4, 5.0), trip(2, 5, 7.0), trip(2, 6, 1.0)]
    kinds = ["int", "timestamp", "timestamp", "long", "double", "int", "int", "long", "double", "double", "double", "double", "long"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip((*SOURCE_COLUMNS, "file_id"), kinds))
    oldest = [trip(3, 9, 1.0)]
    feeds = {"a": spark.createDataFrame(before + oldest, schema), "b": spark.createDataFrame(after, schema)}
    notices = [(1, "x/1", 202402, 2, "data"), (2, "x/2", 202402, 3, "data"), (3, "x/3", 202402, 1, "data"), (4, "x/4", 202403, 1, "data")]
    landing = spark.createDataFrame(notices, "file_id long, file_path string, year_month int, delivery int, kind string")
    got = {r.vendor_id: tuple(r[6:]) for r in correction_log(feeds, landing).collect()}
    assert got == {
        1: ("changed", 1, 1, 10.0, 11.0, ["trip_distance_miles", "total_amount"]),
        2: ("removed", 1, 0, 10.0, None, None),
        4: ("changed", 2, 1, None, 5.0, None),
        5: ("added", 0, 1, None, 7.0, None),
    }


def test_value_drift_equals_plain_shares(spark):
    draw = random.Random(4)
    months, values = (202311, 202401, 202402), [None, NAN, -1.0, 0.0, 1.0, 2.0, 3.0]
    rows = [(m, *(draw.choice(values[: 4 + draw.randrange(4)]) for _ in (*MEASURES, *CODES))) for m in months for _ in range(40)]
    rows = [(*row[:-1], None) if row[0] == 202401 else row for row in rows]
    columns = (*MEASURES, *CODES)
    table = spark.createDataFrame(rows, "source_year_month int, " + ", ".join(f"{c} double" for c in columns))
    got = {(r.year_month, r.column_name): r[2:] for r in value_drift(table).collect()}
    assert len(got) == 2 * len(columns)
    number = lambda v: float("inf") if v != v else v
    for before, now in zip(months, months[1:]):
        for i, name in enumerate(columns, 1):
            a, b = ([number(r[i]) for r in rows if r[0] == m and r[i] is not None] for m in (now, before))
            assert got[now, name][:2] == (len(a), len(b))
            if not a or not b:
                assert got[now, name][2] is None
                continue
            share = lambda test: abs(sum(map(test, a)) / len(a) - sum(map(test, b)) / len(b))
            every = set(a + b)
            apart = sum(share(lambda x: x == v) for v in every) / 2 if name in CODES else max(share(lambda x: x <= v) for v in every)
            assert got[now, name][2] == pytest.approx(apart)


def test_loads_are_taken_back_one_by_one(spark, small_dir):
    raw, empty = RawTables(spark, small_dir), job_reports.new_warehouse(spark, "undo")
    warehouse = TripWarehouse(spark, empty.root, empty.database, keep_replaced=True)
    held = []
    for delivery in (1, 2, 1):
        jobs.clean_month(warehouse, raw, 2024, 2, delivery=delivery)
        jobs.load_month(warehouse, 2024, 2)
        held.append(Counter(map(repr, job_reports.trips_table(warehouse).collect())))
    assert held[0] == held[2] != held[1]
    for left in (held[1], held[0]):
        warehouse.undo_load(202402)
        assert Counter(map(repr, job_reports.trips_table(warehouse).collect())) == left
    warehouse.undo_load(202402)
    assert warehouse.trips().where(F.col("year_month") == 202402).count() == 0
    with pytest.raises(ValueError):
        warehouse.undo_load(202402)
