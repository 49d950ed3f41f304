"""Row-level rules on small built rows, boundaries and NULLs included.

The rows are made up for these tests; each one sits on or next to a boundary
of the rule it exercises.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from farebox.functions.keys import trip_key
from farebox.operators import derive, validity
from farebox.operators.enrich import payment_label
from farebox.operators.marts import length_bucket

T0 = dt.datetime(2024, 1, 6, 23, 59, 30)  # a Saturday


def test_duration_speed_and_tip_rate(spark):
    rows = [
        # pickup, dropoff, miles, fare, tip
        (T0, T0 + dt.timedelta(minutes=30), 6.0, 20.0, 5.0),
        (T0, T0 - dt.timedelta(seconds=90), 1.0, 0.0, 1.0),
        (T0, T0, 1.0, -5.0, 0.0),
        (T0, T0 + dt.timedelta(seconds=20), 0.5, 2.0, 3.0),
        (T0, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "pickup_at timestamp, dropoff_at timestamp, trip_distance_miles double, fare_amount double, tip_amount double"
    )
    got = derive.derive_trip_columns(df).orderBy(F.col("dropoff_at").asc_nulls_last()).collect()
    by_duration = {r.trip_duration_min: r for r in got}
    assert set(by_duration) == {30.0, -1.5, 0.0, 0.33, None}
    thirty = by_duration[30.0]
    assert (thirty.avg_speed_mph, thirty.tip_rate) == (12.0, 0.25)
    assert thirty.pickup_date == dt.date(2024, 1, 6) and thirty.pickup_hour == 23
    assert thirty.pickup_dow == 7 and thirty.is_weekend and thirty.year_month == 202401
    # Negative or zero durations give no speed; a fare of 0 or less gives no tip rate.
    assert by_duration[-1.5].avg_speed_mph is None and by_duration[-1.5].tip_rate is None
    assert by_duration[0.0].avg_speed_mph is None and by_duration[0.0].tip_rate is None
    # Speed uses the rounded duration; the tip rate may exceed 1.
    assert by_duration[0.33].avg_speed_mph == round(0.5 / (0.33 / 60), 2)
    assert by_duration[0.33].tip_rate == 1.5
    assert by_duration[None].avg_speed_mph is None


def test_length_bucket_boundaries(spark):
    df = spark.createDataFrame([(m,) for m in (0.0, 1.99, 2.0, 9.99, 10.0, 250.0, None)], "trip_distance_miles double")
    got = [r[0] for r in df.select(length_bucket()).collect()]
    assert got == ["short", "short", "medium", "medium", "long", "long", "long"]


def test_payment_labels(spark):
    codes = [1, 2, 3, 4, 5, 6, 0, 7, None]
    df = spark.createDataFrame([(c,) for c in codes], "payment_type_id bigint")
    got = [r[0] for r in df.select(payment_label()).collect()]
    assert got == [
        "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "Unknown", "Unknown", "Unknown",
    ]


def test_trip_key_is_md5_of_the_key_text(spark):
    pickup = dt.datetime(2024, 1, 1, 0, 0, 1)
    df = spark.createDataFrame(
        [(2, pickup, pickup + dt.timedelta(minutes=5), 132, None, 1, 2.5, 20.75)],
        "vendor_id int, pickup_at timestamp, dropoff_at timestamp, pickup_zone_id int, dropoff_zone_id int, "
        "passenger_count bigint, trip_distance_miles double, total_amount double",
    )
    got = df.select(trip_key().alias("k"), F.unix_micros("pickup_at").alias("p"), F.unix_micros("dropoff_at").alias("d")).first()
    text = f"2-{got.p}-{got.d}-132-_null_-1-2.5-20.75"
    assert got.k == hashlib.md5(text.encode()).hexdigest()


def test_each_validity_rule_rejects_its_own_row(spark):
    good = dict(
        pickup_at=dt.datetime(2024, 2, 10, 8, 0),
        dropoff_at=dt.datetime(2024, 2, 10, 8, 20),
        trip_distance_miles=3.0,
        total_amount=25.0,
        fare_amount=18.0,
        tip_amount=4.0,
        passenger_count=1,
        pickup_zone_id=100,
        dropoff_zone_id=200,
        source_year_month=202402,
    )
    broken = {
        "R1": dict(pickup_at=None),
        "R2": dict(dropoff_at=None),
        "R3": dict(dropoff_at=dt.datetime(2024, 2, 10, 7, 59)),
        "R4": dict(source_year_month=202302),
        "R5": dict(source_year_month=202403),
        "R6": dict(dropoff_at=dt.datetime(2024, 2, 10, 8, 0, 50)),
        "R7": dict(trip_distance_miles=0.09),
        "R8": dict(total_amount=0.0),
        "R9": dict(fare_amount=-0.01),
        "R10": dict(tip_amount=-1.0),
        "R11": dict(passenger_count=9),
        "R12": dict(pickup_zone_id=None),
        "R13": dict(dropoff_zone_id=None),
    }
    names = list(good)
    rows = [("ok", *good.values()), ("ok_no_passengers", *{**good, "passenger_count": None}.values())]
    rows += [(rule, *{**good, **change}.values()) for rule, change in broken.items()]
    df = spark.createDataFrame(
        rows,
        "case string, pickup_at timestamp, dropoff_at timestamp, trip_distance_miles double, total_amount double, "
        "fare_amount double, tip_amount double, passenger_count bigint, pickup_zone_id bigint, dropoff_zone_id bigint, "
        "source_year_month int",
    )
    assert df.columns[1:] == names
    derived = df.withColumn("trip_duration_min", derive.trip_duration_min())
    rules = validity.validity_rules()
    flags = derived.select("case", *[rules[r].alias(r) for r in validity.RULE_NAMES], validity.is_valid().alias("valid"))
    for r in flags.collect():
        if r.case.startswith("ok"):
            assert r.valid, r
            continue
        failing = [name for name in validity.RULE_NAMES if not r[name]]
        assert r.case in failing and not r.valid, r
    kept = {r.case for r in validity.valid_trips(derived).collect()}
    assert kept == {"ok", "ok_no_passengers"}
