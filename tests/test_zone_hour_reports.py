"""Zone and hour reports on a few built trips, with their results worked out by hand."""

from __future__ import annotations

import datetime as dt

from farebox.operators import analytics

SUNDAY, MONDAY = dt.date(2024, 1, 7), dt.date(2024, 1, 8)
TRIPS = [
    (1, SUNDAY, 8, 0.1),
    (1, SUNDAY, 8, 0.1),
    (1, MONDAY, 8, 0.4),
    (1, MONDAY, 9, None),
    (2, MONDAY, 8, float("nan")),
    (3, MONDAY, 8, 1e15),
]


def tables(spark):
    fact = spark.createDataFrame(TRIPS, "pickup_zone_id long, pickup_date date, pickup_hour int, tip_rate double")
    zones = spark.createDataFrame([(1, "B", "Z"), (2, "B", "Z")], "zone_id long, borough string, zone_name string")
    return fact, zones


def test_heatmap_divides_by_the_days_of_the_calendar(spark):
    fact, zones = tables(spark)
    calendar = spark.createDataFrame([(SUNDAY + dt.timedelta(days=i),) for i in range(8)], "date_day date")
    got = sorted(map(tuple, analytics.zone_hour_heatmap(fact, zones, calendar).collect()))
    assert got == [
        (1, "B", "Z", 1, 8, 2, 2, 1.0),
        (1, "B", "Z", 2, 8, 1, 1, 1.0),
        (1, "B", "Z", 2, 9, 1, 1, 1.0),
        (2, "B", "Z", 2, 8, 1, 1, 1.0),
        (3, None, None, 2, 8, 1, 1, 1.0),
    ]


def test_tip_rate_weighs_every_trip_with_a_rate_the_same(spark):
    fact, zones = tables(spark)
    got = sorted(map(tuple, analytics.tip_rate_by_zone_hour(fact, zones).collect()))
    assert got == [(1, "B", "Z", 8, 3, 0.2), (3, None, None, 8, 1, 1e15)]
