"""Demand reports and trip repeats against plain counting, on trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from farebox.operators.demand import forecast_zone_demand, trips_under_way, unusual_demand
from farebox.operators.repeats import near_repeated_trips
from farebox.plans import queries

START = dt.datetime(2024, 1, 1)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def fact_of(spark, trips):
    """Fact rows of (zone, pickup, dropoff)."""
    rows = [(zone, a, b, a.date(), a.hour) for zone, a, b in trips]
    return spark.createDataFrame(
        rows, "pickup_zone_id long, pickup_at timestamp, dropoff_at timestamp, pickup_date date, pickup_hour long"
    )


def test_trips_under_way_equal_a_count_of_every_minute(spark):
    draw = random.Random(1)
    trips = []
    for _ in range(150):
        pickup = START + draw.randrange(3 * 1440) * MINUTE
        trips.append((draw.choice([1, 1, 2]), pickup, pickup + draw.randrange(1, 400) * MINUTE))
    trips += [(3, START + DAY - 5 * MINUTE, START + DAY), (3, START + DAY, START + 3 * DAY + MINUTE)]
    want = {}
    for zone in (1, 2, 3, None):
        under_way = Counter()
        for at, a, b in trips:
            if zone in (at, None):
                under_way.update(a + i * MINUTE for i in range((b - a) // MINUTE))
        for day in {t.date() for t in under_way}:
            at = {t: n for t, n in under_way.items() if t.date() == day}
            most = max(at.values())
            want[zone, day] = (most, min(t for t, n in at.items() if n == most), sum(at.values()) / 60)
    got = {(r.pickup_zone_id, r.service_date): r[2:] for r in trips_under_way(fact_of(spark, trips)).collect()}
    assert got.keys() == want.keys()
    for key, (most, at, hours) in want.items():
        assert got[key][:2] == (most, at), key
        assert got[key][2] == pytest.approx(hours)


def test_trips_under_way_hold_no_table_of_instants_before_the_shuffle(spark, capsys):
    """Instants hardly repeat within a task, so summing them there only fills memory."""
    trips_under_way(fact_of(spark, [(1, START, START + MINUTE)])).explain()
    assert "Aggregate" not in capsys.readouterr().out.rpartition("Exchange")[2]


def test_planted_spikes_are_unusual_and_steady_hours_are_not(spark):
    steady = [(1, START + d * DAY + h * 60 * MINUTE, START + d * DAY + (h * 60 + 9) * MINUTE) for d in range(42) for h in (8, 9) for _ in range(3)]
    spike = [(1, START + 16 * DAY + 8 * 60 * MINUTE, START + 16 * DAY + 500 * MINUTE)] * 6
    lone = [(2, START + 3 * DAY, START + 3 * DAY + MINUTE)]
    assert unusual_demand(fact_of(spark, steady)).where("unusual").count() == 0
    got = unusual_demand(fact_of(spark, steady + spike + lone)).collect()
    assert [(r.pickup_date, r.pickup_hour, r.trips, r.usual_trips) for r in got if r.unusual] == [((START + 16 * DAY).date(), 8, 9, 3.0)]
    assert len(got) == 42 * 2 + 1
    assert unusual_demand(fact_of(spark, steady).limit(0)).count() == 0


def test_unusual_demand_uses_both_medians(spark):
    draw = random.Random(2)
    counts = {d: draw.randrange(12) for d in range(35)}
    trips = [(1, START + d * DAY, START + d * DAY + MINUTE) for d, n in counts.items() for _ in range(n)]
    first, last = min(t[1] for t in trips), max(t[1] for t in trips)
    by_weekday = defaultdict(list)
    for d, n in counts.items():
        if first <= START + d * DAY <= last:
            by_weekday[d % 7].append(n)
    for row in unusual_demand(fact_of(spark, trips), limit=1).collect():
        like = by_weekday[(row.pickup_date - START.date()).days % 7]
        usual = median(like)
        assert (row.usual_trips, row.spread) == (usual, median(abs(n - usual) for n in like))
        assert row.unusual == (abs(row.trips - usual) > max(row.spread, 1))


def test_the_forecast_beats_plain_means_and_sees_nothing_ahead(spark, medium_dir):
    rows = queries.forecast_zone_demand(spark, medium_dir).collect()
    fact = queries.fct_trips(spark, medium_dir).select("pickup_zone_id", "pickup_date", "pickup_hour")
    as_of = min(r.pickup_date for r in rows) - DAY
    past = Counter((r[0], r[2]) for r in fact.where(F.col("pickup_date").between(as_of - 27 * DAY, as_of)).collect())
    plain = [past[r.pickup_zone_id, r.pickup_hour] / 28 for r in rows]
    error = lambda guesses: sum((r.trips - g) ** 2 for r, g in zip(rows, guesses))
    expected = [r.expected_trips for r in rows]
    assert error(expected) <= error(plain)
    assert sum(expected) == pytest.approx(sum(plain), rel=0.2)
    assert len(rows) == 168 * len({r.pickup_zone_id for r in rows})
    past_only = forecast_zone_demand(fact.where(F.col("pickup_date") <= as_of), as_of).collect()
    assert all(r.trips is None for r in past_only)
    ahead = lambda found: sorted((r[0], r[1], r[2], round(r[4], 9)) for r in found)
    assert ahead(past_only) == ahead(rows)


def test_near_repeats_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    trips = []
    for i in range(150):  # around midnight of a month's last day
        pickup = dt.datetime(2024, 1, 31, 23, 55) + dt.timedelta(seconds=draw.randrange(600))
        trips.append((f"k{i:03d}", draw.choice([1, None]), draw.choice([4, 5]), 7, pickup, draw.choice([9.99995, 10.0, 11.0, 11.0001, 12.3])))
    trips += trips[:3] + trips[:1]
    copies = Counter(trips)
    near = lambda a, b: a[1:4] == b[1:4] and abs(a[4] - b[4]) <= MINUTE and abs(round(a[5], 4) - round(b[5], 4)) <= 1
    want = {(a[0], b[0]): (copies[a], copies[b], a[4], b[4], a[5], b[5]) for a, b in combinations(sorted(copies, key=lambda t: t[0]), 2) if near(a, b)}
    want |= {(t[0], t[0]): (n, n, t[4], t[4], t[5], t[5]) for t, n in copies.items() if n > 1}
    schema = "trip_key string, vendor_id long, pickup_zone_id long, dropoff_zone_id long, pickup_at timestamp, total_amount double"
    got = near_repeated_trips(spark.createDataFrame(trips, schema)).collect()
    assert len(got) == len(want)
    assert {(r.trip_key, r.other_key): tuple(r[2:]) for r in got} == want
