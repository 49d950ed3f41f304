"""Reports that read the trips once and write nothing, on values worked out by hand."""

from __future__ import annotations

import os
from datetime import date

from farebox.operators import analytics
from farebox.plans import queries
from farebox.settings import shared_folder


def test_hours_are_divided_by_the_days_of_the_whole_calendar(spark):
    # Friday 5 January to Monday 15 January 2024: seven weekdays and four weekend days.
    trips = [(date(2024, 1, 5), 8, False), (date(2024, 1, 5), 8, False), (date(2024, 1, 15), 9, False), (date(2024, 1, 6), 8, True)]
    fact = spark.createDataFrame(trips, "pickup_date date, pickup_hour long, is_weekend boolean")
    got = {tuple(r) for r in analytics.hourly_demand_per_day(fact).collect()}
    assert got == {(8, False, 2, 7, 2 / 7), (9, False, 1, 7, 1 / 7), (8, True, 1, 4, 1 / 4)}
    assert analytics.hourly_demand_per_day(fact.limit(0)).count() == 0


def test_a_month_without_files_counts_no_rows(spark, small_dir):
    assert [tuple(r) for r in queries.count_month(spark, small_dir, 201901).collect()] == [(201901, 0)]


def test_single_checks_write_nothing(spark, small_dir):
    written = lambda: sum(len(files) for _, _, files in os.walk(shared_folder(spark).removeprefix("file:")))
    before = written()
    assert queries.check_not_null(spark, small_dir).count() == 12
    assert written() == before
