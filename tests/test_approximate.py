"""The approximate reports stay within their stated error of the exact answer.

Quantiles are checked by rank: the returned duration must sit where the exact
rank of the requested fraction falls, give or take the sketch's rank error.
Distinct keys are compared with an exact distinct count.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import analytics
from farebox.plans.model import TripModel

ACCURACY = 10000


def fact_rows(spark) -> DataFrame:
    # Made-up fact rows: one hot zone holding most trips, a zone with a single
    # trip, a zone whose durations are all NULL, repeated durations and keys.
    rows = [(1, 202401, f"k{i % 700}", float(i % 97) + 0.5) for i in range(3000)]
    rows += [(2, 202401, "single", 12.25)]
    rows += [(3, 202402, "nulls-a", None), (3, 202402, "nulls-b", None)]
    rows += [(4, 202402, f"r{i}", 7.0) for i in range(5)]
    rows += [(5, 202402, f"n{i}", -3.0 if i == 0 else float(i)) for i in range(40)]
    return spark.createDataFrame(
        rows, "pickup_zone_id int, year_month int, trip_key string, trip_duration_min double"
    )


def assert_quantiles_within_rank_error(fact: DataFrame, got: DataFrame) -> None:
    joined = fact.join(got, "pickup_zone_id")
    d = F.col("trip_duration_min")
    ranks = joined.groupBy("pickup_zone_id", "trips", "p50_duration_min", "p90_duration_min").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(d).alias("n"),
        F.count_if(d < F.col("p50_duration_min")).alias("below50"),
        F.count_if(d <= F.col("p50_duration_min")).alias("upto50"),
        F.count_if(d < F.col("p90_duration_min")).alias("below90"),
        F.count_if(d <= F.col("p90_duration_min")).alias("upto90"),
    )
    for r in ranks.collect():
        assert r.trips == r.all_rows
        if r.n == 0:
            assert r.p50_duration_min is None and r.p90_duration_min is None
            continue
        slack = math.ceil(r.n / ACCURACY) + 1
        for q, below, upto in ((0.5, r.below50, r.upto50), (0.9, r.below90, r.upto90)):
            target = q * r.n
            assert below - slack <= target <= upto + slack, (r, q)


def test_quantiles_on_built_rows(spark):
    fact = fact_rows(spark)
    got = analytics.trip_duration_quantiles(fact, ACCURACY)
    assert got.count() == fact.select("pickup_zone_id").distinct().count()
    assert_quantiles_within_rank_error(fact, got)


def test_quantiles_over_the_fact_table(spark, medium_dir):
    fact = TripModel.from_folder(spark, medium_dir).marts.fct_trips
    assert_quantiles_within_rank_error(fact, analytics.trip_duration_quantiles(fact, ACCURACY))


@pytest.mark.parametrize("source", ["built", "fact"])
def test_distinct_keys_close_to_exact(spark, medium_dir, source):
    if source == "built":
        fact = fact_rows(spark)
    else:
        fact = TripModel.from_folder(spark, medium_dir).marts.fct_trips
    got = analytics.approx_distinct_trip_keys(fact, 0.01)
    exact = fact.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("exact_trips"), F.count_distinct("trip_key").alias("exact_keys")
    )
    rows = got.join(exact, "year_month", "full").collect()
    assert rows
    for r in rows:
        assert r.trips == r.exact_trips
        assert abs(r.distinct_keys - r.exact_keys) <= max(1, 0.05 * r.exact_keys)
