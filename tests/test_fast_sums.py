"""Sums and rounding by plain numbers give what decimals give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.functions.numeric import as_exact, exact_total, rounded

# Made up for these tests: ties, signs, limits, and values with more than four places.
VALUES = [None, float("nan"), float("inf"), 0.0, -0.0, -0.001, 0.005, 1.005, -2.675, 0.00005, -0.00015]
VALUES += [99999.9999, 100000.0, 100000.00005, 1e14 + 5, *(i / 7 for i in range(50)), *(i / 100 for i in range(50))]


@pytest.fixture
def values(spark):
    return spark.createDataFrame([(i, x) for i, x in enumerate(VALUES)], "i int, x double")


def test_totals_equal_decimal_sums(values):
    for rows in (values, values.where("x IS NULL"), values.where("x < 1"), values.where("x > 1e5")):
        got = rows.agg(exact_total("x").alias("total"), F.sum(as_exact("x")).alias("decimals")).first()
        assert got.total == got.decimals


@pytest.mark.parametrize("places", [2, 4])
def test_rounding_equals_rounding_of_the_text(values, places):
    x = F.col("x")
    got = values.select(rounded(x, places).cast("string").alias("a"), F.round(x, places).cast("string").alias("b"))
    assert all(r.a == r.b for r in got.collect())
