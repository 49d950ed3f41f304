"""Exact sums and means over money and measure columns.

Double sums depend on the order rows meet in, so two runs (or two engines) can
disagree in the last bits. Every value is taken to 4 decimal places as a
decimal, summed exactly, and only the result is turned back into a double.
NaN and infinities are skipped like NULL; a finite value too large for the
decimal stops the job, so no amount is ever left out of a sum.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(28,4)"
TOTAL_TYPE = "decimal(38,4)"
UNITS = 10_000  # in one, at 4 places
# Below this, a double times a power of ten is off by far less than a unit, and
# billions of such numbers fit an integer sum.
PLAIN_LIMIT = 1e9


def as_exact(col: Column | str) -> Column:
    """The value as a 4-place decimal; NULL for NULL, NaN and infinities."""
    c = F.col(col) if isinstance(col, str) else col
    too_large = F.raise_error(F.concat(F.lit("too large for an exact sum: "), c.cast("string"))).cast(EXACT_TYPE)
    return F.when(F.abs(c) < F.lit(float("inf")), F.coalesce(c.try_cast(EXACT_TYPE), too_large))


def exact_total(col: Column | str) -> Column:
    """Sum of the values taken to 4 places, as a decimal (NULL when none).

    Amounts and measures are nearly always whole numbers of ten-thousandths. Those
    are summed as integers, several times faster than as decimals, and only the
    others as decimals.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    units = F.rint(c * UNITS)
    is_plain = (F.abs(units) < PLAIN_LIMIT) & (units / UNITS == c)
    plain = F.sum(F.when(is_plain, units.cast("bigint"))).cast("decimal(20,0)") * F.lit(Decimal(1) / UNITS)
    others = F.sum(F.when(~is_plain, as_exact(c)))
    return F.coalesce(plain + others, plain, others).cast(TOTAL_TYPE)


def exact_sum(col: Column | str) -> Column:
    """Sum of the values taken to 4 places, as a double (NULL when none)."""
    return F.sum(as_exact(col)).cast("double")


def exact_count(col: Column | str) -> Column:
    """Number of values that take part in an exact sum."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count(F.when(F.abs(c) < F.lit(float("inf")), True))


def exact_mean(col: Column | str) -> Column:
    """Exact sum over the count of the values that took part; NULL when none."""
    return F.try_divide(exact_sum(col), exact_count(col).cast("double"))


def rounded(col: Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal text.

    Only values near the middle between two results need their text; the others
    go to the nearest result, which is much faster.
    """
    scaled = col * F.lit(float(10**places))
    nearest = F.rint(scaled)
    is_clear = (F.abs(scaled) < PLAIN_LIMIT) & (F.abs(scaled - nearest) < 0.4999)
    # Adding 0.0 turns a negative zero into zero.
    return F.when(is_clear, nearest / F.lit(float(10**places)) + F.lit(0.0)).otherwise(F.round(col, places))
