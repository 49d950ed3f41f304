"""Run requests: which month a scheduled or manual run processes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A scheduled run processes the month two months before its interval end,
# because the monthly files are published with that delay.
PUBLICATION_DELAY_MONTHS = 2


def resolve_run_period(requests: DataFrame) -> DataFrame:
    """One row per run_id: the period it processes and whether that period is valid.

    The explicit (year, month) wins only when both are given; otherwise the
    period is the calendar month of data_interval_end minus the publication
    delay, in UTC.
    """
    runs = requests.dropDuplicates(["run_id"])
    explicit = F.col("year").isNotNull() & F.col("month").isNotNull()
    scheduled = F.add_months(F.to_date("data_interval_end"), -PUBLICATION_DELAY_MONTHS)
    year = F.when(explicit, F.col("year")).otherwise(F.year(scheduled)).cast("int")
    month = F.when(explicit, F.col("month")).otherwise(F.month(scheduled)).cast("int")
    return (
        runs.select("run_id", year.alias("year"), month.alias("month"), "force")
        .withColumn("year_month", (F.col("year") * 100 + F.col("month")).cast("bigint"))
        .withColumn("is_valid", F.col("month").between(1, 12))
        .select("run_id", "year", "month", "year_month", "is_valid", "force")
    )


class InvalidPeriodError(ValueError):
    """Raised when a run's month lies outside 1 to 12."""
