"""The landing log: which trip files arrived, for which month and delivery.

A month can be delivered more than once; a later delivery is a full corrected
replacement, so only the files of a month's highest delivery are current.
Marker files (``_SUCCESS`` and any name starting with ``_``) carry no rows.
Repeated notices of the same file are one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATA_KIND = "data"


class MonthHasNoFilesError(FileNotFoundError):
    """Raised when a month has no current data file to read."""


def file_name(path: str = "file_path"):
    """Text after the last ``/`` of a file path."""
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def landing_notices(landing: DataFrame) -> DataFrame:
    """One row per file; repeated notices of a file are exact copies."""
    return landing.dropDuplicates(["file_id"])


def data_files(landing: DataFrame) -> DataFrame:
    """Files that hold trip rows: kind ``data`` and a name not starting with ``_``."""
    return landing_notices(landing).where(
        (F.col("kind") == DATA_KIND) & ~file_name().startswith("_")
    )


def current_files(landing: DataFrame) -> DataFrame:
    """Data files of each month's highest delivery: file_id, file_path, year_month, delivery."""
    files = data_files(landing)
    latest = Window.partitionBy("year_month")
    return (
        files.withColumn("latest_delivery", F.max("delivery").over(latest))
        .where(F.col("delivery") == F.col("latest_delivery"))
        .select("file_id", "file_path", "year_month", "delivery")
    )


def complete_deliveries(landing: DataFrame) -> DataFrame:
    """Every delivery of every month and when its last data file arrived: year_month, delivery, complete_at."""
    return data_files(landing).groupBy("year_month", "delivery").agg(F.max("arrived_at").alias("complete_at"))


def month_file_list(landing: DataFrame, year_month: int, delivery: int | None = None) -> DataFrame:
    """The files one month's load reads, in load order.

    The first file (by path, code-point order) replaces the month and the rest
    append. By default the month's highest delivery is read; ``delivery``
    picks an earlier one. A month without such a data file is an error.
    """
    if delivery is None:
        files = current_files(landing)
    else:
        files = data_files(landing).where(F.col("delivery") == F.lit(delivery))
    files = files.where(F.col("year_month") == F.lit(year_month))
    order = Window.orderBy("file_path", "file_id")
    listed = files.select(
        "file_id",
        "file_path",
        "delivery",
        F.row_number().over(order).cast("int").alias("load_order"),
    ).withColumn(
        "write_mode", F.when(F.col("load_order") == 1, "truncate").otherwise("append")
    )
    if listed.isEmpty():
        raise MonthHasNoFilesError(f"no data file delivered for month {year_month}")
    return listed


def month_file_ids(landing: DataFrame, year_month: int, delivery: int | None = None) -> list[int]:
    """File ids of one month's delivery (a short list: files, not rows)."""
    listed = month_file_list(landing, year_month, delivery)
    return [r.file_id for r in listed.select("file_id").orderBy("load_order").collect()]


def months_with_files(landing: DataFrame) -> DataFrame:
    """One row per month that has a current data file: year_month."""
    return current_files(landing).select("year_month").distinct()
