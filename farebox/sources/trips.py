"""Trip feeds: scanning one month's files and conforming rows across schema drift.

The raw files carry many columns; twelve are used. Older files store some
integer columns as doubles or as 64-bit integers, so every column is cast to
its conformed type with ``try_cast``: fractional values truncate toward zero
and NaN, infinities or out-of-range values become NULL instead of failing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small
from farebox.sources.landing import current_files, month_file_ids

# Source column, conformed name and conformed type of the twelve used columns.
TRIP_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("VendorID", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_at", "timestamp"),
    ("tpep_dropoff_datetime", "dropoff_at", "timestamp"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance_miles", "double"),
    ("PULocationID", "pickup_zone_id", "int"),
    ("DOLocationID", "dropoff_zone_id", "int"),
    ("payment_type", "payment_type_id", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("total_amount", "total_amount", "double"),
)
SOURCE_COLUMNS = tuple(src for src, _, _ in TRIP_COLUMNS)
CONFORMED_COLUMNS = tuple(name for _, name, _ in TRIP_COLUMNS)
FILE_ID = "file_id"


class MissingColumnsError(ValueError):
    """Raised once, naming every source column a trip file lacks."""


def require_columns(df: DataFrame, names: tuple[str, ...] = SOURCE_COLUMNS) -> None:
    """Fail with one error naming all absent columns (names match case-sensitively)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"trip file lacks columns: {', '.join(missing)}")


def select_source_columns(feed: DataFrame) -> DataFrame:
    """The twelve source columns, as stored."""
    require_columns(feed)
    return feed.select(*SOURCE_COLUMNS)


def scan_trips(
    feeds: dict[str, DataFrame], landing: DataFrame, year: int, month: int, delivery: int | None = None
) -> DataFrame:
    """Rows of one month's current files, twelve columns as stored.

    The month's file ids become a pushed-down ``file_id IN (...)`` filter, so
    only those files' row groups are read. Each feed keeps its own stored types.
    """
    ids = month_file_ids(landing, year * 100 + month, delivery)
    holding = []
    for feed in feeds.values():
        rows = feed.where(F.col(FILE_ID).isin(ids))
        if not rows.select(FILE_ID).isEmpty():
            holding.append(select_source_columns(rows))
    if not holding:
        return select_source_columns(next(iter(feeds.values())).where(F.lit(False)))
    return reduce(lambda a, b: a.unionByName(b), holding)


def conformed_expressions() -> list:
    """The twelve source columns renamed and cast to their conformed types."""
    return [F.col(src).try_cast(kind).alias(name) for src, name, kind in TRIP_COLUMNS]


def conform_columns(feed: DataFrame, keep: tuple[str, ...] = (FILE_ID,)) -> DataFrame:
    """Rename and cast the twelve columns; ``keep`` columns pass through."""
    require_columns(feed)
    return feed.select(*conformed_expressions(), *[F.col(k) for k in keep])


def conform_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """All feeds conformed to one schema and stacked, with their file_id."""
    return reduce(lambda a, b: a.unionByName(b), [conform_columns(f) for f in feeds.values()])


def tag_source_month(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows of the listed files and add their file's month as source_year_month.

    The file list is small (files, not rows) and is broadcast after a size
    check, so the trip rows are never shuffled for this join.
    """
    months = files.select(
        F.col("file_id").alias(FILE_ID), F.col("year_month").cast("int").alias("source_year_month")
    )
    return rows.join(broadcast_if_small(months), FILE_ID, "inner")


def conform_trips(feeds: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Every row of every current file, conformed and tagged with its file's month."""
    tagged = tag_source_month(conform_feeds(feeds), current_files(landing))
    return tagged.select(*CONFORMED_COLUMNS, "source_year_month")


def conform_month(feeds: dict[str, DataFrame], landing: DataFrame, year: int, month: int) -> DataFrame:
    """One month's current rows, conformed; the files are pruned at the scan. A month without files has no rows."""
    files = current_files(landing.where(F.col("year_month") == year * 100 + month))
    ids = [r[FILE_ID] for r in files.select(FILE_ID).collect()]
    rows = conform_feeds({k: f.where(F.col(FILE_ID).isin(ids)) for k, f in feeds.items()})
    return rows.select(*CONFORMED_COLUMNS, F.lit(year * 100 + month).cast("int").alias("source_year_month"))
