"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.settings import BROADCAST_MAX_ROWS, scratch_folder


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The rows are counted first (the side is expected to be a dimension or a
    file list, so the count is cheap). A larger side is returned unmarked and
    the planner joins it with a shuffle, where the adaptive planner can still
    split skewed partitions.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def written_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a scan of it.

    Plans over the copy start at the written files: several passes over it do
    not repeat the work that produced it, each pass reads only its own columns,
    and a lost executor re-reads files instead of recomputing from raw tables.
    """
    path = f"{scratch_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
