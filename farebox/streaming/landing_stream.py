"""The landing log as a stream, and the durable record of trip files taken in.

Arrival notices are read with Structured Streaming's file source, so every
new notice file in the landing log becomes part of a micro-batch, and the
stream's checkpoint remembers which notice files were read. ``foreachBatch``
hands each micro-batch to a ``MonthRefresh``:

1. it keeps the data files of the batch (kind ``data``, name not starting
   with ``_``) that the intake log has not recorded yet; repeated notices and
   markers fall away here;
2. it works out, per month touched, whether the month's current file set (the
   files of its highest delivery taken in so far) changed; a late notice of
   an older delivery changes nothing;
3. it recomputes each changed month from its current files and replaces that
   month's partition of the output (a corrected delivery therefore leaves no
   trace of the one it replaces);
4. only then it appends the new files to the intake log.

Every month's output is a function of its current file set alone and is
written by replacing the month's partition, so a micro-batch replayed after a
failure (between steps 3 and 4, or before the checkpoint commit) rewrites the
same rows: a restart neither loses nor double-counts a file.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.landing import data_files

log = logging.getLogger(__name__)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("year_month", T.IntegerType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("kind", T.StringType()),
    ]
)
INTAKE_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

# Notice files read per micro-batch; each holds the notices of a few trip files.
NOTICE_FILES_PER_BATCH = 100


def notice_stream(spark: SparkSession, path: str, files_per_batch: int = NOTICE_FILES_PER_BATCH) -> DataFrame:
    """Arrival notices as a stream over the landing log at ``path`` (a folder or a glob).

    Notice files are taken oldest first, ``files_per_batch`` at a time.
    """
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class IntakeLog:
    """Parquet folder recording every trip file taken in, with the batch that took it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # An empty append creates the folder, so the log can be read before any file lands.
        spark.createDataFrame([], INTAKE_SCHEMA).write.mode("append").parquet(path)

    def files(self) -> DataFrame:
        """Files taken in so far, one row per file, with the landing log's columns."""
        return (
            self.spark.read.schema(INTAKE_SCHEMA)
            .parquet(self.path)
            .dropDuplicates(["file_id"])
            .select(*LANDING_COLUMNS)
        )

    def record(self, files: DataFrame, batch_id: int) -> None:
        files.select(*LANDING_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id")).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


@dataclass(frozen=True)
class BatchChange:
    """What one micro-batch changed: its new files and the months to recompute."""

    batch_id: int
    new_files: int
    months: tuple[int, ...]


class MonthRefresh:
    """``foreachBatch`` handler: recompute each month whose current file set changed.

    ``refresh(known_files, year_month)`` must replace the month's output with
    the result over the files of the month's highest delivery in
    ``known_files`` (a landing-log-shaped DataFrame).
    """

    def __init__(self, intake: IntakeLog, refresh: Callable[[DataFrame, int], None]):
        self.intake = intake
        self.refresh = refresh
        self.changes: list[BatchChange] = []

    def __call__(self, notices: DataFrame, batch_id: int) -> None:
        spark = notices.sparkSession
        taken = self.intake.files()
        # The files of one micro-batch: bounded by the notice files per batch, not by trip rows.
        fresh = (
            data_files(notices.select(*LANDING_COLUMNS))
            .join(taken.select("file_id"), "file_id", "left_anti")
            .collect()
        )
        if not fresh:
            self.changes.append(BatchChange(batch_id, 0, ()))
            return
        new_files = spark.createDataFrame(fresh, LANDING_SCHEMA)
        months = sorted({r.year_month for r in fresh})
        before = {
            r.year_month: r.delivery
            for r in taken.where(F.col("year_month").isin(months))
            .groupBy("year_month")
            .agg(F.max("delivery").alias("delivery"))
            .collect()
        }
        changed = []
        for ym in months:
            newest = max(r.delivery for r in fresh if r.year_month == ym)
            if newest < before.get(ym, newest):
                log.info("batch %s: delivery %s of month %s is older than the current one", batch_id, newest, ym)
                continue
            changed.append(ym)
        known = taken.unionByName(new_files)
        for ym in changed:
            self.refresh(known, ym)
        self.intake.record(new_files, batch_id)
        self.changes.append(BatchChange(batch_id, len(fresh), tuple(changed)))


def run_until_caught_up(notices: DataFrame, handler: MonthRefresh, checkpoint: str, name: str) -> list[BatchChange]:
    """Run the stream over every notice available now, then stop; returns what each batch changed.

    Starting again with the same checkpoint picks up only notice files that
    arrived since, so a scheduler can call this repeatedly.
    """
    query = (
        notices.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return list(handler.changes)
