"""Gives executors what the Python parts of the operators need: this library, and fitted models."""

from __future__ import annotations

import os
import shutil
import tempfile
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

import farebox

#: Rows, and bytes of them, that Python workers get at once: whole texts are long, and each worker holds a batch.
ROWS_PER_BATCH = 3000
BYTES_PER_BATCH = "2m"

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so it need not be installed there.

    Also sets the session's Arrow batches to a size that suits whole texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = next(iter(farebox.__path__))
        archive = os.path.join(tempfile.mkdtemp(prefix="farebox-library-"), "farebox")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Send a fitted model to every executor once."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)
