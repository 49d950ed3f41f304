"""Thresholds, labels and session settings shared by every job.

Operators take these as default arguments, so a caller can tighten or relax a
rule without editing library code.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ValidityLimits:
    """Inclusive bounds of the trip validity rules."""

    min_trip_minutes: float = 1.0
    max_trip_minutes: float = 360.0
    min_distance_miles: float = 0.1
    max_distance_miles: float = 200.0
    min_total_amount: float = 0.01
    max_total_amount: float = 5000.0
    min_passengers: int = 1
    max_passengers: int = 8


LIMITS = ValidityLimits()

# Payment codes of the trip feed and their published labels; any other code,
# or no code at all, reads "Unknown".
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNKNOWN_PAYMENT = "Unknown"

# Label that stands in for a missing zone label in the staging zones.
UNKNOWN_LABEL = "Unknown"

# Trip length buckets: below 2 miles short, below 10 medium, otherwise long.
SHORT_TRIP_MILES = 2.0
MEDIUM_TRIP_MILES = 10.0
LENGTH_BUCKETS = ("short", "medium", "long")

# Service zones of the zone table whose zones are airports.
AIRPORT_SERVICE_ZONES = ("Airports",)

# A month whose rounded reject rate is strictly above this warns.
REJECT_RATE_WARNING = 0.25

# Smallest and largest legal data total for the marts' range checks.
MART_TOTAL_RANGE = (0.0, 5000.0)

# Largest dimension or file list that is broadcast to every task; anything
# larger is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000

# Session settings every job relies on: wall-clock values in UTC, parquet
# timestamps as microseconds (not the legacy INT96), snappy files, scans in parts
# that a task can sort in memory, and the adaptive planner for shuffle sizing and
# skewed joins.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Quantiles per zone keep one sketch each; there are more zones than the default allows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables"
        )
    folder = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    root = shared_folder(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in root:
        return f"{root}/farebox/{name}"
    path = os.path.join(root.removeprefix("file:"), "farebox", name)
    os.makedirs(path, exist_ok=True)
    return path
