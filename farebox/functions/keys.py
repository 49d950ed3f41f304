"""Surrogate trip key.

A trip has no natural key. The key is the MD5 of eight identifying values as
text, so rows equal in those values share a key. Values print the same way in
any engine: timestamps as epoch microseconds, integers in decimal, doubles in
shortest round-trip form, and NULL as ``_null_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_COLUMNS = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_zone_id",
    "dropoff_zone_id",
    "passenger_count",
    "trip_distance_miles",
    "total_amount",
)
TIMESTAMP_KEY_COLUMNS = ("pickup_at", "dropoff_at")
NULL_TEXT = "_null_"
SEPARATOR = "-"


def key_text(name: str) -> str:
    value = f"unix_micros({name})" if name in TIMESTAMP_KEY_COLUMNS else name
    return f"coalesce(CAST({value} AS STRING), '{NULL_TEXT}')"


def trip_key_sql(columns: tuple[str, ...] = KEY_COLUMNS) -> str:
    """SQL for the lower-case hex MD5 of the key columns joined by ``-``."""
    return f"md5(concat_ws('{SEPARATOR}', {', '.join(map(key_text, columns))}))"


def trip_key(columns: tuple[str, ...] = KEY_COLUMNS) -> Column:
    return F.expr(trip_key_sql(columns))
