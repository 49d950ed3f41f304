"""The zone reference: reading it with a fixed schema, tidying labels, one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def scan_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the zone file with its fixed four-column schema, values unchanged.

    ``fmt`` is ``parquet`` or ``csv`` (with a header row, as published).
    """
    if fmt == "csv":
        return spark.read.schema(ZONE_SCHEMA).option("header", True).csv(path)
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA.fields])


def word_capitals(col) -> F.Column:
    """Each space-separated word with its first character upper case, the rest lower case."""
    words = F.split(F.lower(col), " ", -1)
    capital = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.when(col.isNull(), None).otherwise(F.array_join(capital, " "))


def trim_spaces(col) -> F.Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col, F.lit(" "))


def conform_zones(raw: DataFrame) -> DataFrame:
    """zone_id, borough in word capitals, zone_name and service_zone trimmed."""
    return raw.select(
        F.col("LocationID").alias("zone_id"),
        word_capitals(trim_spaces(F.col("Borough"))).alias("borough"),
        trim_spaces(F.col("Zone")).alias("zone_name"),
        trim_spaces(F.col("service_zone")).alias("service_zone"),
    )


def dedup_zones(zones: DataFrame) -> DataFrame:
    """One row per zone_id: the smallest (borough, zone_name, service_zone), NULL first.

    Repeatable, unlike keeping an arbitrary row, and it guarantees that joining
    trips to zones never multiplies a trip.
    """
    best = F.min(F.struct("borough", "zone_name", "service_zone")).alias("best")
    return zones.groupBy("zone_id").agg(best).select("zone_id", "best.*")
