"""Two-pass external shuffle of a corpus into shards.

The first pass scatters the records over buckets that fit in a task's memory,
each with the same chance, by seeded hashes. The second shuffles every bucket
by itself (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. The
buckets of a shard, one behind the other, are its records in random order.

The shard of a record follows from its key and the number of shards alone: the
key is hashed once with every shard's number, and the highest hash wins. One
more shard therefore only takes records into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small
from farebox.settings import scratch_folder

BUCKET_BYTES = 16_000_000
SEED = 20_240_117


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard, 0 to ``shards`` - 1, whose hash with ``key`` is the highest."""
    drawn = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(i)), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.array_max(F.array(*drawn)) if shards > 1 else drawn[0])["shard"]


def text_bytes(text: Column) -> Column:
    """Bytes a text takes in its shard: UTF-8 (none if null) and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(
    records: DataFrame, key: str, text: str, shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``records`` in random order into ``shards`` shards and return what was written.

    The result has a struct ``record`` with every column of the input (so no
    name can clash), shard, and slot: the record's place in its shard, from 0
    without gaps. A null key is a key like any other, and repeated rows are
    spread over the buckets of their shard. An empty input gives no rows. The
    files are in a new folder under ``spark.checkpoint.dir``, one folder per
    shard; a task that is lost writes its whole bucket again.
    """
    total = records.agg(F.sum(text_bytes(F.col(text)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.monotonically_increasing_id())
    scattered = (
        records.select(
            F.struct("*").alias("record"),
            shard_of(F.col(key), shards, seed).alias("shard"),
            F.pmod(place, F.lit(buckets)).cast("int").alias("bucket"),
        )
        .repartition(shards * buckets, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    path = f"{scratch_folder(records.sparkSession, 'shards')}/rows"
    scattered.write.partitionBy("shard").parquet(path)
    written = records.sparkSession.read.schema(scattered.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    return written.join(broadcast_if_small(starts), ["shard", "bucket"]).select(
        "record", "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shuffle all documents into shards and list where each one went.

    Returns doc_id, size, text_crc32 (of the written text; null as empty), law
    (``key``: the document's id and the number of shards decide), shard, slot
    and grown_shard, the shard it would have with one more.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = shuffle_into_shards(documents, "doc_id", "text", shards)
    return written.select(
        F.col("record.doc_id").alias("doc_id"),
        text_bytes(F.col("record.text")).alias("size"),
        F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"),
    )
