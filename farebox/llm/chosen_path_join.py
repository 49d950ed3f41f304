"""Near-duplicate documents: a Jaccard join on word n-grams by chosen paths.

A document is the set of its runs of five words. All sets start in one bucket.
A bucket is split by a few sampled positions of the sets' MinHash signatures:
sets with the same token there go to the same smaller bucket, and the tokens
that were chosen so far are the path to it. Small buckets are compared in full;
a bucket that stays large, as near copies do, is compared in tiles. All this is
repeated from new roots until pairs at the threshold are met with the target
recall. Groups found this way are then compared by their exact sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small, written_copy
from farebox.llm.executors import ship_library
from farebox.llm.similar_groups import connected, linked_rows, tiles
from farebox.llm.words import BASE, mix, slices, split_words

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.8
SIGNATURE = 64
#: Runs that find a pair at the threshold with a chance of 0.99 after three splits.
RUNS = 10
SPLITS = 3
SMALL_BUCKET = 64
#: Similarity by signature from which sets are compared exactly: three standard deviations below the threshold.
LIKELY = 0.65
SHINGLES_PER_CHUNK = 400_000
SET = "set_key long, size int, signature array<int>, shingles binary"

_DRAW = np.random.default_rng(5)
_FACTORS = _DRAW.integers(0, 1 << 63, (2, SIGNATURE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The distinct hashes of every text's runs of five words; a shorter text is one run."""
    sets: list[np.ndarray] = []
    for part in slices(texts):
        words = split_words(texts[part])
        hashes, bounds = words.hashes(), words.bounds()
        runs = hashes
        for n in range(1, WORDS_PER_SHINGLE):
            runs = mix(runs * BASE + np.append(hashes[n:], np.zeros(min(n, hashes.size), np.uint64)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= WORDS_PER_SHINGLE or a == b:
                sets.append(np.unique(runs[a : max(a, b - WORDS_PER_SHINGLE + 1)]))
            else:
                sets.append(mix(np.add.reduce(mix(hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)), keepdims=True)))
    return sets


def describe_sets(texts: Sequence[str | None]) -> pd.DataFrame:
    """Key, size, MinHash signature and 32-bit shingles of every text; nulls for texts without words."""
    sets = shingle_sets(texts)
    size = np.array([s.size for s in sets], np.int64)
    filled = np.flatnonzero(size)
    signature: list = [None] * len(sets)
    for part in slices(["x" * s for s in np.minimum(size[filled], 1).tolist()], 400):
        own = filled[part]
        joined = np.concatenate([sets[i] for i in own])
        starts = np.cumsum(size[own]) - size[own]
        least = np.stack(
            [np.minimum.reduceat(((joined ^ a) * b) >> np.uint64(32), starts) for a, b in _FACTORS.T], axis=1
        )
        for i, row in zip(own.tolist(), least.astype(np.uint32).view(np.int32)):
            signature[i] = row
    return pd.DataFrame(
        {
            "set_key": pd.array([int(mix(s).sum().astype(np.int64)) if s.size else None for s in sets], "Int64"),
            "size": size,
            "signature": signature,
            "shingles": [(s >> np.uint64(32)).astype("<u4").tobytes() if s.size else None for s in sets],
        }
    )


def _alike_signatures(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    left, right = np.stack(a["signature"].to_numpy()), np.stack(b["signature"].to_numpy())
    same = np.zeros((len(a), len(b)), np.int16)
    for i in range(SIGNATURE):
        same += left[:, i, None] == right[:, i]
    return same >= LIKELY * SIGNATURE


def _alike_sets(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Whether sets reach the threshold, by counting what each two have in common."""
    own = [np.frombuffer(s, "<u4") for s in [*a["shingles"], *([] if a is b else b["shingles"])]]
    sizes = np.array([s.size for s in own])
    row = np.repeat(np.arange(sizes.size), sizes)
    _, token, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[token]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((sizes.size, 4096), np.float32)
        held[row[low:high], column[low:high] - first] = 1
        common += held[: len(a)] @ held[0 if a is b else len(a) :].T
    total = sizes[: len(a), None] + sizes[0 if a is b else len(a) :] - common
    return common >= SIMILARITY * total - 1e-3


def _children(node: Column, signature: Column) -> Column:
    """The buckets that a set goes to from ``node``: one for each position that the node samples."""
    chosen = F.filter(
        F.sequence(F.lit(0), F.lit(SIGNATURE - 1)),
        lambda i: F.pmod(F.xxhash64(node, i), F.lit(1_000_000)) < int(1_000_000 / (SIMILARITY * SIGNATURE)),
    )
    return F.transform(chosen, lambda i: F.xxhash64(node, i, F.get(signature, i)))


def likely_groups(sets: DataFrame) -> DataFrame:
    """Key and root of the sets that chosen paths lead to likely partners.

    ``sets`` has key and signature, each key once.
    """
    rows = sets.withColumn("node", F.explode(F.array(*[F.lit(run) for run in range(RUNS)])))
    buckets = None
    for split in range(1, SPLITS + 1):
        rows = rows.select("key", F.explode(_children(F.col("node"), F.col("signature"))).alias("node"))
        shared = rows.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        rows = written_copy(rows.join(shared, "node"), "buckets")
        small = rows if split == SPLITS else rows.where(F.col("members") <= SMALL_BUCKET)
        small = small.select(F.col("node").alias("group"), "key")
        buckets = small if buckets is None else buckets.union(small)
        rows = rows.where(F.col("members") > SMALL_BUCKET).select("key", "node").join(sets, "key")
    compared = buckets.join(sets, "key").withColumn("copies", F.lit(1))
    return connected(linked_rows(tiles(compared), _alike_signatures).select("key", "root"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

    ``documents`` has doc_id and text. Returns a row for every row: doc_id,
    class_id (the smallest doc_id of all documents that links connect it to,
    itself included) and n_links (other documents that reach the similarity).
    Words are compared without case and punctuation. A text without words, null
    included, has no links. Documents with equal sets are compared once and
    counted as often as they occur.
    """

    ship_library(documents.sparkSession)

    @F.pandas_udf(SET)
    def described(texts: pd.Series) -> pd.DataFrame:
        return describe_sets(texts.tolist())

    rows = documents.select("doc_id", described("text").alias("set")).select("doc_id", "set.*")
    rows = written_copy(rows, "sets")
    sets = (
        rows.where("set_key is not null")
        .groupBy(F.col("set_key").alias("key"))
        .agg(F.first("signature").alias("signature"), F.count("*").alias("copies"), F.min("doc_id").alias("least_id"))
    )
    sets = written_copy(sets, "distinct-sets")
    groups = likely_groups(sets.select("key", "signature"))
    groups = groups.union(groups.select("root", "root").distinct()).select("key", F.col("root").alias("group"))
    shingles = (
        rows.select(F.col("set_key").alias("key"), "shingles")
        .join(broadcast_if_small(groups), "key")
        .groupBy("key")
        .agg(F.first("group").alias("group"), F.first("shingles").alias("shingles"))
        .join(sets.select("key", "copies"), "key")
        .withColumn("load", F.octet_length("shingles") / 4 + 800)
    )
    links = written_copy(linked_rows(tiles(shingles, "load", SHINGLES_PER_CHUNK), _alike_sets), "links")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    described_sets = (
        sets.drop("signature")
        .join(counts, "key", "left")
        .join(connected(links.select("key", "root")), "key", "left")
        .select("key", "copies", "least_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "key").alias("root"))
    )
    classes = described_sets.groupBy("root").agg(F.min("least_id").alias("class_id"))
    found = described_sets.join(classes, "root").select(
        F.col("key").alias("set_key"), "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("doc_id", "set_key").join(found, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
