"""Near-duplicate vectors by randomly rotated binary codes.

Every vector is scaled to length one, padded, rotated by one random rotation,
and stored as the signs of its coordinates, together with a correction factor:
its inner product with its own code. A code's inner product with another
rotated vector, divided by that factor, estimates the cosine of the two without
bias, and the factor also bounds the error. Only pairs whose bound reaches the
threshold are computed exactly, in double precision.

Vectors are compared if they agree in a sample of code bits; samples are drawn
until vectors at the threshold agree in one with the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.sizing import written_copy
from farebox.llm.executors import ship_library
from farebox.llm.similar_groups import connected, linked_rows, tiles

COSINE = 0.98
CODE_BITS = 256
RECALL = 0.9999
#: Standard errors within which an estimate is trusted.
CONFIDENCE = 5.0


def rotation(bits: int, seed: int = 13) -> np.ndarray:
    """A random rotation of ``bits`` dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]


def _turned(unit: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return unit @ turn[: unit.shape[1]]


def _unit(embeddings: pd.Series) -> np.ndarray:
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode_vectors(embeddings: pd.Series, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code bits (0 or 1) and the correction factor of vectors of one length."""
    turned = _turned(_unit(embeddings), turn)
    return turned > 0, np.abs(turned).sum(axis=1) / math.sqrt(turn.shape[0])


def _alike(a: pd.DataFrame, b: pd.DataFrame, turn: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs reach ``cosine``: by the estimate's bound, then exactly."""
    left, right = _unit(a["embedding"]), _unit(b["embedding"])
    codes = np.stack([np.unpackbits(np.frombuffer(c, np.uint8)) for c in a["code"]]) * 2.0 - 1
    factor = a["factor"].to_numpy()[:, None]
    bits = codes.shape[1]
    estimate = codes @ _turned(right, turn).T / math.sqrt(bits) / factor
    error = np.sqrt((1 - np.minimum(factor, 1) ** 2) / (bits - 1)) / factor
    near = np.argwhere(estimate + CONFIDENCE * error >= cosine)
    found = np.zeros(estimate.shape, bool)
    for rows in np.array_split(near, max(1, len(near) // 50_000)):
        found[rows[:, 0], rows[:, 1]] = np.einsum("ij,ij->i", left[rows[:, 0]], right[rows[:, 1]]) >= cosine
    return found


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has vec_id, embedding and label. Returns a row for every row:
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links connect it to, itself included) and kept (it is that one).
    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing, nor does one without label or of another length. Equal
    vectors are compared once and counted as often as they occur.
    """
    ship_library(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = sound & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(
        "vec_id", "embedding", "label", F.when(usable, F.xxhash64("label", "embedding")).alias("key")
    )
    distinct = (
        rows.where("key is not null")
        .groupBy("key")
        .agg(
            F.first(F.struct("label", "embedding")).alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
        .select("key", "vector.*", "copies", "least_id")
    )
    longest = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    turn = rotation(max(CODE_BITS, -(-longest // 8) * 8))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                bits, factor = encode_vectors(same["embedding"], turn)
                yield same.assign(code=[row.tobytes() for row in np.packbits(bits, axis=1)], factor=factor)

    schema = "key long, label string, embedding array<double>, copies long, least_id long, code binary, factor double"
    plain = distinct.withColumn("label", F.concat_ws(":", F.size("embedding"), "label"))
    coded = written_copy(plain.mapInPandas(encoded, schema), "codes")

    # Enough bits that unrelated vectors of a label seldom meet, and enough
    # samples for the recall at the angle where pairs just reach the threshold.
    largest = coded.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(8, math.ceil(math.log2(largest)) + 3)
    differing = math.acos(cosine) / math.pi
    tail = differing + 2 * math.sqrt(differing * (1 - differing) / turn.shape[0])
    samples = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - tail) ** bits))
    draw = np.random.default_rng(17)
    chosen = [draw.choice(turn.shape[0], bits, replace=False).tolist() for _ in range(samples)]

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            if len(batch):
                codes = np.stack([np.unpackbits(np.frombuffer(c, np.uint8)) for c in batch["code"]])
                agreed = np.stack([codes[:, c].astype(np.int64) @ weights for c in chosen], axis=1)
                yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "samples": list(agreed)})

    def alike(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        return _alike(a, b, turn, cosine)

    buckets = (
        coded.select("key", "label", "code")
        .mapInPandas(sampled, "key long, label string, samples array<long>")
        .select("key", "label", F.posexplode("samples").alias("sample", "bits"))
        .select("key", F.xxhash64("label", "sample", "bits").alias("group"))
    )
    shared = buckets.groupBy("group").count().where("count > 1").select("group")
    compared = buckets.join(shared, "group").join(coded.drop("label", "least_id"), "key")
    groups = connected(linked_rows(tiles(compared), alike).select("key", "root"))
    members = groups.union(groups.select("root", "root").distinct()).select("key", F.col("root").alias("group"))
    members = written_copy(members.join(coded.drop("label"), "key"), "groups")
    counts = linked_rows(tiles(members.drop("least_id")), alike).groupBy("key").agg(F.sum("links").alias("links"))
    components = members.groupBy("group").agg(F.min("least_id").alias("component_id"))
    linked = members.select("key", "group").join(components, "group").join(counts, "key", "left")
    found = (
        coded.select("key", "copies", "least_id")
        .join(linked, "key", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "least_id").alias("component_id"),
        )
    )
    return rows.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links among all embeddings, and which vector of each connected group is kept."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
