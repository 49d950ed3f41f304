"""Links inside groups of rows that may be alike, whatever the size of a group.

Groups are compared in tiles: a group's rows are dealt into chunks of bounded
size, and every two chunks meet in a task of their own. A tile returns one row
for each of its rows, never the pairs, so even a group of thousands of near
copies gives as many rows as it has members in each tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import written_copy

#: Given two frames of rows, which rows of the first are similar to which of the second.
Similar = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]
ROWS_PER_CHUNK = 512


def tiles(rows: DataFrame, load: str | None = None, most: float = ROWS_PER_CHUNK) -> DataFrame:
    """Deal the rows of every ``group`` into tiles; a group of one row has none.

    ``rows`` has group, key (a long, distinct in its group) and what is compared.
    The column ``load`` tells how much of a chunk a row takes (1 if not given)
    and ``most`` how much a chunk may hold on average.
    """
    groups = rows.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(F.sum(F.col(load) if load else F.lit(1)) / most).alias("chunks")
    )
    own = F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("chunks").cast("int") - 1),
        lambda other: F.struct(F.least("chunk", other).alias("first"), F.greatest("chunk", other).alias("second")),
    )
    return (
        rows.join(groups.where("members > 1"), "group")
        .withColumn("chunk", own)
        .withColumn("tile", F.explode(meets))
        .drop("members", "chunks")
    )


def linked_rows(tiled: DataFrame, similar: Similar) -> DataFrame:
    """Compare all rows that meet in a tile.

    ``tiled`` comes from ``tiles`` and has a column copies, how many rows of the
    caller each row stands for. Returns key, links (copies of the rows that it is
    similar to in this tile) and root, the smallest key that such links connect
    it to; rows without links are left out.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            place = batch["place"].to_numpy()
            starts = np.flatnonzero(np.diff(place)) + 1
            if waiting and waiting[-1]["place"].iloc[-1] != place[0]:
                yield _links(pd.concat(waiting), similar)
                waiting = []
            edges = [0, *starts.tolist(), len(batch)]
            found = []
            for a, b in zip(edges[:-1], edges[1:]):
                waiting.append(batch.iloc[a:b])
                if b < len(batch):
                    found.append(_links(pd.concat(waiting) if len(waiting) > 1 else waiting[0], similar))
                    waiting = []
            if found:
                yield pd.concat(found)
        if waiting:
            yield _links(pd.concat(waiting), similar)

    placed = tiled.withColumn("place", F.xxhash64("group", "tile")).withColumn("cross", F.expr("tile.first < tile.second"))
    return (
        placed.drop("group", "tile")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInPandas(compare, "key long, links long, root long")
    )


def _links(rows: pd.DataFrame, similar: Similar) -> pd.DataFrame:
    chunk = rows["chunk"].to_numpy()
    if rows["cross"].iloc[0]:
        left, right = rows[chunk == chunk.min()], rows[chunk == chunk.max()]
        if chunk.min() == chunk.max():
            return _linked([], [], [])
        found = similar(left, right)
    else:
        left = right = rows
        found = similar(rows, rows)
        np.fill_diagonal(found, False)
    keys, others = left["key"].to_numpy(), right["key"].to_numpy()
    root, other_root = keys.copy(), others.copy()
    far = np.iinfo(np.int64).max
    while True:
        nearer = np.minimum(root, np.where(found, other_root, far).min(axis=1, initial=far))
        other_nearer = np.minimum(other_root, np.where(found.T, nearer, far).min(axis=1, initial=far))
        if np.array_equal(nearer, root) and np.array_equal(other_nearer, other_root):
            break
        root, other_root = nearer, other_nearer
    links = found @ right["copies"].to_numpy()
    if left is right:
        linked = links > 0
        return _linked(keys[linked], links[linked], np.minimum(root, other_root)[linked])
    back = found.T @ left["copies"].to_numpy()
    links, root = np.concatenate([links, back]), np.concatenate([root, other_root])
    return _linked(np.concatenate([keys, others])[links > 0], links[links > 0], root[links > 0])


def _linked(key, links, root) -> pd.DataFrame:
    return pd.DataFrame({"key": np.array(key, np.int64), "links": np.array(links, np.int64), "root": np.array(root, np.int64)})


def connected(edges: DataFrame) -> DataFrame:
    """The smallest key that each key is connected to, for all keys with an edge.

    ``edges`` has key and root. Edges are turned towards the smallest neighbour,
    first by every key for its larger neighbours and then by every key for the
    smaller ones, until no edge changes; each round is written to the shared
    folder, so a lost executor costs no more than its own round.
    """
    toward = edges.where("key != root").select(
        F.greatest("key", "root").alias("key"), F.least("key", "root").alias("root")
    )
    toward, before = written_copy(toward.distinct(), "edges"), None
    while True:
        size = toward.agg(F.count("*"), F.sum(F.xxhash64("key", "root") % 1_000_003)).first()
        if size == before or not size[0]:
            return toward
        before = size
        both = toward.union(toward.select("root", "key"))
        least = both.groupBy("key").agg(F.min("root").alias("near")).select("key", F.least("key", "near").alias("least"))
        larger = (
            both.where("root > key").join(least, "key").select(F.col("root").alias("key"), F.col("least").alias("root"))
        )
        larger = larger.distinct()
        nearest = larger.groupBy("key").agg(F.min("root").alias("least"))
        smaller = larger.join(nearest, "key").select(F.col("root").alias("key"), F.col("least").alias("root"))
        turned = smaller.where("key != root").union(nearest.select("key", F.col("least").alias("root")))
        toward = written_copy(turned.distinct(), "edges")
