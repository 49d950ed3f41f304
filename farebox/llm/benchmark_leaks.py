"""Benchmark decontamination: find passages of benchmark items in documents, edits included.

An item is cut into one piece more than a copy of it may have edits, so every
copy holds at least one piece unchanged. Each place where a document has a piece
of an item is a candidate. The edit distance, in words, between the item and the
best-fitting stretch of the document around that place then decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.executors import share
from farebox.llm.words import BASE, HashIndex, mix, slices, split_words

#: Words of an item that may be changed, dropped or added in a copy of it.
EDIT_SHARE = 0.2
ITEMS_PER_BLOCK = 50_000
#: Candidates, and words of documents around them, that are compared at once.
CANDIDATES_AT_ONCE = 200_000
WORDS_AT_ONCE = 500_000
LEAK = "array<struct<item_id: long, edits: int, first_word: int, words: int>>"


def _runs(hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the runs of one word, of two and so on that start at each word."""
    runs = hashes
    for n in range(1, longest + 1):
        yield runs
        runs = mix(runs * BASE + np.append(hashes[n:], np.zeros(min(n, hashes.size), np.uint64)))


def best_stretches(items: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretch of each row of ``around`` that is closest to the same row of ``items``, in words.

    Returns the edit distance and where the stretch begins and ends. Of equally
    close ones it is the first, and of those the longest.
    """
    width = around.shape[1]
    # Edits and begin as one number, so that the smaller one is the better one.
    edit = width + 1
    passed = np.arange(width + 1) * edit
    row = np.tile(np.arange(width + 1), (items.shape[0], 1))
    for i in range(items.shape[1]):
        best = np.minimum(row[:, :-1] + (items[:, i, None] != around) * edit, row[:, 1:] + edit)
        row = np.concatenate([row[:, :1] + edit, best], axis=1)
        row = np.minimum.accumulate(row - passed, axis=1) + passed
    end = width - row[:, ::-1].argmin(axis=1)
    edits, begin = np.divmod(row[np.arange(row.shape[0]), end], edit)
    return edits, begin, end


def _numbered(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place of ``times`` as often as it says, and the repeats of a place numbered from 0."""
    place = np.repeat(np.arange(times.size), times)
    return place, np.arange(place.size) - (np.cumsum(times) - times)[place]


@dataclass
class Pieces:
    """The pieces of one length: ``item`` and ``offset`` of those with the same words stand together."""

    index: HashIndex
    first: np.ndarray
    times: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where the runs are pieces: the place, the item and the piece's offset in it."""
        key = self.index.find(runs)
        place = np.flatnonzero(key >= 0)
        key = key[place]
        block = np.cumsum(self.times[key]) // CANDIDATES_AT_ONCE
        for own in np.split(np.arange(key.size), np.flatnonzero(np.diff(block)) + 1):
            at, nth = _numbered(self.times[key[own]])
            piece = self.first[key[own]][at] + nth
            yield place[own][at], self.item[piece], self.offset[piece]


class LeakFinder:
    """Finds copies of the given items (id and text) in texts; items without words are in no text."""

    def __init__(self, items: Sequence[tuple[int, str | None]]):
        words = split_words([text for _, text in items])
        self.ids = [item_id for item_id, _ in items]
        self.words, self.bounds = words.hashes(), words.bounds()
        self.sizes = np.diff(self.bounds)
        edits = (self.sizes * EDIT_SHARE).astype(np.int64)
        length = self.sizes // (edits + 1)
        self.pieces = []
        for n, runs in enumerate(_runs(self.words, int(length.max(initial=0))), 1):
            own = np.flatnonzero(length == n)
            at, nth = _numbered(edits[own] + 1)
            item, offset = own[at], nth * n
            hashes = runs[self.bounds[item] + offset]
            order = np.argsort(hashes, kind="stable")
            keys, first, times = np.unique(hashes[order], return_index=True, return_counts=True)
            self.pieces.append(Pieces(HashIndex(keys), first, times, item[order], offset[order]))

    def find(self, texts: Sequence[str | None]) -> list[list[dict]]:
        """For each text, the items it holds: fewest edits, and of equal ones the first place."""
        parts = [split_words(texts[part]) for part in slices(texts)]
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(words.bounds()) for words in parts)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(words.hashes() for words in parts)])
        bounds, text_of = np.append(0, np.cumsum(sizes)), np.repeat(np.arange(sizes.size), sizes)
        leaks = [np.zeros((5, 0), np.int64)]
        for pieces, runs in zip(self.pieces, _runs(hashes, len(self.pieces))):
            for place, item, offset in pieces.candidates(runs):
                text, start = text_of[place], place - offset
                # The pieces of a copy without dropped or added words all lead to the same start.
                order = np.lexsort((start, item, text))
                new = np.diff([text[order], item[order], start[order]], prepend=-1).any(axis=0)
                leaks += self._confirmed(hashes, bounds, *(x[order[new]] for x in (text, item, start)))
        text, item, edits, begin, end = np.concatenate(leaks, axis=1)
        order = np.lexsort((-end, begin, edits, item, text))
        best = order[np.diff([text[order], item[order]], prepend=-1).any(axis=0)]
        found: list[list[dict]] = [[] for _ in texts]
        for t, i, n, a, b in zip(*(x[best].tolist() for x in (text, item, edits, begin, end))):
            found[t].append({"item_id": self.ids[i], "edits": n, "first_word": a, "words": b - a})
        return found

    def _confirmed(
        self, hashes: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, start: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Text, item, edits, begin and end of the copies among candidates that would start at ``start``."""
        for size in np.unique(self.sizes[item]).tolist():
            edits = int(size * EDIT_SHARE)
            same_size = np.flatnonzero(self.sizes[item] == size)
            most = max(1, WORDS_AT_ONCE // (size + 2 * edits))
            for own in np.split(same_size, range(most, same_size.size, most)):
                # Words dropped or added before the piece move the start, those after it the end.
                at = (start[own] - edits)[:, None] + np.arange(size + 2 * edits)
                low, high = bounds[text[own]], bounds[text[own] + 1]
                inside = (at >= low[:, None]) & (at < high[:, None])
                around = np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(0))
                words = self.words[self.bounds[item[own]][:, None] + np.arange(size)]
                needed, begin, end = best_stretches(words, around)
                begin, end = np.maximum(at[:, 0] + begin, low) - low, np.minimum(at[:, 0] + end, high) - low
                yield np.stack([text[own], item[own], needed, begin, end])[:, needed <= edits]


def leaked_items(spark: SparkSession, benchmark: DataFrame, text: Column) -> Column:
    """The items of ``benchmark`` (item_id, text) that a text holds, an array of ``LEAK``.

    A null text, and any text where the benchmark is empty, holds none. Items
    are sent to the executors in blocks of bounded size, so a benchmark may be
    of any size; each block looks through the whole text.
    """
    blocks = max(1, math.ceil(benchmark.count() / ITEMS_PER_BLOCK))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for i in range(blocks):
        rows = benchmark.where(block == i).select("item_id", "text").collect()
        found.append(_found_by(share(spark, LeakFinder([(r["item_id"], r["text"]) for r in rows])), text))
    return F.concat(*found)


def _found_by(finder: Broadcast, text: Column) -> Column:
    @F.pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series(finder.value.find(texts.tolist()), dtype=object)

    return leaks(text)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document.

    Returns doc_id, item_id, edits (words changed, dropped or added), first_word
    (place in the document, from 0) and words (length of the passage there).
    Clean documents have no row.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = leaked_items(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.col("text"))
    return documents.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
