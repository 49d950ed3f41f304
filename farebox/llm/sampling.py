"""Bounded, repeatable samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == HELD_OUT_REMAINDER, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, key: str, most: int, seed: int = 7) -> tuple[DataFrame, dict]:
    """About ``most`` rows of every value of ``label``, or all where there are fewer.

    Rows are drawn by a seeded hash of ``key``, so the same rows come again.
    Returns them and, for each value, the share of its rows that was drawn.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    shares = {value: min(1.0, most / n) for value, n in counts.items()}
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    chosen = [(F.col(label) == F.lit(v)) & (drawn < round(share * 1_000_000)) for v, share in shares.items()]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False))), shares
