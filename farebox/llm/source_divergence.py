"""How far the sources of each language differ in the words that they use.

Tasks index documents in a single pass: each keeps counts of the terms of its
documents in memory until a block is full, then writes the block out as a run
that is sorted by term. Spark deals the runs out to shards by a hash of language
and term, merges each shard's sorted runs, and sums them up to one frequency per
language, term and source.

The difference of two sources is first taken as if they shared no term, which
needs only the number of terms per count. The terms that they do share then
correct it, one term after the other.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small, written_copy
from farebox.llm.executors import ship_library

#: Letters, and all characters beyond ASCII, in UTF-8 with A-Z in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Entries that a block holds before it is written out.
BLOCK_ENTRIES = 300_000
#: Cells of the table of terms and sources that is compared at once.
CELLS = 400_000

#: Probabilities are whole numbers of billionths, so sums are exact in any order.
SCALE = 1_000_000_000
SMOOTHING = 5
LEAST_DOCUMENTS = 30
LISTED_TERMS = 50

RUN = "lang string, source string, term binary, n long, documents long"


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index documents (lang, source, text in UTF-8) into runs sorted by term.

    A row holds how often a source uses a term and in how many documents. Each
    group also has a row with an empty term, so groups without terms are known.
    """
    block: dict = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = TERM.findall(text.lower())
            n, documents = block[lang, source]
            n.update(terms)
            documents.update({b"", *terms})
        if sum(len(documents) for _, documents in block.values()) >= BLOCK_ENTRIES:
            yield from sorted_runs(block)
            block.clear()
    yield from sorted_runs(block)


def sorted_runs(block: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, documents) in block.items():
        terms = sorted(documents)
        counts = [pa.array(list(map(counter.__getitem__, terms)), pa.int64()) for counter in (n, documents)]
        columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()), *counts]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def term_frequencies(documents: DataFrame) -> DataFrame:
    """How often each source of each language uses each term (n), and in how many documents.

    Null text, language and source count as empty ones. The term is empty in one
    row of every group of language and source.
    """
    ship_library(documents.sparkSession)
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    read = documents.select(*filled).withColumn("text", F.col("text").cast("binary"))
    runs = read.mapInArrow(index_blocks, RUN).withColumn("term", F.col("term").cast("string"))
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def smoothed(n: Column, total: Column, terms: Column) -> Column:
    """The probability of a term that occurs ``n`` times, in billionths, rounded down, plus one."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(n + SMOOTHING) * SCALE, wide(total + SMOOTHING * terms)) + 1


def shared_corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What terms that two sources share change in the difference taken without them.

    A row of the input is a term with the numbers of the sources that use it,
    their probabilities ``p`` and what they would be without the term (``absent``).
    """
    for batch in batches:
        for lang, terms in batch.groupby("lang"):
            widest = max(map(len, terms["sources"]))
            step = max(1, CELLS // widest)
            for first in range(0, len(terms), step):
                yield correct_block(lang, terms.iloc[first : first + step])


def correct_block(lang: str, terms: pd.DataFrame) -> pd.DataFrame:
    row = np.repeat(np.arange(len(terms)), [len(s) for s in terms["sources"]])
    flat = lambda name: np.concatenate(terms[name].to_numpy())
    sources, column = np.unique(flat("sources"), return_inverse=True)
    used = np.zeros((sources.size, len(terms)), bool)
    p = np.zeros(used.shape, np.int64)
    absent = np.zeros(sources.size, np.int64)
    used[column, row], p[column, row], absent[column] = True, flat("p"), flat("absent")
    parts = []
    for a in range(sources.size - 1):
        at = np.flatnonzero(used[a])
        mine, theirs, rest = p[a, at], p[a + 1 :, at], absent[a + 1 :, None]
        change = abs(mine - theirs) - abs(mine - rest) - abs(theirs - absent[a]) + abs(absent[a] - rest)
        value = (change * used[a + 1 :, at]).sum(1)
        parts.append(pd.DataFrame({"lang": lang, "a_number": sources[a], "b_number": sources[a + 1 :], "value": value}))
    return pd.concat(parts)


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Compare the sources of every language by the terms in at least ``least_documents`` of its documents.

    Part ``pair`` gives, for every other source of the language, the summed
    difference of all term probabilities; part ``term`` the ``listed`` terms that
    a source uses most beyond their share in the language. Both are ranked, ties
    by name. A language without such terms has pairs that differ by 0 and no
    terms; a language with one source has no pairs; an empty table gives no rows.
    """
    found = written_copy(term_frequencies(documents), "term-frequencies")
    in_language = found.where("term != ''").groupBy("lang", "term").agg(
        F.sum("n").alias("n_lang"), F.sum("documents").alias("documents")
    )
    kept = in_language.where(F.col("documents") >= least_documents).drop("documents")
    counts = written_copy(found.drop("documents").join(kept, ["lang", "term"]).where("n > 0"), "kept-terms")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = counts.groupBy("lang", "source").agg(F.count("*").alias("used"), F.sum("n").alias("total"))
    numbers = Window.partitionBy("lang").orderBy("source")
    groups = (
        found.where("term = ''").select("lang", "source", F.row_number().over(numbers).alias("number"))
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .fillna(0, ["used", "total", "terms", "total_lang"])
        .withColumn("absent", F.when(F.col("terms") > 0, smoothed(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0))
    )
    groups = written_copy(groups, "source-groups")
    place = broadcast_if_small(groups)
    rated = counts.join(place, ["lang", "source"]).withColumn("p", smoothed(F.col("n"), F.col("total"), F.col("terms")))

    pairs = ranked(source_pairs(groups, rated), "pair")
    over = rated.withColumn("q", smoothed(F.col("n_lang"), F.col("total_lang"), F.col("terms"))).where("p > q")
    terms = over.select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return pairs.unionByName(ranked(terms, "term").where(F.col("rank") <= listed))


def ranked(items: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)


def source_pairs(groups: DataFrame, rated: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language, in both directions."""
    side = lambda name: groups.select("lang", *[F.col(c).alias(f"{name}_{c}") for c in ("source", "number", "used", "absent", "terms")])
    both = broadcast_if_small(side("a").join(side("b"), "lang").where("a_number != b_number"))
    # Terms of one source against their probability in another that lacks them.
    alike = rated.groupBy("lang", F.col("number").alias("a_number"), "p").agg(F.count("*").alias("n"))
    apart = F.sum(F.col("n") * F.abs(F.col("p") - F.col("b_absent"))).alias("value")
    alone = alike.join(both, ["lang", "a_number"]).groupBy("lang", "a_number", "b_number").agg(apart)
    by_term = rated.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p", "absent")).alias("by"))
    by_term = by_term.where(F.size("by") > 1).select("lang", F.col("by.number").alias("sources"), "by.p", "by.absent")
    shared = by_term.mapInPandas(shared_corrections, "lang string, a_number int, b_number int, value long")
    turned = lambda rows: rows.select("lang", F.col("b_number").alias("a_number"), F.col("a_number").alias("b_number"), "value")
    changes = alone.union(turned(alone)).union(shared).union(turned(shared))
    changes = changes.groupBy("lang", "a_number", "b_number").agg(F.sum("value").alias("change"))
    unused = (F.col("a_terms") - F.col("a_used") - F.col("b_used")) * F.abs(F.col("a_absent") - F.col("b_absent"))
    return both.join(changes, ["lang", "a_number", "b_number"], "left").select(
        "lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"),
        (unused + F.coalesce("change", F.lit(0))).alias("value"),
    )


def document_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
