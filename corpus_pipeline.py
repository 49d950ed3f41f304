"""Turns a folder of documents into tokens for language-model training.

Each stage takes what the one before it kept and is written as Parquet before
the next one starts, so a lost executor never costs more than its own stage.
Rows may repeat and any column may be null; an empty table stays empty, and
further columns of the documents are passed on as they are.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small, written_copy
from farebox.llm.benchmark_leaks import leaked_items
from farebox.llm.chosen_path_join import near_duplicates
from farebox.llm.forced_boundary_bpe import tokenize_documents
from farebox.llm.segment_language import UNDETERMINED, default_vocabulary, language, train_languages
from farebox.llm.toxic_sentences import TOXIC_FROM, toxicity, train_toxicity


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Collection[str] | None = None) -> DataFrame:
    """Keep the documents whose text is in one of the languages ``keep``, by default in any that can be told.

    A text without a letter is in none. Documents without a ``lang`` get the one
    that was found. Without labels to learn languages from, all documents stay.
    """
    model = train_languages(docs, default_vocabulary())
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("document"), language(spark, model, F.col("text"))["lang"].alias("found"))
    found = found.where(F.col("found").isin(*keep) if keep is not None else F.col("found") != UNDETERMINED)
    columns = {c: F.col("document")[c] for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], "found")
    return found.select([column.alias(name) for name, column in columns.items()])


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(spark, model, F.col("text"))["score"] < TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every class of near duplicates, keep one document: the one with the smallest id.

    Ids may repeat or be null, so rows are told apart by a number of their own,
    written with them so that every pass sees the same one.
    """
    rows = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    rows = written_copy(rows, "numbered-documents")
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row")
    classes = near_duplicates(rows.select(place.alias("doc_id"), "document.text"))
    copies = classes.where("doc_id != class_id").select("doc_id.row")
    return rows.join(broadcast_if_small(copies), "row", "left_anti").select("document.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaks = leaked_items(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.col("text"))
    return docs.where(F.size(leaks) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left: doc_id and ids, packed 32-bit integers."""
    return tokenize_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
