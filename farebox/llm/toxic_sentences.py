"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic. A
logistic model scores every sentence by its words and the beginnings of its
words; the document's score is the noisy-or of its sentences' scores, the
chance that at least one of them is toxic. The model is fitted to the documents'
labels through that combination, and so learns which sentences offend.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.executors import share
from farebox.llm.sampling import held_out, sample_per_class
from farebox.llm.words import Words, slices, split_words, sums_by

FEATURE_BITS = 18
PREFIX_BYTES = (4, 6)
SAMPLE_PER_LABEL = 3000
TOXIC_FROM = 0.7
#: Standard deviations by which toxic texts must hold a feature more often than chance.
MIN_SURPLUS = 4.0

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


def _features(words: Words) -> np.ndarray:
    """For each word, the numbers of the word and of its first bytes."""
    hashes = [words.hashes()]
    hashes += [words.part_hash(words.start, np.minimum(words.start + n, words.end)) * np.uint64(2 * n + 1) for n in PREFIX_BYTES]
    return (np.stack(hashes, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _sentences(words: Words) -> np.ndarray:
    """Bounds of the sentences among the words; no sentence reaches over the end of a text."""
    ends = np.cumsum(_ENDS[words.data])[words.start]
    new = np.flatnonzero((np.diff(ends, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0))
    return np.append(new, words.start.size)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, list[list[str]]]:
        """The score of each text, and its sentences that are toxic by themselves."""
        scores, offending = [], []
        for part in slices(texts):
            words = split_words(texts[part])
            bounds = _sentences(words)
            z = self.bias + sums_by(self.weights[_features(words)].sum(axis=1), bounds)
            text_of = words.text[bounds[:-1]]
            odds = np.logaddexp(0, z)
            scores.append(-np.expm1(-np.bincount(text_of, odds, words.n_texts)))
            found: list[list[str]] = [[] for _ in range(words.n_texts)]
            for s in np.flatnonzero(z > 0):
                inside = slice(words.start[bounds[s]], words.end[bounds[s + 1] - 1])
                found[text_of[s]].append(words.data[inside].tobytes().decode())
            offending += found
        return np.concatenate(scores) if scores else np.zeros(0), offending


def fit_toxicity(texts: Sequence[str | None], toxic: np.ndarray, weight: np.ndarray, steps: int = 120) -> ToxicityModel:
    """Fit the sentence model to documents' labels (0 or 1), each counting ``weight`` times.

    Only features that toxic texts have clearly more often than chance are
    weighed; ordinary words then say nothing, however often they are repeated.
    Without labels of both kinds, all texts score alike and low.
    """
    size = 1 << FEATURE_BITS
    count, toxic_count = np.zeros(size), np.zeros(size)
    for part in slices(texts):
        words = split_words(texts[part])
        seen = np.unique(words.text[:, None] * size + _features(words))
        count += np.bincount(seen % size, minlength=size)
        toxic_count += np.bincount(seen % size, toxic[part][seen // size], minlength=size)
    prior = np.clip(toxic.mean() if toxic.size else 0, 0.01, 0.99)
    surplus = (toxic_count - count * prior) / np.sqrt(np.maximum(count, 1) * prior * (1 - prior))
    telling = (toxic_count >= 3) & (surplus > MIN_SURPLUS)

    # Each telling feature with its sentence, and each sentence with its text.
    features, sentences, owners, n_sentences = [], [], [], 0
    for part in slices(texts):
        words = split_words(texts[part])
        bounds, used = _sentences(words), _features(words)
        row, column = np.nonzero(telling[used])
        features.append(used[row, column])
        sentences.append(np.searchsorted(bounds, row, side="right") - 1 + n_sentences)
        owners.append(words.text[bounds[:-1]] + part.start)
        n_sentences += bounds.size - 1
    nothing = np.zeros(0, np.int64)
    names, feature = np.unique(np.concatenate([nothing, *features]), return_inverse=True)
    sentence, text_of = np.concatenate([nothing, *sentences]), np.concatenate([nothing, *owners])
    share = np.clip((weight * toxic).sum() / max(weight.sum(), 1e-9), 1e-4, 0.5)
    per_text = max(1.0, text_of.size / max(1, len(texts)))
    w = np.zeros(names.size + 1)
    w[-1] = np.log(share / per_text)
    weight = weight / max(weight.sum(), 1e-9)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1 if 0 < toxic.sum() < toxic.size else 1):
        z = w[-1] + np.bincount(sentence, w[feature], text_of.size)
        total = np.bincount(text_of, np.logaddexp(0, z), len(texts))
        pull = np.where(toxic == 1, -1 / np.clip(np.expm1(np.minimum(total, 50)), 1e-6, None), 1.0) * weight
        each = pull[text_of] / (1 + np.exp(-np.maximum(z, -50)))
        slope = np.append(np.bincount(feature, each[sentence], names.size), each.sum()) + 1e-6 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[names] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit the model on about ``most`` documents of each label.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic. A third of
    the documents is held out; rows without a label are not used. Each document
    drawn counts for all that it stands for, so scores keep to the true share
    of toxic documents.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    sample, shares = sample_per_class(usable, "toxic", "doc_id", most)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").collect()
    toxic = np.array([r["toxic"] for r in rows], dtype=np.int64)
    return fit_toxicity([r["text"] for r in rows], toxic, np.array([1 / shares[y] for y in toxic.tolist()]))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A struct of score (0 to 1) and the words of every offending sentence."""
    shared = share(spark, model)

    @F.pandas_udf("score double, offending array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        scores, offending = shared.value.score(texts.tolist())
        return pd.DataFrame({"score": scores, "offending": offending})

    return scored(text)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the whole text of every document.

    Returns doc_id, held_out (not used for training), score, predicted (1 from
    a score of 0.7) and offending, the sentences that are toxic by themselves.
    A text that is null or has no words scores 0.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = toxicity(spark, model, F.col("text"))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.offending",
    )
