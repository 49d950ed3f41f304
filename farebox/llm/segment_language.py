"""Language ID by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; its likelihood in a language is the
sum over all of them, which a forward pass finds in one sweep. The same sums
yield the expected piece counts that the probabilities are learned from.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.executors import share
from farebox.llm.sampling import held_out, sample_per_class
from farebox.llm.words import HashIndex, Words, find_words, slices, split_words, sums_by

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Chances of words of up to this many bytes can be multiplied without becoming 0; those of longer ones are added as logarithms.
SHORT_BYTES = 32
#: Entries of a table of long words that are worked on at once.
TABLE_ENTRIES = 4096
SAMPLE_PER_LANGUAGE = 400
SLICE_CHARS = 400_000

_LETTER = re.compile(r"[^\W\d_]")


def read_pieces(vocabulary: str) -> list[bytes]:
    """The word pieces in a file of base64 tokens and ranks, all without spaces and capitals, and every single byte."""
    with open(vocabulary, "rb") as lines:
        tokens = {base64.b64decode(line.split()[0]).strip(b" ") for line in lines if line.strip()}
    single = {bytes([b]) for b in range(256)}
    word = re.compile(rb"[a-z0-9\x80-\xff]{2,}")
    return sorted(single | {t for t in tokens if word.fullmatch(t)})


def piece_index(pieces: Sequence[bytes]) -> HashIndex:
    table = find_words(pieces)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    return HashIndex(table.part_hash(ends - [len(p) for p in pieces], ends))


def _distinct(words: Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct stretches of words, longest first: where they start, their length, and which one each given one is."""
    _, first, which = np.unique(words.part_hash(start, end), return_index=True, return_inverse=True)
    order = np.argsort(start[first] - end[first], kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(order.size)
    return start[first][order], (end - start)[first][order], place[which]


def _short_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all words; those over ``SHORT_BYTES`` are cut into parts, each beginning with a character."""
    pieces = -(-(words.end - words.start) // SHORT_BYTES)
    word = np.repeat(np.arange(pieces.size), pieces)
    nth = np.arange(word.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = words.start[word] + nth * SHORT_BYTES
    for _ in range(3):
        start -= (nth > 0) & (words.data[start] & 0xC0 == 0x80)
    return start, np.where(np.append(nth[1:], 0) > 0, np.append(start[1:], 0), words.end[word])


def _lattice(words: Words, start: np.ndarray, length: np.ndarray, index: HashIndex) -> Iterator[tuple]:
    """For every end and size of a piece: both, and the piece that each stretch has there (-1: none)."""
    for end, size, hashes in words.hashes_inside(start, length, int(length.max(initial=0))):
        yield end, size, index.find(hashes)


@dataclass
class LanguageModel:
    languages: list[str]
    index: HashIndex
    #: A row for each piece, a column for each language; one more row of zeros.
    chances: np.ndarray
    #: The lengths that pieces have, in bytes.
    sizes: np.ndarray

    def log_likelihood(self, words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Logarithms of the sums over all segmentations of words, longest first; a column for each language."""
        n_long = int(np.searchsorted(-length, -SHORT_BYTES, side="left"))
        groups = [slice(i, min(i + TABLE_ENTRIES // 4, n_long)) for i in range(0, n_long, TABLE_ENTRIES // 4)]
        long = [self._add_logarithms(words, start[group], length[group]) for group in groups]
        return np.concatenate([*long, np.log(self._multiply(words, start[n_long:], length[n_long:]))])

    def _multiply(self, words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The sums over all segmentations of short words."""
        whole = np.ones((start.size, len(self.languages)))
        sums = [whole.copy()]
        for end, size, piece in _lattice(words, start, length, self.index):
            before = sums[end - size]
            if size == 1:  # every byte is a piece
                sums.append(before[: piece.size] * self.chances.take(piece, axis=0))
            else:
                known = np.flatnonzero(piece >= 0)
                sums[end][known] += before.take(known, axis=0) * self.chances.take(piece[known], axis=0)
            if size == end:
                whole[: piece.size] = sums[end]
        return whole

    def _add_logarithms(self, words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Logarithms of the sums over all segmentations of words of any length.

        A piece reaches back a bounded way, so only that many prefix sums are held.
        """
        with np.errstate(divide="ignore"):
            chances = np.log(self.chances)
        sums = np.full((self.sizes.max() + 1, start.size, len(self.languages)), -np.inf)
        sums[0] = 0
        whole = np.zeros(sums.shape[1:])
        done, longest = 0, int(length.max(initial=0))
        while done < longest:
            reach = int(np.searchsorted(-length, -done, side="left"))
            ends = np.arange(done + 1, min(done + max(TABLE_ENTRIES // reach, 1), longest) + 1)
            to = start[:reach] + np.minimum(ends[:, None, None], length[:reach])
            since = to - self.sizes[:, None]
            inside = since >= start[:reach]
            pieces = np.full(inside.shape, -1)
            pieces[inside] = self.index.find(words.part_hash(since[inside], np.broadcast_to(to, inside.shape)[inside]))
            for end, piece in zip(ends, pieces):
                reach = int(np.searchsorted(-length, -end, side="right"))
                ways = sums[(end - self.sizes) % len(sums), :reach] + chances[piece[:, :reach]]
                most = ways.max(axis=0)
                whole[:reach] = sums[end % len(sums), :reach] = most + np.log(np.exp(ways - most).sum(axis=0))
            done = int(ends[-1])
        return whole

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, and its probability among all."""
        best, score = [np.zeros(0, object)], [np.zeros(0)]
        names = np.array([*self.languages, UNDETERMINED], object)
        for part in slices(texts, SLICE_CHARS):
            words = split_words(texts[part])
            start, length, which = _distinct(words, words.start, words.end)
            total = sums_by(self.log_likelihood(words, start, length)[which], words.bounds())
            total -= total.max(axis=1, keepdims=True, initial=-np.inf) if self.languages else 0
            share = np.exp(total)
            lettered = np.array([bool(t and self.languages and _LETTER.search(t)) for t in texts[part]], bool)
            top = total.argmax(axis=1) if self.languages else np.zeros(words.n_texts, np.int64)
            best.append(names[np.where(lettered, top, -1)])
            score.append(np.where(lettered, 1 / np.maximum(share.sum(axis=1), 1), 0.0))
        return np.concatenate(best), np.concatenate(score)


def fit_language(texts: Sequence[str | None], pieces: Sequence[bytes], index: HashIndex, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of one language, by expectation maximisation over all segmentations of its words.

    Long words are learned from in parts; they are scored whole.
    """
    words = split_words(texts)
    start, length, which = _distinct(words, *_short_parts(words))
    times = np.bincount(which, minlength=start.size)
    lattice = [(end, size, piece.astype(np.int32)) for end, size, piece in _lattice(words, start, length, index)]
    chances = np.full(len(pieces) + 1, 1 / len(pieces))
    chances[-1] = 0
    last = np.arange(start.size)
    for _ in range(rounds):
        before = np.zeros((int(length.max(initial=0)) + 1, start.size))
        before[0] = 1
        for end, size, piece in lattice:
            before[end, : piece.size] += before[end - size, : piece.size] * chances[piece]
        whole = np.maximum(before[length, last], 1e-300)
        after = np.zeros_like(before)
        after[length, last] = times / whole
        counts = np.full(len(pieces) + 1, 0.01)
        for end, size, piece in reversed(lattice):
            reached = after[end, : piece.size] * chances[piece]
            counts += np.bincount(piece % (len(pieces) + 1), reached * before[end - size, : piece.size], len(pieces) + 1)
            after[end - size, : piece.size] += reached
        counts[-1] = 0
        chances = counts / counts.sum()
    return chances


def train_languages(documents: DataFrame, vocabulary: str, most: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn every value of ``lang`` from about ``most`` of its documents.

    ``documents`` has doc_id, text and lang. A third of the documents is held
    out. Without any labelled text the model calls every text undetermined.
    """
    usable = documents.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    sample, shares = sample_per_class(usable, "lang", "doc_id", most)
    texts: dict[str, list[str]] = {language: [] for language in sorted(shares)}
    for row in sample.select("lang", "text").collect():
        texts[row["lang"]].append(row["text"])
    pieces = read_pieces(vocabulary)
    index = piece_index(pieces)
    learned = [fit_language(t, pieces, index) for t in texts.values()]
    chances = np.stack(learned, axis=1) if learned else np.zeros((len(pieces) + 1, 0))
    return LanguageModel(list(texts), index, chances, np.unique([len(piece) for piece in pieces]))


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of lang and score for a text; ``und`` and 0 if it is null or has no letter."""
    shared = share(spark, model)

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        lang, score = shared.value.score(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    return identified(text)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_languages(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predict the language of the whole text of every document.

    Returns doc_id, held_out (not used for training), lang_pred and score.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_languages(documents, vocabulary or default_vocabulary())
    found = language(spark, model, F.col("text"))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
