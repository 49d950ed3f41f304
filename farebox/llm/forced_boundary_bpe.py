"""Byte-level BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that stand next to each other inside no token of the
vocabulary can never end up in one token, so a text may be cut between them
with certainty. The pieces between such cuts are merged independently, all
pieces of a batch at once, and their tokens are put together again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.executors import share
from farebox.llm.words import BASE, HashIndex, mix, slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words within which byte-level BPE merges, as its vocabulary was trained.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_WORDS = 120_000
NO_MERGE = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)) * BASE)


class BytePairVocabulary:
    """A byte-level BPE vocabulary, read from a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        byte_of = byte_characters()
        ids = model["vocab"]
        size = max([*ids.values(), *(t["id"] for t in stored["added_tokens"])]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        for content, i in self.special.items():
            self.token_bytes[i] = content.encode()
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte_id = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.byte_id[byte] = ids[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges)))
        self.merged, self.ranks = merged, HashIndex(_pair_keys(left, right))
        self.joined = np.zeros((256, 256), bool)
        for token in ids:
            inside = np.array([byte_of[c] for c in token])
            self.joined[inside[:-1], inside[1:]] = True
        self.kept: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return _restored, (self.__dict__ | {"kept": {}},)

    def _merge(self, tokens: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within every piece, lowest rank first; ``piece`` numbers each token's piece."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while tokens.size:
            rank = np.full(tokens.size, NO_MERGE)
            near = np.flatnonzero(piece[:-1] == piece[1:])
            found = self.ranks.find(_pair_keys(tokens[near], tokens[near + 1]))
            rank[near[found >= 0]] = found[found >= 0]
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, tokens.size)))
            ended = lowest == NO_MERGE
            done.append((piece[ended], tokens[ended]))
            at = np.flatnonzero((rank == lowest) & ~ended)
            if at.size > 1:  # of pairs that overlap, as in "aaa", every other one from the left
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(at.size), 0))
                at = at[(np.arange(at.size) - run) % 2 == 0]
            tokens = tokens.copy()
            tokens[at] = self.merged[rank[at]]
            left = ~ended
            left[at + 1] = False
            tokens, piece = tokens[left], piece[left]
        pieces, ids = (np.concatenate(x) for x in zip(*done)) if done else (piece, tokens)
        order = np.argsort(pieces, kind="stable")
        return ids[order], pieces[order]

    def _learn(self, words: Sequence[str]) -> None:
        """Encode ``words`` and keep their tokens."""
        encoded = [w.encode() for w in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        word_end = np.cumsum([len(w) for w in encoded])
        cut = np.ones(data.size, bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[word_end[:-1]] = True
        ids, piece = self._merge(self.byte_id[data], np.cumsum(cut) - 1)
        first_piece = (np.cumsum(cut) - 1)[np.append(0, word_end[:-1])]
        starts = (np.searchsorted(piece, first_piece) * 4).tolist()
        packed = ids.astype("<u4").tobytes()
        for word, a, b in zip(words, starts, [*starts[1:], len(packed)]):
            self.kept[word] = packed[a:b]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The token ids of each text, packed as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for part in slices(texts):
            found = [self._words(text or "") for text in texts[part]]
            new = {w for words in found for w in words} - self.kept.keys()
            if len(self.kept) + len(new) > KEPT_WORDS:
                self.kept.clear()
                new = {w for words in found for w in words}
            for word in new & self.special.keys():
                self.kept[word] = np.array([self.special[word]], "<u4").tobytes()
            if plain := list(new - self.special.keys()):
                self._learn(plain)
            out += [b"".join(map(self.kept.__getitem__, words)) for words in found]
        return out

    def _words(self, text: str) -> list[str]:
        if not self.special_text or not self.special_text.search(text):
            return WORD.findall(text)
        parts = self.special_text.split(text)
        return reduce(lambda a, b: a + ([b] if b in self.special else WORD.findall(b)), parts, [])

    def decode(self, packed: Iterable[bytes | None]) -> list[str]:
        """The texts that token ids stand for; bytes that are no UTF-8 become replacement characters."""
        look_up = self.token_bytes.__getitem__
        return [
            b"".join(map(look_up, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in packed
        ]


def _restored(state: dict) -> BytePairVocabulary:
    vocabulary = BytePairVocabulary.__new__(BytePairVocabulary)
    vocabulary.__dict__.update(state)
    return vocabulary


class TokenCodec:
    """Encodes and decodes text columns with one vocabulary, which every executor gets once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        self.shared = share(spark, BytePairVocabulary(path))

    def encode(self, text: Column) -> Column:
        """Token ids of the whole text as packed 32-bit integers; a null text is an empty one."""
        shared = self.shared

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.encode(texts.to_pylist()), pa.binary())

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text that packed token ids stand for."""
        shared = self.shared

        @F.arrow_udf("string")
        def decoded(packed: pa.Array) -> pa.Array:
            return pa.array(shared.value.decode(packed.to_pylist()), pa.string())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ids and decoded, the text read back from them, encoding every text once."""
        shared = self.shared

        @F.arrow_udf("ids binary, decoded string")
        def both(texts: pa.Array) -> pa.Array:
            ids = shared.value.encode(texts.to_pylist())
            columns = [pa.array(ids, pa.binary()), pa.array(shared.value.decode(ids), pa.string())]
            return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        return both(text)


def tokenize_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """The columns doc_id and ids, the packed token ids of every row's whole ``text``."""
    codec = TokenCodec(documents.sparkSession, path)
    return documents.select("doc_id", codec.encode(F.col("text")).alias("ids"))


def token_digests(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Encode and decode the whole text of every document.

    Returns doc_id, n_tokens, ids_sha256 (of the packed ids) and decoded_sha256.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = TokenCodec(spark, path).round_trip(F.col("text"))
    return documents.select("doc_id", coded.alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
