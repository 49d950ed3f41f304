"""SentencePiece encoding and decoding with vectorised merge rounds.

No piece holds a space after another character, so a text falls into words that
begin with their spaces, and no merge crosses a word's bounds. The symbols of
all new words of a batch lie in one flat array. Every round looks up the rank of
all neighbouring pairs, finds the lowest rank of every word, merges the leftmost
pairs of that rank in all words at once and closes the gaps. Words without a
pair left are done; their ids are kept for the next texts.

Merging equal pairs together gives what merging them one by one gives: a piece
was learned after the parts it is made of, so a merge brings up no better pair.
Only runs of spaces have a rank in common; of those, a word merges one at a time.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.executors import share
from farebox.llm.words import BASE, HashIndex, mix, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: A word with the spaces before it. Of more than 16 spaces, the first 16 become a piece of their own.
WORD = re.compile(f"{SPACE}{{16}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")
WHOLE_PIECE = re.compile(f"{SPACE}?[^{SPACE}]*|{SPACE}{{1,16}}")
KEPT_WORDS = 120_000
NO_PAIR = np.iinfo(np.int32).max

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(((left << 32) | right).astype(np.uint64) * BASE)


class PieceVocabulary:
    """The pieces and merges of a SentencePiece BPE model.

    The model must fall back to bytes for unknown characters, put a space before
    each text and leave texts as they are otherwise.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        first_byte = model.piece_to_id("<0x00>")
        if not model.is_byte(first_byte) or model.normalize("  ﬁ") != f"{SPACE * 3}ﬁ":
            raise ValueError(f"{path} changes texts or has no pieces for single bytes")
        pieces = [model.id_to_piece(i) for i in range(size)]
        merged = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if not all(map(WHOLE_PIECE.fullmatch, merged)):
            raise ValueError(f"{path} has pieces that reach over several words")
        self.piece_bytes = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if model.is_byte(i):
                self.piece_bytes[i] = bytes([i - first_byte])
            elif model.is_control(i):
                self.piece_bytes[i] = b""
        self.first_byte = first_byte
        self.symbol = np.full(0x110000, -1, np.int32)
        for piece, i in merged.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        # The better a piece's score, the lower its rank; pieces of one score share a rank.
        _, rank, pieces_of_rank = np.unique([-model.get_score(i) for i in merged.values()], return_inverse=True, return_counts=True)
        self.common = pieces_of_rank > 1
        rank = dict(zip(merged.values(), rank.tolist()))
        splits = ((merged.get(p[:k]), merged.get(p[k:]), i) for p, i in merged.items() for k in range(1, len(p)))
        left, right, whole = np.array([s for s in splits if None not in s], np.int64).T
        self.pairs, self.whole = HashIndex(pair_keys(left, right)), whole
        self.rank = np.array([*(rank[i] for i in whole.tolist()), NO_PAIR], np.int32)
        self.kept: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": {}}

    def _pairs_at(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The number of the pair that begins at each place, or -1 where the vocabulary has none."""
        after = np.minimum(at + 1, ids.size - 1)
        inside = (word[at] == word[after]) & (at != after)
        return np.where(inside, self.pairs.find(pair_keys(ids[at], ids[after])), -1)

    def _merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every word; ``word`` numbers each symbol's word, ascending."""
        done = []
        pair = self._pairs_at(ids, word, np.arange(ids.size))
        while ids.size:
            rank = self.rank[pair]
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, ids.size)))
            ended = lowest == NO_PAIR
            done.append((word[ended], ids[ended]))
            first = np.flatnonzero((rank == lowest) & ~ended)
            # Pairs that follow each other overlap: every other one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(first, prepend=-2) != 1, np.arange(first.size), 0))
            leftmost = np.diff(word[first], prepend=-1) != 0
            first = first[leftmost | ((np.arange(first.size) - run) % 2 == 0) & ~self.common[rank[first]]]
            ids[first] = self.whole[pair[first]]
            ended[first + 1] = True
            new = np.zeros(ids.size, bool)
            new[first] = True
            ids, word, pair, new = (x[~ended] for x in (ids, word, pair, new))
            # Only pairs with a new symbol have to be looked up again.
            new[:-1] |= new[1:]
            new = np.flatnonzero(new)
            pair[new] = self._pairs_at(ids, word, new)
        words, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(words, kind="stable")
        return ids[order], words[order]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and keep their ids."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids, word = self.symbol[codes].astype(np.int64), np.repeat(np.arange(len(words)), [len(w) for w in words])
        other = ids < 0
        if other.any():  # characters without a piece are spelt in bytes
            spelt = np.frombuffer(codes[other].tobytes().decode("utf-32-le").encode(), np.uint8)
            size = np.where(other, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
            ids, word, other = (np.repeat(x, size) for x in (ids, word, other))
            ids[other] = self.first_byte + spelt.astype(np.int64)
        ids, word = self._merge(ids, word)
        ends = (np.searchsorted(word, np.arange(len(words)), side="right") * 4).tolist()
        packed = ids.astype("<i4").tobytes()
        for w, a, b in zip(words, [0, *ends], ends):
            self.kept[w] = packed[a:b]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each whole text, packed as 32-bit integers; a null text is an empty one."""
        out: list[bytes] = []
        for part in slices(texts):
            found = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[part]]
            new = set(chain.from_iterable(found)) - self.kept.keys()
            if len(self.kept) + len(new) > KEPT_WORDS:
                self.kept.clear()
                new = set(chain.from_iterable(found))
            if new:
                self._learn(list(new))
            out += [b"".join(map(self.kept.__getitem__, words)) for words in found]
        return out

    def decode(self, texts: Iterable[Sequence[int] | None]) -> list[str]:
        """The texts that ids stand for, without the space put before them; a bad byte becomes U+FFFD."""
        look_up, space = self.piece_bytes.__getitem__, self.first_byte + ord(" ")
        joined = ((b"".join(map(look_up, ids)), ids[0] != space) if ids else (b"", False) for ids in texts)
        return [text[cut and text[:1] == b" " :].decode("utf-8", "each-byte") for text, cut in joined]


class PieceCodec:
    """Encodes and decodes text columns with one model, which every executor gets once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.shared = share(spark, PieceVocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def encode(self, text: Column) -> Column:
        """The ids of the whole text, an array of integers."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return id_lists(shared.value.encode(texts.to_pylist()))

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text that an array of ids stands for."""
        shared = self.shared

        @F.arrow_udf("string")
        def decoded(ids: pa.Array) -> pa.Array:
            return pa.array(shared.value.decode(ids.to_pylist()), pa.string())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ids and decoded, the text read back from them, encoding every text once."""
        shared = self.shared

        @F.arrow_udf("ids array<int>, decoded string")
        def both(texts: pa.Array) -> pa.Array:
            packed = shared.value.encode(texts.to_pylist())
            decoded = shared.value.decode(np.frombuffer(p, "<i4").tolist() for p in packed)
            return pa.StructArray.from_arrays([id_lists(packed), pa.array(decoded, pa.string())], ["ids", "decoded"])

        return both(text)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow array of lists."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def piece_digests(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Encode and decode the whole text of every document; a null text is an empty one.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas)
    and decoded_sha256. An empty table gives no rows, and further columns of the
    documents play no part.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = PieceCodec(spark, path).round_trip(F.col("text"))
    return documents.select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
