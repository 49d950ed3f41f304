"""Spelling variants, SentencePiece ids and source divergence against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from farebox.llm import segment_language as languages
from farebox.llm import source_divergence as divergence
from farebox.llm import spelling_variants as spelling
from farebox.llm.piece_codec import MODEL_FILE, PieceCodec, PieceVocabulary, piece_digests
from farebox.llm.words import split_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_piece_ids_equal_the_library(model, vocabulary):
    draw = random.Random(5)
    pieces = [model.id_to_piece(i) for i in range(259, 32000)]
    texts = ["", "▁x", "\x00a", "<s>x</s>", "<0x41>", "aaaaaaa", "x" * 30_000, "日本語" * 3000, "a b ﬁ 😀\n\t"]
    texts += [" " * n + "ab" * (n % 2) + " " * (n // 3) for n in range(1, 120)]
    texts += ["".join(draw.choice(pieces) for _ in range(40)) for _ in range(500)]
    texts += ["".join(draw.choice("aeinrstho  hé日\n😀") for _ in range(150)) for _ in range(500)]
    ids = [np.frombuffer(p, "<i4").tolist() for p in vocabulary.encode(texts)]
    assert ids == [model.encode(t) for t in texts]
    assert vocabulary.decode(ids) == [model.decode(i) for i in ids]


def test_any_ids_decode_as_in_the_library(model, vocabulary):
    draw = random.Random(6)
    ids = [[draw.randrange(3, 259) for _ in range(6)] + [draw.randrange(3, 32000) for _ in range(5)] for _ in range(500)]
    assert vocabulary.decode([*ids, None, []]) == [*map(model.decode, ids), "", ""]


def test_piece_digests_of_odd_documents(spark, model, tmp_path):
    texts = [None, "", "  two  spaces ", "again", "again", "ünï " * 2000]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in piece_digests(spark, str(tmp_path)).collect()}
    for doc_id, text, _ in rows:
        ids = model.encode(text or "")
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()
    codec = PieceCodec(spark)
    assert documents.where(codec.decode(codec.encode(F.col("text"))) != F.coalesce("text", F.lit(""))).count() == 0
    assert documents.limit(0).select(codec.encode(F.col("text"))).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)
    monkeypatch.setattr(spelling, "BOX_WORDS", 4)
    draw = random.Random(7)
    base = ["".join(draw.choice("abcdeéß") for _ in range(draw.randrange(6, 9))) for _ in range(60)]
    words = {w: draw.randrange(5, 2000) for w in base}
    for w in base * 4:
        i = draw.randrange(len(w))
        words.setdefault(w[:i] + draw.choice(["", "a", "b", w[i] + "c"]) + w[i + 1 :], draw.randrange(5, 60))
    words |= {"ab" * 2000: 7, "ab" * 1999 + "b": 50, "日本語日本語": 5, "日本語日本誤": 30}
    want = {}
    for w, n in words.items():
        near = [x for x in words if one_edit_apart(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        want[w] = [best if best and words[best] >= 5 * n else None, n, len(near)]
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: r for r in spelling.group_variants(table).collect()}
    assert {w: [r.form, r.n, r.n_near] for w, r in got.items()} == want
    for word, row in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert (row.root, row.form_n) == (root, words.get(row.form))
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = ["Straße STRASSE ÉCOLEs Écoles", None, "", "short word1234567 abcdefΩghijkl", "Écoles"]
    documents = spark.createDataFrame([(1, t, "clash") for t in texts], "doc_id long, text string, word string")
    counted = {r.word: r.n for r in spelling.count_words(spelling.latin_words(documents), least_count=1).collect()}
    assert counted == {"straße": 1, "strasse": 1, "Écoles": 3, "abcdef": 1, "ghijkl": 1}


def expected_divergence(rows: list[tuple], least: int, listed: int) -> Counter:
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found: Counter = Counter()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        share = lambda n: {t: 1 + 10**9 * (n[t] + 5) // (sum(n[k] for k in kept) + 5 * len(kept)) for t in kept}
        sources = [s for at, s in used if at == lang]
        p, whole = {s: share(used[lang, s]) for s in sources}, share(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - p[s][t], t.encode()) for t in kept if used[lang, s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                found.update((lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1))
    return found


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 50)
    monkeypatch.setattr(divergence, "CELLS", 20)
    draw = random.Random(8)
    words = ["Alpha", "beta", "GAMMA", "delta", "été", "日本", "x1y", "rare"]
    sources = ["a", "b", "c", "É", None]
    rows = [
        (draw.choice(["en", "fr"]), source, " ".join(draw.choices(words, [9, 8, 5, 3, 2, 2, 1, 0.1], k=draw.randrange(30))), 1)
        for source in draw.choices(sources, [30, 5, 3, 2, 1], k=150)
    ]
    rows += [(None, "a", "alone", 1), ("de", "a", None, 1), ("de", "b", "", 1), ("en", "silent", "123", 1), ("en", "a", "beta " * 9000, 1)]
    documents = spark.createDataFrame(rows * 2, "lang string, source string, text string, term int")
    got = Counter(tuple(r) for r in divergence.source_divergence(documents, least_documents=12, listed=4).collect())
    assert got == expected_divergence(rows * 2, 12, 4)
    assert ("de", "a", "pair", "b", 0, 1) in got
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def all_segmentations(word: bytes, chances: dict[bytes, Fraction]) -> Fraction:
    """The sum, over all ways to cut ``word`` into pieces, of the product of their chances."""
    sums = [Fraction(1)]
    for end in range(1, len(word) + 1):
        sums.append(sum((sums[i] * chances[word[i:end]] for i in range(end) if word[i:end] in chances), Fraction(0)))
    return sums[-1]


def test_language_likelihood_sums_all_segmentations():
    draw = random.Random(9)
    pieces = languages.read_pieces(languages.default_vocabulary())
    assert max(map(len, pieces)) > languages.SHORT_BYTES
    chances = np.array([[draw.random() / 1000 for _ in range(2)] for _ in pieces] + [[0, 0]])
    model = languages.LanguageModel(["a", "b"], languages.piece_index(pieces), chances, np.unique([len(p) for p in pieces]))
    letters = ["theandingtionschaft", "последовательности", "日本語中文的是", "éàüñ", "a"]
    words = ["".join(draw.choice(some) for _ in range(n)) for n in range(1, 61) for some in letters]
    words = [w.encode()[:60].decode(errors="ignore") or "x" for w in words] + ["internationalization" * 6, "-" * 9 + "a" * 300]
    found = split_words(words)
    start, length, which = languages._distinct(found, found.start, found.end)
    got = model.log_likelihood(found, start, length)[which]
    for language in range(2):
        known = {piece: Fraction(chance) for piece, chance in zip(pieces, chances[:, language])}
        for word, value in zip(words, got[:, language]):
            whole = all_segmentations(word.strip("-").encode(), known)
            assert value == pytest.approx(math.log(whole.numerator) - math.log(whole.denominator), rel=1e-9), word


def test_documents_keep_their_language_and_get_missing_ones(spark):
    said = {"en": "the house and the garden of the king", "de": "das haus und der garten des königs"}
    rows = [(i, said[lang], lang) for i in range(40) for lang in said] + [(90, said["de"], None), (91, "12", "de"), (91, None, None)]
    documents = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string")
    kept = identify_language(spark, documents, "")
    assert kept.columns == documents.columns
    assert Counter(map(tuple, kept.collect())) == Counter([*rows[:80], (90, said["de"], "de")] * 2)
    assert {r.lang for r in identify_language(spark, documents, "", keep=["de"]).collect()} == {"de"}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (2, "123", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert identify_language(spark, documents, "").count() == 3
    assert identify_language(spark, documents.limit(0), "").count() == 0
