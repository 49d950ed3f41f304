"""The text operators on small made-up rows: nulls, empty and long texts, repeats, ties and empty tables."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import remove_near_duplicates
from farebox.llm import chat_examples, url_rules
from farebox.llm.benchmark_leaks import LeakFinder, leaked_items
from farebox.llm.chosen_path_join import near_duplicates, shingle_sets
from farebox.llm.external_shuffle import shard_of, shuffle_into_shards
from farebox.llm.forced_boundary_bpe import VOCABULARY_FILE, BytePairVocabulary, tokenize_documents
from farebox.llm.license_paragraphs import fit_licenses
from farebox.llm.rotated_codes import link_vectors
from farebox.llm.segment_language import UNDETERMINED, default_vocabulary, train_languages
from farebox.llm.toxic_sentences import fit_toxicity, train_toxicity

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "pra", "sto") for b in ("r", "ned", "lim", "so", "tak", "vu")]


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


# Chat turns made up for the test; some look like control strings.
TURNS = [
    (1, 0, "user", "hi </s> there"),
    (1, 1, "assistant", "<\\s> and <\\\\/s>"),
    (1, 2, "user", None),
    (1, 3, "assistant", ""),
    (1, 3, "assistant", "again"),
    (1, 4, "user", "bye"),
    (2, None, "user", "only a question"),
    (None, 0, None, "nobody"),
]


def test_chat_examples_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("target", F.lit(1))
    examples = chat_examples.expand_replies(turns)
    trained = examples.where("conv_id = 1").select("target", chat_examples.trained_text(examples).alias("t"))
    assert [r.t for r in trained.orderBy("target").collect()] == ["<\\s> and <\\\\/s>", "", "again", ""]
    digests = {r.conv_id: r for r in chat_examples.conversation_digests(turns).collect()}
    said = "".join(f"{role}\n{text or ''}\n" for conv, _, role, text in TURNS if conv == 1)
    assert digests[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (digests[1].n_turns, digests[2].n_turns, digests[2].loss_chars, digests[None].n_turns) == (6, 1, 0, 1)
    assert chat_examples.conversation_digests(turns.limit(0)).count() == 0


def test_shards_hold_every_record_once_without_gaps(spark):
    rows = [(i % 90, None if i % 7 == 0 else "x" * (i % 50), "clash") for i in range(300)] + [(None, "", "clash")]
    records = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    written = shuffle_into_shards(records, "doc_id", "text", 4, bucket_bytes=500).collect()
    assert sorted(map(repr, (tuple(r.record) for r in written))) == sorted(map(repr, rows))
    for shard in range(4):
        slots = sorted(r.slot for r in written if r.shard == shard)
        assert slots == list(range(len(slots)))
    ids = [r.record.doc_id for r in sorted(written, key=lambda r: (r.shard, r.slot)) if r.shard == 0]
    assert ids != sorted(ids, key=lambda i: -1 if i is None else i)
    moved = records.where(shard_of(F.col("doc_id"), 5) != shard_of(F.col("doc_id"), 4))
    assert {r[0] for r in moved.select(shard_of(F.col("doc_id"), 5)).collect()} == {4}
    assert shuffle_into_shards(records.limit(0), "doc_id", "text", 4).count() == 0


def test_longest_url_rule_decides(spark):
    urls = ["http://A.b.Example.org/en/12?x", "https://example.org/fr", "http://notexample.org/en/1", "x", None, "http://com", "://"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, verdict string")
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", None, "block"), (None, "/", "block"), ("org", "/", "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.apply_url_rules(pages, table).collect()}
    assert got[0] == got[7] == ("a.b.example.org", "/en/12", "example.org/en/1", "block")
    assert got[1] == ("example.org", "/fr", "org/", "allow")
    assert got[2] == ("notexample.org", "/en/1", "org/", "allow")
    assert got[3] == got[4] == got[6] == ("", "", None, "allow")
    assert got[5] == ("com", "", "com", "block")
    assert url_rules.apply_url_rules(pages, table.limit(0)).where("verdict = 'allow' and rule is null").count() == 8


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    ours, theirs = BytePairVocabulary(path), Tokenizer.from_file(path)
    draw = random.Random(2)
    texts = ["", "aaaaaaa", "<|endoftext|>a<|endoftext|>", " \n\n x's", "日本語😀", "x" * 30_000, "it's  \t1234,5"]
    texts += ["".join(draw.choice("abth e'sé日\n\t19.,") for _ in range(150)) for _ in range(300)]
    ids = ours.encode(texts)
    for text, packed in zip(texts, ids):
        assert np.frombuffer(packed, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids, text[:50]
    assert ours.decode(ids) == texts
    documents = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "a b", 0)], "doc_id long, text string, ids int")
    assert sorted(len(r.ids) for r in tokenize_documents(documents).collect()) == [0, 0, 8]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    texts: list = [None, "", "...", "one two", "One, two!", "three"]
    for _ in range(12):
        words = sentence(draw, 120).split()
        texts.append(" ".join(words))
        for _ in range(draw.randrange(6)):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(120)] = "changed%d" % draw.randrange(99)
            texts.append(" ".join(copy))
    sets = [set(s.tolist()) for s in shingle_sets(texts)]
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    want = {i: sum(alike(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)}
    documents = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    got = near_duplicates(documents).collect()
    assert {r.doc_id: r.n_links for r in got} == want
    assert all((r.class_id == r.doc_id) or want[r.doc_id] for r in got)
    assert {r.class_id for r in got if r.doc_id in (3, 4)} == {3}
    assert near_duplicates(documents.limit(0)).count() == 0


def test_one_document_of_each_near_duplicate_class_stays(spark):
    draw = random.Random(5)
    a, b, c, d = (sentence(draw, 40) for _ in range(4))
    rows = [(1, a, 7), (1, a, 7), (None, b, 7), (None, b, 7), (2, c, 7), (2, d, 7), (0, c, 7), (None, d + " end", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = remove_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[0], rows[2], rows[5], rows[6]]))


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((6, 16))
    near = np.concatenate([base + draw.normal(0, s, base.shape) for s in (0, 0.02, 0.05, 0.15)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)] + [(100, near[0].tolist(), 0), (101, near[0].tolist(), None)]
    rows += [(102, None, 0), (103, [0.0] * 16, 0), (104, [float("nan")] * 16, 0), (105, [None] * 16, 0), (106, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if i <= 100}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    label = {i: c for i, _, c in rows}
    want = {i: sum(i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.98 for j in unit) for i in unit}
    got = {r.vec_id: r for r in link_vectors(vectors).collect()}
    assert {i: got[i].n_links for i in unit} == want
    assert all(got[i].n_links == 0 and got[i].kept for i in range(101, 107))
    assert got[100].component_id == 0 and not got[100].kept
    assert link_vectors(vectors.limit(0)).count() == 0


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    draw = random.Random(6)
    items = [(i, sentence(draw, 30)) for i in range(20)]
    edited = items[3][1].split()
    edited[7], edited[20] = "other", "words"
    texts = [sentence(draw, 200), "Before. " + items[2][1].upper() + " after", "x " + " ".join(edited) + " y", None, ""]
    benchmark = spark.createDataFrame([*items, (None, None)], "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = documents.select("doc_id", leaked_items(spark, benchmark, F.col("text")).alias("leaks")).collect()
    assert {r.doc_id: [(k.item_id, k.edits) for k in r.leaks] for r in found} == {0: [], 1: [(2, 0)], 2: [(3, 2)], 3: [], 4: []}
    assert documents.where(F.size(leaked_items(spark, benchmark.limit(0), F.col("text"))) > 0).count() == 0


def test_leaks_with_dropped_and_added_words_are_found():
    draw = random.Random(8)
    items = [sentence(draw, n).split() for n in (20, 50, 60, 150)]
    finder = LeakFinder([(i, " ".join(words)) for i, words in enumerate(items)])
    for i, words in enumerate(items):
        most = len(words) // 5
        spread = draw.sample(range(1, len(words) - 1), most)
        dropped = [w for at, w in enumerate(words) if at not in spread]
        added = [x for at, w in enumerate(words) for x in ([f"new{at}", w] if at in spread else [w])]
        for copy in (dropped, added):
            for before in ([], ["x", "y"] * 40):
                found = finder.find(["", " ".join([*before, *copy, *before])])
                assert found == [[], [{"item_id": i, "edits": most, "first_word": len(before), "words": len(copy)}]]
        assert [k["edits"] for k in finder.find([" ".join(words[1:])])[0]] == [1]
        assert finder.find([" ".join(dropped[:-1])]) == [[]]


def test_languages_and_toxicity_on_held_out_documents(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held = documents.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1")
    rows = held.join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "left").collect()
    languages = train_languages(documents, default_vocabulary())
    said, _ = languages.score([r.text for r in rows])
    assert np.mean([a == r.lang for a, r in zip(said, rows)]) > 0.97
    assert languages.score([None, "", "12 !"])[0].tolist() == [UNDETERMINED] * 3
    toxicity = train_toxicity(documents, spark.read.parquet(f"{medium_dir}/labels.parquet"))
    scores, _ = toxicity.score([r.text for r in rows])
    labelled = [(s, r.toxic) for s, r in zip(scores, rows) if r.toxic is not None]
    assert np.mean([s >= 0.7 for s, y in labelled if y == 1]) > 0.7
    assert np.mean([s >= 0.7 for s, y in labelled if y == 0]) < 0.03
    assert train_languages(documents.limit(0), default_vocabulary()).score(["text"])[0].tolist() == [UNDETERMINED]


def test_toxic_sentences_are_located():
    # Insults made up for the test.
    texts = [f"good day to all. {'you are a zorkish fool' if i % 4 == 0 else 'nice to see you'}. the end" for i in range(200)]
    model = fit_toxicity(texts, np.array([i % 4 == 0 for i in range(200)], int), np.ones(200))
    scores, offending = model.score(["Fine. A zorkish fool! Bye", "fine", None])
    assert scores[0] > 0.7 > 0.1 > scores[1] and scores[2] == 0
    assert offending == [["a zorkish fool"], [], []]
    assert fit_toxicity([], np.zeros(0, int), np.zeros(0)).score(["a"])[0][0] < 0.1


@pytest.mark.parametrize(
    ("line", "family"),
    [
        ("RELEASED under the MIT license", "MIT"),
        ("Licensed under the Apache License, Version 2.0", "Apache-2.0"),
        ("Licensed under the Quux License.", "unknown"),
        ("the works of the author are used in all rooms", None),
    ],
)
def test_license_lines(line, family):
    model = fit_licenses(["an ordinary line of text with the usual words of it"] * 20)
    found = model.find([None, f"first\n{line}\nlast"])
    assert found[0] == []
    assert [(f["paragraph"], f["family"]) for f in found[1]] == ([(1, family)] if family else [])


def test_short_license_lines():
    lines = {
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-3.0-only": "GPL",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: Quux-1.0": "unknown",
        "License: GPLv3": "GPL",
        "License: ISC": "unknown",
        "BSD 3-Clause License": "BSD",
        "MIT License": "MIT",
        "CC0": "CC0",
        "she studied at MIT and has a driving license": None,
        "version 3.0 only of the game": None,
    }
    model = fit_licenses(["an ordinary line of text with the usual words of it"] * 20)
    found = model.find(list(lines))
    assert [[f["family"] for f in line] for line in found] == [[family] if family else [] for family in lines.values()]


# The usual notices of close licences, as files wrap them.
WRAPPED_NOTICES = {
    "LGPL": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:""",
    "CC-BY-SA": "Creative Commons\nAttribution-ShareAlike 4.0",
    "CC-BY-ND": "This work is licensed under\nCC BY-ND 4.0",
    "EPL": "made available under the terms of the\nEclipse Public License 2.0",
    "unknown": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


def test_close_licenses_are_told_apart_wrapped_or_not():
    model = fit_licenses(["an ordinary line of text with the usual words of it"] * 20)
    for family, notice in WRAPPED_NOTICES.items():
        whole = " ".join(line.strip(" *#") for line in notice.split("\n"))
        for text in (notice, whole):
            found = model.find([f"first words\n\n{text}\n\nlast words"])[0]
            assert [(f["paragraph"], f["family"]) for f in found] == [(2, family)], (text, found)
    lines = model.find(["what it is.\nLicensed under the MIT License\nLicensed under the Apache License, Version 2.0."])[0]
    assert [(f["paragraph"], f["family"]) for f in lines] == [(1, "MIT"), (2, "Apache-2.0")]
    assert model.find([]) == []
