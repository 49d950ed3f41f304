"""License scan with a trained paragraph classifier.

A logistic regression over sparse word n-grams tells licence families apart. It
is trained on the families' usual notices, each cut and changed in many ways,
on notices that name no known licence, and on ordinary paragraphs. Its
probabilities are calibrated on variants it was not trained on. A family that
is unsure, or that no notice of its own confirms, is reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.executors import share
from farebox.llm.words import BASE, HashIndex, Words, mix, slices, split_words, sums_by

# What the GNU licences are called between "GNU" and "General Public License", and the usual notice.
GNU_NAMES = {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}
GNU_NOTICES = (
    "This work is licensed under the GNU {}General Public License, version 3.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {}General Public License for more details.",
    "You should have received a copy of the GNU {}General Public License along with this program.",
)
# Names of the Creative Commons licences, and the usual notices.
CREATIVE_COMMONS_NAMES = {
    "CC-BY": "Attribution",
    "CC-BY-SA": "Attribution-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NOTICES = (
    "This work is licensed under a Creative Commons {} 4.0 International License.",
    "Creative Commons {} 4.0",
)
# Notices by which works commonly name their licence.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    **{
        family: (f"Licensed under {family.replace('-', ' ', 1)} 4.0.", *(text.format(name) for text in CREATIVE_COMMONS_NOTICES))
        for family, name in CREATIVE_COMMONS_NAMES.items()
    },
    "CC0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License 2.0",
    ),
    **{family: tuple(text.format(name) for text in GNU_NOTICES) for family, name in GNU_NAMES.items()},
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "all-rights-reserved": ("All rights reserved.", "Copyright by the author. All rights reserved."),
}
# Words that tell close licences apart: a notice with the first word confirms only paragraphs with the same others.
DECIDING_WORDS = {
    "gnu": ("lesser", "affero"),
    "creative": ("noncommercial", "noderivatives", "sharealike"),
    "cc": ("nc", "nd", "sa"),
}
# Notices of no known licence; the blank takes a made-up name.
OTHER_NOTICES = (
    "Licensed under the {} License.",
    "This work is licensed under the {} license, version 1.",
    "Released under the terms of the {} public license.",
    "Use of this work is governed by the {} license.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
)
# Names of licences in tags, titles and lists.
SHORT_NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache-2.0", "Apache 2.0"),
    "BSD": ("BSD", "BSD-2-Clause", "BSD-3-Clause"),
    **{family: (f"{family}-4.0",) for family in CREATIVE_COMMONS_NAMES},
    "CC0": ("CC0", "CC0-1.0"),
    "EPL": ("EPL", "EPL-2.0"),
    **{
        family: tuple(family + form for form in ("", "v2", "v3", "-2.0-only", "-2.0-or-later", "-3.0-only", "-3.0-or-later"))
        for family in GNU_NAMES
    },
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0", "Mozilla Public License 2.0"),
}
SHORT_FORMS = ("SPDX-License-Identifier: {}", "License: {}", "{} License")
# Names that mean a licence wherever they stand, also alone in a line.
LONE_NAMES = {
    "CC0": ("CC0",),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GNU General Public License v2.0", "GNU General Public License v3.0"),
}
# Licences of no family above.
OTHER_NAMES = ("Artistic-2.0", "BSL-1.0", "ISC", "Unlicense", "Zlib")
UNKNOWN, ORDINARY = "unknown", "ordinary"
CLASSES = [*NOTICES, UNKNOWN, ORDINARY]
LONGEST_GRAM = 3
LEAST_PROBABILITY = 0.5
LEAST_SIMILARITY = 0.5
ORDINARY_PARAGRAPHS = 2000
FOUND = "array<struct<paragraph: int, family: string, probability: double, similarity: double>>"


def _grams(words: Words, bounds: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that start at each word, shortest first; 0 where one would leave its paragraph."""
    hashes = words.hashes()
    end = np.repeat(bounds[1:], np.diff(bounds))
    grams = [hashes]
    for n in range(1, LONGEST_GRAM):
        longer = mix(grams[-1] * BASE + np.append(hashes[n:], np.zeros(min(n, hashes.size), np.uint64)))
        grams.append(np.where(np.arange(hashes.size) + n < end, longer, np.uint64(0)))
    return grams


def _paragraphs(words: Words, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the paragraphs among the words, and the line in its text where each one begins.

    A paragraph is a line, or several where a phrase of a notice runs on from one into the next
    within a sentence.
    """
    line = np.cumsum(words.data == 10)[words.start]
    new = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0))
    known = np.append(index.find(_grams(words, words.bounds())[LONGEST_GRAM - 1]) >= 0, False)
    runs_on = np.any([known[new - back] & (new >= back) for back in range(1, LONGEST_GRAM)], axis=0)
    ended = words.data[words.end[new - 1]] == ord(".")
    new = new[~(runs_on & ~ended & (np.diff(line[new], prepend=-1) == 1))]
    text_start = np.append(0, np.cumsum(words.data == 10))[words.text_start[words.text[new]]]
    return np.append(new, words.start.size), line[new] - text_start


def _varied(draw: np.random.Generator, notice: str, times: int, dropped: float = 0.1) -> list[str]:
    """``notice`` as it is, then with a share of words dropped and with other words around it."""
    words = notice.split()
    around = [f"x{i}" for i in range(50)]
    deciding = re.compile("|".join(rf"\b{word}\b" for others in DECIDING_WORDS.values() for word in others))
    out = [notice]
    for _ in range(times - 1):
        kept = [w for w in words if draw.random() >= dropped or deciding.search(w.lower())] or words
        out.append(" ".join([*draw.choice(around, draw.integers(0, 4)), *kept, *draw.choice(around, draw.integers(0, 4))]))
    return out


@dataclass
class LicenseModel:
    index: HashIndex
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    #: For each n-gram, the notices that hold it, and for each notice its family and size.
    notice_grams: np.ndarray
    notice_family: np.ndarray
    notice_size: np.ndarray
    #: For each group of deciding words: the first word's place among the n-grams, and the others'.
    deciding: list[tuple[int, np.ndarray]]

    @property
    def lone_names(self) -> np.ndarray:
        """Which n-grams are a whole notice by themselves."""
        return self.notice_grams[:, self.notice_size == 1].any(axis=1)

    def _agreeing(self, held: np.ndarray) -> np.ndarray:
        """Which notices have the same deciding words as a paragraph with the n-grams ``held``."""
        agree = np.ones(self.notice_size.size, bool)
        for first, others in self.deciding:
            same = (self.notice_grams[others] > 0) == np.isin(others, held)[:, None]
            agree &= (self.notice_grams[first] == 0) | same.all(axis=0)
        return agree

    def find(self, texts: Sequence[str | None]) -> list[list[dict]]:
        """The licence paragraphs of each text."""
        out: list[list[dict]] = []
        for part in slices(texts):
            words = split_words(texts[part])
            found: list[list[dict]] = [[] for _ in range(words.n_texts)]
            bounds, number = _paragraphs(words, self.index)
            grams = np.stack([self.index.find(g) for g in _grams(words, bounds)])
            telling = (grams[1:] >= 0).any(axis=0) | ((grams[0] >= 0) & self.lone_names[grams[0]])
            telling = np.add.reduceat(telling, bounds[:-1]) if words.start.size else np.zeros(0)
            # Every n-gram counts once in its paragraph.
            inside = np.repeat(np.where(telling > 0, np.arange(number.size), -1), np.diff(bounds))
            some = (grams >= 0) & (inside >= 0)
            n_grams = self.weights.shape[0]
            held_by, held_grams = np.divmod(np.unique((inside * n_grams + grams)[some]), n_grams)
            held_bounds = np.searchsorted(held_by, np.arange(number.size + 1))
            likely = _softmax((self.bias + sums_by(self.weights[held_grams], held_bounds)) / self.temperature)
            for p in np.flatnonzero((telling > 0) & (likely.argmax(axis=1) != CLASSES.index(ORDINARY))):
                held, chances = held_grams[held_bounds[p] : held_bounds[p + 1]], likely[p]
                best = int(chances.argmax())
                shared = self.notice_grams[held].sum(axis=0) / self.notice_size
                similarity = float(shared[(self.notice_family == best) & self._agreeing(held)].max(initial=0.0))
                sure = chances[best] >= LEAST_PROBABILITY and similarity >= LEAST_SIMILARITY
                found[words.text[bounds[p]]].append(
                    {
                        "paragraph": int(number[p]),
                        "family": CLASSES[best] if sure else UNKNOWN,
                        "probability": float(chances[best]),
                        "similarity": similarity,
                    }
                )
            out += found
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _table(index: HashIndex, texts: Sequence[str]) -> np.ndarray:
    """Which n-grams of the index each text holds, a row of 0 and 1 for each text."""
    words = split_words(texts)
    table = np.zeros((len(texts), index.keys.size + 1), np.float32)
    for grams in _grams(words, words.bounds()):
        table[words.text, index.find(grams)] = 1
    return table[:, :-1]


def fit_licenses(ordinary: Sequence[str], steps: int = 200) -> LicenseModel:
    """Train on variants of the notices and on ``ordinary`` paragraphs, which may hold notices themselves."""
    draw = np.random.default_rng(11)
    notices = [(text, CLASSES.index(family)) for family, texts in NOTICES.items() for text in texts]
    others = [text.format(f"y{i}") for i, text in enumerate(OTHER_NOTICES)]
    short = [(form.format(n), CLASSES.index(f)) for f, names in SHORT_NAMES.items() for n in names for form in SHORT_FORMS]
    lone = [(name, CLASSES.index(family)) for family, names in LONE_NAMES.items() for name in names]
    other_short = [form.format(n) for form in SHORT_FORMS for n in (*OTHER_NAMES, *(f"z{i}" for i in range(10)))]
    # Words of the notices in any order say nothing about a licence; phrases do.
    said = np.array(" ".join([text for text, _ in notices] + others).split() + ["1.0", "2.0", "3.0", "only", "later"])
    long, notices = notices, notices + short + lone
    words = split_words([text for text, _ in notices] + others + other_short)
    grams = np.unique(np.concatenate(_grams(words, words.bounds())))
    index = HashIndex(grams[grams != 0])
    own = _table(index, [text for text, _ in notices])
    rows = [(v, c) for text, c in long for v in _varied(draw, text, 30)]
    # A short form without its name would name no licence.
    rows += [(v, c) for text, c in short for v in _varied(draw, text, 10, dropped=0)]
    rows += [(v, c) for text, c in lone for v in _varied(draw, text, 40, dropped=0)]
    rows += [(v, CLASSES.index(UNKNOWN)) for text in other_short for v in _varied(draw, text, 10, dropped=0)]
    rows += [(v, CLASSES.index(UNKNOWN)) for text in others for v in _varied(draw, text, 60)]
    plain = _table(index, ordinary) if len(ordinary) else np.zeros((0, index.keys.size), np.float32)
    plain = plain[(plain @ own.T / own.sum(axis=1)).max(axis=1, initial=0) < LEAST_SIMILARITY]
    jumbled = _table(index, [" ".join(draw.choice(said, draw.integers(5, 25))) for _ in range(600)])
    plain = np.concatenate([plain, jumbled])
    x = np.concatenate([_table(index, [text for text, _ in rows]), plain, np.zeros((20, index.keys.size), np.float32)])
    y = np.array([c for _, c in rows] + [CLASSES.index(ORDINARY)] * (len(plain) + 20))
    apart = np.arange(y.size) % 4 == 3
    wanted = np.eye(len(CLASSES), dtype=np.float32)[y]
    weights, bias = np.zeros((x.shape[1], len(CLASSES)), np.float32), np.zeros(len(CLASSES), np.float32)
    for _ in range(steps):
        off = (_softmax(x[~apart] @ weights + bias) - wanted[~apart]) / (~apart).sum()
        weights -= 2 * (x[~apart].T @ off + 1e-5 * weights)
        bias -= 2 * off.sum(axis=0)
    z = x[apart] @ weights + bias
    loss = lambda t: -np.log(_softmax(z / t)[np.arange(z.shape[0]), y[apart]] + 1e-12).mean()
    temperature = min(np.geomspace(0.25, 4, 25), key=loss)
    family = np.array([c for _, c in notices])
    place = lambda names: index.find(split_words([" ".join(names)]).hashes())
    deciding = [(int(place([first])[0]), place(others)) for first, others in DECIDING_WORDS.items()]
    return LicenseModel(index, weights, bias, float(temperature), own.T.copy(), family, own.sum(axis=1), deciding)


def license_paragraphs(spark: SparkSession, model: LicenseModel, text: Column) -> Column:
    """The licence paragraphs of a text, an array of ``FOUND``; none if it is null or empty."""
    shared = share(spark, model)

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.find(texts.tolist()), dtype=object)

    return found(text)


def train_licenses(documents: DataFrame, most: int = ORDINARY_PARAGRAPHS) -> LicenseModel:
    """Train with the first lines of at most ``most`` documents as ordinary paragraphs."""
    lines = documents.where("text is not null").select(F.substring_index("text", "\n", 1).alias("line"))
    return fit_licenses([row["line"] for row in lines.limit(most).collect()])


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence paragraph of every document.

    A paragraph is a line, or the lines over which a notice is wrapped. Returns
    doc_id, paragraph (number of its first line, from 0), family, probability and similarity (share of the closest notice's n-grams).
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = license_paragraphs(spark, train_licenses(documents), F.col("text"))
    return documents.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")
