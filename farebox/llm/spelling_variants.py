"""Groups words with their spelling variants: words that one letter sets apart.

A word is a point whose coordinates count its letters. Replacing a letter lowers
one count by one and raises another, adding a letter raises one, dropping one
lowers one, so near words lie at most two apart. Words of one length form a k-d
tree. A word looks for others in the trees of its own length and of the lengths
next to it, and leaves out every box that such a change cannot reach; the letters
themselves decide about the words in the boxes that are left.

The upper part of each tree is fitted to a bounded sample and cuts the words into
cells, which Spark deals out to tasks. Each cell holds all its words and builds the
rest of its tree itself, so every word is compared with all that may be near.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import written_copy
from farebox.llm.executors import share

#: Letters are counted in so many classes, by the last five bits of their code point.
CLASSES = 32
#: Words that the upper parts of the trees are fitted to, and the longest of them.
SAMPLE_WORDS, SAMPLE_LENGTH = 200_000, 60
#: Words in a cell, and in the smallest boxes inside it.
CELL_WORDS, BOX_WORDS = 6_000, 64

LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times as frequent a word's form must be as the word.
FORM_RATIO = 5

VISIT = "cell long, word string, n long, home boolean"
FOUND = "word string, n long, n_near long, near string, near_n long"


def letters_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each place in the word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).T.copy()


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each class every word has."""
    n = letters.shape[1]
    at = (letters % CLASSES).astype(np.int64) + np.arange(n) * CLASSES
    return np.bincount(at.ravel(), minlength=n * CLASSES).reshape(n, CLASSES)


@dataclass
class Box:
    """A part of a k-d tree: two boxes parted by one letter's count, or a last one with its members."""

    members: np.ndarray | None = None
    number: int = 0
    letter: int = 0
    most: int = 0
    below: Box | None = None
    above: Box | None = None

    def last_boxes(self) -> int:
        return 1 if self.members is not None else self.below.last_boxes() + self.above.last_boxes()


def build_tree(counts: np.ndarray, size: int) -> Box:
    """Cut points until no box has more than ``size`` of them, unless they are all alike."""
    numbers = count()

    def build(members: np.ndarray) -> Box:
        inside = counts[members]
        most = inside.mean(0).astype(np.int64)
        share_below = (inside <= most).mean(0)
        letter = int(abs(share_below - 0.5).argmin())
        if members.size <= size or share_below[letter] == 1:
            return Box(members, next(numbers))
        below = inside[:, letter] <= most[letter]
        return Box(None, 0, letter, int(most[letter]), build(members[below]), build(members[~below]))

    return build(np.arange(len(counts)))


def reach(box: Box, counts: np.ndarray, more: bool, fewer: bool) -> Iterator[tuple[Box, np.ndarray]]:
    """The last boxes that words can reach, with those words, if one count may rise and one fall."""

    def visit(box: Box, who: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[Box, np.ndarray]]:
        if not who.size:
            return
        if box.members is not None:
            yield box, who
            return
        n = counts[who, box.letter]
        below = n <= box.most
        rise, fall = more & (n == box.most), fewer & (n == box.most + 1)
        go = below | fall
        yield from visit(box.below, who[go], more[go], (fewer & ~fall)[go])
        go = ~below | rise
        yield from visit(box.above, who[go], (more & ~rise)[go], fewer[go])

    everyone = np.arange(len(counts))
    yield from visit(box, everyone, np.full(everyone.size, more), np.full(everyone.size, fewer))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``a`` differ from which of ``b`` in exactly one place."""
    differ = np.zeros((a.shape[1], b.shape[1]), np.uint8)
    for place, (x, y) in enumerate(zip(a, b), 1):
        differ += x[:, None] != y
        if place % 8 == 0:
            np.minimum(differ, 2, out=differ)
            if differ.min() > 1:
                break
    return differ == 1


def one_added(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words of ``short`` become which of ``long`` by one more letter."""
    alike = np.zeros((short.shape[1], long.shape[1]), np.int32)
    for x, y in ((short, long), (short[::-1], long[::-1])):
        same = np.ones(alike.shape, bool)
        for i in range(len(x)):
            same &= x[i][:, None] == y[i]
            if not same.any():
                break
            alike += same
    return alike >= len(short)


def search_cell(visits: pd.DataFrame) -> pd.DataFrame:
    """For every word that visits a cell, how many of the cell's words are near and the most frequent one."""
    home = visits[visits["home"]].sort_values(["n", "word"], ascending=[False, True])
    if home.empty:
        return pd.DataFrame(columns=["word", "n", "n_near", "near", "near_n"])
    words, n = home["word"].tolist(), home["n"].to_numpy()
    letters = letters_of(words)
    tree = build_tree(letter_counts(letters), BOX_WORDS)
    length = visits["word"].str.len()
    parts = []
    for step in (-1, 0, 1):  # how much longer the cell's words are
        guests = visits[length == len(letters) - step]
        if guests.empty:
            continue
        theirs = letters_of(guests["word"].tolist())
        n_near, best = np.zeros(len(guests), np.int64), np.full(len(guests), len(words))
        for box, who in reach(tree, letter_counts(theirs), more=step >= 0, fewer=step <= 0):
            ours, asked = letters[:, box.members], theirs[:, who]
            near = one_replaced(asked, ours) if step == 0 else one_added(asked, ours) if step > 0 else one_added(ours, asked).T
            n_near[who] += near.sum(1)
            first = np.where(near.any(1), box.members[near.argmax(1)], len(words))
            best[who] = np.minimum(best[who], first)
        found = guests.assign(n_near=n_near, best=best)[(n_near > 0) | guests["home"].to_numpy()]
        best = found["best"].to_numpy()
        parts.append(found.assign(near=np.append(np.array(words, object), None)[best], near_n=np.append(n, 0)[best]))
    return pd.concat(parts)[["word", "n", "n_near", "near", "near_n"]]


class CellMap:
    """Tells in which cell a word lives and which cells may hold words near it."""

    def __init__(self, sample: list[str], share_of_words: float):
        by_length = pd.Series(sample, dtype=object).groupby(pd.Series(sample, dtype=object).str.len())
        size = max(1, int(CELL_WORDS * share_of_words))
        self.trees = {length: build_tree(letter_counts(letters_of(list(words))), size) for length, words in by_length}
        self.number = 1 + sum(tree.last_boxes() for tree in self.trees.values())

    def visits(self, words: pd.DataFrame) -> pd.DataFrame:
        """A row for every word and every cell that it must look into, its own included."""
        found = []
        for length, places in words.groupby(words["word"].str.len()).indices.items():
            counts = letter_counts(letters_of(words["word"].iloc[places].tolist()))
            own = np.zeros(places.size, np.int64)
            for box, who in reach(self.tree(length), counts, more=False, fewer=False):
                own[who] = box.number
            for step in (-1, 0, 1):
                for box, who in reach(self.tree(length + step), counts, more=step >= 0, fewer=step <= 0):
                    cell = np.full(who.size, ((length + step) << 32) | box.number)
                    found.append((places[who], cell, (own[who] == box.number) & (step == 0)))
        at, cell, home = (np.concatenate(x) for x in zip(*found))
        return words.iloc[at].assign(cell=cell, home=home)

    def tree(self, length: int) -> Box:
        """The upper tree of a length; a length that the sample lacks has a single cell."""
        return self.trees.get(length, Box(np.empty(0)))


def near_words(words: DataFrame) -> DataFrame:
    """For all words (word, n): how many are near (n_near), the most frequent of those (near) and its count (near_n).

    Of equally frequent words the first in code-point order counts. Words must be
    distinct and not null or empty. Words of the same letters share a cell.
    """
    drawn = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(drawn * 1_000_000)
    sample = words.where((F.length("word") <= SAMPLE_LENGTH) & chosen).select("word").collect()
    cells = CellMap([r["word"] for r in sample], drawn)
    shared = share(words.sparkSession, cells)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield shared.value.visits(batch)

    # As many tasks as cells: their rows are few, but comparing them takes long.
    visited = words.mapInPandas(visits, VISIT).repartition(cells.number, "cell")
    found = visited.groupBy("cell").applyInPandas(search_cell, FOUND)
    best = F.min(F.when(F.col("n_near") > 0, F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))).alias("best")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best).select("word", "n", "n_near", "best.near", "best.near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word (root) that each word with a form leads to, from form to form.

    Forms are more frequent than their words, so no chain ends where it began.
    Every pass doubles the steps taken.
    """
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    moving = True
    while moving:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = steps.join(onward, "root", "left")
        steps = taken.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = written_copy(steps, "spelling-roots")
        moving = not steps.where("moved").isEmpty()
        steps = steps.drop("moved")
    return steps


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Give all words (word, n) their form and the root of their group.

    A word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent; the root is where following the forms ends, and the word
    itself without one. Returns word, form, root, n, n_near and form_n. An empty
    table gives no rows.
    """
    near = near_words(words)
    common = F.col("near_n") >= ratio * F.col("n")
    forms = written_copy(near.select("word", "n", "n_near", *[F.when(common, F.col(a)).alias(b) for a, b in (("near", "form"), ("near_n", "form_n"))]), "spelling-forms")
    return forms.join(follow_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def latin_words(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The columns doc_id and word: every run of at least ``least_length`` Latin letters, with A-Z in lower case.

    A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least_length},}})"))
    words = documents.select("doc_id", F.explode(runs).alias("word"))
    small = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # Most words are in lower case already, which is quick to see.
    return words.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(small))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """How often each word occurs (n), for words long and frequent enough; written once, as several passes read it."""
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return written_copy(counted.where(F.col("n") >= least_count), "words")
