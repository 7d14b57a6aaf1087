"""Groups the spelling variants of words: each word with the common word it is one letter away from.

A word becomes the vector of its letter counts. One letter inserted, deleted or replaced moves that
vector by at most two steps, so near words are found by range searches in k-d trees over the
vectors. There is a tree for each word length, searched by the words of that length and by those
one letter shorter. A branch is left out as soon as its box lies too far away. What remains is
compared letter by letter.

The upper levels of the trees come from a bounded sample of the words (``SAMPLE_WORDS``) and only
decide which words meet in a task: every word is sent to its own cell, and as a question to every
cell within reach. Each task builds the lower levels over the words of its cell.

Defined results: null and empty texts have no words. A word without near words has no form and is
its own root. Equal counts go to the word that comes first by code points. An empty table gives no
rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.expressions import in_sample
from tillflow.session import run_folder

MIN_LETTERS = 6
MIN_COUNT = 5
# A word is the form of another only if it occurs at least this many times as often.
MORE_OFTEN = 5
# Runs of A-Z, a-z and the code points from U+00C0 to U+00FF, in UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")
# Words that one task holds before it passes their counts on.
HELD_WORDS = 500_000

SAMPLE_WORDS = 200_000
CELL_WORDS = 20_000
LEAF_WORDS = 24
# Letters whose code points are equal modulo this share a count, which only shortens distances.
LETTER_SLOTS = 64
COMPARED_BYTES = 1 << 22


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words in the ``text`` of ``docs``, A-Z lower-cased, counted per task first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            found = [(w.decode(), n) for w, n in held.items() if len(w) >= min_letters]
            words = pa.array([w for w, _ in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(WORD.findall((text.as_py() or "").encode("utf-8", "replace").lower()))
                if len(held) > HELD_WORDS:
                    yield counts()
                    held.clear()
        yield counts()

    counted = docs.select("text").mapInArrow(partial, "word string, n long")
    return (
        counted.where(F.char_length("word") >= min_letters)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def letters(words: list[str]) -> np.ndarray:
    """The code points of ``words``, which have one length, in a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter slot occurs in each row of ``codes``."""
    rows = np.repeat(np.arange(len(codes)), codes.shape[1]) * LETTER_SLOTS
    slots = (codes % LETTER_SLOTS).ravel()
    return np.bincount(rows + slots, minlength=len(codes) * LETTER_SLOTS).reshape(-1, LETTER_SLOTS).astype(np.int32)


@dataclass(frozen=True)
class Branch:
    """Vectors with at least ``cut`` of letter ``slot`` lie in ``more``, the others in ``less``."""

    slot: int
    cut: int
    less: Branch | int
    more: Branch | int


@dataclass(frozen=True)
class LetterTree:
    """A k-d tree over letter counts; its leaves are numbered from zero."""

    top: Branch | int
    leaves: int

    @classmethod
    def over(cls, counts: np.ndarray, leaf_size: float) -> tuple[LetterTree, list[np.ndarray]]:
        """The tree of ``counts`` with leaves of at most ``leaf_size`` rows, and the rows of each leaf."""
        members: list[np.ndarray] = []

        def grown(rows: np.ndarray) -> Branch | int:
            if len(rows) > leaf_size:
                held = counts[rows]
                middle = np.partition(held, len(rows) // 2, axis=0)[len(rows) // 2]
                cuts = np.concatenate([middle, middle + 1])
                shares = np.concatenate([(held >= middle).mean(axis=0), (held > middle).mean(axis=0)])
                best = int(np.abs(shares - 0.5).argmin())
                if 0 < shares[best] < 1:
                    slot, cut = best % LETTER_SLOTS, int(cuts[best])
                    above = held[:, slot] >= cut
                    return Branch(slot, cut, grown(rows[~above]), grown(rows[above]))
            members.append(rows)
            return len(members) - 1

        top = grown(np.arange(len(counts)))
        return cls(top, len(members)), members

    def within(self, counts: np.ndarray, added: int, taken: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that reach its box by so many letters added and taken.

        ``low`` and ``high`` hold the box of a branch in the slots cut so far. ``up`` and ``down``
        are the letters that each row has to gain and lose to enter it.
        """
        rows = np.arange(len(counts))
        none = np.zeros(len(counts), np.int32)
        waiting = [(self.top, rows, none, none, {}, {})]
        while waiting:
            node, rows, up, down, low, high = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            held = counts[rows, node.slot]
            gained = up + np.maximum(node.cut - held, 0) - np.maximum(low.get(node.slot, 0) - held, 0)
            ceiling = high.get(node.slot)
            lost = down + np.maximum(held - node.cut + 1, 0)
            if ceiling is not None:
                lost = lost - np.maximum(held - ceiling, 0)
            near = gained <= added
            waiting.append((node.more, rows[near], gained[near], down[near], low | {node.slot: node.cut}, high))
            near = lost <= taken
            waiting.append((node.less, rows[near], up[near], lost[near], low, high | {node.slot: node.cut - 1}))


def one_letter_apart(short: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``short`` and ``other`` that one letter replaced, or inserted into ``short``, makes equal.

    The words of ``other`` have the length of those in ``short``, or one letter more.
    """
    length = short.shape[1]
    step = max(1, COMPARED_BYTES // max(1, len(other) * length))
    found = []
    for at in range(0, len(short), step):
        words = short[at : at + step, None]
        same = words == other[None, :, :length]
        if other.shape[1] == length:
            hit = same.sum(axis=2) == length - 1
        else:
            # Equal up to the inserted letter, and equal behind it.
            head = np.where(same.all(axis=2), length, same.argmin(axis=2))
            shifted = (words == other[None, :, 1:])[:, :, ::-1]
            tail = np.where(shifted.all(axis=2), length, shifted.argmin(axis=2))
            hit = head + tail >= length
        left, right = np.nonzero(hit)
        found.append((left + at, right))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_in_cell(words: list[str], asking: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``asking`` and in ``words`` of all pairs one letter apart.

    All of ``words`` have one length, all of ``asking`` that length or one letter less.
    """
    codes, asked = letters(words), letters(asking)
    tree, members = LetterTree.over(letter_counts(codes), LEAF_WORDS)
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    taken = 1 if codes.shape[1] == asked.shape[1] else 0
    for leaf, rows in tree.within(letter_counts(asked), 1, taken):
        left, right = one_letter_apart(asked[rows], codes[members[leaf]])
        pairs.append((rows[left], members[leaf][right]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def upper_trees(words: DataFrame, sample_words: int, cell_words: int) -> dict[int, LetterTree]:
    """The upper levels of the tree of each word length, from at most about ``sample_words`` words.

    They cut the words into cells of about ``cell_words``; lengths without a sampled word have one.
    """
    share = min(1.0, sample_words / max(1, words.count()))
    drawn = words.where(in_sample(F.col("word"), share)).select("word").toArrow()
    by_length: dict[int, list[str]] = {}
    for word in sorted(drawn["word"].to_pylist()):
        by_length.setdefault(len(word), []).append(word)
    # Fewer than 50 sampled words do not tell where the middle of a cell lies.
    leaf = max(cell_words * share, 50)
    return {size: LetterTree.over(letter_counts(letters(held)), leaf)[0] for size, held in by_length.items()}


def near_words(words: DataFrame, sample_words: int = SAMPLE_WORDS, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``) one letter apart, both ways."""
    trees = upper_trees(words, sample_words, cell_words)

    def reached(found: pd.Series, longer: int, added: int, taken: int) -> list[list[str]]:
        """The cells, named by length and leaf, of words ``longer`` letters longer than each of ``found``."""
        cells: list[list[str]] = [[] for _ in found]
        for size, rows in found.str.len().groupby(found.str.len()).indices.items():
            tree = trees.get(size + longer, LetterTree(0, 1))
            counts = letter_counts(letters(found.iloc[rows].tolist()))
            for leaf, near in tree.within(counts, added, taken):
                for k in rows[near]:
                    cells[k].append(f"{size + longer}:{leaf}")
        return cells

    @F.pandas_udf("string")
    def home(found: pd.Series) -> pd.Series:
        return pd.Series([cells[0] for cells in reached(found, 0, 0, 0)], dtype="object")

    @F.pandas_udf("array<string>")
    def same_length(found: pd.Series) -> pd.Series:
        return pd.Series(reached(found, 0, 1, 1), dtype="object")

    @F.pandas_udf("array<string>")
    def one_longer(found: pd.Series) -> pd.Series:
        return pd.Series(reached(found, 1, 1, 0), dtype="object")

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        index, index_n = held["word"].to_numpy(object), held["n"].to_numpy()
        pairs = [(index[:0], index[:0], index_n[:0])]
        for longer, asked in asking.groupby("longer"):
            if len(index):
                question, question_n = asked["word"].to_numpy(object), asked["n"].to_numpy()
                left, right = near_in_cell(index.tolist(), question.tolist())
                pairs.append((question[left], index[right], index_n[right]))
                if longer:  # words of one length ask for each other anyway
                    pairs.append((index[right], question[left], question_n[left]))
        word, near, near_n = (np.concatenate([p[k] for p in pairs]) for k in range(3))
        return pd.DataFrame({"word": word, "near": near, "near_n": near_n.astype("int64")}, dtype=object)

    indexed = words.select("word", "n", home("word").alias("cell"))
    asking = words.select("word", "n", F.lit(0).alias("longer"), F.explode(same_length("word")).alias("cell")).union(
        words.select("word", "n", F.lit(1).alias("longer"), F.explode(one_longer("word")).alias("cell"))
    )
    return (
        indexed.groupBy("cell")
        .cogroup(asking.groupBy("cell"))
        .applyInPandas(search, "word string, near string, near_n long")
    )


def ends_of_chains(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word on the way from it over ``links`` (``word``, ``form``), which have no loops.

    Each step doubles how far a word sees, and is written to the shared work folder.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "spelling-roots")
    current = links.select("word", F.col("form").alias("root"))
    step, moved = 0, True
    while moved:
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = bool(current.join(ahead, "root", "left_semi").take(1))
        if moved:
            current = current.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
            step += 1
    return current


def spelling_variants(
    docs: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    more_often: int = MORE_OFTEN,
    cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Every word in the ``text`` of ``docs`` that is long and common enough, with its group.

    ``form`` is the most common word one letter away, if it occurs at least ``more_often`` times as
    often, and ``form_n`` its count. ``root`` is what following forms leads to. ``n`` counts the
    word and ``n_near`` the words one letter away.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")
    word_counts(docs, min_letters, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_words(words, cell_words=cell_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = -F.col("best.rank") >= more_often * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        F.when(formed, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = ends_of_chains(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
