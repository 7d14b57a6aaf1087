"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import spelling


def edits(word, letters):
    """Every text one letter away from ``word``."""
    cut = {word[:k] + word[k + 1 :] for k in range(len(word))}
    put = {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in letters}
    changed = {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in letters}
    return (cut | put | changed) - {word}


def expected(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = {w: n for w, n in Counter(r.translate(lower) for r in runs).items() if len(w) >= 6 and n >= 5}
    letters = set("".join(counts))
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_texts():
    """Texts of random words and their misspellings, made up for the test, with odd ones among them."""
    rng = np.random.default_rng(3)
    texts = [None, "", "123 --", "×÷" * 3 + " ÉCOLES " * 5, "x" * 300 + " " + "x" * 301, "Kettle kettle KETTLE " * 90]
    for _ in range(120):
        word = "".join(rng.choice(list("aeinrsté"), rng.integers(5, 10)))
        for _ in range(4):
            texts.append(f"{word} " * int(rng.choice([3, 5, 6, 30, 200])))
            at = int(rng.integers(0, len(word)))
            word = word[:at] + str(rng.choice(["", "a", "st"])) + word[at + 1 :]
    return texts + ["x" * 300 + "," + "x" * 301] * 5 + ["kettel " * 6, "ketle " * 7, "kettlee " * 20]


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 50])
def test_variants_equal_those_of_all_pairs(spark, cell_words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, t, 1) for t in texts], "text string, word string, n int").repartition(5)
    found = spelling.spelling_variants(docs, cell_words=cell_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    want = expected(texts)
    assert len(rows) == len(want) and set(rows) == want
    assert sum(r[1] is not None for r in rows) > 50
    assert any(r[1] != r[2] for r in rows if r[1])


def test_no_texts_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0


def test_tree_reaches_every_leaf_within_the_distance():
    rng = np.random.default_rng(8)
    counts = rng.integers(0, 4, (400, spelling.LETTER_SLOTS)).astype(np.int32)
    counts[:, 6:] = 0
    tree, members = spelling.LetterTree.over(counts, 10)
    assert sorted(np.concatenate(members)) == list(range(400)) and tree.leaves == len(members)
    for added, taken in ((0, 0), (1, 0), (1, 1)):
        reached = {(leaf, int(q)) for leaf, rows in tree.within(counts, added, taken) for q in rows}
        for leaf, rows in enumerate(members):
            gap = counts[rows][None] - counts[:, None]
            near = (np.maximum(gap, 0).sum(2) <= added) & (np.maximum(-gap, 0).sum(2) <= taken)
            assert {(leaf, int(q)) for q in np.flatnonzero(near.any(axis=1))} <= reached
        assert added or len(reached) == 400
