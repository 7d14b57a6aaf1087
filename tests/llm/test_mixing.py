"""Mixes of sources: targets, tilts and copies."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import mixing


def shared_out(sizes, weights, copies=3):
    """Targets by handing out the excess again and again until no source is above its limit."""
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(copies * sizes[s] for s in capped)
        unit = left / (sum(w for s, w in weights.items() if s not in capped) or 1)
        over = {s for s in sizes if s not in capped and unit * weights[s] > copies * sizes[s]}
        if not over:
            return {s: copies * sizes[s] if s in capped else unit * weights[s] for s in sizes}
        capped |= over


def made_up_docs():
    """Texts of random length, one source with most of them, made up for the test."""
    rng = np.random.default_rng(2)
    docs = []
    for source, rows in (("a", 900), ("B", 60), ("é", 40), ("c", 8), (None, 30), ("tiny", 3), ("blank", 2)):
        for k in range(rows):
            words = int(rng.lognormal(4, 1)) if source != "blank" else 0
            text = None if k == 1 else " \t".join(["w x"] * words) + "\n"
            docs.append((len(docs), text, source))
    return docs + [docs[5]] * 3


def test_mix_reaches_the_targets(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumns({"key": F.lit(0), "n": F.lit("x")})
    found = mixing.mixed_documents(frame.repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mixed_documents(frame.repartition(2)).collect()))
    words = [len((t or "").encode().split()) for _, t, _ in docs]
    sizes, taken, sources = defaultdict(int), defaultdict(int), {d[0]: d[2] for d in docs}
    for (_, _, source), size in zip(docs, words, strict=True):
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared_out(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    assert sorted((r["doc_id"], r["size"]) for r in found) == sorted((d[0], n) for d, n in zip(docs, words, strict=True))
    for r in found:
        source = sources[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and math.isclose(r["target"], targets[source], abs_tol=1e-6)
        assert 0 <= r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
    shortest = {s: min([n for (_, _, t), n in zip(docs, words, strict=True) if t == s and n] or [0]) for s in sizes}
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= max(1, shortest[source])


@pytest.mark.parametrize("share", [0.05, 0.7, 2.4, 3.0])
def test_rates_keep_totals_and_are_tilted_exponentially(spark, share):
    sizes = [1, 33, 40, 50, 63, 1000]
    total = sum(2 * s for s in sizes)
    rows = [("k", s, 2, total, share * total) for s in sizes]
    frame = spark.createDataFrame(rows, "key string, size long, n long, source_size long, target double")
    rates = {r["size"]: r["rate"] for r in mixing.tilted_rates(frame, 3).collect()}
    assert math.isclose(sum(2 * s * r for s, r in rates.items()), share * total, rel_tol=1e-5)
    free = [math.log(rates[s]) / s for s in sizes[1:5] if rates[s] < 2.999]
    assert not free or max(free) - min(free) < 1e-6


def test_given_weights_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c d", "y"), (3, "e f", None)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0), (None, 1.0)], "source string, weight double")
    assert {r["doc_id"]: r["target"] for r in mixing.mixed_documents(docs, weights).collect()} == {1: 3.0, 2: 0.0, 3: 3.0}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.withColumn("text", F.lit(None).cast("string"))).count() == 3
