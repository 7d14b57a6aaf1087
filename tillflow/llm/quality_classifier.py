"""Learned quality score: support vectors over n-gram indicators scaled by naive Bayes ratios.

A text becomes the set of its hashed character n-grams, plus indicators for one word repeated
several times in a row. Every indicator is scaled by the log ratio of its smoothed counts in
good and bad texts, the vector is brought to unit length, and a linear hinge-loss model is
fitted by dual coordinate descent. A logistic curve over the margins of rows held back from
that fit turns margins into probabilities.

The fit reads a bounded sample of the labelled rows (``FIT_ROWS``); scoring reads every row
and every text as a whole.

Defined results: a null or empty text has no n-grams, and its score follows from the bias
alone. With no labels, or labels of one kind only, every text scores the share of good labels
(0.5 without labels). Repeated labels of a document count once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.expressions import in_sample
from tillflow.llm.ngrams import CharNgrams, pieces

FIT_ROWS = 8_000
PREDICT_AT = 0.3

NGRAMS = CharNgrams(lengths=(2, 3, 4), bits=16)
# Indicators behind the n-gram buckets: some word stands 2, 3, 4 or 5 times in a row.
RUNS = (2, 3, 4, 5)
WIDTH = NGRAMS.buckets + len(RUNS)
RUN_OVERLAP = 1_000


def longest_run(text: str) -> int:
    """The most times, up to the last of ``RUNS``, that one word follows itself in ``text``."""
    best = 1
    for piece, _ in pieces(text, RUN_OVERLAP):
        words = piece.split()
        same = np.fromiter(map(eq, words, words[1:]), dtype=bool, count=max(0, len(words) - 1))
        length, held = 1, same
        while length < RUNS[-1] and held.any():
            length += 1
            held = held[:-1] & same[length - 1 :]
        best = max(best, length)
    return best


def indicators(text: str, seen: np.ndarray) -> np.ndarray:
    """Indices of the indicators that hold for ``text``, ascending."""
    runs = NGRAMS.buckets + np.flatnonzero(np.array(RUNS) <= longest_run(text))
    return np.concatenate([NGRAMS.present(text, seen), runs]).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` and ``ratios`` by indicator; the score is ``1 / (1 + exp(-(a * margin + b)))``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    a: float
    b: float

    def margin(self, found: np.ndarray) -> float:
        x = self.ratios[found]
        return float(x @ self.weights[found] / max(np.sqrt(x @ x), 1e-9)) + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.a * self.margin(found) + self.b, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's share in good and in bad texts, counts smoothed by one."""
    counts = np.ones((2, WIDTH))
    for found, label in zip(rows, good, strict=True):
        counts[int(label), found] += 1
    bad, fine = counts / counts.sum(axis=1, keepdims=True)
    return np.log(fine / bad).astype(np.float32)


def fit_hinge(
    rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model, by dual coordinate descent.

    Each step solves the dual problem for one row exactly, with its multiplier kept between
    zero and ``cost``. The bias is the weight of a constant feature of every row.
    """
    rng = np.random.default_rng(11)
    sign = np.where(good, 1.0, -1.0)
    scaled = [(r := ratios[f]) / max(np.sqrt(r @ r), 1e-9) for f in rows]
    square = np.array([x @ x + 1 for x in scaled])
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(WIDTH, dtype=np.float32), 0.0
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (scaled[i] @ weights[rows[i]] + bias) - 1
            moved = min(max(alpha[i] - slope / square[i], 0.0), cost)
            if (step := (moved - alpha[i]) * sign[i]) != 0:
                weights[rows[i]] += step * scaled[i]
                bias += step
                alpha[i] = moved
    return weights, float(bias)


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to margins, by Newton steps.

    The labels are drawn in slightly from 0 and 1, which keeps the slope finite when the
    margins separate them.
    """
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * at)
        at -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """The model of labelled rows; every fifth row only calibrates the score."""
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        empty = np.zeros(WIDTH, dtype=np.float32)
        return QualityModel(empty, empty, 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 0
    if min(good[held].sum(), (~good[held]).sum()) < 5:  # too few to calibrate on alone
        held[:] = False
    kept = [r for r, h in zip(rows, held, strict=True) if not h]
    ratios = log_count_ratios(kept, good[~held])
    weights, bias = fit_hinge(kept, good[~held], ratios)
    raw = QualityModel(ratios, weights, bias, 1.0, 0.0)
    used = held if held.any() else ~held
    margins = np.array([raw.margin(r) for r, u in zip(rows, used, strict=True) if u])
    return QualityModel(ratios, weights, bias, *calibrate(margins, good[used]))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``fit_rows`` labelled rows for which ``usable``, over ``doc_id``, holds.

    The labels are thinned by a hash of the id before they meet the texts, so only the texts
    of the sample move. Their indicators, a few thousand short integer lists, are gathered
    on the driver, where the model is fitted.
    """
    named = labels.where(F.col("quality").isNotNull() & usable).select("doc_id", "quality")
    share = fit_rows / max(named.count(), 1)
    drawn = named.where(in_sample(F.col("doc_id"), 0.95 * share))
    sample = F.broadcast(drawn.limit(fit_rows)) if share < 1 else F.broadcast(named)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(NGRAMS.buckets, dtype=bool)
        for batch in batches:
            ids, quality, texts = (batch.column(k) for k in range(3))
            lists = [indicators(t.as_py() or "", seen) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [ids, quality, pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "quality", "found"]
            )

    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", "text")
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, quality int, found array<int>"
    typed = texts.withColumn("quality", F.col("quality").cast("int"))
    table = typed.mapInArrow(found, schema).toArrow().sort_by([("doc_id", "ascending")])
    lists = table["found"].combine_chunks()
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    rows = [values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
    return fit(rows, table["quality"].to_numpy() > 0)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` with all their columns and the struct ``quality`` of their score."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        seen = np.zeros(NGRAMS.buckets, dtype=bool)
        return pd.Series([model.score(indicators(t or "", seen)) for t in texts], dtype="float64")

    return docs.select(F.struct("*").alias("row"), score(F.col("text")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = learn(docs, labels, ~held_out(F.col("doc_id")))
    return scored(docs, model).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"),
    )


def keep_good_texts(docs: DataFrame, corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``PREDICT_AT``, by a model of the labelled ``corpus``."""
    model = learn(corpus, labels, F.lit(True))
    return scored(docs, model).where(F.col("score") >= PREDICT_AT).select("row.*")
