"""Language of a text: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every usable row. The regression is trained with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most weights at zero, on
a bounded number of texts per language (``FIT_ROWS``). A temperature fitted on rows held back
from the training turns its scores into calibrated probabilities.

Defined results: a null text, or one without a letter, is ``und`` with score 0. With nothing
to learn from, every text is ``und``. Ties between languages go to the first by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.expressions import in_sample
from tillflow.llm.ngrams import CharNgrams

UNDETERMINED = "und"
FIT_ROWS = 1_500
NGRAMS = CharNgrams(lengths=(1, 2, 3), bits=15)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per language; ``idf`` and its columns are by n-gram bucket."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[used]
        return x / max(np.sqrt(x @ x), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        used, counts = NGRAMS.counts(text)
        chances = softmax(self.weights[:, used] @ self.features(used, counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    rounds: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.05,
) -> np.ndarray:
    """Weights per class and bucket, by follow-the-regularised-leader steps per coordinate.

    ``z`` holds the summed gradients less what the current weights account for, ``n`` the
    summed squares. A weight stays zero until its ``z`` exceeds the ``l1`` penalty.
    """
    rng = np.random.default_rng(5)
    z, n = np.zeros((classes, NGRAMS.buckets)), np.zeros((classes, NGRAMS.buckets))

    def current(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[:, at])) / alpha + l2)

    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            used, x = rows[i]
            weights = current(used)
            miss = softmax(weights @ x)
            miss[labels[i]] -= 1
            gradient = miss[:, None] * x
            grown = n[:, used] + gradient**2
            z[:, used] += gradient - (np.sqrt(grown) - np.sqrt(n[:, used])) / alpha * weights
            n[:, used] = grown
    return current(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which ``labels`` are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 10, 80)
    held = np.arange(len(labels))
    loss = [-np.log(np.maximum(softmax(scores / t)[held, labels], 1e-12)).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many rows of ``texts`` each n-gram bucket occurs, summed per task before the shuffle."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(NGRAMS.buckets, np.int64), np.zeros(NGRAMS.buckets, bool)
        for batch in batches:
            for text in batch.column(0):
                total[NGRAMS.present(text.as_py() or "", seen)] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(partial, "bucket long, n long")
    table = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(NGRAMS.buckets)
    found[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return found


def in_fit(sizes: dict[str, int], fit_rows: int) -> Column:
    """Whether a row trains the regression: about ``fit_rows`` of each language, which has ``sizes`` rows."""
    drawn = F.lit(False)
    for lang, size in sizes.items():
        drawn = drawn | ((F.col("lang") == lang) & in_sample(F.col("doc_id"), fit_rows / size))
    return drawn


def learn(docs: DataFrame, usable: Column, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit on ``docs`` (doc_id, text, lang) where ``usable``, over ``doc_id``, holds.

    About ``fit_rows`` rows per language, drawn by a hash of the id, train the regression.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & usable)
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, 0)))
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int")
    drawn = known.withColumn("place", place).where(in_fit(sizes, fit_rows))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [NGRAMS.counts(t.as_py()) for t in batch.column(2)]
            used = pa.array([u.astype(np.int32) for u, _ in found], pa.list_(pa.int32()))
            counts = pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), used, counts], ["doc_id", "place", "used", "counts"]
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, place int, used array<int>, counts array<int>"
    table = drawn.select("doc_id", "place", "text").mapInArrow(counted, schema).toArrow()
    table = table.sort_by([("doc_id", "ascending")])
    labels = table["place"].to_numpy() - 1

    frequency = document_frequencies(known)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1
    blank = LanguageModel(languages, idf, np.zeros((len(languages), NGRAMS.buckets)))
    rows = []
    for used, counts in zip(table["used"], table["counts"], strict=True):
        at = used.values.to_numpy()
        rows.append((at, blank.features(at, counts.values.to_numpy())))
    held = np.arange(len(rows)) % 5 == 0
    kept = np.flatnonzero(~held) if (~held).any() else np.arange(len(rows))
    weights = train([rows[i] for i in kept], labels[kept], len(languages))
    scores = np.array([weights[:, rows[i][0]] @ rows[i][1] for i in np.flatnonzero(held)])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[held]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its predicted language, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = learn(docs, ~held_out(F.col("doc_id")))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("found"))
        .select("doc_id", "held_out", "found.lang_pred", "found.score")
    )
