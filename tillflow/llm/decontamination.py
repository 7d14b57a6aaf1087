"""Finds benchmark passages inside documents: a prefix-filtered join of word shingles.

Every benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words; a shorter item
is one window. A document contains a window if the window's shingles stand in it one after the
other, so each window can be looked up by a single one of them. That one is the shingle that
the documents hold least often. The join on it gives candidate positions; those where the
window would begin before the text or end after it are dropped, and at the others every
shingle of the window is compared with the one that the document has there.

Shingles are compared by 64-bit hashes. A long window has nine overlapping ones, which must all
agree in place.

Defined results: null texts and texts without words have no words, no hits and no items.
Repeated rows are judged alike, each on its own. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.expressions import bind
from tillflow.session import run_folder

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A document is contaminated if at least one in this many of its words is inside a window.
WORDS_PER_HIT = 20


def words_of(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased: runs of digits, a-z and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def shingles(words: Column, widths: Iterable[int]) -> Column:
    """A hash for each run of as many words as one of ``widths``, one width after the other."""
    none = F.array().cast("array<bigint>")

    def runs(hashed: Column, width: int) -> Column:
        places = F.sequence(F.lit(0), F.size(hashed) - width)
        run = F.transform(places, lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(width)]))
        return F.when(F.size(hashed) >= width, run).otherwise(none)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda hashed: F.concat(none, *[runs(hashed, width) for width in widths]))


def windows_of(benchmark: DataFrame) -> DataFrame:
    """``item``, ``length``, ``width`` and ``parts``: the shingle hashes of each window of each item."""
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    width = F.least("length", F.lit(SHINGLE_WORDS))
    by_width = F.lit(None).cast("array<bigint>")
    for n in range(1, SHINGLE_WORDS + 1):
        by_width = F.when(F.col("width") == n, shingles(F.col("words"), [n])).otherwise(by_width)
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", length)
        .withColumn("width", width)
        .withColumn("all_parts", by_width)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
        .withColumn("parts", F.slice("all_parts", F.col("start"), F.col("length") - F.col("width") + 1))
        .select("item", "length", "width", "parts")
    )


def shared_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold a shingle of any window.

    Each document sends out only hashes, never its text: one row per shingle, most of which
    end at the join with the benchmark's few.
    """
    wanted = windows.select("width", F.explode("parts").alias("shingle")).distinct()
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect())
    listed = (
        docs.select("doc_id", F.xxhash64("text").alias("copy"), words_of(F.col("text")).alias("words"))
        .select("doc_id", "copy", F.size("words").alias("n_words"), shingles(F.col("words"), widths).alias("runs"))
        # The outer form keeps the planner from testing first, by computing them, that there are runs.
        .select("doc_id", "copy", "n_words", F.posexplode_outer("runs").alias("at", "shingle"))
    )
    # The runs of the narrower widths stand before those of a width.
    before = F.lit(0)
    for narrow in widths:
        ahead = F.greatest(F.col("n_words") - narrow + 1, F.lit(0))
        before = before + F.when(F.col("width") > narrow, ahead).otherwise(0)
    return listed.join(wanted, "shingle").select(
        "doc_id", "copy", "n_words", "width", (F.col("at") - before).alias("place"), "shingle"
    )


def rarest_shingles(windows: DataFrame, held: DataFrame) -> DataFrame:
    """Each distinct window of ``windows`` with the shingle to look it up by, the rarest in ``held``.

    A window with a shingle that no document holds cannot occur and is left out.
    """
    counts = held.groupBy("width", "shingle").agg(F.count("*").alias("n"))
    parts = windows.select("length", "width", "parts").distinct()
    placed = parts.select("*", F.posexplode("parts").alias("offset", "shingle"))
    chosen = (
        placed.join(counts, ["width", "shingle"], "left")
        .groupBy("length", "width", "parts")
        .agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
    )
    return chosen.where("rarest.n IS NOT NULL").select(
        "length", "width", "parts", "rarest.shingle", "rarest.offset"
    )


def occurrences(held: DataFrame, rarest: DataFrame) -> DataFrame:
    """Every place where a window stands in a document: its start, length and parts."""
    reach = WINDOW_WORDS - SHINGLE_WORDS
    around = (
        Window.partitionBy("doc_id", "copy", "width").orderBy("place").rowsBetween(-reach, reach)
    )
    placed = held.distinct().withColumn("near", F.collect_list(F.struct("place", "shingle")).over(around))
    start = F.col("place") - F.col("offset")
    expected = F.transform("parts", lambda s, k: F.struct((F.col("start") + k).alias("place"), s.alias("shingle")))
    return (
        placed.join(rarest, ["width", "shingle"])
        .withColumn("start", start)
        .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
        .where(F.forall(expected, lambda part: F.array_contains(F.col("near"), part)))
        .select("doc_id", "copy", "n_words", "start", "length", "parts")
    )


def covered_words(spans: Column) -> Column:
    """Words inside any of ``spans``, an array of (start, length)."""
    blank = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(end - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(
            (seen["total"] + fresh).alias("total"), F.greatest(end, seen["end"]).alias("end")
        )

    return F.aggregate(F.sort_array(spans), blank, add, lambda seen: seen["total"])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold a window of ``benchmark``: their words, hit words and items.

    ``docs`` needs ``doc_id`` and ``text``. ``copy``, a hash of the text, tells rows of one id
    apart. The result is written to the shared work folder; it is small, and a join with it
    can then be planned by its size.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "passages")
    windows = windows_of(benchmark)
    shared_shingles(docs, windows).write.parquet(f"{folder}/shingles")
    held = spark.read.parquet(f"{folder}/shingles")
    occurrences(held, rarest_shingles(windows, held)).write.parquet(f"{folder}/occurrences")
    found = spark.read.parquet(f"{folder}/occurrences")

    key = ["doc_id", "copy"]
    hits = found.groupBy(*key, "n_words").agg(
        covered_words(F.collect_set(F.struct("start", "length"))).cast("long").alias("n_hit")
    )
    items = (
        found.select(*key, "length", "parts")
        .distinct()
        .join(windows.select("length", "parts", "item").distinct(), ["length", "parts"])
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    same = F.col("h.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("h.copy") == F.col("i.copy"))
    hits.alias("h").join(items.alias("i"), same).select(
        "h.*", "i.items", (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")).alias("contaminated")
    ).write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words inside benchmark windows and whether they contaminate it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("copy"),
        F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.copy") == F.col("f.copy"))
    items = F.coalesce("f.items", F.array().cast("array<string>"))
    return (
        counted.alias("d")
        .join(found.alias("f"), same, "left")
        .select(
            "d.doc_id",
            "d.n_words",
            F.coalesce("f.n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            F.coalesce("f.contaminated", F.lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``, with all their columns."""
    found = find_passages(docs.select("doc_id", "text"), benchmark).where("contaminated")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(found["doc_id"]) & (F.xxhash64("row.text") == found["copy"])
    return rows.join(found, same, "left_anti").select("row.*")
