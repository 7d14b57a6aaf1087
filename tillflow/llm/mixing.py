"""Mixes sources to target weights by choosing how many copies of each document to take.

Each source's share of all words follows its weight, up to ``COPIES`` times its own words. Within a
source, every class of similar lengths keeps its share, so that the mix does not turn towards short
or long documents. Among all rates with these word totals, the ones closest to taking each document
once, in the sense of entropy, are exponentially tilted: ``exp(tilt * size)``, at most ``COPIES``.
The tilts solve a convex dual problem, by Newton steps that sum over the whole table.

The rates depend on source and size only, so the steps run on the counts of documents by source and
size. A source has few distinct sizes: ``k`` of them take at least ``k * k / 2`` words. Rates become
whole copies from the longest documents down, and each size makes up for what the one before it took
too much or too little. Which documents of a size get one more copy follows from a hash of the id.

Defined results: null and empty texts have size zero and are not taken. A null source is a source of
its own. Documents with one id are told apart by size only. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.numbering import numbered
from tillflow.session import run_folder

COPIES = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
# Relative error of the word totals at which the Newton steps end.
EXACT = 1e-6
STEPS = 60
# Documents of one size are numbered in parts of about this many.
PART_ROWS = 200_000


def capped_targets(sources: DataFrame, copies: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: shares of all words by weight.

    No target exceeds ``copies`` times its source; the others share what is left by weight.
    """
    full = copies * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, capped = 0.0, -1
    while True:
        over = full <= unit * F.col("weight")
        held = sources.agg(
            F.count_if(over).alias("n"), F.sum(F.when(over, full)).alias("full"), F.sum(F.when(~over, F.col("weight"))).alias("open")
        ).first()
        if held["n"] == capped or not held["open"]:
            return sources.withColumn("target", F.least(full.cast("double"), unit * F.col("weight")))
        unit, capped = (total - (held["full"] or 0)) / held["open"], held["n"]


def tilted_rates(classes: DataFrame, copies: int) -> DataFrame:
    """``classes`` (``key``, ``size``, ``n``, ``source_size``, ``target``) with ``rate``, the copies per document.

    A class of lengths reaches from a power of two up to the next. Its tilt is kept between bounds
    that hold the solution, and halves them where a Newton step would leave them.
    """
    spark, folder = classes.sparkSession, run_folder(classes.sparkSession, "mixing-tilts")
    sized = classes.where("size > 0 AND target > 0").withColumn("band", F.floor(F.log2("size")))
    words, share = F.col("n") * F.col("size"), F.max(F.col("target") / F.col("source_size"))
    edge = 2 * math.log(copies)
    state = sized.groupBy("key", "band").agg(
        (F.sum(words) / F.sum("n")).alias("scale"), (F.sum(words) * share).alias("wanted"), share.alias("share")
    ).select(
        "key",
        "band",
        "scale",
        "wanted",
        F.when(F.col("share") >= copies, edge).otherwise(F.log("share")).alias("tilt"),
        F.least(F.lit(0.0), 2 * F.log("share")).alias("low"),
        F.lit(edge).alias("high"),
    )
    rate = F.least(F.lit(float(copies)), F.exp(F.col("tilt") * F.col("size") / F.col("scale")))
    taken = words * rate
    for step in range(STEPS):
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        moved = sized.join(state, ["key", "band"]).groupBy("key", "band", *state.columns[2:]).agg(
            F.sum(taken).alias("got"),
            F.sum(F.when(rate < copies, taken * F.col("size") / F.col("scale"))).alias("slope"),
        )
        moved.write.parquet(f"{folder}/{step}-sums")
        moved = spark.read.parquet(f"{folder}/{step}-sums")
        miss = F.col("got") - F.col("wanted")
        if (moved.agg(F.max(F.abs(miss) / F.col("wanted"))).first()[0] or 0) <= EXACT:
            break
        low, high = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")), F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - miss / F.col("slope")
        state = moved.withColumns({"low": low, "high": high, "newton": newton}).select(
            "key",
            "band",
            "scale",
            "wanted",
            F.when(F.col("newton").between(F.col("low"), F.col("high")), F.col("newton"))
            .otherwise((F.col("low") + F.col("high")) / 2)
            .alias("tilt"),
            "low",
            "high",
        )
    tilts = state.select("key", "band", "tilt", "scale")
    return classes.withColumn("band", F.floor(F.log2("size"))).join(tilts, ["key", "band"], "left").select(
        *classes.columns, F.coalesce(rate, F.lit(0.0)).alias("rate")
    )


def whole_copies(sizes: Sequence[int], counts: Sequence[int], rates: Sequence[float], copies: int) -> list[int]:
    """How many copies to take of all documents of each of the falling ``sizes`` together."""
    taken, owed = [], 0.0
    for size, n, rate in zip(sizes, counts, rates, strict=True):
        owed += n * rate * size
        whole = min(max(round(owed / size), 0), copies * n) if size else 0
        owed -= whole * size
        taken.append(whole)
    return taken


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, copies: int = COPIES) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``taken`` words.

    ``weights`` has a ``weight`` per ``source``. Without it, the sources weigh ``WEIGHTS`` in turn, in
    the order of their names, null last.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = saved(docs.select("doc_id", key.alias("key"), size.alias("size")), "rows")
    classes = saved(rows.groupBy("key", "size").agg(F.count("*").alias("n")), "classes")
    sources = classes.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    if weights is None:
        ranked = numbered(sources.withColumn("all", F.lit("")), "all", [F.col("key") == "", F.col("key")])
        turn = F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("at") % len(WEIGHTS)).cast("int"))
        sources = ranked.select("key", "source_size", turn.alias("weight"))
    else:
        sources = sources.join(weights.select(key.alias("key"), "weight"), "key", "left").fillna(0, ["weight"])
    targets = saved(capped_targets(saved(sources, "weights"), copies), "targets").drop("weight")

    def rounded(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("size", ascending=False)
        held["whole"] = whole_copies(held["size"].tolist(), held["n"].tolist(), held["rate"].tolist(), copies)
        return held[["key", "size", "n", "source_size", "target", "whole"]]

    schema = "key string, size long, n long, source_size long, target double, whole long"
    rates = tilted_rates(saved(classes.join(targets, "key"), "goals"), copies)
    whole = saved(rates.groupBy("key").applyInPandas(rounded, schema), "copies")

    parts = 1 + (whole.agg(F.sum("n")).first()[0] or 0) // PART_ROWS
    split = rows.withColumn("mark", F.xxhash64("doc_id")).withColumn("part", F.pmod("mark", F.lit(parts)))
    group = ["key", "size", "part"]
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy(group).agg(F.count("*").alias("held")).select(
        *group, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead")
    ).join(whole, ["key", "size"])
    place = F.col("ahead") + F.row_number().over(Window.partitionBy(group).orderBy("mark", "doc_id")) - 1
    each = F.expr("whole div n") + (F.col("place") < F.col("whole") % F.col("n")).cast("long")
    return (
        split.join(offsets, group)
        .withColumn("place", place)
        .select("doc_id", "size", "source_size", "target", (each * F.col("size")).alias("taken"))
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the words that a mix with the default weights takes of each."""
    return mixed_documents(spark.read.parquet(f"{root}/documents.parquet"))
