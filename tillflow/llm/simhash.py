"""Near-duplicate texts by fingerprints that differ in a few bits.

A fingerprint has 64 bits; a bit is set if it is set in more than half the hashes of a text's
word shingles. Candidates are found on a ring of bit segments: if two fingerprints differ in
at most ``d`` of all bits, some segment starts a chain along which the differences of the
first ``l`` of ``m`` segments never exceed ``l * d / m``. The leading segments of such a chain
must be equal, which gives the join key; the rest of the chain's budgets prune the joined
pairs before their full difference is counted.

The more fingerprints there are, the more segments are cut, which makes the keys longer.
Fingerprints that share a key with far more others than usual are not paired. Each of them is listed
under itself and under every fingerprint one bit away: two of them differ in two bits or fewer
exactly if they meet under some such entry, and at most 65 fingerprints meet under one.

Defined results: a null text, or one without words, has the fingerprint zero, which is
linked like any other. Repeated rows share a fingerprint. Rows without an id get a group but
are never its name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillflow.llm.components import component_roots
from tillflow.session import run_folder

BITS = 64
SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 2
# The fewest segments. The bits of real texts are not independent, so fewer would crowd the keys.
SEGMENTS = 7
# Fingerprints under one key up to which all their pairs are tested, unless most keys have more.
PAIRED = 256
# Testing this many pairs takes as long as sending a fingerprint to one more key.
PAIRS_PER_KEY = 16
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes, shared: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists that begin with the last ``shared`` words of the one before."""
    start, carried = 0, []
    while start < len(text):
        cut = SPACE.search(text, start + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        words = carried + text[start:end].split()
        yield words
        start, carried = end, words[len(words) - shared :] if len(words) > shared else words


def fingerprint(text: str | None, width: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The fingerprint of ``text`` as a signed 64-bit number."""
    digest, ones, total, few = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), 0, []
    for words in word_blocks((text or "").encode("utf-8", "surrogatepass").lower(), width - 1):
        few = words
        runs = zip(*(words[k:] for k in range(width)), strict=False)
        hashes = np.array([digest(b" ".join(run), seed) for run in runs], dtype="<u8")
        for at in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total and few:
        hashes = np.array([digest(b" ".join(few), seed)], dtype="<u8")
        ones, total = np.unpackbits(hashes.view(np.uint8)).astype(np.int64), 1
    return int(np.packbits(2 * ones > total).view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Column form of ``fingerprint``."""
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring(segments: int, distance: int) -> tuple[list[int], list[int]]:
    """The mask of each segment, and of the segments that must be equal in a chain from each."""
    edges = [BITS * k // segments for k in range(segments + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    equal = -(-segments // distance) - 1
    heads = [sum(masks[(k + j) % segments] for j in range(equal)) for k in range(segments)]
    return masks, heads


def shared_keys(prints: int, segments: int, distance: int) -> float:
    """How many of ``prints`` random fingerprints are expected under one key."""
    return prints / 2.0 ** min(head.bit_count() for head in ring(segments, distance)[1])


def segments_for(prints: int, distance: int = DISTANCE) -> int:
    """The number of segments with which ``prints`` fingerprints take the least work."""
    cuts = range(SEGMENTS, BITS, distance)
    return min(cuts, key=lambda m: m * (1 + shared_keys(prints, m, distance) / PAIRS_PER_KEY))


def chain_holds(slot: Column, differing: Column, segments: int, distance: int) -> Column:
    """Whether the chain that starts at segment ``slot`` keeps its budget at every length."""
    masks, _ = ring(segments, distance)
    found = F.lit(False)
    for start in range(segments):
        held, chain = slot == start, 0
        for length in range(1, segments + 1):
            chain |= masks[(start + length - 1) % segments]
            counted = F.bit_count(differing.bitwiseAND(F.lit(signed(chain))))
            held = held & (counted * segments <= length * distance)
        found = found | held
    return found


def near_links(
    prints: DataFrame, distance: int = DISTANCE, segments: int | None = None, paired: int = PAIRED
) -> DataFrame:
    """Links ``a``, ``b`` that connect the same fingerprints as all pairs within ``distance``.

    ``prints`` has one row per distinct ``fp``; their number sets that of the ``segments``. Keys with over ``paired`` fingerprints take
    the listing by single-bit neighbours, which is exact for a distance of two.
    """
    if distance != 2:
        raise ValueError("single-bit neighbours settle crowded keys for a distance of two only")
    spark, folder = prints.sparkSession, run_folder(prints.sparkSession, "simhash-keys")
    count = prints.count()
    segments = segments or segments_for(count, distance)
    paired = max(paired, int(8 * shared_keys(count, segments, distance)))
    _, heads = ring(segments, distance)
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(signed(h))) for h in heads])
    keyed = prints.select("fp", F.posexplode(keys).alias("slot", "key"))
    shared = keyed.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1")
    keyed.join(shared, ["slot", "key"]).write.parquet(folder)
    met = spark.read.parquet(folder)

    few = met.where(F.col("n") <= paired)
    left = few.select("slot", "key", F.col("fp").alias("a"))
    right = few.select("slot", "key", F.col("fp").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        left.join(right, ["slot", "key"])
        .where(F.col("a") < F.col("b"))
        .where(chain_holds(F.col("slot"), differing, segments, distance))
        .where(F.bit_count(differing) <= distance)
        .select("a", "b")
    )

    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << k)) for k in range(BITS)])
    crowded = met.where(F.col("n") > paired).select("fp").distinct()
    listed = crowded.select("fp", F.explode(flips).alias("flip"))
    meetings = listed.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("entry")).agg(
        F.min("fp").alias("a"), F.collect_set("fp").alias("others")
    )
    through = meetings.where(F.size("others") > 1).select("a", F.explode("others").alias("b"))
    return pairs.union(through.where("a != b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fp`` and ``component``, the smallest id reachable over near fingerprints, per row."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "simhash")
    printed = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("fp"))
    printed.write.parquet(f"{folder}/prints")
    printed = spark.read.parquet(f"{folder}/prints")

    first = printed.groupBy("fp").agg(F.min("id").alias("first"))
    first.write.parquet(f"{folder}/distinct")
    first = spark.read.parquet(f"{folder}/distinct")
    roots = component_roots(near_links(first.select("fp")))
    linked = roots.withColumnRenamed("node", "fp").join(first, "fp")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component"))
    groups = linked.join(lowest, "root").select("fp", "component")
    named = first.join(groups, "fp", "left").select("fp", F.coalesce("component", "first").alias("component"))
    return printed.join(named, "fp").select("id", "fp", "component")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near copies."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, the one with the smallest ``doc_id``.

    Different texts with one id are told apart by a hash. Rows without a ``doc_id`` cannot be named
    and all stay. Which rows go is decided on ids and hashes alone; the texts are only filtered.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "simhash-kept")
    mark = F.xxhash64("text")
    named = docs.where(F.col("doc_id").isNotNull()).select(F.struct("doc_id", mark.alias("mark")).alias("id"), "text")
    near_duplicate_groups(named, "id").groupBy("id").agg(
        F.count("*").alias("n"), F.bool_or(F.col("id") == F.col("component")).alias("first")
    ).select("id.*", "n", "first").write.parquet(folder)
    texts = spark.read.parquet(folder)
    rows = docs.select("doc_id", mark.alias("mark"), F.struct("*").alias("row"))
    kept = rows.join(texts.where("n > 1 OR NOT first").select("doc_id", "mark"), ["doc_id", "mark"], "left_anti")
    repeats = texts.where("n > 1 AND first").select("doc_id", "mark")
    if repeats.take(1):  # else the texts need not be read once more
        once = rows.join(repeats, ["doc_id", "mark"], "left_semi").dropDuplicates(["doc_id", "mark"])
        kept = kept.union(once)
    return kept.select("row.*")
