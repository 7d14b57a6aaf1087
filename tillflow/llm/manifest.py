"""Hash tree over a table of documents, with a proof for every row.

The rows of each source are the leaves of a tree, and the tops of these trees are the leaves of one
more tree, whose top is the root. Whoever trusts the root can check any row with its proof alone:
the digests beside the row's own at every level.

Every level is a join of the nodes with themselves: a node computes the places of its siblings and
meets them there. The node in the first slot of each run then gives their parent. Each level is
written to the shared work folder, so that a lost executor costs one level.

Defined results: a null value counts as ``-``, which no value equals. Rows with one id are ordered by
their digests, so the order of equal rows does not matter. Rows without an id or a source come
first. An empty table has no rows and no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.numbering import numbered
from tillflow.session import run_folder

FAN_OUT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: binary, after: binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex over ``values``, each with its length before it so that none can run into the next."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def text_of(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def joined_digest(before: Column, own: Column, after: Column) -> Column:
    """The parent's digest in hex, from the digests of a run; ``own`` is in hex already."""
    return F.sha2(F.concat(text_of(before), own, text_of(after)), 256)


def with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with the joined digests of the siblings ``before`` and ``after`` each."""
    slot, found = F.col("at") % fan_out, nodes
    for shift in range(1, fan_out):
        place = F.col("at").bitwiseXOR(F.lit(1)) if fan_out == 2 else F.col("at") - slot + (slot + shift) % fan_out
        peers = nodes.select("key", F.col("at").alias("place"), F.col("digest").alias(f"peer{shift}"))
        found = found.withColumn("place", place).join(peers, ["key", "place"], "left").drop("place")
    shifted = F.array(F.lit(None).cast("binary"), *[F.col(f"peer{s}") for s in range(1, fan_out)])
    held = [F.get(shifted, F.pmod(F.lit(s) - slot, F.lit(fan_out)).cast("int")) for s in range(fan_out)]
    none = F.lit(b"")
    return found.withColumns(
        {
            "before": F.concat(*[F.when(slot > s, F.coalesce(h, none)).otherwise(none) for s, h in enumerate(held)]),
            "after": F.concat(*[F.when(slot < s, F.coalesce(h, none)).otherwise(none) for s, h in enumerate(held)]),
        }
    ).drop(*[f"peer{s}" for s in range(1, fan_out)])


def grow(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The levels of the trees over ``leaves`` (``key``, ``at``, ``nodes``, ``digest``), from the bottom.

    ``nodes`` is the number of nodes that the tree ``key`` has on a level; its top is where that is one.
    """
    spark, folder = leaves.sparkSession, run_folder(leaves.sparkSession, "hash-tree")
    levels, nodes, widest = [], leaves, None
    while True:
        with_siblings(nodes, fan_out).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        widest = -(-widest // fan_out) if widest else levels[0].agg(F.max("nodes")).first()[0] or 1
        if widest == 1:
            return levels
        nodes = levels[-1].where((F.col("nodes") > 1) & (F.col("at") % fan_out == 0)).select(
            "key",
            F.expr(f"at div {fan_out}").alias("at"),
            F.expr(f"(nodes + {fan_out - 1}) div {fan_out}").alias("nodes"),
            F.unhex(joined_digest(F.col("before"), text_of(F.col("digest")), F.col("after"))).alias("digest"),
        )


def tops(levels: list[DataFrame]) -> DataFrame:
    """``key`` and ``digest`` of the top of each tree."""
    return reduce(DataFrame.union, [n.where("nodes = 1").select("key", "digest") for n in levels])


def with_paths(levels: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """The leaves with ``top``, their tree's, and ``path``, the siblings on the way up, nearest first.

    ``above`` has ``key``, ``top`` and the ``path`` that goes on from there.
    """
    found = None
    for nodes in reversed(levels):
        paths = nodes.where("nodes = 1").join(above, "key")
        if found is not None:
            parents = found.select("key", F.col("at").alias("parent"), "top", F.col("path").alias("rest"))
            step = F.array(F.struct("before", "after"))
            inner = nodes.where("nodes > 1").withColumn("parent", F.expr(f"at div {fan_out}"))
            below = inner.join(parents, ["key", "parent"]).withColumn("path", F.concat(step, "rest"))
            paths = paths.unionByName(below.drop("parent", "rest"))
        found = paths
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from the digest ``leaf``, in hex, and the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda own, step: joined_digest(step["before"], own, step["after"]))


def with_proofs(docs: DataFrame, leaf: Column, fan_out: int = FAN_OUT, **carried: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row, and the ``carried`` columns.

    The rows are ordered by ``source`` and ``doc_id``.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select("doc_id", key.alias("key"), F.unhex(leaf).alias("digest"), *[c.alias(n) for n, c in carried.items()])
    trees = grow(numbered(leaves, "key", [F.col("doc_id"), F.col("digest")]), fan_out)

    sources = tops(trees).select(F.lit("").alias("key"), F.col("key").alias("source"), "digest")
    upper = grow(numbered(sources, "key", [F.col("source")]), fan_out)
    root = tops(upper).first()
    end = sources.sparkSession.range(1).select(
        F.lit("").alias("key"), F.lit(b"").alias("top"), F.array().cast(PATH).alias("path")
    )
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "hash-tree-sources")
    with_paths(upper, end, fan_out).select(F.col("source").alias("key"), F.col("digest").alias("top"), "path").write.parquet(folder)
    above = spark.read.parquet(folder)
    return with_paths(trees, above, fan_out).select(
        "doc_id",
        text_of(F.col("digest")).alias("leaf"),
        text_of(F.col("top")).alias("subroot"),
        F.lit(root["digest"].hex() if root else None).cast("string").alias("root"),
        "path",
        *carried,
    )


def verified_documents(docs: DataFrame, received: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Every document's digests and proof, and whether the text in column ``received`` still leads to the root."""
    published = [F.col(c) for c in COLUMNS]
    arrived = row_digest(*[F.col(received if c == "text" else c) for c in COLUMNS])
    proved = with_proofs(docs, row_digest(*published), fan_out, arrived=arrived)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(text_of(s["before"]), text_of(s["after"]))), "")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("arrived"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
