"""Puts groups of rows that must stay together into a given number of shards of equal size.

Groups enter the shards by best fit, largest first: each takes the shard with the least room in
which it still fits, found in a balanced tree of the remaining capacities. The capacity is the
smallest, by bisection, with which the groups need no more than the wanted number of shards. A
group larger than an equal share gets a shard of its own, and the others share the rest.

Groups of one size are interchangeable, so the packing works on sizes and the number of groups that
have each. Every group is packed by its own size, and none is ever split.

Defined results: null texts form one group of size one each; equal texts, and so repeated rows,
share a shard. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.numbering import numbered
from tillflow.session import run_folder

SHARDS = 8
# A group has many rows if they are more than this part of all rows.
MANY = 1000


@dataclass
class Room:
    """A node of the tree of remaining capacities: shards ordered by the room they have left."""

    key: tuple[int, int]
    left: Room | None = None
    right: Room | None = None
    height: int = 1


def height(node: Room | None) -> int:
    return node.height if node else 0


def balanced(node: Room) -> Room:
    """``node`` after rotations that keep the heights of its sides within one of each other."""
    lean = height(node.left) - height(node.right)
    if lean > 1:
        if height(node.left.left) < height(node.left.right):
            node.left = rotated(node.left, "right", "left")
        node = rotated(node, "left", "right")
    elif lean < -1:
        if height(node.right.right) < height(node.right.left):
            node.right = rotated(node.right, "left", "right")
        node = rotated(node, "right", "left")
    node.height = 1 + max(height(node.left), height(node.right))
    return node


def rotated(node: Room, up: str, down: str) -> Room:
    """The child on side ``up`` of ``node`` in its place, with ``node`` below it on side ``down``."""
    top = getattr(node, up)
    setattr(node, up, getattr(top, down))
    setattr(top, down, node)
    for changed in (node, top):
        changed.height = 1 + max(height(changed.left), height(changed.right))
    return top


def insert(node: Room | None, key: tuple[int, int]) -> Room:
    if node is None:
        return Room(key)
    side = "left" if key < node.key else "right"
    setattr(node, side, insert(getattr(node, side), key))
    return balanced(node)


def remove(node: Room | None, key: tuple[int, int]) -> Room | None:
    if node is None:
        return None
    if key == node.key:
        if not (node.left and node.right):
            return node.left or node.right
        heir = node.right
        while heir.left:
            heir = heir.left
        node.right = remove(node.right, heir.key)
        node.key = heir.key
    else:
        side = "left" if key < node.key else "right"
        setattr(node, side, remove(getattr(node, side), key))
    return balanced(node)


def tightest(node: Room | None, size: int) -> tuple[int, int] | None:
    """The least remaining capacity, with its shard, that holds ``size``."""
    best = None
    while node:
        if node.key[0] >= size:
            best, node = node.key, node.left
        else:
            node = node.right
    return best


def best_fit(sizes: Sequence[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """``(size, shard, n)`` for groups given as falling ``(size, n)``: ``n`` groups of ``size`` go to ``shard``.

    Groups of one size are interchangeable. The shard that is tightest for the first of them stays so
    until the next no longer fits, so they enter it together. A size that fits nowhere opens a new shard.
    """
    tree, opened, placed = None, 0, []
    for size, left in sizes:
        while left:
            room = tightest(tree, size)
            if room is None:
                room, opened = (capacity, opened), opened + 1
            else:
                tree = remove(tree, room)
            n = min(left, room[0] // size)
            placed.append((size, room[1], n))
            tree = insert(tree, (room[0] - n * size, room[1]))
            left -= n
    return placed


def assign(sizes: Sequence[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """As ``best_fit``, into ``shards`` shards with totals as equal as best fit makes them."""
    sizes = sorted(((size, n) for size, n in sizes if size and n), reverse=True)
    result, alone, rest = [], 0, sum(size * n for size, n in sizes)
    while shards - alone > 1 and sizes and sizes[0][0] * (shards - alone) >= rest:
        size, n = sizes[0]
        result.append((size, alone, 1))
        sizes = [(size, n - 1), *sizes[1:]] if n > 1 else sizes[1:]
        rest -= size
        alone += 1
    if not sizes:
        return result
    low = max(sizes[0][0], -(-rest // (shards - alone)))
    high = 2 * low
    while low < high:
        capacity = (low + high) // 2
        if max(shard for _, shard, _ in best_fit(sizes, capacity)) < shards - alone:
            high = capacity
        else:
            low = capacity + 1
    return result + [(size, alone + shard, n) for size, shard, n in best_fit(sizes, low)]


def shard_of_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``group`` and its ``shard``, from one row per ``group`` with its total ``size``.

    Only the sizes and how many groups have each meet on the driver. There are few: ``k`` different
    sizes take at least ``k * k / 2`` bytes.
    """
    spark = groups.sparkSession
    sizes = [(r["size"], r["n"]) for r in groups.groupBy("size").agg(F.count("*").alias("n")).collect()]
    ends: dict[int, int] = {}
    ranges = []
    for size, shard, n in assign(sizes, shards):
        ranges.append((size, (ends.get(size, 0), shard)))
        ends[size] = ends.get(size, 0) + n
    starts = spark.createDataFrame(ranges, "size long, start struct<at: long, shard: int>")
    held = starts.groupBy("size").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    mine = F.filter("starts", lambda s: s["at"] <= F.col("at"))
    named = numbered(groups, "size", [F.col("group")])
    return named.join(held, "size").select("group", F.element_at(mine, -1)["shard"].alias("shard"))


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    Only ids, sizes and hashes move between tasks, never the texts.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "sharding")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "rows",
    )
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "groups")
    placed = saved(shard_of_groups(groups.select("group", "size"), shards), "placed")

    # Groups with many rows are few, so they can go to every task; the rows of the others are joined by group.
    many = groups.where(F.col("n") * MANY > rows.count()).join(placed, "group").select("group", "shard").collect()
    known = F.lit(None).cast("int")
    if many:
        known = F.element_at(F.create_map(*[F.lit(v) for r in many for v in (r["group"], r["shard"])]), F.col("group"))
    marked = rows.withColumn("known", known)
    sharded = saved(
        marked.where("known IS NOT NULL")
        .withColumnRenamed("known", "shard")
        .unionByName(marked.where("known IS NULL").drop("known").join(placed, "group")),
        "sharded",
    )
    return numbered(sharded, "shard", [F.col("doc_id"), F.col("group")]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("at").alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes, equal texts together."""
    return shard_rows(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
