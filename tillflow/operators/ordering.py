"""Numbering rows in one global order without sorting them in a single task.

A window with no partition key puts every row into one task, so it is never
used on tables that grow. Instead the rows are range-partitioned by the order
(a hot key spreads over several ranges because the order includes its tie
breakers), each row keeps the id of its range, and the table is written. The
per-range row counts are a table with one row per range, whose running sum
gives each range's first number; rows are then numbered within their range.
Numbering is computed from the written table, so re-running a task cannot
move a row into another range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_chunks(df: DataFrame, order: list[Column], chunks: int | None = None) -> DataFrame:
    """``df`` range-partitioned by ``order`` with each row's range id in ``_chunk``."""
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_chunk", F.spark_partition_id())


def range_offsets(staged: DataFrame) -> DataFrame:
    """Each range of a written ``range_chunks`` table with its rows and the rows before it."""
    counts = staged.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a single small window is enough for the running sum.
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_chunk", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def number_rows(staged: DataFrame, order: list[Column]) -> DataFrame:
    """Rows of a written ``range_chunks`` table with ``row_no`` (1-based) in ``order``."""
    return _numbered(staged, range_offsets(staged), order)


def numbered_slice(staged: DataFrame, offsets: DataFrame, order: list[Column], first: int, last: int) -> DataFrame:
    """The rows ``first`` to ``last`` of ``number_rows``, read from the ranges that hold them.

    ``offsets`` are the written ``range_offsets`` of ``staged``, which is stored by ``_chunk``.
    """
    touched = offsets.where((F.col("_offset") < last) & (F.col("_offset") + F.col("_n") >= first))
    held = staged.where(F.col("_chunk").isin([r["_chunk"] for r in touched.select("_chunk").collect()]))
    return _numbered(held, touched, order).where(F.col("row_no").between(first, last))


def _numbered(staged: DataFrame, offsets: DataFrame, order: list[Column]) -> DataFrame:
    within = Window.partitionBy("_chunk").orderBy(*order)
    return (
        staged.join(F.broadcast(offsets.select("_chunk", "_offset")), "_chunk")
        .withColumn("row_no", F.col("_offset") + F.row_number().over(within))
        .drop("_chunk", "_offset")
    )
