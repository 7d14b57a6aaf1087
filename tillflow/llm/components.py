"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of ``links``.

    ``links`` has the columns ``a`` and ``b``; their order, repeats and links of a node to
    itself do not matter. Every node of a link is returned once, a root with itself.

    Each step links the neighbours of every node to the smallest one among them, first for
    larger neighbours and then for smaller ones. The links stay as many at most, and after a
    number of steps that grows with the logarithm of the longest path they are stars around
    the roots. Each step is written to the shared work folder, so that a lost executor costs
    one step.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def saved(frame: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        frame.distinct().write.parquet(f"{folder}/{step}")
        held = spark.read.parquet(f"{folder}/{step}")
        mark = held.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low")))
        return held, tuple(mark.first())

    a, b = F.col("a"), F.col("b")
    current, mark = saved(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), 0
    )
    step, before = 0, None
    while mark != before:
        step, before = step + 1, mark
        both = current.select(F.col("high").alias("x"), F.col("low").alias("y")).union(
            current.select(F.col("low").alias("x"), F.col("high").alias("y"))
        )
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
        outer = (
            both.where("y > x").join(least, "x").select(F.col("y").alias("high"), F.col("m").alias("low"))
        ).distinct()
        lowest = outer.groupBy("high").agg(F.min("low").alias("m"))
        inner = outer.join(lowest, "high").where("low != m")
        current, mark = saved(
            inner.select(F.col("low").alias("high"), F.col("m").alias("low")).union(
                lowest.select("high", F.col("m").alias("low"))
            ),
            step,
        )
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
