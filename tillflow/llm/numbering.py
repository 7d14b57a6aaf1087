"""Dense numbers for the rows of each group, where one group may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import run_folder


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``at``, counted from zero within ``group`` by ``order``, and ``nodes``, the group's size.

    The rows are cut into ranges of group and order and written, so that a large group spreads
    over many tasks; each range is then numbered behind the ones before it. ``group`` is never null.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "numbering")
    rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    held = spark.read.parquet(folder)
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = held.groupBy("range", group).agg(F.count("*").alias("n")).select(
        "range", group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"), F.sum("n").over(whole).alias("nodes")
    )
    within = F.row_number().over(Window.partitionBy("range", group).orderBy(*order))
    return (
        held.withColumn("within", within)
        .join(ranges, ["range", group])
        .withColumn("at", F.col("ahead") + F.col("within") - 1)
        .drop("range", "within", "ahead")
    )
