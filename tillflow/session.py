"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor. Above it the
# join is left to the planner (sort-merge, or AQE's runtime conversion).
DIM_BROADCAST_ROWS = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    When a local session names none, a folder under the warehouse directory is
    registered as the checkpoint directory and used. On a cluster that folder could lie
    on one machine, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/tillflow-work"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared work root."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def broadcast_small(df: DataFrame, max_rows: int = DIM_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check is a bounded count (it stops after ``max_rows + 1`` rows), so a
    dimension that grows beyond the bound falls back to a shuffled join instead
    of exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    Parsing raw JSON is the costliest per-row work here. A scan yields one
    partition per file split, so a small log stored as one Parquet row group
    would be parsed by a single task; such input is spread round robin first.
    A large log is already split by the scan and is returned unchanged, so its
    raw text is never shuffled. Round-robin repartitioning sorts rows before
    assigning them, so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


# Rows per task where a key's rows are brought together by ``tasks_for``.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Number of tasks in which ``df`` can be joined or sorted with about ``rows`` rows each.

    Spark merges shuffled partitions by their compressed size. Rows of a few numbers
    compress so well that millions of them would end up in the memory of one task; partitions
    whose number is given to ``repartition`` stay apart.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows + 1)
