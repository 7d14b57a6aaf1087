"""Writers: versioned snapshots and CSV exports.

A derived table is published as a new version folder. It becomes the current one by a numbered
commit, which follows the write of its data, so a failed rebuild leaves the previous version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.commits import Commits


def publish_snapshot(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base``, make it current and return its folder.

    If the write fails, readers keep the previous version. If another writer publishes in the
    meantime, its version stays current and this one raises ``CommitConflict``. With
    ``partition_by``, each partition value is written by one task as one file, which suits tables
    whose partitions are bounded (a day of the rollup), not raw logs.
    """
    commits = Commits(df.sparkSession, base)
    number, _ = commits.newest()
    version = f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"
    if partition_by:
        df.repartition(*partition_by).write.partitionBy(*partition_by).parquet(version)
    else:
        df.write.parquet(version)
    commits.add(number + 1, {"version": version})
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    """The current version folder of ``base``, or None if there is none."""
    return Commits(spark, base).newest()[1].get("version")


def read_snapshot(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """Read the current version of a published table."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)


def publish_and_read(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the written table, which also cuts its lineage."""
    version = publish_snapshot(df, base, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back (lineage cut, restart point)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, order: list[str], single_file: bool = False) -> str:
    """Write ``df`` as one CSV with a header, in the order of its columns ``order``, which are not written.

    The header is a row that sorts before all others, so the part files, joined by name,
    are one CSV, however many there are. ``single_file`` writes one part; use it only for a scoped
    export whose size is bounded.
    """
    shown = [c for c in df.columns if c not in order]
    header = df.sparkSession.createDataFrame([(0, ",".join(shown))], "_place int, value string")
    text = df.select(F.lit(1).alias("_place"), F.to_csv(F.struct(*shown), {"escape": '"'}).alias("value"), *order)
    lines = header.unionByName(text, allowMissingColumns=True).orderBy("_place", *order).select("value")
    (lines.coalesce(1) if single_file else lines).write.mode("errorifexists").text(path)
    return path
