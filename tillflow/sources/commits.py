"""Numbered commits of derived tables, each of which only one writer can make.

Parquet files do not say which of them belong together. So each change of a table first writes
new folders and then one small commit file that names them. The file's name is the next number,
and it is created only if it does not exist: of two writers, one gets the number and the other
is told. Readers take the newest commit, so they never see half a change, and a failed or lost one
leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CommitConflict(RuntimeError):
    """Another writer changed the table since this one had read it."""


class Commits:
    """The commit files of the table folder ``base``."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark, self.folder = spark, f"{base.rstrip('/')}/_commits"

    def _path(self, name: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def newest(self) -> tuple[int, dict]:
        """The number and contents of the newest commit; 0 and nothing before the first one.

        A file that its writer left unfinished keeps its number, but counts for nothing.
        """
        path, files = self._path()
        numbers = sorted(int(f.getPath().getName()) for f in files.listStatus(path)) if files.exists(path) else []
        for number in reversed(numbers):
            text = self.spark.read.text(f"{self.folder}/{number:012d}", wholetext=True).first()
            if text and text[0].endswith("\n"):
                return numbers[-1], json.loads(text[0])
        return (numbers[-1] if numbers else 0), {}

    def add(self, number: int, contents: dict) -> None:
        """Make commit ``number``, or raise ``CommitConflict`` if there is one."""
        path, files = self._path(f"{number:012d}")
        try:
            target = files.create(path, False)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise CommitConflict(f"{path} exists") from error
            raise
        target.write(bytearray(json.dumps(contents).encode() + b"\n"))
        target.close()


def written_once(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """The folder that ``write`` has filled under ``base``, by now or in an earlier call with this ``base``.

    A call that stops in the middle leaves a folder that is never read; the next one writes its own.
    """
    commits = Commits(spark, base)
    number, held = commits.newest()
    if not held:
        held = {"folder": f"{base.rstrip('/')}/{uuid.uuid4().hex}"}
        write(held["folder"])
        commits.add(number + 1, held)
    return held["folder"]


class PartitionedTables:
    """Tables in partitions, changed together by numbered batches.

    A batch writes only the partitions that its rows touch, and they all become visible at once with
    the batch's id. A batch that is replayed after a restart finds its id and changes nothing.
    """

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark, self.base = spark, base.rstrip("/")
        self.commits = Commits(spark, base)
        self.number, self.state = self.commits.newest()
        self.changes: dict[str, dict[str, list[str]]] = {}

    def has(self, batch: int) -> bool:
        """Whether batch ``batch``, or a later one, is committed."""
        return self.state.get("batch", -1) >= batch

    def holds(self, table: str) -> bool:
        """Whether ``table`` has committed rows."""
        return bool(self.state.get("tables", {}).get(table))

    def read(self, table: str, schema: str | T.StructType, parts: list[str] | None = None) -> DataFrame:
        """The committed rows of ``table``, of all partitions or only of ``parts``."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        held = self.state.get("tables", {}).get(table, {})
        folders = [f for part in (held if parts is None else parts) for f in held.get(part, [])]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def gathered(self, rows: DataFrame, part: str) -> DataFrame:
        """``rows`` with their partition by column ``part`` as ``_part``, each partition in one task.

        Rows that are then grouped by ``_part`` and further keys are not shuffled again, neither for that nor
        to be written.
        """
        # Small partitions are many small files. A fixed number of tasks keeps the optimizer from
        # giving all of them to one.
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        named = F.coalesce(F.col(part).cast("string"), F.lit("none"))
        return rows.withColumn("_part", named).repartition(tasks, "_part")

    def _write(self, table: str, rows: DataFrame, part: str) -> dict[str, str]:
        """Write ``rows`` with a folder per value of ``part``; the folder of each value."""
        folder = f"{self.base}/{table}/{uuid.uuid4().hex}"
        # Nobody reads the folder before its commit, so the tasks may put their files in place themselves.
        (
            (rows if "_part" in rows.columns else self.gathered(rows, part))
            .write.partitionBy("_part")
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .parquet(folder)
        )
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in found if f.isDirectory()]
        return {name.removeprefix("_part="): f"{folder}/{name}" for name in names}

    def replace(self, table: str, rows: DataFrame, part: str, parts: list[str] | None = None) -> None:
        """With the next commit, ``rows`` take the place of the partitions ``parts``, by column ``part``.

        Without ``parts`` they take the place of the whole table.
        """
        written = self._write(table, rows, part)
        parts = [*self.state.get("tables", {}).get(table, {}), *written] if parts is None else parts
        self.changes.setdefault(table, {}).update({p: [written[p]] if p in written else [] for p in parts})

    def append(self, table: str, rows: DataFrame, part: str) -> list[str]:
        """With the next commit, ``rows`` join their partitions by column ``part``, which are returned."""
        written, held = self._write(table, rows, part), self.state.get("tables", {}).get(table, {})
        self.changes.setdefault(table, {}).update({p: [*held.get(p, []), f] for p, f in written.items()})
        return sorted(written)

    def pending(self, table: str, schema: str, parts: list[str]) -> DataFrame:
        """The rows of ``parts`` as the next commit will leave them."""
        held = self.state.get("tables", {}).get(table, {}) | self.changes.get(table, {})
        folders = [f for part in parts for f in held.get(part, [])]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch: int | None = None) -> None:
        """Make all changes since the last commit visible, with the id of the ``batch`` they came from."""
        tables = dict(self.state.get("tables", {}))
        for table, parts in self.changes.items():
            tables[table] = {p: f for p, f in (tables.get(table, {}) | parts).items() if f}
        state = {"batch": self.state.get("batch", -1) if batch is None else batch, "tables": tables}
        self.commits.add(self.number + 1, state)
        self.number, self.state, self.changes = self.number + 1, state, {}
