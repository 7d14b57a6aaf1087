"""Structured Streaming jobs over the raw logs and the transaction table.

Every stream writes through ``foreachBatch`` into tables whose merge rule does
not depend on batch boundaries or arrival order: state keeps the winning
version per key (``max_by`` over an arrival-independent ordering), so merging
a batch into state equals merging all rows at once. A batch reads and writes only
the partitions its rows fall in, and commits them all at once with its id. A stream
that stops before the commit repeats the batch from the old state; one that stops
after it finds the id and skips the batch. Late copies are merged, never dropped:
there is no event-time watermark on these merges.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.core import gateway_day
from tillflow.operators import gateway_events as ge
from tillflow.operators import pos_decode as pd_
from tillflow.operators import rollup as ru
from tillflow.operators import settlement as st
from tillflow.sources.commits import PartitionedTables


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def merge_touched(
    tables: PartitionedTables, table: str, rows: DataFrame, part: str, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Combine ``rows`` with the partitions of ``table`` that they fall in, by column ``part``.

    The partition values of one micro-batch (its days or buckets) are few, so they are listed.
    """
    named = F.coalesce(F.col(part).cast("string"), F.lit("none"))
    touched = [r[0] for r in rows.select(named).distinct().collect()]
    if touched:
        held = tables.read(table, rows.schema, touched)
        tables.replace(table, combine(held.unionByName(rows)), part, touched)


def log_stream(spark: SparkSession, folder: str, file_name: str, schema, max_files: int = 1) -> DataFrame:
    """Stream the Parquet files named ``file_name`` (a glob) of a landing folder."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_name)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# Gateway log -> deduplicated transaction table ------------------------------

VERSION_KEY = ["serial", "trans_id", "trans_type", "status", "requested_amount", "trans_date"]
POLL_KEY = ["serial", "order_label", "status"]
TXN_SCHEMA = (
    "seq bigint, serial string, last_mod bigint, order_label string, trans_id string, "
    "original_trans_id string, trans_date string, trans_type string, command string, status string, "
    "amount decimal(12,2), requested_amount decimal(12,2), subtotal decimal(12,2), tax decimal(12,2), "
    "fee decimal(12,2), tip decimal(12,2)"
)


def stream_gateway_dedup(
    spark: SparkSession, log_stream_df: DataFrame, terminals: DataFrame, out: str
) -> DataFrame:
    """Streaming ingest of the card-terminal log into the deduplicated transaction table.

    State: per-day event versions (newest per version key) and per-bucket
    polling events, beside the rejected uploads. After the stream is consumed, the stored
    key's lowest seq is applied, giving the same rows as the batch ingest on the whole log.
    """
    tables = PartitionedTables(spark, f"{out}/tables")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.has(batch_id):
            return
        # The batch is parsed once; quarantine and accepted events read the staged rows.
        staged_path = f"{out}/staged/{uuid.uuid4().hex}"
        ge.staged_events(batch, terminals).write.parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        tables.append("quarantine", ge.left_out_of(staged), "reason")
        ev = ge.accepted_of(staged).select(*ge.TXN_COLUMNS)
        with_id = ev.where(F.length("trans_id") > 0).withColumn("day", gateway_day("trans_date"))
        polls = ev.where(F.col("trans_id").isNull() | (F.length("trans_id") == 0)).withColumn(
            "bucket", F.pmod(F.xxhash64("serial", "order_label"), F.lit(64))
        )
        merge_touched(tables, "versions", with_id, "day", lambda d: ge._latest(d, VERSION_KEY))
        merge_touched(tables, "polls", polls, "bucket", lambda d: ge._latest(d, POLL_KEY))
        tables.commit(batch_id)

    _run(log_stream_df.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    w = Window.partitionBy("serial", "order_label", "trans_date", "trans_id").orderBy("seq")
    versions = tables.read("versions", TXN_SCHEMA).withColumn("_rn", F.row_number().over(w))
    return versions.where("_rn = 1").drop("_rn").unionByName(tables.read("polls", TXN_SCHEMA))


# Gateway log -> stored transactions (resumable backfill) --------------------

def stream_backfill(spark: SparkSession, log_stream_df: DataFrame, stored: DataFrame, out: str) -> DataFrame:
    """Resumable sync of the log into stored transactions from the last committed position.

    The table starts as the stored rows; each batch merges its decoded events per stored
    key (newest last_mod, stored rows winning ties, then lowest seq). Rows without a
    usable key are never merged.
    """
    tables = PartitionedTables(spark, f"{out}/tables")
    cols = ge.TXN_COLUMNS

    def keyed(df: DataFrame, is_stored: int) -> DataFrame:
        return df.where(ge._usable_key()).select(
            *cols, F.lit(is_stored).alias("_stored"), gateway_day("trans_date").alias("day")
        )

    def combine(d: DataFrame) -> DataFrame:
        # A key lies within one day, so the rows of a day are shuffled once, to be merged and written.
        rank = F.struct(F.col("last_mod"), F.col("_stored"), -F.col("seq"))
        held = F.struct(*[c for c in d.columns if c not in ge.SYNC_KEY])
        days = tables.gathered(d, "day").groupBy("_part", *ge.SYNC_KEY)
        return days.agg(F.max_by(held, rank).alias("w")).select("_part", *ge.SYNC_KEY, "w.*")

    if not tables.number:
        tables.replace("txns", combine(keyed(stored, 1)), "day")
        tables.replace("unkeyed", stored.where(~ge._usable_key()).select(*cols, F.lit("all").alias("part")), "part")
        tables.commit()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.has(batch_id):
            return
        # Parsed once: the merge reads the batch's keyed rows twice (touched days, then rows).
        staged_path = f"{out}/staged/{uuid.uuid4().hex}"
        keyed(ge.decode_gateway_events(batch).where("is_object"), 0).write.parquet(staged_path)
        merge_touched(tables, "txns", spark.read.parquet(staged_path), "day", combine)
        tables.commit(batch_id)

    _run(log_stream_df.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    return tables.read("txns", TXN_SCHEMA).unionByName(tables.read("unkeyed", TXN_SCHEMA))


# Transactions -> daily rollup ---------------------------------------------

def stream_daily_stats(
    spark: SparkSession, txn_stream_df: DataFrame, merchants: DataFrame, terminals: DataFrame, out: str
) -> DataFrame:
    """Keep the daily rollup current as transactions arrive.

    Arriving transactions are stored by day. Each batch then recomputes exactly the days
    its rows fall in, from the transactions of those days alone, so a late row re-opens its
    day instead of being dropped, and no batch reads the whole table.
    """
    tables = PartitionedTables(spark, f"{out}/tables")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.has(batch_id):
            return
        dated = batch.select(*ge.TXN_COLUMNS, gateway_day("trans_date").alias("day")).where("day IS NOT NULL")
        days = tables.append("txns", dated, "day")
        rows = tables.pending("txns", TXN_SCHEMA, days)
        tables.replace("rollup", ru.daily_stats_for(ru.rollup_rows(rows, merchants, terminals), None), "day", days)
        tables.commit(batch_id)

    _run(txn_stream_df.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    return tables.read("rollup", ru.ROLLUP_SCHEMA)


# Transactions -> chain settlement -----------------------------------------

def stream_chain_state(spark: SparkSession, txn_stream_df: DataFrame, out: str) -> DataFrame:
    """Re-emit a chain's settlement whenever one of its events arrives.

    A stateful streaming aggregation per (serial, trans_id) in update mode;
    every emission is appended with its batch id and the current settlement of
    a chain is its latest emission. State lives in the checkpoint, so a restart
    continues from it.
    """
    agg = st.chain_aggregates(st.settle_rows(txn_stream_df))
    settled = st.finish_chains(agg)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/emissions/batch={batch_id}")

    _run(settled.writeStream.outputMode("update").foreachBatch(per_batch), f"{out}/checkpoint")
    emissions = spark.read.parquet(f"{out}/emissions")
    latest = emissions.groupBy("serial", "trans_id").agg(
        F.max_by(F.struct("net", "tip", "fee", "tax", "refund", "amount"), "batch").alias("w")
    )
    return latest.select("serial", "trans_id", "w.*")


# Upload bursts ------------------------------------------------------------

def stream_upload_bursts(spark: SparkSession, streams: list[DataFrame], out: str, limit: int = 30) -> DataFrame:
    """Senders with more than ``limit`` uploads in one aligned second of arrival time.

    Each micro-batch counts its rows per (serial, second) and writes the counts
    under its batch id, so a batch replayed after a restart overwrites its own
    counts instead of adding them twice. No row is dropped as late: the report
    sums the per-batch counts, so a second whose uploads arrive in several
    batches (or out of order) is still counted whole.
    """
    rows = streams[0].select("serial", "received_at")
    for s in streams[1:]:
        rows = rows.unionByName(s.select("serial", "received_at"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("serial", F.date_trunc("second", "received_at").alias("second_start")).agg(
            F.count(F.lit(1)).alias("uploads")
        )
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    c = _read_or_empty(spark, f"{out}/counts", "serial string, second_start timestamp, uploads bigint, batch bigint")
    total = c.groupBy("serial", "second_start").agg(F.sum("uploads").cast("bigint").alias("uploads"))
    return total.where(F.col("uploads") > limit)


# Register uploads -> clean tables -----------------------------------------

def stream_pos_uploads(spark: SparkSession, pos_stream_df: DataFrame, terminals: DataFrame, out: str) -> DataFrame:
    """All register uploads that have arrived, decoded and judged once each (see ``with_rejection``).

    Each batch is parsed and written under its batch id, so a batch replayed after a restart
    replaces its own rows. How uploads were batched leaves no trace in the table.
    """
    decoded = f"{out}/decoded"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        judged = pd_.with_rejection(pd_.decode_pos_payloads(batch), terminals)
        judged.write.mode("overwrite").parquet(f"{decoded}/batch={batch_id}")

    _run(pos_stream_df.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    return spark.read.parquet(decoded).drop("batch")
