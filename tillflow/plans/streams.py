"""Streaming jobs over a tables folder.

Each job lands its input log into a landing folder partitioned by arrival
month (the way uploads are landed in production), streams that folder a few
files per micro-batch with ``availableNow``, and returns the table the stream
maintains. Landed files, checkpoints and state live in ``base``, by default a fresh
folder of the shared work root. A run that stopped goes on where it was when the job
is called again with its ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.core import utc_date
from tillflow.operators import tenants as tn
from tillflow.plans.pos import merge_judged
from tillflow.session import run_folder
from tillflow.sources.commits import written_once
from tillflow.sources.tables import TABLE_SCHEMAS, Tables
from tillflow.streaming import jobs as sj

# Arrival months' worth of landed files read per micro-batch: several batches still run,
# so rows arriving late cross batch boundaries, without one batch per file.
MONTHS_PER_BATCH = 4


def land_by_month(df: DataFrame, folder: str, name: str, time_col: str = "received_at") -> str:
    """Write ``df`` under ``folder/name`` partitioned by the UTC month of ``time_col``.

    Each input split writes the months it holds, so a month of a large log is
    written by many tasks in parallel rather than funnelled through one. A folder that
    an earlier run completed is used as it is.
    """
    month = F.date_format(F.trunc(utc_date(time_col), "month"), "yyyy-MM")
    landed = df.withColumn("arrival_month", month).write.partitionBy("arrival_month")
    return written_once(df.sparkSession, f"{folder}/{name}", landed.parquet)


def files_per_batch(spark: SparkSession, landed: str) -> int:
    """As many files of the folder ``landed`` as hold ``MONTHS_PER_BATCH`` months.

    Every batch rewrites the stored days that its rows fall in, and a large log has many files per month. With a
    fixed number of files, the same days would be rewritten more often the larger the log is.
    """
    files = spark.read.schema("arrival_month string").parquet(landed).inputFiles()
    months = {f.rsplit("/", 2)[1] for f in files}
    return MONTHS_PER_BATCH * max(1, -(-len(files) // max(1, len(months))))


def _stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name] + ", arrival_month string"
    return sj.log_stream(spark, path, "*.parquet", schema, files_per_batch(spark, path)).drop("arrival_month")


def stream_gateway_dedup(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Streaming ingest of the gateway log into the deduplicated transaction table; restartable."""
    t = Tables(spark, root)
    base = base or run_folder(spark, "stream_gateway_dedup")
    landed = land_by_month(t.gateway_log, base, "landing")
    out = sj.stream_gateway_dedup(spark, _stream(spark, landed, "gateway_log"), t.terminals, f"{base}/stream")
    return out.select("seq", "serial", "last_mod", "trans_id", "trans_type", "status", "amount")


def stream_backfill(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Resumable pass that syncs the gateway log into stored transactions."""
    t = Tables(spark, root)
    base = base or run_folder(spark, "stream_backfill")
    landed = land_by_month(t.gateway_log, base, "landing")
    out = sj.stream_backfill(spark, _stream(spark, landed, "gateway_log"), t.gateway_txns, f"{base}/stream")
    return out.select("serial", "order_label", "trans_date", "trans_id", "last_mod")


def _txn_landing(spark: SparkSession, t: Tables, base: str) -> str:
    """Stored transactions landed by the month of their device clock (their arrival order)."""
    txns = t.gateway_txns.withColumn("received_at", F.timestamp_seconds("last_mod"))
    return land_by_month(txns, base, "landing")


def _txn_stream(spark: SparkSession, path: str) -> DataFrame:
    schema = TABLE_SCHEMAS["gateway_txns"] + ", received_at timestamp, arrival_month string"
    return sj.log_stream(spark, path, "*.parquet", schema, files_per_batch(spark, path)).drop("arrival_month", "received_at")


def stream_daily_stats(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Keep the daily rollup current as transactions arrive, including late ones."""
    t = Tables(spark, root)
    base = base or run_folder(spark, "stream_daily_stats")
    merchants = tn.gateway_only_merchants(t.terminals, t.terminal_channels, t.accounts)
    out = sj.stream_daily_stats(
        spark, _txn_stream(spark, _txn_landing(spark, t, base)), merchants, t.terminals, f"{base}/stream",
    )
    return out.select("merchant_id", "day", "transactions", "total", "refund", "net")


def stream_chain_state(spark: SparkSession, root: str) -> DataFrame:
    """Re-emit a card chain's settlement each time a tip, void or return arrives."""
    t = Tables(spark, root)
    base = run_folder(spark, "stream_chain_state")
    return sj.stream_chain_state(spark, _txn_stream(spark, _txn_landing(spark, t, base)), f"{base}/stream")


STREAM_UPLOAD_BURSTS_SQL = """
WITH u AS (SELECT serial, received_at FROM gateway_log UNION ALL SELECT serial, received_at FROM pos_log)
SELECT serial, date_trunc('second', received_at) AS second_start, count(*) AS uploads
FROM u GROUP BY 1, 2 HAVING count(*) > 30
"""


def stream_upload_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Senders exceeding 30 uploads in one second, over both logs read as streams."""
    t = Tables(spark, root)
    base = run_folder(spark, "stream_upload_bursts")
    g = land_by_month(t.gateway_log, base, "gateway_landing")
    p = land_by_month(t.pos_log, base, "pos_landing")
    streams = [_stream(spark, g, "gateway_log"), _stream(spark, p, "pos_log")]
    return sj.stream_upload_bursts(spark, streams, f"{base}/stream")


def stream_pos_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep orders, lines, payments and catalog current as register uploads arrive.

    Uploads are decoded as they arrive and then merged into the stored tables as in the
    batch job. Returns the payments.
    """
    t = Tables(spark, root)
    base = run_folder(spark, "stream_pos_ingest")
    landed = land_by_month(t.pos_log, base, "landing")
    arrived = sj.stream_pos_uploads(spark, _stream(spark, landed, "pos_log"), t.terminals, f"{base}/stream")
    return merge_judged(t, arrived, f"{base}/tables")["payments"]
