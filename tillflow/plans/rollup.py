"""Daily gateway rollup jobs: build, refresh, summaries, rankings, checks and retention.

The rollup is written partitioned by day. A full build is published as a new
version (the previous one stays readable until the new one commits); a
refresh overwrites only the day partitions it recomputes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.core import local_instant
from tillflow.operators import gateway_events as ge
from tillflow.operators import rollup as ru
from tillflow.operators import tenants as tn
from tillflow.plans.gateway import _GOM_SQL, _TXN_CODES_SQL, _DECODED_LOG_SQL
from tillflow.plans.params import GATEWAY_FROM, GATEWAY_TO, HYBRID_FROM_DAY, REFRESH_DAYS, TODAY, TOP_K
from tillflow.session import run_folder
from tillflow.sources.commits import PartitionedTables
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import Tables


def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    merchants = tn.gateway_only_merchants(t.terminals, t.terminal_channels, t.accounts)
    return t, merchants


def _days_ago(day: str, n: int) -> str:
    return str(dt.date.fromisoformat(day) - dt.timedelta(days=n))


def _rollup_sql(lo: str | None, hi: str, days: list[str] | None = None) -> str:
    """Rollup rows as SQL for days in [lo, hi] (or exactly ``days``)."""
    if days is not None:
        cond = "day IN (" + ", ".join(f"DATE '{d}'" for d in days) + ")"
    elif lo is None:
        cond = f"day <= DATE '{hi}'"
    else:
        cond = f"day BETWEEN DATE '{lo}' AND DATE '{hi}'"
    return f"""
{_TXN_CODES_SQL.strip()},
{_GOM_SQL.strip()},
rrows AS (
  SELECT x.*, o.merchant_id, o.business FROM txn x JOIN owners o ON o.serial = x.serial
  WHERE length(x.trans_id) > 0 AND x.t IS NOT NULL AND x.t NOT IN ('RETURN CASH', 'AUTH', '')
    AND x.s IS NOT NULL AND x.s NOT IN ('FAIL', 'REFUNDED', '') AND x.day IS NOT NULL AND {cond}
),
rollup AS (
  SELECT merchant_id, business, day, count(DISTINCT trans_id) AS transactions,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(12,2)) AS total,
         CAST(coalesce(sum(CASE WHEN t IN ('REFUND', 'RETURN') THEN amount END), 0) AS DECIMAL(12,2)) AS refund,
         CAST(coalesce(sum(amount), 0) - coalesce(sum(CASE WHEN t IN ('REFUND', 'RETURN') THEN amount END), 0)
              AS DECIMAL(12,2)) AS net
  FROM rrows GROUP BY merchant_id, business, day
)"""


DAILY_MERCHANT_STATS_SQL = f"""
WITH {_rollup_sql(_days_ago(TODAY, 730), TODAY).strip()}
SELECT * FROM rollup
"""


def daily_merchant_stats(spark: SparkSession, root: str, today: str = TODAY, base: str | None = None) -> DataFrame:
    """Build the two-year daily per-merchant rollup and store it by day.

    With ``base``, the folder of an earlier run's rollup, the new rows replace that one once they
    are complete; a run that fails leaves it in use.
    """
    t, merchants = _inputs(spark, root)
    stats = ru.daily_merchant_stats(t.gateway_txns, merchants, t.terminals, today)
    stored = PartitionedTables(spark, base or run_folder(spark, "daily_merchant_stats"))
    stored.replace("rollup", stats, "day")
    stored.commit()
    return stored.read("rollup", ru.ROLLUP_SCHEMA)


REFRESH_DAILY_STATS_SQL = f"""
WITH {_rollup_sql(None, TODAY, REFRESH_DAYS).strip()}
SELECT * FROM rollup
"""


def refresh_daily_stats(
    spark: SparkSession, root: str, days: list[str] = REFRESH_DAYS, today: str = TODAY, base: str | None = None
) -> DataFrame:
    """Recompute ``days`` in the rollup stored at ``base`` and return them; other days stay untouched.

    Only the partitions of the named days are written, and that of a day which has no rows any
    more is dropped. The merchants' last transaction days only move forward; they are counted over all
    transactions when ``base`` has none yet. Days and merchants change in one commit.
    """
    t, merchants = _inputs(spark, root)
    stored = PartitionedTables(spark, base or run_folder(spark, "refresh_daily_stats"))
    named = [str(d) for d in days]
    stored.replace("rollup", ru.refresh_rows(t.gateway_txns, merchants, t.terminals, days), "day", named)
    fresh = stored.pending("rollup", ru.ROLLUP_SCHEMA, named)
    if stored.holds("registry"):
        touched = fresh.groupBy("merchant_id", "business").agg(F.max("day").alias("last_txn_day"))
        registry = ru.advance_registry(stored.read("registry", ru.REGISTRY_SCHEMA), touched, today)
    else:
        registry = ru.merchant_registry(t.gateway_txns, merchants, t.terminals, today)
    stored.replace("registry", registry.withColumn("all", F.lit("all")), "all")
    stored.commit()
    return fresh


def _stored_rollup(spark: SparkSession, root: str, today: str, days_back: int | None = 730) -> DataFrame:
    t, merchants = _inputs(spark, root)
    return ru.daily_merchant_stats(t.gateway_txns, merchants, t.terminals, today, days_back)


MERCHANT_REGISTRY_SQL = f"""
WITH {_TXN_CODES_SQL.strip()},
{_GOM_SQL.strip()},
last AS (
  SELECT o.merchant_id, max(x.day) AS last_txn_day FROM txn x JOIN owners o ON o.serial = x.serial
  GROUP BY o.merchant_id
)
SELECT g.merchant_id, g.business, l.last_txn_day,
       CASE WHEN l.last_txn_day < DATE '{_days_ago(TODAY, 90)}' THEN 'inactive' ELSE 'active' END AS status
FROM gom g LEFT JOIN last l ON l.merchant_id = g.merchant_id
"""


def merchant_registry(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Gateway-only merchants with the day of their latest transaction of any status."""
    t, merchants = _inputs(spark, root)
    return ru.merchant_registry(t.gateway_txns, merchants, t.terminals, today)


DAILY_SUMMARY_SQL = f"""
WITH {_rollup_sql(_days_ago(TODAY, 730), TODAY).strip()}
SELECT day, count(*) AS merchants, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(total) AS DECIMAL(12,2)) AS gross, CAST(sum(refund) AS DECIMAL(12,2)) AS refund,
       CAST(sum(net) AS DECIMAL(12,2)) AS net, CAST(sum(net) AS DOUBLE) / count(*) AS mean_net
FROM rollup WHERE day BETWEEN DATE '{_days_ago(TODAY, 6)}' AND DATE '{TODAY}'
GROUP BY day
"""


def daily_summary(spark: SparkSession, root: str, day: str = TODAY) -> DataFrame:
    """Seven-day overview of the rollup ending at ``day``."""
    return ru.daily_summary(_stored_rollup(spark, root, day), day)


ROLLUP_OVERVIEW_SQL = f"""
WITH {_rollup_sql(_days_ago(TODAY, 730), TODAY).strip()}
SELECT count(DISTINCT merchant_id) AS merchants, count(DISTINCT day) AS days, count(*) AS rows,
       CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
       CAST(sum(total) AS DECIMAL(12,2)) AS total, CAST(sum(refund) AS DECIMAL(12,2)) AS refund,
       CAST(sum(net) AS DECIMAL(12,2)) AS net, CAST(sum(net) AS DOUBLE) / count(*) AS mean_net,
       min(day) AS first_day, max(day) AS last_day
FROM rollup
"""


def rollup_overview(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """One-row summary of the whole rollup."""
    return ru.rollup_overview(_stored_rollup(spark, root, today))


TOP_MERCHANTS_FROM_ROLLUP_SQL = f"""
WITH {_rollup_sql(_days_ago(TODAY, 30), TODAY).strip()},
per AS (
  SELECT merchant_id, max(business) AS business, CAST(sum(transactions) AS BIGINT) AS transactions,
         CAST(sum(net) AS DECIMAL(12,2)) AS net
  FROM rollup GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY net DESC, merchant_id) AS INTEGER) AS rank, merchant_id, business,
       transactions, net
FROM per ORDER BY net DESC, merchant_id LIMIT {TOP_K}
"""


def top_merchants_from_rollup(spark: SparkSession, root: str, today: str = TODAY, k: int = TOP_K) -> DataFrame:
    """Top merchants by rollup net over the last 30 days."""
    return ru.top_merchants_from_rollup(_stored_rollup(spark, root, today), today, k)


TOP_MERCHANTS_HYBRID_SQL = f"""
WITH {_rollup_sql(HYBRID_FROM_DAY, TODAY).strip()},
per AS (
  SELECT merchant_id, max(business) AS business, CAST(sum(transactions) AS BIGINT) AS transactions,
         CAST(sum(net) AS DECIMAL(12,2)) AS net
  FROM rollup GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY net DESC, merchant_id) AS INTEGER) AS rank, merchant_id, business,
       transactions, net
FROM per WHERE net > 0 ORDER BY net DESC, merchant_id LIMIT {TOP_K}
"""


def top_merchants_hybrid(
    spark: SparkSession, root: str, from_day: str = HYBRID_FROM_DAY, today: str = TODAY, k: int = TOP_K,
    base: str | None = None,
) -> DataFrame:
    """Top merchants by net from stored days before today plus today computed live.

    With ``base``, the stored days are those of the rollup there; else they are computed as well.
    """
    t, merchants = _inputs(spark, root)
    if base:
        stored = PartitionedTables(spark, base).read("rollup", ru.ROLLUP_SCHEMA)
    else:
        back = (dt.date.fromisoformat(today) - dt.date.fromisoformat(from_day)).days - 1
        stored = ru.daily_merchant_stats(t.gateway_txns, merchants, t.terminals, _days_ago(today, 1), back)
    live = ru.refresh_rows(t.gateway_txns, merchants, t.terminals, [today])
    return ru.top_merchants_hybrid(stored, live, from_day, today, k)


ROLLUP_INTEGRITY_SQL = f"""
WITH {_rollup_sql(_days_ago(TODAY, 730), TODAY).strip()},
c AS (
  SELECT
    count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchant_id FROM gom)) AS orphan_rows,
    count(*) FILTER (WHERE net < 0) AS negative_net_rows,
    count(*) FILTER (WHERE day > DATE '{TODAY}') AS future_rows,
    count(DISTINCT day) FILTER (WHERE day BETWEEN DATE '{_days_ago(TODAY, 7)}' AND DATE '{_days_ago(TODAY, 1)}') AS recent_days
  FROM rollup
)
SELECT orphan_rows, negative_net_rows, future_rows, recent_days,
       orphan_rows = 0 AND negative_net_rows = 0 AND future_rows = 0 AND recent_days >= 5 AS healthy
FROM c
"""


def rollup_integrity(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Check rollup invariants: orphans, negative net, future days and recent coverage."""
    t, merchants = _inputs(spark, root)
    rollup = ru.daily_merchant_stats(t.gateway_txns, merchants, t.terminals, today)
    registry = ru.merchant_registry(t.gateway_txns, merchants, t.terminals, today)
    return ru.rollup_integrity(rollup, registry, today)


APPLY_RETENTION_SQL = f"""
WITH {_rollup_sql(None, '9999-12-31').strip()}
SELECT * FROM rollup WHERE day >= DATE '{TODAY}' - INTERVAL 2 YEAR - INTERVAL 30 DAY
"""


def apply_retention(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Drop rollup days older than two years and 30 days; archive them.

    The rollup over all days is split at the cutoff; kept rows and archived
    rows are written separately and the kept rows returned.
    """
    t, merchants = _inputs(spark, root)
    everything = ru.daily_stats_for(ru.rollup_rows(t.gateway_txns, merchants, t.terminals), None)
    kept, archived = ru.apply_retention(everything, today)
    base = run_folder(spark, "apply_retention")
    write_table(ru.with_month(archived), f"{base}/archive", ["month"])
    return write_table(ru.with_month(kept), f"{base}/rollup", ["month"]).select(*kept.columns)


TOP_MERCHANTS_FROM_LOG_SQL = f"""
WITH {_DECODED_LOG_SQL.strip()},
{_GOM_SQL.strip()},
one AS (
  SELECT *, row_number() OVER (PARTITION BY serial, last_mod ORDER BY seq) AS rn FROM dec
  WHERE last_mod BETWEEN epoch(TIMESTAMPTZ '{GATEWAY_FROM} America/Los_Angeles')
                     AND epoch(TIMESTAMPTZ '{GATEWAY_TO} America/Los_Angeles')
),
r AS (
  SELECT x.*, upper(trim(x.trans_type)) AS t, o.merchant_id FROM one x JOIN owners o ON o.serial = x.serial
  WHERE x.rn = 1 AND length(x.trans_id) > 0
    AND upper(trim(x.trans_type)) IS NOT NULL AND upper(trim(x.trans_type)) NOT IN ('RETURN CASH', 'AUTH', '')
    AND upper(trim(x.status)) IS NOT NULL AND upper(trim(x.status)) NOT IN ('FAIL', 'REFUNDED', '')
),
per AS (
  SELECT merchant_id, count(DISTINCT trans_id) AS transactions,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(12,2)) AS total,
         CAST(coalesce(sum(CASE WHEN t IN ('REFUND', 'RETURN') THEN amount END), 0) AS DECIMAL(12,2)) AS refund
  FROM r GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY total - refund DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, transactions, total, refund, CAST(total - refund AS DECIMAL(12,2)) AS net
FROM per ORDER BY total - refund DESC, merchant_id LIMIT {TOP_K}
"""


def top_merchants_from_log(
    spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO, k: int = TOP_K
) -> DataFrame:
    """Legacy ranking straight from the raw log: one raw row per (serial, last_mod),
    lowest seq, with last_mod in the inclusive range; then the rollup's measures."""
    t, merchants = _inputs(spark, root)
    lo = int(local_instant(from_ts).timestamp())
    hi = int(local_instant(to_ts).timestamp())
    log = t.gateway_log.where(F.col("last_mod").between(lo, hi))
    first = log.groupBy("serial", "last_mod").agg(
        F.min_by(F.struct("seq", "content", "received_at"), F.col("seq")).alias("r")
    ).select("r.seq", "serial", "r.content", "last_mod", "r.received_at")
    events = ge.decode_gateway_events(first).where("is_object")
    return ru.top_merchants_from_log(events, merchants, t.terminals, k)


# The streamed rollup covers every day that has rows (no two-year window).
STREAM_DAILY_STATS_SQL = f"""
WITH {_rollup_sql(None, '9999-12-31').strip()}
SELECT merchant_id, day, transactions, total, refund, net FROM rollup
"""
