"""The daily per-merchant gateway rollup and the reports built on it.

The rollup has one row per (gateway-only merchant, Pacific day). It is small
(merchants x days) compared with the transactions it summarises, so reports
over long ranges read it instead of the transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.core import as_money, date_lit, gateway_day, upper_code, zero
from tillflow.operators.settlement import ROLLUP_REFUND_TYPES, rank_top, valid_txns
from tillflow.operators.tenants import merchant_serials
from tillflow.session import broadcast_small

ROLLUP_COLUMNS = ["merchant_id", "business", "day", "transactions", "total", "refund", "net"]
ROLLUP_SCHEMA = (
    "merchant_id bigint, business string, day date, transactions bigint, "
    "total decimal(12,2), refund decimal(12,2), net decimal(12,2)"
)

REGISTRY_SCHEMA = "merchant_id bigint, business string, last_txn_day date, status string"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def rollup_rows(txns: DataFrame, merchants: DataFrame, terminals: DataFrame) -> DataFrame:
    """Transactions that the rollup counts, with ``day`` and owning merchant.

    Non-empty trans_id; type not Return Cash, Auth or empty; status not FAIL,
    REFUNDED or empty. A row counts for each gateway-only merchant owning a
    terminal with its serial.
    """
    rows = valid_txns(txns, ["FAIL", "REFUNDED"], need_id=True, drop_empty_type=True)
    owners = broadcast_small(merchant_serials(terminals, merchants))
    return rows.withColumn("day", gateway_day("trans_date")).join(owners, "serial")


def _measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    is_refund = upper_code("trans_type").isin(ROLLUP_REFUND_TYPES)
    out = rows.groupBy(*keys).agg(
        F.count_distinct("trans_id").alias("transactions"),
        F.coalesce(F.sum("amount"), zero()).alias("_total"),
        F.coalesce(F.sum(F.when(is_refund, F.col("amount"))), zero()).alias("_refund"),
    )
    return out.select(
        *keys,
        "transactions",
        as_money(F.col("_total")).alias("total"),
        as_money(F.col("_refund")).alias("refund"),
        as_money(F.col("_total") - F.col("_refund")).alias("net"),
    )


def daily_stats_for(rows: DataFrame, day_filter: Column | None) -> DataFrame:
    """Rollup rows (merchant, day) over the counted rows that pass ``day_filter``."""
    if day_filter is not None:
        rows = rows.where(day_filter)
    return _measures(rows.where(F.col("day").isNotNull()), ["merchant_id", "business", "day"]).select(
        *ROLLUP_COLUMNS
    )


def daily_merchant_stats(
    txns: DataFrame, merchants: DataFrame, terminals: DataFrame, today, days_back: int | None = 730
) -> DataFrame:
    """The rollup for days from ``today - days_back`` to ``today`` inclusive (all days
    up to ``today`` when ``days_back`` is None)."""
    today = _as_date(today)
    cond = F.col("day") <= date_lit(today)
    if days_back is not None:
        cond = cond & (F.col("day") >= date_lit(today - dt.timedelta(days=days_back)))
    return daily_stats_for(rollup_rows(txns, merchants, terminals), cond)


def refresh_rows(
    txns: DataFrame, merchants: DataFrame, terminals: DataFrame, days: list
) -> DataFrame:
    """Recomputed rollup rows of exactly ``days``."""
    wanted = [date_lit(_as_date(d)) for d in days]
    return daily_stats_for(rollup_rows(txns, merchants, terminals), F.col("day").isin(wanted))


def with_month(rows: DataFrame) -> DataFrame:
    """Rollup rows with their storage partition: the month (``yyyy-MM``) of the day.

    Month partitions hold a month of merchants each: a few dozen folders for the
    two-year window instead of one small folder per day.
    """
    return rows.select(*ROLLUP_COLUMNS).withColumn("month", F.date_format("day", "yyyy-MM"))


def merchant_registry(txns: DataFrame, merchants: DataFrame, terminals: DataFrame, today) -> DataFrame:
    """Gateway-only merchants with the day of their latest transaction (any status).

    ``inactive`` when that day is more than 90 days before ``today``; a merchant
    with no transaction stays ``active``.
    """
    today = _as_date(today)
    last = (
        txns.groupBy("serial")
        .agg(F.max(gateway_day("trans_date")).alias("_last"))
        .join(broadcast_small(merchant_serials(terminals, merchants)), "serial")
        .groupBy("merchant_id")
        .agg(F.max("_last").alias("last_txn_day"))
    )
    reg = merchants.select("merchant_id", "business").join(last, "merchant_id", "left")
    return reg.withColumn("status", inactive_status(F.col("last_txn_day"), today))


def inactive_status(last_day: Column, today) -> Column:
    """``inactive`` when the last transaction is over 90 days old; NULL stays active."""
    cutoff = date_lit(_as_date(today) - dt.timedelta(days=90))
    return F.when(last_day < cutoff, "inactive").otherwise("active")


def advance_registry(old: DataFrame, new: DataFrame, today) -> DataFrame:
    """Registry whose last transaction day only moves forward: greatest of old and new."""
    o = old.select("merchant_id", F.col("business").alias("_ob"), F.col("last_txn_day").alias("_old"))
    n = new.select("merchant_id", F.col("business").alias("_nb"), F.col("last_txn_day").alias("_new"))
    j = o.join(n, "merchant_id", "full_outer")
    last = F.greatest("_old", "_new")
    return j.select(
        "merchant_id",
        F.coalesce("_nb", "_ob").alias("business"),
        last.alias("last_txn_day"),
        inactive_status(last, today).alias("status"),
    )


def daily_summary(rollup: DataFrame, day) -> DataFrame:
    """Per day of the 7 ending at ``day``: merchants, transactions, money and mean net."""
    day = _as_date(day)
    r = rollup.where(F.col("day").between(date_lit(day - dt.timedelta(days=6)), date_lit(day)))
    g = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("merchants"),
        F.sum("transactions").alias("transactions"),
        F.sum("total").alias("_gross"),
        F.sum("refund").alias("_refund"),
        F.sum("net").alias("_net"),
    )
    return g.select(
        "day",
        "merchants",
        F.col("transactions").cast("bigint").alias("transactions"),
        as_money(F.col("_gross")).alias("gross"),
        as_money(F.col("_refund")).alias("refund"),
        as_money(F.col("_net")).alias("net"),
        (F.col("_net").cast("double") / F.col("merchants")).alias("mean_net"),
    )


def rollup_overview(rollup: DataFrame) -> DataFrame:
    """One row summarising the whole rollup; an empty rollup gives zeros and NULLs."""
    return rollup.agg(
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_distinct("day").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        as_money(F.sum("total")).alias("total"),
        as_money(F.sum("refund")).alias("refund"),
        as_money(F.sum("net")).alias("net"),
        (F.sum("net").cast("double") / F.count(F.lit(1))).alias("mean_net"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def top_merchants_from_rollup(rollup: DataFrame, today, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by rollup net over the 30 days before ``today`` and today."""
    today = _as_date(today)
    r = rollup.where(F.col("day").between(date_lit(today - dt.timedelta(days=30)), date_lit(today)))
    g = r.groupBy("merchant_id", "business").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        as_money(F.sum("net")).alias("net"),
    )
    ranked = rank_top(g, [F.col("net").desc(), F.col("merchant_id").asc()], k)
    return ranked.select("rank", "merchant_id", "business", "transactions", "net")


def top_merchants_hybrid(
    rollup: DataFrame, live_today: DataFrame, from_day, today, k: int = 10
) -> DataFrame:
    """Top ``k`` merchants by net: stored days ``from_day`` .. yesterday plus today live.

    ``live_today`` holds rollup rows computed from transactions for ``today``.
    The two parts meet in a full outer join per merchant; a missing part is 0.
    Only merchants with positive net are ranked.
    """
    today = _as_date(today)
    stored = (
        rollup.where(F.col("day").between(date_lit(_as_date(from_day)), date_lit(today - dt.timedelta(days=1))))
        .groupBy("merchant_id")
        .agg(
            F.max("business").alias("_sb"),
            F.sum("transactions").alias("_st"),
            F.sum("net").alias("_sn"),
        )
    )
    live = live_today.groupBy("merchant_id").agg(
        F.max("business").alias("_lb"),
        F.sum("transactions").alias("_lt"),
        F.sum("net").alias("_ln"),
    )
    j = stored.join(live, "merchant_id", "full_outer").select(
        "merchant_id",
        F.coalesce("_sb", "_lb").alias("business"),
        (F.coalesce("_st", F.lit(0)) + F.coalesce("_lt", F.lit(0))).cast("bigint").alias("transactions"),
        as_money(F.coalesce("_sn", zero()) + F.coalesce("_ln", zero())).alias("net"),
    )
    ranked = rank_top(j.where(F.col("net") > 0), [F.col("net").desc(), F.col("merchant_id").asc()], k)
    return ranked.select("rank", "merchant_id", "business", "transactions", "net")


def rollup_integrity(rollup: DataFrame, registry: DataFrame, today) -> DataFrame:
    """One row of rollup health checks: orphans, negative net, future days and
    the number of covered days among the 7 days ending yesterday."""
    today = _as_date(today)
    known = broadcast_small(registry.select("merchant_id").distinct().withColumn("_known", F.lit(True)))
    r = rollup.join(known, "merchant_id", "left")
    recent = F.col("day").between(date_lit(today - dt.timedelta(days=7)), date_lit(today - dt.timedelta(days=1)))
    out = r.agg(
        F.count_if(F.col("_known").isNull()).alias("orphan_rows"),
        F.count_if(F.col("net") < 0).alias("negative_net_rows"),
        F.count_if(F.col("day") > date_lit(today)).alias("future_rows"),
        F.count_distinct(F.when(recent, F.col("day"))).alias("recent_days"),
    )
    healthy = (
        (F.col("orphan_rows") == 0)
        & (F.col("negative_net_rows") == 0)
        & (F.col("future_rows") == 0)
        & (F.col("recent_days") >= 5)
    )
    return out.withColumn("healthy", healthy)


def retention_cutoff(today) -> Column:
    """Two calendar years and 30 days before ``today``."""
    return F.date_sub(F.add_months(date_lit(_as_date(today)), -24), 30)


def apply_retention(rollup: DataFrame, today) -> tuple[DataFrame, DataFrame]:
    """Split the rollup into (kept, archived) at the retention cutoff; they add up to the input."""
    keep = F.col("day") >= retention_cutoff(today)
    return rollup.where(keep), rollup.where(~keep | F.col("day").isNull())


def top_merchants_from_log(
    events: DataFrame, merchants: DataFrame, terminals: DataFrame, k: int = 10
) -> DataFrame:
    """Legacy ranking from decoded raw events: the rollup's filters and measures
    over the whole range per gateway-only merchant, top ``k`` by net."""
    rows = rollup_rows(events, merchants, terminals)
    g = _measures(rows, ["merchant_id"])
    ranked = rank_top(g, [F.col("net").desc(), F.col("merchant_id").asc()], k)
    return ranked.select("rank", "merchant_id", "transactions", "total", "refund", "net")
