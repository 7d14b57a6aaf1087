"""Card transaction chains: validity profiles, settlement and merchant rankings.

A chain is a sale with its tip adjustments, voids and returns; its events share
``(serial, trans_id)`` and never cross terminals, so every chain-level measure
is one hash aggregation on that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.core import (
    zero,
    GATEWAY_DATE_FORMAT,
    as_money,
    blank_to_null,
    local_instant,
    parse_local,
    ts_lit,
    upper_code,
)
from tillflow.operators.tenants import merchant_serials, physical_terminals
from tillflow.session import broadcast_small

SALE_TYPES = ["SALE", "SALE CASH", "DEBIT"]
TIP_TYPES = ["SALE", "SALE CASH", "TIPADJUSTMENT"]
VOID_TYPES = ["VOID", "VOIDED"]
REFUND_TYPES = ["REFUND", "RETURN", "REFUNDED", "RETURNED", "DEBIT RETURN"]
ROLLUP_REFUND_TYPES = ["REFUND", "RETURN"]
NEVER_COUNTED_TYPES = ["RETURN CASH", "AUTH"]



def trans_time(c: str = "trans_date") -> Column:
    """The instant of a card-terminal date (local Pacific text)."""
    return parse_local(F.col(c), GATEWAY_DATE_FORMAT)


def in_range(ts: Column, from_ts, to_ts, to_inclusive: bool) -> Column:
    """``from_ts <= ts`` and ``ts <= to_ts`` (or ``<``); bounds are local Pacific times."""
    lo = ts_lit(local_instant(from_ts))
    hi = ts_lit(local_instant(to_ts))
    return (ts >= lo) & ((ts <= hi) if to_inclusive else (ts < hi))


def valid_txns(
    txns: DataFrame,
    excluded_statuses: list[str],
    need_id: bool = True,
    drop_empty_type: bool = True,
) -> DataFrame:
    """Rows that count: type not ``Return Cash``/``Auth``, status not excluded.

    NULL type or status never counts; codes compare upper-cased and trimmed.
    """
    t = upper_code("trans_type")
    s = upper_code("status")
    bad_types = NEVER_COUNTED_TYPES + ([""] if drop_empty_type else [])
    cond = t.isNotNull() & ~t.isin(bad_types) & s.isNotNull() & ~s.isin(excluded_statuses + [""])
    if need_id:
        cond = cond & (F.length("trans_id") > 0)
    return txns.where(cond)


def settle_chains(txns: DataFrame, from_ts=None, to_ts=None) -> DataFrame:
    """Net, tip, fee, tax, refund and settled amount per ``(serial, trans_id)``.

    Rows count when their trans_date (Pacific) lies in the inclusive range, the
    trans_id is non-empty and type and status are valid for net sales. A void
    zeroes net, tip, fee and tax; a tip adjustment moves tax and fee out of the
    base; the amount never goes below zero.
    """
    rows = settle_rows(txns)
    if from_ts is not None:
        rows = rows.where(in_range(trans_time(), from_ts, to_ts, to_inclusive=True))
    return finish_chains(chain_aggregates(rows))


def settle_rows(txns: DataFrame) -> DataFrame:
    """Rows that count for net sales: non-empty trans_id; type not Return Cash or Auth;
    status not FAIL, CREATED or CANCELLED; NULL or empty type or status dropped."""
    return valid_txns(txns, ["FAIL", "CREATED", "CANCELLED"])


def chain_aggregates(rows: DataFrame) -> DataFrame:
    """Per-chain partial measures; every one is a mergeable aggregate (max, sum,
    bool_or), so the same step runs as a streaming stateful aggregation."""
    t = upper_code("trans_type")
    s = upper_code("status")
    cmd = upper_code("command")
    is_sale = t.isin(SALE_TYPES)
    base_value = F.coalesce(F.when(F.col("subtotal") != 0, F.col("subtotal")), F.col("amount"), zero())
    return rows.groupBy("serial", "trans_id").agg(
        F.max(F.when(is_sale, base_value)).alias("_base"),
        F.max(F.when(is_sale, F.col("tax"))).alias("_tax"),
        F.max(F.when(is_sale, F.col("fee"))).alias("_fee"),
        F.max(F.when(t.isin(TIP_TYPES) | (cmd == "TIPADJUSTMENT"), F.col("tip"))).alias("_tip"),
        F.bool_or((s == "TIPPED") | (cmd == "TIPADJUSTMENT")).alias("tipped"),
        F.bool_or(t.isin(VOID_TYPES) | (s == "VOIDED")).alias("voided"),
        F.sum(F.when(t.isin(REFUND_TYPES), F.col("amount"))).alias("_refund"),
    )


def finish_chains(chains: DataFrame) -> DataFrame:
    """Net, tip, fee, tax, refund and settled amount from the per-chain measures."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), zero())

    v = F.col("voided")
    net = F.when(v, zero()).when(F.col("tipped"), z("_base") - z("_tax") - z("_fee")).otherwise(z("_base"))
    out = chains.select(
        "serial",
        "trans_id",
        as_money(net).alias("net"),
        as_money(F.when(v, zero()).otherwise(z("_tip"))).alias("tip"),
        as_money(F.when(v, zero()).otherwise(z("_fee"))).alias("fee"),
        as_money(F.when(v, zero()).otherwise(z("_tax"))).alias("tax"),
        as_money(z("_refund")).alias("refund"),
        "voided",
        "tipped",
    )
    settled = F.col("net") + F.col("tip") + F.col("fee") + F.col("tax") - F.col("refund")
    return out.withColumn(
        "amount",
        as_money(F.when(F.col("net") - F.col("refund") <= F.lit(0.0001), zero()).otherwise(settled)),
    ).select("serial", "trans_id", "net", "tip", "fee", "tax", "refund", "amount", "voided", "tipped")


def rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The ``k`` first rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows);
    the numbering window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_gateway_merchants(
    txns: DataFrame,
    merchants: DataFrame,
    terminals: DataFrame,
    from_ts,
    to_ts,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` gateway-only merchants by settled card amount over an inclusive range.

    A chain counts once for every gateway-only merchant owning a terminal with
    its serial. Chains are settled first (one shuffle on the chain key), joined
    to the small serial-to-merchant dimension, then summed per merchant.
    """
    chains = settle_chains(txns, from_ts, to_ts)
    owners = broadcast_small(merchant_serials(terminals, merchants))
    per_merchant = (
        chains.join(owners, "serial")
        .groupBy("merchant_id", "business")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            as_money(F.sum("refund")).alias("refund"),
            as_money(F.sum("net")).alias("net_sale"),
            as_money(F.sum("amount")).alias("amount"),
        )
    )
    ranked = rank_top(per_merchant, [F.col("amount").desc(), F.col("merchant_id").asc()], k)
    return ranked.select(
        "rank", "merchant_id", "business", "transactions", "refund", "net_sale", "amount"
    )


def display_subtotal(txns: DataFrame) -> DataFrame:
    """The documented subtotal of a chain, which depends on its first sale only.

    The first sale is the earliest trans_date, ties lowest seq. Its subtotal (or
    amount when the subtotal is zero) is shown as is when that sale passed, else
    net of its tax and fee.
    """
    sales = txns.where(upper_code("trans_type").isin(SALE_TYPES) & (F.length("trans_id") > 0))
    first = sales.groupBy("serial", "trans_id").agg(
        F.min_by(
            F.struct("status", "subtotal", "amount", "tax", "fee"),
            F.struct(F.coalesce(trans_time(), F.lit(dt.datetime(9999, 1, 1))), F.col("seq")),
        ).alias("f")
    )
    sub = F.coalesce(F.when(F.col("f.subtotal") != 0, F.col("f.subtotal")), F.col("f.amount"), zero())
    shown = F.when(upper_code("f.status") == "PASS", sub).otherwise(
        sub - F.coalesce("f.tax", zero()) - F.coalesce("f.fee", zero())
    )
    return first.select(
        "serial",
        "trans_id",
        F.col("f.status").alias("first_status"),
        as_money(shown).alias("display_subtotal"),
    )


def approved_on_registers(payments: DataFrame, terminals: DataFrame) -> DataFrame:
    """``serial`` and ``trans_id`` that a payment on a terminal with that serial carries as approval id."""
    return (
        payments.where(F.length("approval_id") > 0).select("terminal_id", F.col("approval_id").alias("trans_id"))
        .join(broadcast_small(terminals.select("terminal_id", "serial")), "terminal_id")
        .select("serial", "trans_id").distinct()
    )


def label_head() -> Column:
    """The order label's text before its first ``-``, which can name a register payment's approval."""
    return blank_to_null(F.substring_index("order_label", "-", 1))


def approved_in_range(payments: DataFrame, from_ts, to_ts) -> DataFrame:
    """The approval ids of payments in ``[from_ts, to_ts)``, as ``_label_head``."""
    paid = payments.where(in_range(F.col("paid_at"), from_ts, to_ts, to_inclusive=False))
    return paid.where(F.length("approval_id") > 0).select(F.col("approval_id").alias("_label_head")).distinct()


def terminal_events(txns: DataFrame) -> DataFrame:
    """Rows of card terminals that count as sales unless a register payment counts them."""
    return valid_txns(txns, ["FAIL"], need_id=True, drop_empty_type=False)


def counted_by_registers(txns: DataFrame, payments: DataFrame, terminals: DataFrame, from_ts, to_ts) -> DataFrame:
    """Card transactions that a register payment already counts (see ``gateway_only_txns``)."""
    rows = terminal_events(txns).withColumn("_label_head", label_head())
    by_id = rows.join(approved_on_registers(payments, terminals), ["serial", "trans_id"], "left_semi")
    by_label = rows.join(approved_in_range(payments, from_ts, to_ts), "_label_head", "left_semi")
    return by_id.unionByName(by_label).drop("_label_head")


def gateway_only_txns(
    txns: DataFrame, payments: DataFrame, terminals: DataFrame, from_ts, to_ts
) -> DataFrame:
    """Card transactions in ``[from_ts, to_ts)`` not already counted by a register payment.

    A transaction is dropped when a payment on a terminal with the same serial
    carries its trans_id as approval id, or when any in-range payment's approval
    id equals the order label's text before its first ``-``. Both tests are
    equi anti joins; empty approval ids never match.
    """
    rows = terminal_events(txns).where(in_range(trans_time(), from_ts, to_ts, to_inclusive=False))
    kept = rows.join(approved_on_registers(payments, terminals), ["serial", "trans_id"], "left_anti")
    kept = kept.withColumn("_label_head", label_head())
    kept = kept.join(approved_in_range(payments, from_ts, to_ts), "_label_head", "left_anti")
    return kept.select("seq", "serial", "trans_id", "trans_type", "status", "amount")


def terminal_records(
    txns: DataFrame, terminals: DataFrame, from_ts, to_ts, excluded_merchants: list[int] | None = None
) -> DataFrame:
    """Per physical terminal, its listed transactions in ``[from_ts, to_ts)``, newest first.

    Listed rows drop ``Return Cash``, ``Auth`` and empty types and ``FAIL``,
    ``REFUNDED`` and empty statuses. Idle terminals get an empty array.
    """
    rows = valid_txns(txns, ["FAIL", "REFUNDED"], need_id=False, drop_empty_type=True)
    rows = rows.withColumn("_ts", trans_time()).where(in_range(F.col("_ts"), from_ts, to_ts, to_inclusive=False))
    item = F.struct(
        F.col("_ts").alias("_ts"),
        F.col("seq").alias("_seq"),
        F.struct("seq", "trans_id", "trans_type", "status", "amount", "trans_date").alias("t"),
    )
    per_serial = rows.groupBy("serial").agg(F.sort_array(F.collect_list(item), asc=False).alias("_items"))
    listed = per_serial.select("serial", F.transform("_items", lambda x: x["t"]).alias("txns"))
    terms = physical_terminals(terminals, excluded_merchants).select("terminal_id", "serial")
    empty = F.array().cast(
        "array<struct<seq:bigint,trans_id:string,trans_type:string,status:string,"
        "amount:decimal(12,2),trans_date:string>>"
    )
    return terms.join(listed, "serial", "left").select(
        "terminal_id", "serial", F.coalesce("txns", empty).alias("txns")
    )


def terminal_records_flat(
    txns: DataFrame, terminals: DataFrame, from_ts, to_ts, excluded_merchants: list[int] | None = None
) -> DataFrame:
    """The flat form of ``terminal_records`` for large ranges: one row per listed
    transaction with ``terminal_id``, sorted within partitions instead of nested,
    so no terminal's history has to fit in one row."""
    rows = valid_txns(txns, ["FAIL", "REFUNDED"], need_id=False, drop_empty_type=True)
    rows = rows.withColumn("_ts", trans_time()).where(in_range(F.col("_ts"), from_ts, to_ts, to_inclusive=False))
    terms = physical_terminals(terminals, excluded_merchants).select("terminal_id", "serial")
    return (
        rows.join(broadcast_small(terms), "serial")
        .select("terminal_id", "serial", "seq", "trans_id", "trans_type", "status", "amount", "trans_date", "_ts")
        .sortWithinPartitions("terminal_id", F.col("_ts").desc(), F.col("seq").desc())
        .drop("_ts")
    )


def transaction_chains(
    txns: DataFrame, payments: DataFrame, terminals: DataFrame, from_ts, to_ts
) -> DataFrame:
    """Per terminal serial, the gateway-only transactions of the range plus linked events.

    Linked events are one hop away: events of any time sharing a trans_id with a
    seed, and events before the range named by a seed's ``original_trans_id``.
    Per chain the latest event of each type is kept. Chains order by their
    earliest kept event, newest chain first; inside a chain the sale comes
    first, then time order (``event_rank``).
    """
    seeds = gateway_only_txns(txns, payments, terminals, from_ts, to_ts).select("serial", "trans_id")
    linked_rows = valid_txns(txns, ["FAIL"], need_id=True, drop_empty_type=True)
    linked_rows = linked_rows.join(approved_on_registers(payments, terminals), ["serial", "trans_id"], "left_anti")
    seed_keys = seeds.distinct()
    same_id = linked_rows.join(seed_keys, ["serial", "trans_id"], "left_semi")
    # Only events of the range are seeds; an event of another time names no original.
    originals = (
        txns.where((F.length("original_trans_id") > 0) & in_range(trans_time(), from_ts, to_ts, to_inclusive=False))
        .join(seed_keys, ["serial", "trans_id"], "left_semi")
        .select("serial", F.col("original_trans_id").alias("trans_id"))
        .distinct()
    )
    lo = ts_lit(local_instant(from_ts))
    before = linked_rows.where(trans_time() < lo).join(originals, ["serial", "trans_id"], "left_semi")
    events = same_id.unionByName(before).dropDuplicates(["seq"]).withColumn("_ts", trans_time())
    latest = Window.partitionBy("serial", "trans_id", upper_code("trans_type")).orderBy(
        F.col("_ts").desc_nulls_last(), F.col("seq").desc()
    )
    kept = events.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")
    chain = Window.partitionBy("serial", "trans_id")
    kept = kept.withColumn("chain_start", F.min("_ts").over(chain))
    is_sale = upper_code("trans_type").isin(SALE_TYPES)
    in_chain = Window.partitionBy("serial", "trans_id").orderBy(
        F.when(is_sale, 0).otherwise(1), F.col("_ts").asc_nulls_last(), F.col("seq")
    )
    kept = kept.withColumn("event_rank", F.row_number().over(in_chain).cast("int"))
    # A global sort is range-partitioned on all its keys, so a busy terminal's
    # chains spread over several tasks instead of one window partition.
    return kept.select(
        "serial", "chain_start", "trans_id", "event_rank", "seq", "trans_type", "status",
        "amount", "tip", "trans_date",
    ).orderBy("serial", F.col("chain_start").desc_nulls_last(), "trans_id", "event_rank")
