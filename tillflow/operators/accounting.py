"""Accounting export: receipt lines, receipts in local time, batches per merchant, outbox.

Receipt lines are a union of line kinds (items, modifiers, discount, extra
taxes, tax, fee, tips) with a sort key, aggregated per order. Batches of 30
receipts per merchant are numbered without one task ever holding a whole
merchant: receipts are first counted per (merchant, day), the day offsets are
a running sum over that small table, and only one merchant-day is numbered
in a window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.core import PACIFIC, as_money, local_date, local_text
from tillflow.operators.pos_reports import latest_orders, latest_payments, period
from tillflow.session import tasks_for

TAX_TYPE = "map<string,struct<name:string,taxTotalAmount:string>>"
TAX_LIST_TYPE = "array<struct<name:string,taxTotalAmount:string>>"


def secondary_taxes(orders: DataFrame) -> DataFrame:
    """Extra taxes of orders (a keyed JSON object or an array) with a positive amount;
    the name defaults to ``Secondary Tax``."""
    as_map = F.from_json("secondary_taxes", TAX_TYPE)
    as_list = F.from_json("secondary_taxes", TAX_LIST_TYPE)
    entries = F.coalesce(F.map_values(as_map), as_list, F.array().cast(TAX_LIST_TYPE))
    e = orders.select("order_id", F.posexplode(entries).alias("tpos", "t"))
    amount = F.col("t.taxTotalAmount").try_cast("decimal(12,2)")
    return e.where(amount > 0).select(
        "order_id", "tpos", F.coalesce(F.nullif(F.trim("t.name"), F.lit("")), F.lit("Secondary Tax")).alias("name"),
        amount.alias("amount"),
    )


def receipt_lines(orders: DataFrame, lines: DataFrame, payments: DataFrame, from_ts, to_ts) -> DataFrame:
    """Receipt lines of orders with a UUID placed in ``[from_ts, to_ts)``, in receipt order.

    Of several stored copies of an order only the latest is booked.

    Each parent line at price x max(qty, 1), then its non-zero modifiers at
    price x parent qty (shown as qty 1); then the discount (negative), extra
    taxes, tax, summed fee and summed tips, each only when positive. The unit
    price is the rounded amount over qty; the code is TAX for taxable items.
    """
    o = latest_orders(orders.where(F.length(F.trim("order_uuid")) > 0)).where(period("ordered_at", from_ts, to_ts))
    tasks = tasks_for(lines)
    spread_ids = o.select("order_id").repartition(tasks, "order_id")
    ln = lines.repartition(tasks, "order_id").join(spread_ids, "order_id", "left_semi")
    parents = ln.where(F.col("parent_line_id").isNull())
    pq = F.greatest(F.col("qty"), F.lit(1))
    item_rows = parents.select(
        "order_id", F.lit(10).alias("k1"), F.col("line_id").alias("k2"), F.lit(0).cast("bigint").alias("k3"),
        F.lit("item").alias("kind"), F.col("description").alias("name"), pq.alias("qty"),
        F.round(F.col("price") * pq, 2).alias("amount"),
        F.when(F.coalesce("taxable", F.lit(False)), "TAX").otherwise("NON").alias("tax_code"),
    )
    parent_qty = parents.select(F.col("line_id").alias("parent_line_id"), pq.alias("_pq")).repartition(tasks, "parent_line_id")
    mods = ln.where(F.col("parent_line_id").isNotNull() & (F.col("price") != 0)).select(
        "order_id", "line_id", "parent_line_id", "description", "price", "taxable"
    ).repartition(tasks, "parent_line_id").join(parent_qty, "parent_line_id")
    mod_rows = mods.select(
        "order_id", F.lit(10).alias("k1"), F.col("parent_line_id").alias("k2"), F.col("line_id").alias("k3"),
        F.lit("modifier").alias("kind"), F.col("description").alias("name"), F.lit(1).alias("qty"),
        F.round(F.col("price") * F.col("_pq"), 2).alias("amount"),
        F.when(F.coalesce("taxable", F.lit(False)), "TAX").otherwise("NON").alias("tax_code"),
    )
    disc = ln.groupBy("order_id").agg(F.sum(F.col("discount") * F.col("qty")).alias("_d")).where("_d > 0").select(
        "order_id", F.lit(20).alias("k1"), F.lit(0).cast("bigint").alias("k2"), F.lit(0).cast("bigint").alias("k3"),
        F.lit("discount").alias("kind"), F.lit("Discount").alias("name"), F.lit(1).alias("qty"),
        (-F.col("_d")).alias("amount"), F.lit("NON").alias("tax_code"),
    )
    extra = secondary_taxes(o).select(
        "order_id", F.lit(30).alias("k1"), F.col("tpos").cast("bigint").alias("k2"), F.lit(0).cast("bigint").alias("k3"),
        F.lit("secondary_tax").alias("kind"), "name", F.lit(1).alias("qty"), "amount", F.lit("NON").alias("tax_code"),
    )
    tax = o.where(F.col("tax") > 0).select(
        "order_id", F.lit(40).alias("k1"), F.lit(0).cast("bigint").alias("k2"), F.lit(0).cast("bigint").alias("k3"),
        F.lit("tax").alias("kind"), F.lit("Tax").alias("name"), F.lit(1).alias("qty"), F.col("tax").alias("amount"),
        F.lit("NON").alias("tax_code"),
    )
    paid = payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_id", "payment_uuid", "last_mod", "fee", "tip"
    ).repartition(tasks, "order_id").join(spread_ids, "order_id", "left_semi")
    pay = latest_payments(paid).groupBy("order_id").agg(
        F.sum("fee").alias("_fee"), F.sum("tip").alias("_tip")
    )
    fee = pay.where("_fee > 0").select(
        "order_id", F.lit(50).alias("k1"), F.lit(0).cast("bigint").alias("k2"), F.lit(0).cast("bigint").alias("k3"),
        F.lit("fee").alias("kind"), F.lit("Card Fee").alias("name"), F.lit(1).alias("qty"), F.col("_fee").alias("amount"),
        F.lit("NON").alias("tax_code"),
    )
    tips = pay.where("_tip > 0").select(
        "order_id", F.lit(60).alias("k1"), F.lit(0).cast("bigint").alias("k2"), F.lit(0).cast("bigint").alias("k3"),
        F.lit("tip").alias("kind"), F.lit("Tips").alias("name"), F.lit(1).alias("qty"), F.col("_tip").alias("amount"),
        F.lit("NON").alias("tax_code"),
    )
    rows = item_rows
    for part in (mod_rows, disc, extra, tax, fee, tips):
        rows = rows.unionByName(part)
    return rows.select(
        "order_id", F.col("k1").cast("int").alias("k1"), F.col("k2").cast("bigint").alias("k2"),
        F.col("k3").cast("bigint").alias("k3"), "kind", "name", F.col("qty").cast("int").alias("qty"),
        as_money(F.col("amount")).alias("amount"),
        as_money(F.round(F.col("amount") / F.col("qty"), 2)).alias("unit_price"), "tax_code",
    )


def sales_receipts(receipt_rows: DataFrame, orders: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """One receipt per order: local date and time, document number, memo and ordered lines."""
    item = F.struct("k1", "k2", "k3", "kind", "name", "qty", "unit_price", "amount", "tax_code")
    per = receipt_rows.groupBy("order_id").agg(
        F.array_sort(F.collect_list(item)).alias("_lines"), F.sum("amount").alias("_total")
    )
    o = orders.select("order_id", "merchant_id", "terminal_id", "order_ref", "ordered_at")
    j = o.join(per, "order_id")
    return j.select(
        "order_id", "merchant_id", "terminal_id", "ordered_at",
        local_date("ordered_at", zone).alias("txn_date"),
        F.concat(F.lit("R"), F.col("order_id").cast("string")).alias("doc_number"),
        F.concat_ws(" ", F.lit("Order"), F.col("order_ref").cast("string"), F.lit("at"),
                    local_text("ordered_at", zone)).alias("memo"),
        as_money(F.col("_total")).alias("total"),
        F.transform("_lines", lambda x: x.dropFields("k1", "k2", "k3")).alias("lines"),
    )


def batch_receipts(receipts: DataFrame, size: int = 30, zone: str = PACIFIC) -> DataFrame:
    """Number receipts per merchant, newest first, into batches of ``size`` with ids
    ``bid1`` .. ``bid<size>``.

    Ranks come from per-(merchant, day) counts and a running offset over days
    (a small table), plus a row number inside each merchant-day.
    """
    r = receipts.withColumn("_day", local_date("ordered_at", zone))
    per_day = r.groupBy("merchant_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    newer_days = Window.partitionBy("merchant_id").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_day.withColumn("_offset", F.coalesce(F.sum("_n").over(newer_days), F.lit(0)))
    within = Window.partitionBy("merchant_id", "_day").orderBy(F.col("ordered_at").desc(), F.col("order_id").desc())
    ranked = r.join(offsets.select("merchant_id", "_day", "_offset"), ["merchant_id", "_day"]).withColumn(
        "rank", F.col("_offset") + F.row_number().over(within)
    )
    return ranked.select(
        "*",
        (F.floor((F.col("rank") - 1) / size) + 1).cast("bigint").alias("batch_no"),
        F.concat(F.lit("bid"), (F.pmod(F.col("rank") - 1, F.lit(size)) + 1).cast("string")).alias("batch_item_id"),
    ).drop("_day", "_offset")


def export_outbox(batched: DataFrame) -> DataFrame:
    """One outbox row per (merchant, batch): the JSON payload, batch count of the merchant and status 1."""
    per_batch = batched.groupBy("merchant_id", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("batch_item_id", "doc_number", "txn_date", "memo", "total", "lines")))
        .alias("receipts")
    )
    counts = per_batch.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("batch_count"))
    return per_batch.join(counts, "merchant_id").select(
        "merchant_id", "batch_no",
        F.to_json(F.struct("merchant_id", "batch_no", "receipts"), {"timeZone": "UTC"}).alias("payload"),
        "batch_count",
        F.lit(1).alias("status"),
    )


def export_progress(outbox: DataFrame, acks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove batches acknowledged with a 2xx status; report per merchant the pending
    count, the latest batch count and whether the export finished.

    ``acks``: (merchant_id, batch_no, http_status). Returns (remaining outbox, report).
    """
    ok = acks.where(F.col("http_status").between(200, 299)).select("merchant_id", "batch_no").distinct()
    remaining = outbox.join(ok, ["merchant_id", "batch_no"], "left_anti")
    pending = remaining.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_pending"))
    latest = outbox.groupBy("merchant_id").agg(F.max("batch_count").alias("latest_batch_count"))
    report = latest.join(pending, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("_pending", F.lit(0)).cast("bigint").alias("pending"),
        "latest_batch_count",
        (F.coalesce("_pending", F.lit(0)) == 0).alias("finished"),
    )
    return remaining, report
