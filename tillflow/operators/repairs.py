"""Repairs of stored register tables from the catalog and the upload log.

Each repair returns the rows it changes (or reports) with an outcome, so the
caller can both apply the change and keep an audit of it. Lookups are equi
joins on normalised keys after the looked-up side has been reduced to one row
per key, so a repair never multiplies the rows it repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.core import as_money, blank_to_null, deposit_parts, money
from tillflow.operators.pos_merge import lower_uuid
from tillflow.operators.pos_reports import period


def catalog_deposits(catalog: DataFrame) -> DataFrame:
    """One deposit definition per item UUID (lower-case): the catalog row with the
    greatest last_mod, ties the greatest item_id."""
    return (
        catalog.where(lower_uuid("item_uuid").isNotNull())
        .groupBy(lower_uuid("item_uuid").alias("_iu"))
        .agg(F.max_by("deposit_json", F.struct("last_mod", "item_id")).alias("deposit_json"))
    )


def backfill_deposits(lines: DataFrame, catalog: DataFrame, from_ts, to_ts) -> DataFrame:
    """Lines added in ``[from_ts, to_ts]`` with an item UUID and no deposit (NULL or 0),
    with the deposit their item defines.

    Outcome ``updated`` (deposit and taxable flag set), ``not_found`` (no catalog
    item, or the item has no deposit) or ``skipped`` (the item's deposit is zero
    or unreadable).
    """
    todo = lines.where(
        period("added_at", from_ts, to_ts, to_inclusive=True)
        & lower_uuid("item_uuid").isNotNull()
        & (F.col("deposit").isNull() | (F.col("deposit") == 0))
    ).withColumn("_iu", lower_uuid("item_uuid"))
    j = todo.join(catalog_deposits(catalog), "_iu", "left").withColumn("_d", deposit_parts("deposit_json"))
    amount = F.coalesce(F.col("_d.amount"), F.lit(0))
    outcome = (
        F.when(F.col("deposit_json").isNull(), "not_found")
        .when(amount == 0, "skipped")
        .otherwise("updated")
    )
    return j.select(
        "line_id", "order_id", "merchant_id", "item_uuid", "description",
        F.col("deposit").alias("old_deposit"),
        F.when(outcome == "updated", as_money(amount)).otherwise(F.col("deposit")).alias("deposit"),
        F.when(outcome == "updated", F.col("_d.taxable")).otherwise(F.col("deposit_taxable")).alias("deposit_taxable"),
        outcome.alias("outcome"),
    )


def apply_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored lines with the deposit and taxable flag of updated changes applied."""
    upd = changes.where(F.col("outcome") == "updated").select(
        "line_id", F.col("deposit").alias("_dep"), F.col("deposit_taxable").alias("_tax")
    )
    return lines.join(upd, "line_id", "left").select(
        *[
            F.coalesce("_dep", "deposit").alias("deposit") if c == "deposit"
            else F.coalesce("_tax", "deposit_taxable").alias("deposit_taxable") if c == "deposit_taxable"
            else F.col(c)
            for c in lines.columns
        ]
    )


def backfill_report(changes: DataFrame, top: int = 5) -> DataFrame:
    """Per merchant: updated rows, distinct items updated and the ``top`` items by
    updated rows (ties by description)."""
    upd = changes.where(F.col("outcome") == "updated")
    per_item = upd.groupBy("merchant_id", "description").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("merchant_id").orderBy(F.col("_n").desc(), F.col("description"))
    best = (
        per_item.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= top)
        .groupBy("merchant_id")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "description"))).alias("_top"))
    )
    totals = upd.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("updated"), F.countDistinct(lower_uuid("item_uuid")).alias("items")
    )
    return totals.join(best, "merchant_id").select(
        "merchant_id", "updated", "items", F.transform("_top", lambda x: x["description"]).alias("top_items")
    )


def propagate_payment_totals(orders: DataFrame, upload_payments: DataFrame, upload_orders: DataFrame) -> DataFrame:
    """Stored orders whose tip, total and fee a newer uploaded payment sets.

    A payment with both UUIDs names its order by (lower-case UUID, terminal of the
    sending register). When its last_mod is greater than the stored order's, it
    sets the order's tip and fee, and the total of the same upload's order
    element (by UUID), else the payment's own total. Among several such
    payments the last in log order wins, since the stored last_mod is not
    advanced by the update.

    ``upload_payments``: decoded payments with ``seq, pos, terminal_id``;
    ``upload_orders``: decoded orders with ``seq, order_uuid, total``.
    """
    p = upload_payments.where(
        lower_uuid("payment_uuid").isNotNull() & lower_uuid("order_uuid").isNotNull() & F.col("terminal_id").isNotNull()
    ).select("seq", "pos", "terminal_id", "last_mod", "tip", "fee", F.col("total").alias("_ptotal"),
             lower_uuid("order_uuid").alias("_ou"))
    # One total per (upload, order UUID): the last element carrying it.
    ot = (
        upload_orders.where(lower_uuid("order_uuid").isNotNull() & F.col("total").isNotNull())
        .groupBy("seq", lower_uuid("order_uuid").alias("_ou"))
        .agg(F.max_by("total", "pos").alias("_ototal"))
    )
    o = orders.where(lower_uuid("order_uuid").isNotNull()).select(
        "order_id", "terminal_id", F.col("last_mod").alias("_olm"), lower_uuid("order_uuid").alias("_ou"),
        F.col("tip").alias("old_tip"), F.col("total").alias("old_total"), F.col("fee").alias("old_fee"),
    )
    hits = p.join(o, ["_ou", "terminal_id"]).where(F.col("last_mod") > F.col("_olm")).join(ot, ["seq", "_ou"], "left")
    won = hits.groupBy("order_id", "old_tip", "old_total", "old_fee").agg(
        F.max_by(F.struct("seq", "pos", "tip", "fee", F.coalesce("_ototal", "_ptotal").alias("total")),
                 F.struct("seq", "pos")).alias("w")
    )
    return won.select(
        "order_id", "old_tip", "old_total", "old_fee",
        F.coalesce("w.tip", F.lit(0).cast("decimal(12,2)")).alias("tip"),
        F.coalesce("w.total", F.lit(0).cast("decimal(12,2)")).alias("total"),
        F.coalesce("w.fee", F.lit(0).cast("decimal(12,2)")).alias("fee"),
        F.col("w.seq").alias("from_seq"),
    )


def repair_dual_price_lines(
    lines: DataFrame, payments: DataFrame, payload: DataFrame, upload_lines: DataFrame
) -> DataFrame:
    """For orders with more than one current payment, the lines of the newest upload
    holding the order against the stored lines, compared as multisets of
    (item UUID, price): ``missing`` lines are in the upload only, ``extra`` lines
    in the table only, each with how many copies differ.

    Both sides are counted into one signed sum per (order, item UUID, price), so
    NULL keys compare equal and no full outer join is needed.
    ``payload``: (order_id, seq, order_pos) of the newest upload per order;
    ``upload_lines``: decoded lines with ``seq, order_pos, is_modifier``.
    """
    pay_key = F.coalesce(lower_uuid("payment_uuid"), F.col("payment_id").cast("string"))
    multi = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.countDistinct(pay_key).alias("_n"))
        .where(F.col("_n") > 1).select("order_id")
    )
    src = payload.join(multi, "order_id", "left_semi")
    logged = (
        upload_lines.where(~F.col("is_modifier"))
        .join(src, ["seq", "order_pos"])
        .select("order_id", lower_uuid("item_uuid").alias("item_uuid"), "price", F.lit(1).alias("_s"))
    )
    stored = (
        lines.where(F.col("parent_line_id").isNull())
        .join(src.select("order_id"), "order_id", "left_semi")
        .select("order_id", lower_uuid("item_uuid").alias("item_uuid"), "price", F.lit(-1).alias("_s"))
    )
    diff = logged.unionByName(stored).groupBy("order_id", "item_uuid", "price").agg(F.sum("_s").alias("_d"))
    return diff.where(F.col("_d") != 0).select(
        "order_id", "item_uuid", "price",
        F.when(F.col("_d") > 0, "missing").otherwise("extra").alias("side"),
        F.abs("_d").cast("bigint").alias("copies"),
    )


def card_paid_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored orders (id, uuid, device number) with a payment whose reference is not
    ``CASH``, matched by order UUID."""
    card = payments.where(
        (F.upper(F.trim("ref_number")) != "CASH") & lower_uuid("order_uuid").isNotNull()
    ).select(lower_uuid("order_uuid").alias("_ou")).distinct()
    return orders.where(lower_uuid("order_uuid").isNotNull()).withColumn("_ou", lower_uuid("order_uuid")).join(
        card, "_ou", "left_semi"
    ).select("order_id", "order_uuid", "order_ref", "_ou")


def upload_fee_items(decoded: DataFrame) -> DataFrame:
    """Per upload item element: the line's and the base item's UUID and price (as
    money, so float noise in uploads does not count as a markup), and the order it
    names (device number or order UUID)."""
    x = F.col("x")
    return decoded.where("ok").select("seq", F.posexplode("items").alias("item_pos", "x")).select(
        "seq", "item_pos",
        F.lower(F.trim(x["orderItem"]["iUUID"])).alias("line_uuid"),
        money(x["orderItem"]["price"]).alias("line_price"),
        F.trim(x["orderItem"]["orderReference"]).alias("line_order_ref"),
        F.lower(blank_to_null(F.trim(x["orderItem"]["oUUID"]))).alias("line_order_uuid"),
        F.lower(F.trim(x["item"]["iUUID"])).alias("base_uuid"),
        money(x["item"]["price"]).alias("base_price"),
    )


def card_payment_refs(decoded: DataFrame) -> DataFrame:
    """(upload, order device number) pairs that the upload pays with something other than cash."""
    p = F.col("p")
    return (
        decoded.where("ok")
        .select("seq", F.explode("payments").alias("p"))
        .where(p["refNumber"].isNotNull() & (F.upper(F.trim(p["refNumber"])) != "CASH"))
        .select("seq", F.trim(p["orderReference"]).alias("pay_order_ref"))
        .distinct()
    )


def backfill_fee_rates(
    lines: DataFrame, payments: DataFrame, orders: DataFrame, payload: DataFrame, decoded: DataFrame
) -> DataFrame:
    """Lines of card-paid orders whose fee rate, recomputed from the order's newest
    upload, differs from the stored one.

    A stored line (with an item UUID) takes the first item element of that upload
    with the same UUID that names the order by device number or UUID. Its rate is
    the line price over the base item price when the upload pays the order by
    card, both UUIDs agree and line price > base price > 0, capped at 9.9999 and
    truncated to four places as stored rates are; otherwise 0.

    ``payload``: (order_id, seq) of the newest upload per order.
    """
    card = card_paid_orders(payments, orders).join(payload.select("order_id", "seq"), "order_id")
    items = upload_fee_items(decoded)
    names_order = (F.col("line_order_ref") == F.col("order_ref").cast("string")) | (
        F.col("line_order_uuid") == F.col("_ou")
    )
    stored = lines.where(lower_uuid("item_uuid").isNotNull()).select(
        "line_id", "order_id", "item_uuid", "fee_rate", lower_uuid("item_uuid").alias("line_uuid")
    )
    cand = stored.join(card, "order_id").join(items, ["seq", "line_uuid"]).where(names_order)
    first = cand.groupBy("line_id", "order_id", "item_uuid", "fee_rate", "seq", "order_ref").agg(
        F.min_by(F.struct("line_price", "base_uuid", "base_price", "line_uuid"), "item_pos").alias("m")
    )
    paid_by_card = card_payment_refs(decoded).withColumn("_card", F.lit(True))
    j = first.join(
        paid_by_card,
        (first["seq"] == paid_by_card["seq"]) & (first["order_ref"].cast("string") == paid_by_card["pay_order_ref"]),
        "left",
    ).drop(paid_by_card["seq"])
    m = F.col("m")
    applies = (
        F.coalesce(F.col("_card"), F.lit(False))
        & (F.length(m["line_uuid"]) > 0) & (m["line_price"] > 0)
        & (m["base_uuid"] == m["line_uuid"]) & (m["base_price"] > 0)
        & (m["line_price"] > m["base_price"])
    )
    ratio = m["line_price"].cast("double") / m["base_price"].cast("double")
    rate = F.when(applies, F.floor(F.least(ratio, F.lit(9.9999)) * 10000) / 10000).otherwise(F.lit(0.0))
    out = j.select(
        "line_id", "order_id", "item_uuid", F.col("fee_rate").alias("old_fee_rate"),
        rate.cast("decimal(5,4)").alias("fee_rate"),
    ).dropDuplicates(["line_id"])
    return out.where(~F.col("old_fee_rate").eqNullSafe(F.col("fee_rate")))


def recover_deposits_from_log(
    lines: DataFrame, orders: DataFrame, catalog: DataFrame, decoded: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Deposits for stored lines that have none (NULL or 0), from the item's catalog
    definition, else from the register log.

    The log search looks at every upload of the order's register that arrived at or
    after the order's last change, newest first, and takes the first positive deposit
    of an element with the line's item UUID: the line's own, then its base item's. Outcome
    ``catalog``, ``log`` or ``not_found``.
    """
    todo = lines.where(
        lower_uuid("item_uuid").isNotNull() & (F.col("deposit").isNull() | (F.col("deposit") == 0))
    ).select("line_id", "order_id", "item_uuid", lower_uuid("item_uuid").alias("_iu"))
    o = orders.where(lower_uuid("order_uuid").isNotNull()).select(
        "order_id", F.timestamp_seconds("last_mod").alias("_since"), "terminal_id"
    ).join(terminals.select("terminal_id", "serial"), "terminal_id")
    x = F.col("x")
    uuid = F.when(F.col("online"), x["orderItem"]["uuid"]).otherwise(x["orderItem"]["iUUID"])
    elements = decoded.where("ok").select(
        "seq", "serial", "received_at", "online", F.posexplode("items").alias("item_pos", "x")
    ).select(
        "seq", "serial", "received_at", "item_pos", F.lower(F.trim(uuid)).alias("_iu"),
        deposit_parts(x["orderItem"]["crv"]).alias("_own"), deposit_parts(x["item"]["crv"]).alias("_base"),
    )
    own = elements.select("seq", "serial", "received_at", "item_pos", "_iu", F.lit(0).alias("_k"), F.col("_own").alias("d"))
    base = elements.select("seq", "serial", "received_at", "item_pos", "_iu", F.lit(1).alias("_k"), F.col("_base").alias("d"))
    positive = own.unionByName(base).where(F.col("d.amount") > 0)
    # The newest deposit of an item is the answer for every line it is not too old for, so each
    # line meets one row.
    newest = positive.groupBy("serial", "_iu").agg(
        F.max("received_at").alias("_newest"),
        F.min_by("d", F.struct(-F.unix_micros("received_at"), -F.col("seq"), "item_pos", "_k")).alias("_log"),
    )
    found = (
        todo.join(o, "order_id").join(newest, ["serial", "_iu"]).where(F.col("_newest") >= F.col("_since"))
        .select("line_id", "_log").dropDuplicates(["line_id"])
    )
    cat = catalog_deposits(catalog).withColumn("_cat", deposit_parts("deposit_json")).select("_iu", "_cat")
    j = todo.join(cat, "_iu", "left").join(found, "line_id", "left")
    from_cat = F.coalesce(F.col("_cat.amount"), F.lit(0)) > 0
    chosen = F.when(from_cat, F.col("_cat")).otherwise(F.col("_log"))
    return j.select(
        "line_id", "order_id", "item_uuid",
        chosen["amount"].alias("deposit"), chosen["taxable"].alias("deposit_taxable"),
        F.when(from_cat, "catalog").when(F.col("_log").isNotNull(), "log").otherwise("not_found").alias("outcome"),
    )
