"""Merging decoded register uploads into the stored order, line, payment and catalog tables.

Parquet has no MERGE, so every upsert is a set operation: stored and incoming
versions are unioned with an origin flag and arrival order ``(seq, pos)``, and
one aggregation per business key picks the winning version. ``max_by`` and
``min_by`` are partial aggregates, so a key with many copies is collapsed on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.core import blank_to_null, derived_id, utc_date, zero
from tillflow.session import broadcast_small

STORED, INCOMING = 0, 1


def lower_uuid(c: str):
    return F.lower(blank_to_null(F.trim(F.col(c))))


def upsert_payments(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge decoded payments into stored payments, one row per (payment_uuid, order_uuid).

    Keys compare null-safe. A UUID-less stored payment with the same
    (order_uuid, paid_at) as an incoming one adopts the incoming UUID. Amounts
    and tender come from the version with the greatest last_mod (stored wins
    ties); fee, ref_number and approval_id keep the earliest version's values.
    """
    adopt = (
        incoming.where(F.col("payment_uuid").isNotNull() & F.col("order_uuid").isNotNull() & F.col("paid_at").isNotNull())
        .groupBy("order_uuid", "paid_at")
        .agg(F.min("payment_uuid").alias("_adopted"))
    )
    s = stored.join(adopt, ["order_uuid", "paid_at"], "left").select(
        F.coalesce(blank_to_null("payment_uuid"), F.col("_adopted")).alias("payment_uuid"),
        blank_to_null("order_uuid").alias("order_uuid"),
        "paid_at", "last_mod", "total", "paid", "tip", "refund", "fee", "approval_id", "original_total",
        F.col("tender_code").alias("tender"), "ref_number",
        F.lit(STORED).alias("_src"), F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).alias("pos"),
    )
    i = incoming.select(
        "payment_uuid", "order_uuid", "paid_at", "last_mod", "total", "paid", "tip", "refund", "fee",
        "approval_id", "original_total", "tender", "ref_number",
        F.lit(INCOMING).alias("_src"), "seq", "pos",
    )
    both = s.unionByName(i)
    latest = F.max_by(
        F.struct("total", "paid", "tip", "refund", "original_total", "tender"),
        F.struct(F.col("last_mod"), -F.col("_src"), F.col("seq"), F.col("pos")),
    )
    first = F.min_by(
        F.struct("fee", "ref_number", "approval_id"),
        F.struct(F.col("_src"), F.col("last_mod"), F.col("seq"), F.col("pos")),
    )
    g = both.groupBy("payment_uuid", "order_uuid").agg(
        F.max("last_mod").alias("last_mod"), latest.alias("l"), first.alias("f")
    )
    return g.select(
        "payment_uuid", "order_uuid", "last_mod",
        F.col("l.total").alias("total"), F.col("l.paid").alias("paid"), F.col("l.tip").alias("tip"),
        F.col("l.refund").alias("refund"), F.col("f.fee").alias("fee"),
        F.col("f.approval_id").alias("approval_id"),
        F.col("l.original_total").alias("original_total"), F.col("l.tender").alias("tender"),
        F.col("f.ref_number").alias("ref_number"),
    )


PAYMENT_COLUMNS = [
    "payment_id", "payment_uuid", "order_id", "order_uuid", "agent_id", "merchant_id", "terminal_id", "receipt_label",
    "ref_number", "approval_id", "paid_at", "last_mod", "tender_code", "tender_name", "total", "paid", "tip", "fee",
    "refund", "original_total",
]


def merge_payments(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Stored payments with uploaded ones merged in, in the stored table's columns.

    ``uploaded`` are decoded payments with their tenant and ``order_id``. A payment is known by
    its UUID and its order's; one without a UUID by its order and time. Versions meet as in
    ``upsert_payments``. No stored payment is lost: the merged values go to the row a payment was
    first stored under, and further stored copies stay as they are. New payments get
    an id derived from their first upload position.
    """
    adopt = uploaded.where(F.col("payment_uuid").isNotNull()).groupBy("order_uuid", "paid_at").agg(
        F.min("payment_uuid").alias("_adopted")
    )
    held = stored.where(F.length(F.trim("payment_uuid")) > 0).withColumn("_adopted", F.lit(None).cast("string"))
    unnamed = stored.where(F.coalesce(F.length(F.trim("payment_uuid")), F.lit(0)) == 0)
    s = held.unionByName(unnamed.join(adopt, ["order_uuid", "paid_at"], "left")).select(
        *[c for c in PAYMENT_COLUMNS if c != "payment_uuid"],
        F.coalesce(blank_to_null("payment_uuid"), F.col("_adopted")).alias("payment_uuid"),
        F.lit(STORED).alias("_src"), F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).alias("pos"),
    )
    i = uploaded.withColumns({
        "payment_id": derived_id("seq", "pos"), "tender_code": F.col("tender"), "_src": F.lit(INCOMING),
    }).select(*s.columns)
    own = F.col("payment_id").cast("string")
    by_time = F.concat_ws("|", F.lit("time"), F.col("order_id").cast("string"), F.col("paid_at").cast("string"))
    key = (
        F.when(F.col("payment_uuid").isNotNull(), F.concat_ws("|", F.lit("uuid"), "payment_uuid", "order_uuid"))
        .when(F.col("order_id").isNotNull() & F.col("paid_at").isNotNull(), by_time)
        .otherwise(F.concat_ws("|", F.lit("id"), own))
    )
    changing = ["last_mod", "tender_code", "tender_name", "total", "paid", "tip", "refund", "original_total"]
    lasting = [c for c in PAYMENT_COLUMNS if c not in (*changing, "order_id")]
    order = [F.col("seq"), F.col("pos"), F.col("payment_id")]
    merged = s.unionByName(i).groupBy(key.alias("_key")).agg(
        F.max_by(F.struct(*changing), F.struct(F.col("last_mod"), -F.col("_src"), *order)).alias("_last"),
        F.min_by(F.struct(*lasting), F.struct(F.col("_src"), F.col("last_mod"), *order)).alias("_first"),
        F.min_by("order_id", F.when(F.col("order_id").isNotNull(), F.struct("_src", *order))).alias("order_id"),
    ).select("order_id", "_last.*", "_first.*")
    both = merged.alias("m").join(
        stored.select(*PAYMENT_COLUMNS).alias("s"), F.col("m.payment_id") == F.col("s.payment_id"), "full"
    )
    return both.select(*[F.coalesce(F.col(f"m.{c}"), F.col(f"s.{c}")).alias(c) for c in PAYMENT_COLUMNS])


def upsert_catalog(items: DataFrame) -> DataFrame:
    """Latest item definition per (serial, description): the element of the newest
    upload, last element within it."""
    g = items.groupBy("serial", "description").agg(
        F.max_by(
            F.struct("item_uuid", "price", "seq", "upc", "sku", "on_hand", "deposit_json", "last_mod"),
            F.struct("seq", "pos"),
        ).alias("w")
    )
    return g.select(
        "serial", "description", F.col("w.item_uuid").alias("item_uuid"), F.col("w.price").alias("price"),
        F.col("w.seq").alias("seq"), F.col("w.upc").alias("upc"), F.col("w.sku").alias("sku"),
        F.col("w.on_hand").alias("on_hand"), F.col("w.deposit_json").alias("deposit_json"),
        F.col("w.last_mod").alias("last_mod"),
    )


def _payment_key(uuid_col: str = "payment_uuid"):
    """Replay key of a payment: its lower-case UUID, else (order_uuid, paid_at)."""
    u = lower_uuid(uuid_col)
    return (
        F.when(u.isNotNull(), F.lit("u")).otherwise(F.lit("t")).alias("_kind"),
        F.coalesce(u, F.col("order_uuid")).alias("_k1"),
        F.when(u.isNull(), F.col("paid_at")).alias("_k2"),
    )


def reconcile_payments(incoming: DataFrame, stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Replay logged payments into stored payments for known orders.

    Per payment UUID (lower-case), else per (order_uuid, paid_at), the newest
    upload wins. Only payments of a stored order (UUID compared
    case-insensitively) are kept. Outcome: ``inserted`` when no stored payment
    has the key, ``updated`` when the stored one is older, else ``unchanged``.
    """
    keyed = incoming.select("*", *_payment_key())
    newest = keyed.groupBy("_kind", "_k1", "_k2").agg(
        F.max_by(F.struct("payment_uuid", "order_uuid", "paid_at", "seq", "last_mod"), F.struct("seq", "pos")).alias("w")
    ).select("_kind", "_k1", "_k2", "w.*")
    known = orders.select(lower_uuid("order_uuid").alias("_ou")).where(F.col("_ou").isNotNull()).distinct()
    newest = newest.join(known, F.lower(F.col("order_uuid")) == F.col("_ou"), "left_semi")
    stored_keys = stored.select(*_payment_key(), "last_mod").groupBy("_kind", "_k1", "_k2").agg(
        F.max("last_mod").alias("_stored_last")
    )
    j = newest.join(stored_keys, ["_kind", "_k1", "_k2"], "left")
    outcome = (
        F.when(F.col("_stored_last").isNull(), "inserted")
        .when(F.col("_stored_last") < F.col("last_mod"), "updated")
        .otherwise("unchanged")
    )
    return j.select("payment_uuid", "order_uuid", "paid_at", "seq", outcome.alias("outcome"))


def backfill_tips(incoming: DataFrame, orders: DataFrame) -> DataFrame:
    """Each stored order's tip from the last positive tip in log order (greatest seq, pos)."""
    tips = (
        incoming.where((F.col("tip") > 0) & F.col("order_uuid").isNotNull())
        .groupBy(F.lower("order_uuid").alias("_ou"))
        .agg(F.max_by("tip", F.struct("seq", "pos")).alias("new_tip"))
    )
    o = orders.where(F.length("order_uuid") > 0).select(
        "order_id", F.col("tip").alias("old_tip"), F.lower("order_uuid").alias("_ou")
    )
    j = o.join(tips, "_ou", "left")
    outcome = (
        F.when(F.col("new_tip").isNull(), "not_found")
        .when(F.col("new_tip") != F.col("old_tip"), "updated")
        .otherwise("same")
    )
    return j.select("order_id", "old_tip", "new_tip", outcome.alias("outcome"))


def order_drift(incoming: DataFrame, orders: DataFrame, day=None) -> DataFrame:
    """Stored tip and total beside the latest payment of the latest upload naming the order.

    ``day`` (a UTC date of ordered_at) narrows the report; None covers all days.
    """
    o = orders.where(F.length("order_uuid") > 0)
    if day is not None:
        o = o.where(utc_date("ordered_at") == F.lit(str(day)).cast("date"))
    latest = incoming.where(F.col("order_uuid").isNotNull()).groupBy(F.lower("order_uuid").alias("_ou")).agg(
        F.max_by(F.struct("tip", "total"), F.struct("seq", "last_mod", "pos")).alias("w")
    )
    j = o.select("order_id", "tip", "total", F.lower("order_uuid").alias("_ou")).join(latest, "_ou")
    log_tip, log_total = F.col("w.tip"), F.col("w.total")
    differs = ~(F.col("tip").eqNullSafe(log_tip) & F.col("total").eqNullSafe(log_total))
    return j.select("order_id", "tip", "total", log_tip.alias("log_tip"), log_total.alias("log_total"),
                    differs.alias("differs"))


def order_keys(df: DataFrame):
    """Dialect key of an order: online (terminal, online ref), current (merchant,
    uuid) or legacy (terminal, ordered_at, device number)."""
    uuid = lower_uuid("order_uuid")
    kind = (
        F.when(F.col("online_order_ref").isNotNull() & F.coalesce(F.col("online"), F.lit(False)), F.lit("online"))
        .when(uuid.isNotNull(), F.lit("pos"))
        .otherwise(F.lit("legacy"))
    )
    k1 = F.when(kind == "pos", F.col("merchant_id")).otherwise(F.col("terminal_id"))
    k2 = (
        F.when(kind == "online", F.col("online_order_ref"))
        .when(kind == "pos", uuid)
        .otherwise(F.concat_ws("|", F.col("ordered_at").cast("string"), F.col("order_ref").cast("string")))
    )
    return df.withColumn("_kind", kind).withColumn("_k1", k1).withColumn("_k2", k2)


ORDER_COLUMNS = [
    "order_id", "order_uuid", "order_ref", "agent_id", "merchant_id", "terminal_id", "last_mod", "ordered_at",
    "status", "order_type", "delivery_type", "online_order_ref", "store_uuid", "secondary_taxes", "subtotal", "tax",
    "total", "tip", "fee", "delivery_fee",
]


def upsert_orders(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge decoded order headers (with tenant ids) into stored orders.

    Online orders: the latest arrival always overwrites. Current and legacy
    orders: only versions from the creating terminal count, and the greatest
    last_mod wins, a later arrival winning ties. New orders get an id derived
    from their first upload position, never a generated sequence.

    No stored order is lost: the winning version updates the row its order was first
    stored under, values that an upload leaves out keep what is stored, and all other
    stored rows, further copies included, stay as they are.
    """
    s = stored.select(
        *ORDER_COLUMNS,
        F.lit(False).alias("online"),
        F.lit(STORED).alias("_src"), F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).alias("pos"),
    ).withColumn("online", F.col("order_type") == "online")
    i = incoming.select(
        derived_id("seq", "pos").alias("order_id"),
        "order_uuid", "order_ref", "agent_id", "merchant_id", "terminal_id", "last_mod", "ordered_at", "status",
        F.when(F.col("online"), "online").otherwise("pos").alias("order_type"), "delivery_type",
        "online_order_ref", "store_uuid", "secondary_taxes", "subtotal", "tax", "total",
        "tip", F.lit(None).cast("decimal(12,2)").alias("fee"), "delivery_fee", "online",
        F.lit(INCOMING).alias("_src"), "seq", "pos",
    )
    both = order_keys(s.unionByName(i)).where(F.col("_k1").isNotNull() & F.col("_k2").isNotNull())
    key = ["_kind", "_k1", "_k2"]
    # Arrival order; stored copies of one order share a position, so the highest
    # order id counts as first (as when duplicate orders are resolved).
    arrival = F.struct(F.col("_src"), F.col("seq"), F.col("pos"), (-F.col("order_id")).alias("_id"))
    rank = F.when(
        F.col("_kind") == "online", F.struct(F.lit(0).cast("bigint").alias("a"), arrival.alias("b"))
    ).otherwise(F.struct(F.col("last_mod").alias("a"), arrival.alias("b")))
    cols = [c for c in ORDER_COLUMNS if c != "order_id"]
    # One pass over the input: per (key, terminal) its first arrival and best
    # version, then per key the creating terminal's best (or, for online
    # orders, the latest of any terminal).
    per_terminal = both.groupBy(*key, "terminal_id").agg(
        F.min(arrival).alias("_first"),
        F.min_by("order_id", arrival).alias("_first_id"),
        F.max_by(F.struct(*cols), rank).alias("_best"),
        F.max(rank).alias("_best_rank"),
    )
    won = per_terminal.groupBy(*key).agg(
        F.min_by(F.struct("terminal_id", F.col("_first_id").alias("order_id")), "_first").alias("_c"),
        F.min_by("_best", "_first").alias("_creator_best"),
        F.max_by("_best", "_best_rank").alias("_latest"),
    )
    w = F.when(F.col("_kind") == "online", F.col("_latest")).otherwise(F.col("_creator_best"))
    merged = won.select(F.col("_c.order_id").alias("order_id"), *[w[c].alias(c) for c in cols])
    both = merged.alias("m").join(
        stored.select(*ORDER_COLUMNS).alias("s"), F.col("m.order_id") == F.col("s.order_id"), "full"
    )

    def value(c: str):
        held = F.coalesce(F.col(f"m.{c}"), F.col(f"s.{c}"))
        return (F.coalesce(held, zero()) if c in ("tip", "fee") else held).alias(c)

    return both.select(*[value(c) for c in ORDER_COLUMNS])


def replacing_lines(orders: DataFrame, new_lines: DataFrame, terminals: DataFrame | None) -> DataFrame:
    """Uploaded lines that replace the stored lines of their order: those of the last
    non-empty upload from the owning terminal, whatever its last_mod.

    ``new_lines`` are decoded lines with their upload ``serial`` and the order's
    ``order_uuid``. Without ``terminals`` an upload from any terminal counts. The upload is chosen
    by these keys alone, so whole lines are shuffled only once. Lines are reduced to one row per key
    before they meet the orders, so an order sent and stored many times does not pair all its lines and copies.
    """
    held = ["order_id", "agent_id", "merchant_id", "terminal_id"]
    owner = orders.where(F.length("order_uuid") > 0).select(*held, lower_uuid("order_uuid").alias("_ou"))
    key = ["_ou"]
    if terminals is not None:
        serials = broadcast_small(terminals.select("terminal_id", "serial").distinct())
        owner, key = owner.join(serials, "terminal_id"), ["_ou", "serial"]
    sent = new_lines.withColumn("_ou", lower_uuid("order_uuid")).groupBy(*key).agg(
        F.max(F.struct("seq", "order_pos")).alias("_sent")
    )
    last = sent.join(owner, key).groupBy(*held).agg(F.max("_sent").alias("_last"))
    return new_lines.join(last.select(*held, "_last.*"), ["seq", "order_pos"])


LINE_ORDER = ["order_id", "line_pos"]


def replace_order_lines(stored_lines: DataFrame, numbered: DataFrame) -> DataFrame:
    """Stored lines with those of every order in ``numbered`` replaced.

    ``numbered`` are ``replacing_lines`` with ``row_no``, their number from 1 in
    ``LINE_ORDER``. New ids follow the highest stored one. An order's lines are numbered
    without gaps, so a modifier finds its parent's id by the distance between them.
    What an upload leaves out stays: an item without a group in the upload keeps the one it had in
    the order, and its card fee rate as long as its price is the same.
    """
    rated = F.when(F.col("fee_rate") > 0, F.struct("price", "fee_rate"))
    known = stored_lines.where(F.col("parent_line_id").isNull()).groupBy("order_id", lower_uuid("item_uuid").alias("_iu")).agg(
        F.max(blank_to_null("group_name")).alias("_group"), F.max(rated).alias("_rated")
    )
    highest = stored_lines.agg(F.coalesce(F.max("line_id"), F.lit(0)).alias("_top"))
    kept = stored_lines.join(numbered.select("order_id").distinct(), "order_id", "left_anti")
    line_id = F.col("_top") + F.col("row_no")

    def flag(c: str):
        return F.coalesce(F.lower(F.trim(F.col(c))).isin("true", "1"), F.lit(False))

    is_parent = ~F.col("is_modifier")
    numbered = numbered.withColumn("_iu", F.when(is_parent, lower_uuid("item_uuid"))).join(known, ["order_id", "_iu"], "left")
    own_rate = F.when(F.col("fee_rate") > 0, F.col("fee_rate"))
    old_rate = F.when(F.col("_rated.price") == F.col("price"), F.col("_rated.fee_rate"))

    fresh = numbered.join(F.broadcast(highest)).select(
        line_id.alias("line_id"),
        F.when(F.col("is_modifier"), line_id - (F.col("line_pos") - F.col("parent_pos"))).alias("parent_line_id"),
        "order_id", "order_uuid", "agent_id", "merchant_id", "terminal_id", "item_uuid", "description",
        F.coalesce(blank_to_null("group_name"), "_group", F.lit("")).alias("group_name"), "notes", "qty", flag("taxable").alias("taxable"),
        (flag("deposit_taxable") | F.coalesce("deposit_is_taxable", F.lit(False))).alias("deposit_taxable"),
        F.coalesce(own_rate, old_rate, F.lit(0)).cast("decimal(5,4)").alias("fee_rate"), "added_at", "price", "cost",
        "discount", "item_discount", "deposit",
    )
    return kept.unionByName(fresh.select(*kept.columns))


def resolve_duplicate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Copies of an order share (merchant, terminal, last_mod, lower uuid); the highest
    order id is kept. One row per order in a group of copies, with the lines a
    purge of the dropped copies removes."""
    key = ["merchant_id", "terminal_id", "last_mod", "_ou"]
    o = orders.where(F.length("order_uuid") > 0).withColumn("_ou", lower_uuid("order_uuid"))
    g = o.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max("order_id").alias("_keep"))
    dup = o.join(g.where("_n > 1"), key).select("order_id", (F.col("order_id") == F.col("_keep")).alias("keep"))
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return dup.join(counts, "order_id", "left").select(
        "order_id", "keep",
        F.when(F.col("keep"), F.lit(0)).otherwise(F.coalesce("_lines", F.lit(0))).cast("bigint").alias("lines_removed"),
    )


def resolve_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Mark stored payments keep or delete: per (order_id, lower uuid), else per
    (order_id, paid_at), the greatest last_mod is kept, ties lowest payment id.
    Payments without an order are not grouped. One row per payment of a group of two or more."""
    u = lower_uuid("payment_uuid")
    p = payments.where(F.col("order_id").isNotNull()).select(
        "payment_id", "order_id", "last_mod", "total",
        F.when(u.isNotNull(), F.lit("u")).otherwise(F.lit("t")).alias("_kind"),
        F.coalesce(u, F.col("paid_at").cast("string")).alias("_k"),
    )
    key = ["order_id", "_kind", "_k"]
    g = p.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("payment_id", F.struct(F.col("last_mod"), -F.col("payment_id"))).alias("_keep"),
    )
    j = p.join(g.where("_n > 1"), key)
    return j.select(
        "payment_id",
        F.when(F.col("payment_id") == F.col("_keep"), "keep").otherwise("delete").alias("action"),
        "total", "order_id",
    )


def latest_payload_for_order(orders_with_uuid: DataFrame, upload_orders: DataFrame) -> DataFrame:
    """For each stored order, the newest upload that carries it (by lower-case UUID).

    ``upload_orders`` has (seq, pos, order_uuid); the match is an equi join on
    the exploded UUID, never a substring scan of the log.
    """
    u = upload_orders.where(F.col("order_uuid").isNotNull()).select(
        "seq", F.col("pos").alias("order_pos"), lower_uuid("order_uuid").alias("_ou")
    )
    newest = u.groupBy("_ou").agg(F.max_by(F.struct("seq", "order_pos"), F.struct("seq", "order_pos")).alias("w"))
    return orders_with_uuid.withColumn("_ou", lower_uuid("order_uuid")).join(newest, "_ou").select(
        "order_id", F.col("w.seq").alias("seq"), F.col("w.order_pos").alias("order_pos")
    )


def lines_filled(bare: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Outcome per order of ``bare``, which had no lines: ``fixed`` with the upload and
    number of its ``new_lines``, or ``missing``."""
    filled = new_lines.groupBy("order_id").agg(F.max("seq").alias("seq"), F.count(F.lit(1)).alias("_lines"))
    return bare.select("order_id").join(filled, "order_id", "left").select(
        "order_id",
        F.when(F.col("seq").isNotNull(), "fixed").otherwise("missing").alias("outcome"),
        "seq",
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def reconcile_orders(orders: DataFrame, upload_orders: DataFrame) -> DataFrame:
    """Replay decoded orders newest first: UUID-less orders are skipped; a UUID missing
    from the stored orders is created from its newest upload; existing headers
    are left alone. ``lines_from`` names the newest upload with lines for it.

    ``upload_orders`` carries ``has_lines`` (see ``extract_orders``), so one
    aggregation per UUID finds both the newest upload and the newest with lines.
    """
    uo = upload_orders.where(F.col("order_uuid").isNotNull()).withColumn("_ou", lower_uuid("order_uuid"))
    per_uuid = uo.groupBy("_ou").agg(
        F.max_by(F.struct("seq", "pos", "order_uuid", "serial", "last_mod", "total"), F.struct("seq", "pos")).alias("w"),
        F.max(F.when(F.col("has_lines"), F.col("seq"))).alias("lines_from"),
    )
    stored = orders.where(F.length("order_uuid") > 0).select(lower_uuid("order_uuid").alias("_ou")).distinct()
    stored = stored.withColumn("_exists", F.lit(True))
    j = per_uuid.join(stored, "_ou", "left")
    return j.select(
        F.col("w.order_uuid").alias("order_uuid"),
        F.col("w.serial").alias("serial"),
        F.col("w.seq").alias("seq"),
        F.when(F.col("_exists"), "existing").otherwise("created").alias("outcome"),
        "lines_from",
    )

