"""Register uploads: unwrap, decode and explode into orders, lines, payments and items.

An upload is a JSON document whose sections (``orders``, ``payments``,
``items``, ``groups``, ``itemdata``) are arrays, JSON strings holding an array,
a single object, or missing. Some documents are encoded twice or carry
``&quot;`` for quotes. Decoding is two ``from_json`` passes per row with every
leaf read as text, then ``try_cast``: no shuffle, no Python.

Line attachment, de-duplication and numbering are windows keyed by upload
and order, so their shuffle spreads evenly over uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.core import blank_to_null, money, parse_device_time, upper_code
from tillflow.session import broadcast_small, spread_for_parsing


def _struct_of(*names: str) -> str:
    return "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"


ORDER_FIELDS = (
    "id", "oUUID", "uuid", "lastMod", "orderDate", "orderName", "notes", "status", "subTotal", "tax",
    "total", "tip", "employeeId", "delivery_type", "delivery_fee", "onlineorder_id", "onlinetrans_id",
    "secondaryTaxList",
)
PAYMENT_FIELDS = (
    "id", "pUUID", "paymentUuid", "oUUID", "orderUUID", "orderReference", "orderID", "payDate", "lastMod",
    "refNumber", "status", "employeeId", "total", "amtPaid", "tips", "techfee", "refund", "orgTotal",
    "approvalId", "other_paytype_code", "other_paytype_name", "editTermSerial",
)
PRODUCT_FIELDS = (
    "id", "iUUID", "uuid", "description", "group", "price", "cost", "taxRate", "taxable", "upc", "notes",
    "amountOnHand", "lastMod", "crv",
)
LINE_FIELDS = (
    "id", "iUUID", "uuid", "oUUID", "orderReference", "itemId", "description", "group", "price", "cost",
    "qty", "discount", "itemDiscount", "taxAmount", "taxable", "status", "notes", "itemAddedDateTime",
    "ebt", "crv", "crv_taxable",
)
GROUP_FIELDS = ("id", "description", "groupType", "notes", "lastMod")

ORDERS_SCHEMA = f"array<{_struct_of(*ORDER_FIELDS)}>"
PAYMENTS_SCHEMA = f"array<{_struct_of(*PAYMENT_FIELDS)}>"
PRODUCT_SCHEMA = _struct_of(*PRODUCT_FIELDS)
ITEMS_SCHEMA = (
    f"array<struct<`item`:{PRODUCT_SCHEMA},`mods`:array<{PRODUCT_SCHEMA}>,"
    f"`orderItem`:{_struct_of(*LINE_FIELDS)}>>"
)
GROUPS_SCHEMA = f"array<{_struct_of(*GROUP_FIELDS)}>"
ITEMDATA_SCHEMA = f"array<{PRODUCT_SCHEMA}>"

DOCUMENT_SCHEMA = (
    "`termId` string, `isOnlinePlatform` string, `hasInventory` string, `store_uuid` string, "
    "`orders` string, `payments` string, `items` string, `groups` string, `itemdata` string"
)

# Delivery service codes of online orders; anything else is 0 (self pickup).
DELIVERY_CODES = {"SELF-PICKUP": 0, "DOORDASH": 1, "UBER": 2, "GRUBHUB": 3}
# Order status words of uploads; numbers pass through.
ORDER_STATUS_CODES = {"READY_TO_PAY": 0, "PAID": 1, "CANCELLED": 2, "PENDING": 3}


JSON_SPACE = " \t\r\n"


def document_text(content: Column) -> Column:
    """Upload text with ``&quot;`` turned back into quotes and one level of string
    encoding removed (a document sent as a JSON string of itself)."""
    c1 = F.replace(content, F.lit("&quot;"), F.lit('"'))
    inner = F.try_variant_get(F.try_parse_json(c1), "$", "string")
    return F.when(F.ltrim(c1, F.lit(JSON_SPACE)).startswith('"'), inner).otherwise(c1)


def _section(text: Column, schema: str) -> Column:
    """A section's elements: the text of an array, of a string holding one, or of one object."""
    t = F.trim(text)
    wrapped = F.when(t.startswith("{"), F.concat(F.lit("["), t, F.lit("]"))).otherwise(t)
    return F.coalesce(F.from_json(wrapped, schema), F.array().cast(schema))


def _flag(text: Column) -> Column:
    return F.coalesce(F.lower(F.trim(text)).isin("true", "1"), F.lit(False))


def decode_pos_payloads(pos_log: DataFrame) -> DataFrame:
    """One row per upload with typed sections, or ``ok = false`` when it does not parse.

    Columns: seq, serial, received_at, ok, term_id, online, has_inventory,
    store_uuid, orders, payments, items, groups, itemdata (arrays; empty when
    the section is missing).
    """
    doc = document_text(F.col("content"))
    ok = F.try_parse_json(doc).isNotNull() & F.ltrim(doc, F.lit(JSON_SPACE)).startswith("{")
    # Checked and parsed once each, in projections of their own; every field below reads the
    # parsed struct (the optimizer does not inline an expensive expression that is used many times).
    checked = spread_for_parsing(pos_log).select("seq", "serial", "received_at", F.when(ok, doc).alias("_text"))
    parsed = checked.select(
        "seq", "serial", "received_at", F.col("_text").isNotNull().alias("ok"),
        F.from_json("_text", DOCUMENT_SCHEMA).alias("_d"),
    )
    d = F.col("_d")
    store = F.regexp_replace(F.trim(d["store_uuid"]), r'^"+|"+$', "")
    decoded = parsed.select(
        "seq",
        "serial",
        "received_at",
        "ok",
        d["termId"].alias("term_id"),
        _flag(d["isOnlinePlatform"]).alias("online"),
        _flag(d["hasInventory"]).alias("has_inventory"),
        blank_to_null(store).alias("store_uuid"),
        _section(d["orders"], ORDERS_SCHEMA).alias("orders"),
        _section(d["payments"], PAYMENTS_SCHEMA).alias("payments"),
        _section(d["items"], ITEMS_SCHEMA).alias("items"),
        _section(d["groups"], GROUPS_SCHEMA).alias("groups"),
        _section(d["itemdata"], ITEMDATA_SCHEMA).alias("itemdata"),
    )
    return decoded


def _elements(decoded: DataFrame, section: str, name: str, *carried: str | Column) -> DataFrame:
    """One row per element of ``section`` with its position ``pos``.

    Uploads that do not parse have empty sections. Empty ones are left out after the arrays are
    taken apart: a filter before that would be moved to the log and parse every upload once more.
    """
    rows = decoded.select(*carried, F.posexplode_outer(section).alias("pos", name))
    return rows.where(F.col("pos").isNotNull())


def payload_summary(decoded: DataFrame, *carried: str) -> DataFrame:
    """Per upload: parsed flag, terminal id, online flag, section element counts and ``carried`` columns."""
    def n(c: str) -> Column:
        return F.when(F.col("ok"), F.size(c).cast("int"))

    return decoded.select(
        "seq",
        "ok",
        F.when(F.col("ok"), F.col("term_id")).alias("term_id"),
        F.when(F.col("ok"), F.col("online")).alias("online"),
        n("orders").alias("n_orders"),
        n("payments").alias("n_payments"),
        n("items").alias("n_items"),
        n("groups").alias("n_groups"),
        *carried,
    )


def with_rejection(decoded: DataFrame, terminals: DataFrame) -> DataFrame:
    """``decoded`` with ``reason``, the first that applies of those for which ingest rejects an upload:
    ``invalid_json``, ``missing_field`` (no termId, no orders and no payments),
    ``unknown_terminal`` and ``no_merchant`` (all matching terminals blocked)."""
    known = broadcast_small(
        terminals.groupBy("serial").agg(F.bool_and(F.coalesce("blocked", F.lit(False))).alias("_all_blocked"))
    )
    d = decoded.join(known, "serial", "left")
    missing = (
        blank_to_null(F.col("term_id")).isNull() & (F.size("orders") == 0) & (F.size("payments") == 0)
    )
    reason = (
        F.when(~F.col("ok"), "invalid_json")
        .when(missing, "missing_field")
        .when(F.col("_all_blocked").isNull(), "unknown_terminal")
        .when(F.col("_all_blocked"), "no_merchant")
    )
    return d.withColumn("reason", reason).drop("_all_blocked")


def quarantine_pos_uploads(decoded: DataFrame, terminals: DataFrame) -> DataFrame:
    """Uploads that ingest rejects, with the reason."""
    return with_rejection(decoded, terminals).select("seq", "serial", "reason").where("reason IS NOT NULL")


def delivery_code(c: Column) -> Column:
    """Delivery service name to its code, case-insensitive; unknown or missing is 0."""
    m = F.create_map(*[x for k, v in DELIVERY_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, upper_code(c)), F.lit(0)).cast("int")


def order_status_code(c: Column) -> Column:
    """Order status word or number to its code; unknown is 0."""
    m = F.create_map(*[x for k, v in ORDER_STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, upper_code(c)), c.try_cast("int"), F.lit(0)).cast("int")


def extract_orders(decoded: DataFrame, with_line_flag: bool = False) -> DataFrame:
    """One typed header per order element of every upload, dialects unified.

    With ``with_line_flag``, ``has_lines`` tells whether an item of the same upload
    names the order (so line extraction yields at least one line for it); it is
    computed inside the upload row, so no second pass over the log is needed.
    """
    extra = []
    if with_line_flag:
        order_ids = F.transform("orders", lambda o: o["id"].try_cast("bigint"))
        named = F.transform("items", lambda x: F.array_position(order_ids, x["orderItem"]["orderReference"].try_cast("bigint")) - 1)
        extra = [F.array_distinct(named).alias("_named")]
    e = _elements(decoded, "orders", "o", "seq", "serial", "online", "has_inventory", "store_uuid", *extra)
    o = F.col("o")
    flag = [F.coalesce(F.array_contains("_named", F.col("pos").cast("int")), F.lit(False)).alias("has_lines")] if with_line_flag else []
    return e.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "serial",
        F.coalesce(blank_to_null(o["oUUID"]), blank_to_null(o["uuid"])).alias("order_uuid"),
        o["id"].try_cast("bigint").alias("order_ref"),
        o["lastMod"].try_cast("bigint").alias("last_mod"),
        parse_device_time(o["orderDate"]).alias("ordered_at"),
        money(o["subTotal"]).alias("subtotal"),
        money(o["tax"]).alias("tax"),
        money(o["total"]).alias("total"),
        delivery_code(o["delivery_type"]).alias("delivery_type"),
        "online",
        "has_inventory",
        "store_uuid",
        order_status_code(o["status"]).alias("status"),
        money(o["tip"]).alias("tip"),
        money(o["delivery_fee"]).alias("delivery_fee"),
        blank_to_null(o["onlineorder_id"]).alias("online_order_ref"),
        o["secondaryTaxList"].alias("secondary_taxes"),
        *flag,
    )


def extract_payments(decoded: DataFrame) -> DataFrame:
    """One typed payment per payment element of every upload."""
    e = _elements(decoded, "payments", "p", "seq", "serial", "online", "has_inventory")
    p = F.col("p")
    return e.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "serial",
        F.coalesce(blank_to_null(p["pUUID"]), blank_to_null(p["paymentUuid"])).alias("payment_uuid"),
        F.coalesce(blank_to_null(p["oUUID"]), blank_to_null(p["orderUUID"])).alias("order_uuid"),
        p["orderReference"].try_cast("bigint").alias("order_ref"),
        parse_device_time(p["payDate"]).alias("paid_at"),
        p["lastMod"].try_cast("bigint").alias("last_mod"),
        money(p["total"]).alias("total"),
        money(p["amtPaid"]).alias("paid"),
        money(p["tips"]).alias("tip"),
        money(p["techfee"]).alias("fee"),
        money(p["refund"]).alias("refund"),
        p["approvalId"].alias("approval_id"),
        F.coalesce(blank_to_null(p["other_paytype_code"]), p["refNumber"]).alias("tender"),
        money(p["orgTotal"]).alias("original_total"),
        p["refNumber"].alias("ref_number"),
        p["orderID"].alias("receipt_label"),
        blank_to_null(p["other_paytype_name"]).alias("tender_name"),
        "online",
        "has_inventory",
    )


def first_payment_approvals(pos_log: DataFrame) -> DataFrame:
    """Approval id of the first payment element of each upload (one column ``approval_id``)."""
    decoded = decode_pos_payloads(pos_log).where("ok")
    first = F.try_element_at(F.col("payments"), F.lit(1))
    return decoded.select(first["approvalId"].alias("approval_id")).where(F.col("approval_id").isNotNull())


def _item_uuid(x: Column) -> Column:
    return F.coalesce(blank_to_null(x["iUUID"]), blank_to_null(x["uuid"]))


BASE_ITEM = "struct<order_ref: bigint, line_uuid: string, item_uuid: string, price: decimal(12,2)>"


def _parent_line(p: Column) -> Column:
    """The order line of a numbered item ``p``."""
    c = p["c"]
    line, item = c["x"]["orderItem"], c["x"]["item"]
    return F.struct(
        c["order_pos"].alias("order_pos"), p["line_pos"].cast("int").alias("line_pos"),
        F.lit(False).alias("is_modifier"), F.lit(None).cast("int").alias("parent_pos"),
        c["item_uuid"].alias("item_uuid"), line["description"].alias("description"), c["price"].alias("price"),
        line["qty"].try_cast("int").alias("qty"), money(line["discount"]).alias("discount"),
        c["item_discount"].alias("item_discount"), money(line["cost"]).alias("cost"),
        line["group"].try_cast("bigint").alias("group_id"), F.coalesce(line["notes"], F.lit("")).alias("notes"),
        line["taxable"].alias("taxable"), line["crv"].alias("deposit_json"), line["crv_taxable"].alias("deposit_taxable"),
        parse_device_time(line["itemAddedDateTime"]).alias("added_at"),
        c["item_pos"].alias("item_pos"), F.lit(None).cast("int").alias("mod_pos"),
        F.struct(
            line["orderReference"].try_cast("bigint").alias("order_ref"), line["iUUID"].alias("line_uuid"),
            item["iUUID"].alias("item_uuid"), money(item["price"]).alias("price"),
        ).cast(BASE_ITEM).alias("base"),
    )


def _modifier_line(p: Column, mod: Column, mod_pos: Column) -> Column:
    """The order line of ``mod``, the modifier at ``mod_pos`` of the numbered item ``p``."""
    c = p["c"]
    return F.struct(
        c["order_pos"].alias("order_pos"), (p["n_parents"] + p["mods_before"] + mod_pos).cast("int").alias("line_pos"),
        F.lit(True).alias("is_modifier"), p["line_pos"].cast("int").alias("parent_pos"),
        _item_uuid(mod).alias("item_uuid"), mod["description"].alias("description"), money(mod["price"]).alias("price"),
        F.lit(1).alias("qty"), F.lit(0).cast("decimal(12,2)").alias("discount"),
        F.lit(None).cast("decimal(12,2)").alias("item_discount"), money(mod["cost"]).alias("cost"),
        F.lit(None).cast("bigint").alias("group_id"), F.coalesce(mod["notes"], F.lit("")).alias("notes"),
        mod["taxable"].alias("taxable"), mod["crv"].alias("deposit_json"),
        F.lit(None).cast("string").alias("deposit_taxable"), F.lit(None).cast("timestamp").alias("added_at"),
        c["item_pos"].alias("item_pos"), mod_pos.cast("int").alias("mod_pos"),
        F.lit(None).cast(BASE_ITEM).alias("base"),
    )


def extract_order_lines(
    decoded: DataFrame, with_order_uuid: bool = False, with_base_item: bool = False
) -> DataFrame:
    """Parent lines and their modifiers per upload, attached to the order of the same upload.

    A parent (an items element's ``orderItem``) belongs to the order of the
    same upload whose id equals its ``orderReference``; others are dropped.
    Within one order, a parent whose (item uuid, price, itemDiscount) equals an
    earlier one's is dropped; NULL uuids never collide, so cash and card prices
    of one item both survive. ``line_pos`` numbers an order's parents first (by
    item position), then its modifiers (by parent, then modifier position); a
    modifier's ``parent_pos`` is its parent's ``line_pos``. Modifiers have qty
    1, discount 0 and no group.

    Everything an order's lines depend on lies inside one upload row, so the
    de-duplication and numbering are array expressions on that row: the
    extraction is a narrow, shuffle-free pass over the log. With
    ``with_order_uuid`` each line also carries its order's UUID, read from the
    same row instead of joining the order headers back. With ``with_base_item``
    a parent also carries ``base``: its order reference, its own item UUID, and the
    UUID and price of the item it was rung up from. Each line then also has what its upload
    tells about the parent: whether it is ``online``, the name ``sent_group`` of the
    group (of equal group ids the last counts), and whether its order was paid ``by_card``.
    """
    order_ids = F.transform("orders", lambda o: o["id"].try_cast("bigint"))
    cand = F.filter(
        F.transform("items", lambda x, i: F.struct(
            i.cast("int").alias("item_pos"),
            (F.array_position(order_ids, x["orderItem"]["orderReference"].try_cast("bigint")) - 1).cast("int").alias("order_pos"),
            _item_uuid(x["orderItem"]).alias("item_uuid"),
            money(x["orderItem"]["price"]).alias("price"),
            money(x["orderItem"]["itemDiscount"]).alias("item_discount"),
            x.alias("x"),
        )),
        lambda c: c["order_pos"] >= 0,
    )
    order_uuids = F.transform("orders", lambda o: F.coalesce(blank_to_null(o["oUUID"]), blank_to_null(o["uuid"])))
    upload = ["seq", "serial", "_ouuids"]
    sections = []
    if with_base_item:
        newest_first = F.reverse("groups")
        by_card = F.filter("payments", lambda p: F.upper(F.trim(p["refNumber"])) != "CASH")
        sections = [
            "online",
            F.transform(newest_first, lambda g: g["id"].try_cast("bigint")).alias("_group_ids"),
            F.transform(newest_first, lambda g: g["description"]).alias("_group_names"),
            F.transform(by_card, lambda p: p["orderReference"].try_cast("bigint")).alias("_card_refs"),
        ]
        upload += ["online", "_group_ids", "_group_names", "_card_refs"]
    base = decoded.select("seq", "serial", cand.alias("_cand"), order_uuids.alias("_ouuids"), *sections)

    def same_line(d, c):
        return ((d["order_pos"] == c["order_pos"]) & (d["item_uuid"] == c["item_uuid"])
                & d["price"].eqNullSafe(c["price"]) & d["item_discount"].eqNullSafe(c["item_discount"]))

    kept = F.filter("_cand", lambda c: c["item_uuid"].isNull() | ~F.exists(
        "_cand", lambda d: (d["item_pos"] < c["item_pos"]) & same_line(d, c)))
    k = base.select(*upload, kept.alias("_kept"))

    def n_mods(d):
        return F.coalesce(F.size(d["x"]["mods"]), F.lit(0))

    numbered = F.transform("_kept", lambda c: F.struct(
        c.alias("c"),
        F.size(F.filter("_kept", lambda d: (d["order_pos"] == c["order_pos"]) & (d["item_pos"] < c["item_pos"]))).alias("line_pos"),
        F.size(F.filter("_kept", lambda d: d["order_pos"] == c["order_pos"])).alias("n_parents"),
        F.aggregate(F.filter("_kept", lambda d: (d["order_pos"] == c["order_pos"]) & (d["item_pos"] < c["item_pos"])),
                    F.lit(0), lambda acc, d: acc + n_mods(d)).alias("mods_before"),
    ))
    rows = k.select(*upload, F.explode(numbered).alias("p"))
    if with_base_item:
        line = F.col("p.c.x.orderItem")
        group_at = F.array_position("_group_ids", line["group"].try_cast("bigint")) - 1
        paid = F.array_contains("_card_refs", line["orderReference"].try_cast("bigint"))
        upload = ["seq", "serial", "_ouuids", "online", "sent_group", "by_card"]
        rows = rows.withColumns({
            "sent_group": F.get("_group_names", group_at.cast("int")), "by_card": F.coalesce(paid, F.lit(False)),
        }).select(*upload, "p")
    # A parent and its modifiers are one array, so that the log is read and parsed once.
    own = F.array(_parent_line(F.col("p")))
    mods = F.transform(F.col("p.c.x.mods"), lambda m, i: _modifier_line(F.col("p"), m, i))
    lines = F.when(mods.isNull(), own).otherwise(F.concat(own, mods))
    out = rows.select(*upload, F.explode(lines).alias("l")).select(*upload, "l.*")
    if not with_base_item:
        out = out.drop("base")
    if with_order_uuid:
        out = out.withColumn("order_uuid", F.element_at("_ouuids", F.col("order_pos") + 1))
    return out.drop("_ouuids")


def extract_itemdata(decoded: DataFrame) -> DataFrame:
    """Item definitions sent in ``itemdata``: one row per element with its position."""
    e = _elements(decoded, "itemdata", "x", "seq", "serial")
    x = F.col("x")
    return e.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "serial",
        x["description"].alias("description"),
        _item_uuid(x).alias("item_uuid"),
        money(x["price"]).alias("price"),
        x["upc"].alias("upc"),
        x["notes"].alias("sku"),
        x["group"].try_cast("bigint").alias("group_id"),
        x["amountOnHand"].try_cast("int").alias("on_hand"),
        x["crv"].alias("deposit_json"),
        x["lastMod"].try_cast("bigint").alias("last_mod"),
    )


def envelope_order() -> list:
    """Arrival order of register envelopes: time, sender, then a hash of the text
    (identical envelopes are interchangeable)."""
    return [F.col("received_at").asc_nulls_last(), F.col("serial").asc_nulls_last(),
            F.xxhash64("content").asc(), F.length("content").asc()]


def envelope_rows(envelopes: DataFrame) -> DataFrame:
    """Envelopes ``(serial, content, received_at)`` as log rows: ``&quot;`` turned back
    into quotes and the arrival date added (the landing partition)."""
    return envelopes.select(
        "serial",
        F.replace(F.col("content"), F.lit("&quot;"), F.lit('"')).alias("content"),
        "received_at",
        F.to_date("received_at").alias("arrival_date"),
    )
