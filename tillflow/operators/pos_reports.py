"""Register reports over the stored order, line and payment tables.

Money joins are written so they never multiply amounts: child tables are
aggregated (or reduced to distinct keys for semi joins) before they meet their
parents, and every ranking breaks ties on an id.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.core import (
    zero,
    PACIFIC,
    as_money,
    local_date,
    local_instant,
    local_text,
    month_start_utc,
    ts_lit,
    upper_code,
)
from tillflow.operators.pos_merge import lower_uuid
from tillflow.operators.settlement import rank_top
from tillflow.session import broadcast_small



def period(c: str, from_ts, to_ts, to_inclusive: bool = False) -> Column:
    """``from_ts <= c < to_ts`` (or ``<=``); bounds are Pacific wall-clock times."""
    lo, hi = ts_lit(local_instant(from_ts)), ts_lit(local_instant(to_ts))
    return (F.col(c) >= lo) & ((F.col(c) <= hi) if to_inclusive else (F.col(c) < hi))


def filter_scope(df: DataFrame, level: str | None = None, ident: int | None = None) -> DataFrame:
    """Site (all rows), or one agent, merchant or terminal."""
    if level in (None, "site"):
        return df
    column = {"agent": "agent_id", "merchant": "merchant_id", "terminal": "terminal_id"}[level]
    return df.where(F.col(column) == F.lit(ident))


def not_drawer(c: str = "receipt_label") -> Column:
    """Not a cash-drawer opening (receipt label ``DRW``)."""
    return F.coalesce(upper_code(c), F.lit("")) != "DRW"


def latest_orders(orders: DataFrame) -> DataFrame:
    """Current version of each order: per lower-case UUID the greatest last_mod
    (ties highest order_id); orders without a UUID all survive and stay out of the shuffle."""
    u = lower_uuid("order_uuid")
    keyed = orders.where(u.isNotNull()).withColumn("_ou", u)
    w = Window.partitionBy("_ou").orderBy(F.col("last_mod").desc(), F.col("order_id").desc())
    current = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_ou")
    return current.unionByName(orders.where(u.isNull()))


def latest_payments(payments: DataFrame) -> DataFrame:
    """Current version of each payment: per (order_id, lower-case UUID) the greatest
    last_mod, ties highest payment_id; NULL order ids group together. Payments
    without a UUID all survive."""
    u = lower_uuid("payment_uuid")
    keyed = payments.where(u.isNotNull()).withColumn("_pu", u)
    w = Window.partitionBy("order_id", "_pu").orderBy(F.col("last_mod").desc(), F.col("payment_id").desc())
    current = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_pu")
    return current.unionByName(payments.where(u.isNull()))


def revenue_tender(c: str = "tender_code") -> Column:
    """Revenue rule: contains CASH is cash, else contains GIFTCARD is gift card, else card."""
    t = F.coalesce(F.upper(F.col(c)), F.lit(""))
    return F.when(t.contains("CASH"), "cash").when(t.contains("GIFTCARD"), "gift_card").otherwise("card")


def detail_tender(c: str = "tender_code") -> Column:
    """Detail and export rule: equals CASH is cash, GIFT is gift, else card."""
    t = F.upper(F.col(c))
    return F.when(t == "CASH", "cash").when(t == "GIFT", "gift").otherwise("card")


def revenue_payments(payments: DataFrame, from_ts, to_ts, level=None, ident=None) -> DataFrame:
    """Current (as in latest_payments), non-drawer payments paid in ``[from_ts, to_ts)``
    within the scope.

    Period and label are judged first, so that comparing versions moves the answer, not the columns.
    """
    counts = period("paid_at", from_ts, to_ts) & not_drawer()
    current = latest_payments(filter_scope(payments, level, ident).withColumn("_counts", counts))
    return current.where("_counts").drop("_counts")


def revenue_summary(payments: DataFrame, from_ts, to_ts, level=None, ident=None) -> DataFrame:
    """Register revenue by tender; refunds are not subtracted."""
    p = revenue_payments(payments, from_ts, to_ts, level, ident).withColumn("_t", revenue_tender())
    def s(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_t") == name, F.col("total"))), zero())

    return p.agg(
        as_money(F.coalesce(F.sum("total"), zero())).alias("total"),
        as_money(s("cash")).alias("cash"),
        as_money(s("gift_card")).alias("gift_card"),
        as_money(s("card")).alias("card"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
    )


def _monday_on_or_after(d: dt.date) -> dt.date:
    return d + dt.timedelta(days=(7 - d.weekday()) % 7)


def bucket_spine(spark: SparkSession, from_ts, to_ts, grain: str, zone: str = PACIFIC) -> DataFrame:
    """Every bucket of ``[from_ts, to_ts)``: (``_key``, ``bucket`` start instant).

    Its size is fixed by the range and grain (hours, days or weeks), not by the data.
    """
    tz = ZoneInfo(zone)
    lo, hi = local_instant(from_ts, zone), local_instant(to_ts, zone)
    rows = []
    if grain == "hour":
        start = int(lo.timestamp()) // 3600
        end = (int(hi.timestamp()) - 1) // 3600
        rows = [(h, dt.datetime.fromtimestamp(h * 3600, dt.timezone.utc)) for h in range(start, end + 1)]
        schema = "_key bigint, bucket timestamp"
    else:
        first, last = lo.astimezone(tz).date(), (hi - dt.timedelta(microseconds=1)).astimezone(tz).date()
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        keys = sorted({_monday_on_or_after(d) for d in days}) if grain == "week" else days
        rows = [(k, dt.datetime.combine(k, dt.time(0), tz).astimezone(dt.timezone.utc)) for k in keys]
        schema = "_key date, bucket timestamp"
    return spark.createDataFrame(rows, schema)


def bucket_key(c: str, grain: str, zone: str = PACIFIC) -> Column:
    if grain == "hour":
        return F.floor(F.unix_seconds(F.col(c)) / 3600).cast("bigint")
    d = local_date(c, zone)
    return F.next_day(F.date_sub(d, 1), "Mon") if grain == "week" else d


def revenue_series(payments: DataFrame, from_ts, to_ts, grain: str = "day", level=None, ident=None) -> DataFrame:
    """Zero-filled revenue buckets over the whole period; they add up to revenue_summary.

    A week is labelled by the Monday on or after the day. Payments are summed
    per bucket first, then joined to the bucket spine.
    """
    p = revenue_payments(payments, from_ts, to_ts, level, ident)
    per = p.groupBy(bucket_key("paid_at", grain).alias("_key")).agg(
        F.sum("total").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    spine = broadcast_small(bucket_spine(payments.sparkSession, from_ts, to_ts, grain))
    return spine.join(per, "_key", "left").select(
        "bucket",
        as_money(F.coalesce("_total", zero())).alias("total"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("payments"),
    )


def paid_orders(payments: DataFrame, from_ts, to_ts, level=None, ident=None) -> DataFrame:
    """Distinct order ids with a current, non-drawer payment in the period (for semi joins)."""
    p = revenue_payments(payments, from_ts, to_ts, level, ident)
    return p.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def best_selling_items(lines: DataFrame, payments: DataFrame, from_ts, to_ts, level=None, ident=None) -> DataFrame:
    """Parent lines of orders paid in the period, by description, amount first."""
    paid = paid_orders(payments, from_ts, to_ts, level, ident)
    parents = lines.where(F.col("parent_line_id").isNull()).join(paid, "order_id", "left_semi")
    g = parents.groupBy("description").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        as_money(F.coalesce(F.sum(F.col("price") * F.col("qty")), zero())).alias("amount"),
        F.min("price").alias("price"),
    )
    return g.orderBy(F.col("amount").desc(), "description")


def best_selling_groups(
    lines: DataFrame, payments: DataFrame, orders: DataFrame, from_ts, to_ts, level=None, ident=None
) -> DataFrame:
    """Item groups of orders paid in the period; an order's tax counts once per group."""
    paid = paid_orders(payments, from_ts, to_ts, level, ident)
    parents = (
        lines.where(F.col("parent_line_id").isNull() & (F.length("group_name") > 0))
        .join(paid, "order_id", "left_semi")
    )
    sums = parents.groupBy("group_name").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        as_money(F.coalesce(F.sum(F.col("price") * F.col("qty")), zero())).alias("amount"),
    )
    order_tax = orders.select("order_id", "tax")
    tax = (
        parents.select("group_name", "order_id").distinct()
        .join(order_tax, "order_id")
        .groupBy("group_name").agg(F.sum("tax").alias("_tax"))
    )
    return sums.join(tax, "group_name", "left").select(
        "group_name", "qty", "amount", as_money(F.coalesce("_tax", zero())).alias("tax")
    )


def best_selling_modifiers(lines: DataFrame, payments: DataFrame, from_ts, to_ts, level=None, ident=None) -> DataFrame:
    """Modifier lines of orders paid in the period, by description, most used first."""
    paid = paid_orders(payments, from_ts, to_ts, level, ident)
    mods = lines.where(F.col("parent_line_id").isNotNull()).join(paid, "order_id", "left_semi")
    g = mods.groupBy("description").agg(
        F.count(F.lit(1)).alias("uses"),
        as_money(F.coalesce(F.sum(F.col("price") * F.col("qty")), zero())).alias("amount"),
    )
    g = g.withColumn("label", F.concat(F.col("description"), F.lit("("), F.col("uses").cast("string"), F.lit(")")))
    return g.select("description", "uses", "label", "amount").orderBy(F.col("uses").desc(), "description")


PAYMENT_ITEM = "array<struct<payment_id:bigint,total:decimal(12,2),tip:decimal(12,2),tender_code:string>>"


def _payment_arrays(p: DataFrame, key: Column, key_name: str) -> DataFrame:
    item = F.struct("paid_at", "payment_id", "total", "tip", "tender_code")
    return p.groupBy(key.alias(key_name)).agg(F.array_sort(F.collect_list(item)).alias("_pays"))


def order_ledger(
    orders: DataFrame, lines: DataFrame, payments: DataFrame, terminals: DataFrame,
    from_ts, to_ts, level=None, ident=None,
) -> DataFrame:
    """Newest-first ledger of current orders with discount, payments and fee rate.

    Payments attach by order id; only orders with none fall back to their UUID
    (two equi joins, never an OR join). Each child table is aggregated per
    order before it is joined.
    """
    o = latest_orders(filter_scope(orders, level, ident).where(period("ordered_at", from_ts, to_ts)))
    disc = lines.groupBy("order_id").agg(
        F.sum(F.col("discount") * F.col("qty")).alias("_disc"),
        F.min_by("fee_rate", F.when(F.col("fee_rate") > 0, F.col("line_id"))).alias("_rate"),
    )
    lp = latest_payments(payments)
    by_id = _payment_arrays(lp.where(F.col("order_id").isNotNull()), F.col("order_id"), "order_id")
    by_uuid = _payment_arrays(lp.where(lower_uuid("order_uuid").isNotNull()), lower_uuid("order_uuid"), "_ou")
    names = broadcast_small(terminals.select("terminal_id", F.col("description").alias("terminal_name")).dropDuplicates(["terminal_id"]))
    j = (
        o.join(disc, "order_id", "left")
        .join(by_id, "order_id", "left")
        .withColumn("_ou", lower_uuid("order_uuid"))
        .join(by_uuid.withColumnRenamed("_pays", "_pays_u"), "_ou", "left")
        .join(names, "terminal_id", "left")
    )
    pays = F.coalesce("_pays", "_pays_u", F.array())
    pays = F.transform(pays, lambda x: F.struct(x["payment_id"].alias("payment_id"), x["total"].alias("total"),
                                                x["tip"].alias("tip"), x["tender_code"].alias("tender_code")))
    out = j.select(
        "order_id", "ordered_at", "total",
        as_money(F.coalesce("_disc", zero())).alias("discount"),
        "terminal_name",
        F.coalesce("_rate", F.lit(0).cast("decimal(5,4)")).cast("decimal(5,4)").alias("fee_rate"),
        F.size(pays).cast("int").alias("payment_count"),
        pays.cast(PAYMENT_ITEM).alias("payments"),
    )
    return out.orderBy(F.col("ordered_at").desc(), F.col("order_id").desc())


def order_details(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Nested document per stored order: parent lines by id with their modifiers,
    discount over parent lines only, and current payments with their tender."""
    # Rows are brought to their key before they are collected: half-built lists take more room than rows.
    mods = lines.where(F.col("parent_line_id").isNotNull()).repartition("parent_line_id").groupBy(
        F.col("parent_line_id").alias("line_id")
    ).agg(F.array_sort(F.collect_list(F.struct("line_id", "description", "price"))).alias("mods"))
    empty_mods = F.array().cast("array<struct<line_id:bigint,description:string,price:decimal(12,2)>>")
    parents = lines.where(F.col("parent_line_id").isNull() & F.col("order_id").isNotNull()).join(mods, "line_id", "left")
    per_order = parents.repartition("order_id").groupBy("order_id").agg(
        F.sum(F.col("discount") * F.col("qty")).alias("_disc"),
        F.array_sort(F.collect_list(F.struct(
            "line_id", "description", "qty", "price", F.coalesce("mods", empty_mods).alias("mods")
        ))).alias("lines"),
    )
    pays = latest_payments(payments).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("payment_id", "total", detail_tender().alias("tender")))).alias("payments")
    )
    line_type = (
        "array<struct<line_id:bigint,description:string,qty:int,price:decimal(12,2),"
        "mods:array<struct<line_id:bigint,description:string,price:decimal(12,2)>>>>"
    )
    pay_type = "array<struct<payment_id:bigint,total:decimal(12,2),tender:string>>"
    return orders.select("order_id").join(per_order, "order_id", "left").join(pays, "order_id", "left").select(
        "order_id",
        as_money(F.coalesce("_disc", zero())).alias("discount"),
        F.coalesce("lines", F.array().cast(line_type)).alias("lines"),
        F.coalesce("payments", F.array().cast(pay_type)).alias("payments"),
    )


def order_activity(orders: DataFrame, level: str = "merchant", since=None) -> DataFrame:
    """Order count and first and last order time per merchant or terminal."""
    o = orders if since is None else orders.where(F.col("ordered_at") >= ts_lit(local_instant(since)))
    column = {"merchant": "merchant_id", "terminal": "terminal_id"}[level]
    return o.groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("ordered_at").alias("first_at"), F.max("ordered_at").alias("last_at")
    )


def top_pos_merchants(
    orders: DataFrame, payments: DataFrame, accounts: DataFrame, from_ts, to_ts, k: int = 10
) -> DataFrame:
    """Top register merchants by the summed total of current payments of current
    orders placed in the inclusive range."""
    o = latest_orders(orders.where(period("ordered_at", from_ts, to_ts, to_inclusive=True))).select(
        "order_id", F.col("merchant_id").alias("_m")
    )
    p = latest_payments(payments).where(not_drawer()).select("order_id", "total", "refund")
    j = p.join(o, "order_id")
    g = j.groupBy(F.col("_m").alias("merchant_id")).agg(
        as_money(F.sum("total")).alias("total"),
        as_money(F.sum("refund")).alias("refund"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("payments"),
    )
    companies = accounts.select(F.col("account_id").alias("merchant_id"), F.col("company").alias("business"))
    ranked = rank_top(g.join(companies, "merchant_id", "left"), [F.col("total").desc(), F.col("merchant_id")], k)
    return ranked.select("rank", "merchant_id", "business", "total", "refund", "orders", "payments")


def recent_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` stored orders per terminal.

    ``row_number() <= n`` plans a window group limit, so each task keeps only
    its own newest ``n`` rows per terminal before the shuffle; a busy terminal
    never ships all its orders to one task.
    """
    w = Window.partitionBy("terminal_id").orderBy(F.col("last_mod").desc(), F.col("order_id").desc())
    r = orders.select("terminal_id", "order_id", "last_mod").withColumn("rn", F.row_number().over(w))
    return r.where(F.col("rn") <= n).select("terminal_id", F.col("rn").cast("int").alias("rn"), "order_id", "last_mod")


def merchant_sales_totals(payments: DataFrame, since) -> DataFrame:
    """Summed payment total per merchant since a cutoff (copies included), largest first."""
    p = payments.where(F.col("paid_at") >= ts_lit(local_instant(since)))
    return p.groupBy("merchant_id").agg(as_money(F.sum("total")).alias("total")).orderBy(F.col("total").desc(), "merchant_id")


def export_payments(payments: DataFrame, from_ts, to_ts, merchant_id=None) -> DataFrame:
    """Rows of the payment CSV export (Pacific wall-clock, 24-hour time) with the columns that order them."""
    p = payments if merchant_id is None else payments.where(F.col("merchant_id") == merchant_id)
    p = latest_payments(p).where(period("paid_at", from_ts, to_ts))
    return p.select(
        "paid_at",
        "payment_id",
        F.col("receipt_label").alias("orderId"),
        detail_tender().alias("payMethod"),
        local_text("paid_at").alias("orderTime"),
        F.col("paid").alias("amount"),
    )


def cash_audit(payments: DataFrame, from_ts, to_ts) -> DataFrame:
    """Cash payments classed as drawer openings, real sales or other, per terminal and UTC month."""
    p = payments.where((F.upper("tender_code") == "CASH") & period("paid_at", from_ts, to_ts))
    drawer = (F.coalesce(upper_code("receipt_label"), F.lit("")) == "DRW") & (F.col("total") == 0) & (F.col("paid") == 0)
    cls = F.when(drawer, "drawer").when(F.col("total") > 0, "actual").otherwise("other")
    return p.groupBy("terminal_id", month_start_utc("paid_at").alias("month"), cls.alias("class")).agg(
        F.count(F.lit(1)).alias("rows"),
        as_money(F.coalesce(F.sum("total"), zero())).alias("total"),
        as_money(F.coalesce(F.sum("paid"), zero())).alias("paid"),
    )


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Real cash payments (positive total, not a drawer opening) with no stored order."""
    p = payments.where((F.upper("tender_code") == "CASH") & (F.col("total") > 0) & not_drawer())
    known = orders.select("order_id").distinct()
    orphans = p.where(F.col("order_id").isNull()).unionByName(
        p.where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti")
    )
    return orphans.select("payment_id", "terminal_id", "total")


def duplicate_payment_scan(payments: DataFrame) -> DataFrame:
    """Orders with several stored payments: rows, distinct UUIDs and distinct (uuid, pay time) pairs."""
    g = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("payment_uuid").alias("uuids"),
        F.count_distinct(F.struct("order_uuid", "paid_at")).alias("pay_keys"),
    )
    return g.where("payments > 1")


def repair_split_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders paid in two or more parts whose stored total differs from the summed paid amounts."""
    p = latest_payments(payments).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("paid").alias("_paid")
    ).where("_n >= 2")
    j = orders.select("order_id", "total").join(p, "order_id")
    return j.where(F.col("total") != F.col("_paid")).select("order_id", "total", as_money(F.col("_paid")).alias("paid_sum"))


def sync_high_water_marks(
    terminals: DataFrame, orders: DataFrame, gateway_log: DataFrame, customers: DataFrame
) -> DataFrame:
    """Newest modification time per terminal (orders), serial (card events) and merchant (customers); 0 when none."""
    om = orders.groupBy("terminal_id").agg(F.max("last_mod").alias("_om"))
    gm = gateway_log.groupBy("serial").agg(F.max("last_mod").alias("_gm"))
    cm = customers.groupBy("merchant_id").agg(F.max("last_mod").alias("_cm"))
    j = terminals.select("terminal_id", "serial", "merchant_id").join(om, "terminal_id", "left").join(
        gm, "serial", "left").join(cm, "merchant_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "terminal_id",
        F.coalesce("_om", z).alias("order_mark"),
        F.coalesce("_gm", z).alias("gateway_mark"),
        F.coalesce("_cm", z).alias("customer_mark"),
    )


# Hash values (a power of two) by which trace_orders sorts out stored text before its near-match
# join. They bound the broadcast list of searched values, however many requests have no match.
PROBE_SLOTS = 1 << 18


def trace_orders(requests: DataFrame, orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """For requested order UUIDs (column ``uuid``): tenant and child counts of each match;
    for a miss, up to 10 order ids whose UUID contains its first 8 characters, or
    all of a shorter request.

    The near-match search is an equi join on windows of every stored UUID, as long as
    the searched beginnings (at most eight lengths), so it never compares all pairs. Windows
    whose hash no searched beginning shares are dropped before the join moves any rows.
    """
    # The same rows and columns feed the search for hits and for misses, so they are shuffled once.
    req = requests.select("uuid").where(F.lower("uuid").isNotNull()).distinct()
    o = orders.where(F.length("order_uuid") > 0).select("order_id", "terminal_id", F.lower("order_uuid").alias("_ru"))
    same = F.lower("uuid") == F.col("_ru")
    lc = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    pc = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    hits = req.join(o, same).join(lc, "order_id", "left").join(pc, "order_id", "left").select(
        "uuid", "order_id", "terminal_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.lit(None).cast("array<bigint>").alias("candidates"),
    )
    probe = F.substring(F.lower("uuid"), 1, 8)
    misses = req.join(o.select("_ru").distinct(), same, "left_anti").withColumn("_probe", probe)
    # The lengths of all requests hold those of the misses and need no join.
    widths = [r[0] for r in requests.select(F.length(probe)).distinct().collect() if r[0]]

    def pieces(width: int):
        places = F.sequence(F.lit(1), F.greatest(F.length("_ru") - (width - 1), F.lit(1)))
        return F.transform(places, lambda i: F.substring(F.col("_ru"), i, F.lit(width)))

    parts = [pieces(width) for width in widths]
    slot = F.xxhash64("_probe").bitwiseAND(F.lit(PROBE_SLOTS - 1)).alias("_slot")
    searched = F.broadcast(misses.select(slot).distinct())
    windows = o.select(
        "order_id", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *parts))).alias("_probe")
    ).select("order_id", "_probe", slot).join(searched, "_slot", "left_semi").drop("_slot")
    # The ten smallest candidates per miss are kept before collecting, so a probe
    # that matches many orders never builds a large array.
    pairs = misses.join(windows, "_probe", "left").select("uuid", "order_id").distinct()
    smallest = Window.partitionBy("uuid").orderBy(F.col("order_id").asc_nulls_last())
    near = (
        pairs.withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") <= 10)
        .groupBy("uuid").agg(F.array_sort(F.collect_list("order_id")).alias("candidates"))
    )
    missed = near.select(
        "uuid", F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("bigint").alias("terminal_id"),
        F.lit(None).cast("bigint").alias("lines"), F.lit(None).cast("bigint").alias("payments"), "candidates",
    )
    return hits.unionByName(missed)


def reassign_agents(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Rewrite the copied agent id of rows whose merchant moved (``moves``: merchant_id, new_agent_id)."""
    m = broadcast_small(moves.select("merchant_id", "new_agent_id").dropDuplicates(["merchant_id"]))
    out = df.join(m, "merchant_id", "left").withColumn("agent_id", F.coalesce("new_agent_id", "agent_id"))
    return out.select(*df.columns)


def purge_selection(orders: DataFrame, merchant_id, since: int) -> DataFrame:
    """Order ids a purge by merchant and modification time selects (last_mod >= since)."""
    o = orders.where(F.col("last_mod") >= since)
    if merchant_id is not None:
        o = o.where(F.col("merchant_id") == merchant_id)
    return o


def preview_purge(orders: DataFrame, lines: DataFrame, payments: DataFrame, merchant_id, since: int) -> DataFrame:
    """What a purge would remove: orders, their lines and payments, amount and date span.

    The three tables are tagged and unioned, so one aggregation counts them all.
    """
    sel = purge_selection(orders, merchant_id, since)
    ids = sel.select("order_id").distinct()
    none_ts = F.lit(None).cast("timestamp")
    tagged = (
        sel.select(F.lit("o").alias("_k"), "total", "ordered_at")
        .unionByName(lines.join(ids, "order_id", "left_semi").select(F.lit("l").alias("_k"), zero().alias("total"), none_ts.alias("ordered_at")))
        .unionByName(payments.join(ids, "order_id", "left_semi").select(F.lit("p").alias("_k"), zero().alias("total"), none_ts.alias("ordered_at")))
    )
    return tagged.agg(
        F.count_if(F.col("_k") == "o").alias("orders"),
        F.count_if(F.col("_k") == "l").alias("lines"),
        F.count_if(F.col("_k") == "p").alias("payments"),
        as_money(F.coalesce(F.sum(F.when(F.col("_k") == "o", F.col("total"))), zero())).alias("amount"),
        F.min("ordered_at").alias("first_at"),
        F.max("ordered_at").alias("last_at"),
    )


def purge_orders(orders: DataFrame, lines: DataFrame, payments: DataFrame, merchant_id, since: int):
    """(orders, lines, payments) without the selected orders and their children."""
    ids = purge_selection(orders, merchant_id, since).select("order_id").distinct()
    return (
        orders.join(ids, "order_id", "left_anti"),
        lines.join(ids, "order_id", "left_anti"),
        payments.join(ids, "order_id", "left_anti"),
    )



def payment_ledger(
    payments: DataFrame, orders: DataFrame, lines: DataFrame, from_ts, to_ts, level=None, ident=None
) -> DataFrame:
    """One row per stored order with a current payment paid in ``[from_ts, to_ts)``:
    the amounts of its latest such payment (greatest last_mod, then payment id),
    how many current payments it had in range, the order's subtotal and tax, and
    its discount summed over its lines once (never multiplied by payments)."""
    p = latest_payments(filter_scope(payments, level, ident)).where(
        F.col("order_id").isNotNull() & period("paid_at", from_ts, to_ts)
    )
    per_order = p.groupBy("order_id").agg(
        F.max_by(
            F.struct("payment_id", "paid_at", "last_mod", "total", "refund", "fee", "ref_number"),
            F.struct("last_mod", "payment_id"),
        ).alias("w"),
        F.count(F.lit(1)).alias("payments"),
    )
    disc = lines.groupBy("order_id").agg(F.sum(F.col("discount") * F.col("qty")).alias("_disc"))
    o = orders.select("order_id", "merchant_id", "terminal_id", "subtotal", "tax")
    return per_order.join(o, "order_id").join(disc, "order_id", "left").select(
        "order_id", "merchant_id", "terminal_id",
        F.col("w.payment_id").alias("payment_id"), F.col("w.paid_at").alias("paid_at"),
        F.col("w.last_mod").alias("last_mod"), F.col("w.total").alias("total"), "subtotal", "tax",
        F.col("w.refund").alias("refund"), F.col("w.fee").alias("fee"), F.col("w.ref_number").alias("ref_number"),
        F.col("payments").cast("bigint").alias("payments"),
        as_money(F.coalesce("_disc", zero())).alias("discount"),
    )
