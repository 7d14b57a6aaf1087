"""Clean-up of carts and menus, and the report of who touched sensitive records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SENSITIVE_ENTITIES = ("payment_methods", "transactions", "customers")
SENSITIVE_ACTIONS = ("view", "export", "update", "delete")


def unpaid_carts(pending: DataFrame, payments: DataFrame) -> DataFrame:
    """Pending orders that no payment names; a cart without an order UUID is never paid."""
    paid = payments.where(F.length("order_uuid") > 0).select(F.lower("order_uuid").alias("_ou")).distinct()
    return pending.join(paid, F.lower("order_uuid") == F.col("_ou"), "left_anti")


def menu_removals(
    parts: DataFrame, links: DataFrame, catalog: DataFrame, menus: DataFrame, keep_menu: bool
) -> dict[str, DataFrame]:
    """The rows that go with ``menus`` (column ``uuid``, lower-case), by table: the menus' groups,
    the groups' items, the links to both and, unless ``keep_menu``, the menus."""

    def under(kind: str, parents: DataFrame) -> DataFrame:
        return links.where(F.col("kind") == kind).join(parents, F.lower("parent_uuid") == F.col("uuid"), "left_semi")

    def children(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("child_uuid").isNotNull()).select(F.lower("child_uuid").alias("uuid")).distinct()

    group_links = under("group", menus)
    groups = children(group_links)
    item_links = under("item", groups)
    gone = parts.where("kind = 'group'").join(groups, F.lower("part_uuid") == F.col("uuid"), "left_semi")
    if not keep_menu:
        listed = parts.where("kind = 'menu'").join(menus, F.lower("part_uuid") == F.col("uuid"), "left_semi")
        gone = gone.unionByName(listed)
    return {
        "menu_parts": gone,
        "menu_links": group_links.unionByName(item_links),
        "catalog": catalog.join(children(item_links), F.lower("item_uuid") == F.col("uuid"), "left_semi"),
    }


def sensitive_access(audit_log: DataFrame) -> DataFrame:
    """Views, exports and changes of customer, payment-method and transaction records, newest first."""
    entity, action = (F.lower(F.rtrim(F.col(c))) for c in ("entity_type", "action"))
    return (
        audit_log.where(entity.isin(*SENSITIVE_ENTITIES) & action.isin(*SENSITIVE_ACTIONS))
        .drop("old_values", "new_values")
        .orderBy(F.col("created_at").desc())
    )


def items_bought_together(lines: DataFrame, paid: DataFrame) -> DataFrame:
    """Pairs of items in one order per merchant, and how much more often than by chance.

    ``paid`` holds the order ids that count. Pairs are built inside each order's own set of
    items, which an order's size bounds.
    """
    bought = (
        lines.where(F.col("parent_line_id").isNull() & F.col("description").isNotNull())
        .join(paid, "order_id", "left_semi")
        .groupBy("merchant_id", "order_id")
        .agg(F.array_sort(F.collect_set("description")).alias("items"))
    )
    single = bought.select("merchant_id", F.posexplode("items").alias("_pos", "item")).groupBy("merchant_id", "item").agg(
        F.count_if(F.col("_pos") == 0).alias("_first"), F.count_if(F.col("_pos") > 0).alias("_later")
    )
    with_item = F.col("_first") + F.col("_later")
    # Every order has one first item, so a merchant's orders are counted from its short list of items.
    merchant_orders = F.sum("_first").over(Window.partitionBy("merchant_id"))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))))
    together = bought.where(F.size("items") > 1).select("merchant_id", F.explode(pairs).alias("p")).groupBy(
        "merchant_id", "p.item_a", "p.item_b"
    ).agg(F.count("*").alias("orders"))
    a = single.select("merchant_id", F.col("item").alias("item_a"), with_item.alias("orders_a"))
    b = single.select(
        "merchant_id", F.col("item").alias("item_b"), with_item.alias("orders_b"), merchant_orders.alias("_n")
    )
    lift = F.col("orders").cast("double") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(a, ["merchant_id", "item_a"]).join(b, ["merchant_id", "item_b"])
        .select("merchant_id", "item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
    )
