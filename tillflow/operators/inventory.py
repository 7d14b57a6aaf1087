"""Stock levels and inventory sync from catalog items and stock movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.core import ts_lit


def sku_key(c: str) -> Column:
    """SKU text as compared: trimmed and upper-cased; blank is NULL."""
    k = F.upper(F.trim(F.col(c)))
    return F.when(F.length(k) > 0, k)


def stock_on_hand(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Per merchant SKU with movements: summed movements minus quantity sold on lines
    whose notes name the SKU. Both sides are aggregated before the join."""
    moved = moves.select("merchant_id", sku_key("sku").alias("sku"), "quantity").where(F.col("sku").isNotNull()) \
        .groupBy("merchant_id", "sku").agg(F.sum("quantity").cast("bigint").alias("moved"))
    sold = lines.select("merchant_id", sku_key("notes").alias("sku"), "qty").where(F.col("sku").isNotNull()) \
        .groupBy("merchant_id", "sku").agg(F.sum("qty").cast("bigint").alias("_sold"))
    j = moved.join(sold, ["merchant_id", "sku"], "left")
    sold_c = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return j.select("merchant_id", "sku", "moved", sold_c.alias("sold"), (F.col("moved") - sold_c).alias("on_hand"))


def sync_inventory(catalog: DataFrame, moves: DataFrame) -> DataFrame:
    """Inventory rows from catalog items with a SKU: UPC and name from the newest item
    (greatest last_mod, ties greatest item_id); ``needs_opening`` when the SKU has no movement."""
    items = catalog.select("merchant_id", sku_key("sku").alias("sku"), "upc", "description", "last_mod", "item_id") \
        .where(F.col("sku").isNotNull())
    inv = items.groupBy("merchant_id", "sku").agg(
        F.max_by(F.struct("upc", "description"), F.struct("last_mod", "item_id")).alias("w")
    )
    moved = moves.select("merchant_id", sku_key("sku").alias("sku")).where(F.col("sku").isNotNull()).distinct() \
        .withColumn("_moved", F.lit(True))
    j = inv.join(moved, ["merchant_id", "sku"], "left")
    return j.select(
        "merchant_id", "sku", F.col("w.upc").alias("upc"), F.col("w.description").alias("name"),
        F.col("_moved").isNull().alias("needs_opening"),
    )


def opening_moves(inventory: DataFrame, now: dt.datetime) -> DataFrame:
    """One ``BEGINNING_BALANCE`` movement of 1 for each inventory row that needs one.

    The move id is derived from (merchant, SKU), so a re-run produces the same rows.
    """
    need = inventory.where("needs_opening")
    return need.select(
        F.abs(F.xxhash64(F.lit("opening"), "merchant_id", "sku")).alias("move_id"),
        "merchant_id", "sku", "upc", F.col("name").alias("item_name"),
        F.lit(1).alias("quantity"), F.lit("BEGINNING_BALANCE").alias("reason"), ts_lit(now).alias("entered_at"),
    )


def inventory_history(moves: DataFrame, new_moves: DataFrame | None = None) -> DataFrame:
    """Movements (with any appended ones) per merchant SKU, newest first within each SKU.

    A range-partitioned sort on the whole order: the ranges split even a SKU
    that holds most movements by time, so no task receives one SKU whole.
    """
    m = moves if new_moves is None else moves.unionByName(new_moves.select(*moves.columns))
    m = m.withColumn("sku_key", sku_key("sku"))
    return m.orderBy("merchant_id", "sku_key", F.col("entered_at").desc(), F.col("move_id").desc())
