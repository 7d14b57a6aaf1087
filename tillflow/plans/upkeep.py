"""Jobs that complete uploads before they are stored, clean up carts and menus, and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import pos_decode, pos_reports, upkeep, upload_links
from tillflow.plans.params import POS_FROM, POS_TO
from tillflow.session import run_folder
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import Tables


def _decoded_once(spark: SparkSession, t: Tables, job: str) -> DataFrame:
    """The decoded register log, written so that a job's several reads parse it once."""
    return write_table(pos_decode.decode_pos_payloads(t.pos_log), f"{run_folder(spark, job)}/decoded")


def link_payments_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stored order of every uploaded payment, or why it has none."""
    t = Tables(spark, root)
    return upload_links.link_payments_to_orders(
        _decoded_once(spark, t, "link_payments_to_orders"), t.pos_orders, t.terminals
    )


def complete_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Group name, card fee rate and deposit of every uploaded parent line."""
    t = Tables(spark, root)
    decoded = _decoded_once(spark, t, "complete_order_lines")
    return upload_links.line_details(decoded, t.terminals, t.menu_parts, t.catalog)


def items_bought_together(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO) -> DataFrame:
    """Pairs of items that a merchant's customers buy in one order paid in the period."""
    t = Tables(spark, root)
    return upkeep.items_bought_together(t.pos_lines, pos_reports.paid_orders(t.pos_payments, from_ts, to_ts))


CLEAR_PAID_PENDING_ORDERS_SQL = """
SELECT * FROM pending_orders
WHERE order_uuid IS NULL OR order_uuid = ''
  OR lower(order_uuid) NOT IN (SELECT lower(order_uuid) FROM pos_payments WHERE order_uuid IS NOT NULL)
"""


def clear_paid_pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the pending orders without those that have received a payment, and return them."""
    t = Tables(spark, root)
    kept = upkeep.unpaid_carts(t.pending_orders, t.pos_payments)
    return write_table(kept, f"{run_folder(spark, 'clear_paid_pending_orders')}/pending_orders")


SENSITIVE_ACCESS_LOG_SQL = """
SELECT audit_id, entity_type, entity_id, user_id, action, ip_address, created_at FROM audit_log
WHERE lower(rtrim(entity_type)) IN ('payment_methods', 'transactions', 'customers')
  AND lower(rtrim(action)) IN ('view', 'export', 'update', 'delete')
"""


def sensitive_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Who viewed, exported, changed or deleted sensitive records, newest first."""
    return upkeep.sensitive_access(Tables(spark, root).audit_log)


def purge_menu(
    spark: SparkSession, root: str, menu_uuids: list[str] | None = None, keep_menu: bool = False
) -> DataFrame:
    """Remove menus' groups, the groups' items, the links and, unless ``keep_menu``, the menus.

    Without a list, all menus go. The three tables are written to one new folder, which the list of
    removed rows, written last, completes; until then the old tables stay in use.
    """
    t = Tables(spark, root)
    if menu_uuids is None:
        menus = t.menu_parts.where("kind = 'menu'").select(F.lower("part_uuid").alias("uuid"))
    else:
        menus = spark.createDataFrame([(u,) for u in menu_uuids], "uuid string").select(F.lower("uuid").alias("uuid"))
    menus = menus.where(F.col("uuid").isNotNull()).distinct()
    removed = upkeep.menu_removals(t.menu_parts, t.menu_links, t.catalog, menus, keep_menu)
    folder, report = run_folder(spark, "purge_menu"), None
    for name, rows in removed.items():
        table = getattr(t, name)
        key = table.columns[0]
        ids = write_table(rows.select(key).distinct(), f"{folder}/removed_{name}")
        write_table(table.join(ids, key, "left_anti").select(*table.columns), f"{folder}/{name}")
        part = ids.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"))
        report = part if report is None else report.unionByName(part)
    return write_table(report, f"{folder}/removed")


def locate_order_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The uploads from which the lines and card fee rates of every stored order can be repaired."""
    t = Tables(spark, root)
    decoded = _decoded_once(spark, t, "locate_order_uploads")
    return upload_links.locate_order_uploads(t.pos_orders, t.pos_payments, decoded, t.terminals)
