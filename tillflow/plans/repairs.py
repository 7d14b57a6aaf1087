"""Repair and lookup jobs over a tables folder: deposits, payment totals, split
payments at two prices, the payment ledger and account lookup by serial.

Jobs that change a table write the changed table to a fresh folder under the
shared work root and return the change rows with their outcome. ``*_SQL``
constants state results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import pos_decode as pd_
from tillflow.operators import pos_merge as pm
from tillflow.operators import pos_reports as pr
from tillflow.operators import repairs as rp
from tillflow.operators import tenants as tn
from tillflow.plans.params import POS_FROM, POS_TO
from tillflow.session import run_folder
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import Tables


def backfill_deposits(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO) -> DataFrame:
    """Fill missing deposits of lines added in the period from their catalog item;
    writes the repaired lines and returns one outcome row per candidate line."""
    t = Tables(spark, root)
    base = run_folder(spark, "backfill_deposits")
    changes = write_table(rp.backfill_deposits(t.pos_lines, t.catalog, from_ts, to_ts), f"{base}/changes")
    write_table(rp.apply_line_changes(t.pos_lines, changes), f"{base}/lines")
    return changes


# Deposit text as sent: a number, {val, is_taxable}, or either wrapped in a JSON string.
_DEPOSIT_SQL = f"""
cat AS (
  SELECT lower(trim(item_uuid)) AS iu, arg_max_null(deposit_json, last_mod * 1000000000 + item_id) AS dj
  FROM catalog WHERE length(trim(item_uuid)) > 0 GROUP BY 1
),
todo AS (
  SELECT l.*, lower(trim(l.item_uuid)) AS iu FROM pos_lines l
  WHERE timezone('America/Los_Angeles', l.added_at) >= TIMESTAMP '{POS_FROM}'
    AND timezone('America/Los_Angeles', l.added_at) <= TIMESTAMP '{POS_TO}'
    AND length(trim(l.item_uuid)) > 0 AND (l.deposit IS NULL OR l.deposit = 0)
),
j AS (
  SELECT t.*, c.dj,
    trim(CASE WHEN trim(c.dj) LIKE '"%' THEN json_extract_string('{{"v":' || trim(c.dj) || '}}', '$.v')
              ELSE trim(c.dj) END) AS inner_doc
  FROM todo t LEFT JOIN cat c ON c.iu = t.iu
),
p AS (
  SELECT *,
    CASE WHEN inner_doc LIKE '{{%' THEN TRY_CAST(json_extract_string(inner_doc, '$.val') AS DECIMAL(12,2))
         ELSE TRY_CAST(inner_doc AS DECIMAL(12,2)) END AS amount,
    CASE WHEN inner_doc LIKE '{{%'
         THEN coalesce(lower(trim(json_extract_string(inner_doc, '$.is_taxable'))) IN ('true', '1'), false)
         ELSE false END AS dep_taxable
  FROM j
),
changes AS (
  SELECT line_id, order_id, merchant_id, item_uuid, description, deposit AS old_deposit,
    CASE WHEN dj IS NULL THEN 'not_found' WHEN coalesce(amount, 0) = 0 THEN 'skipped' ELSE 'updated' END AS outcome,
    amount, dep_taxable, deposit_taxable AS old_taxable
  FROM p
)"""

BACKFILL_DEPOSITS_SQL = f"""
WITH {_DEPOSIT_SQL.strip()}
SELECT line_id, order_id, merchant_id, item_uuid, description, old_deposit,
  CASE WHEN outcome = 'updated' THEN amount ELSE old_deposit END AS deposit,
  CASE WHEN outcome = 'updated' THEN dep_taxable ELSE old_taxable END AS deposit_taxable,
  outcome
FROM changes
"""


def deposit_backfill_report(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO) -> DataFrame:
    """Per merchant: lines given a deposit, distinct items, and the five items most often repaired."""
    return rp.backfill_report(backfill_deposits(spark, root, from_ts, to_ts))


DEPOSIT_BACKFILL_REPORT_SQL = f"""
WITH {_DEPOSIT_SQL.strip()},
upd AS (SELECT * FROM changes WHERE outcome = 'updated'),
per_item AS (SELECT merchant_id, description, count(*) AS n FROM upd GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, description) AS r FROM per_item
),
top AS (
  SELECT merchant_id, string_agg(description, ' | ' ORDER BY r) AS top_items FROM ranked WHERE r <= 5 GROUP BY 1
)
SELECT u.merchant_id, count(*) AS updated, count(DISTINCT lower(trim(u.item_uuid))) AS items, t.top_items
FROM upd u JOIN top t ON t.merchant_id = u.merchant_id
GROUP BY u.merchant_id, t.top_items
"""


def payment_ledger(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                   level: str | None = None, ident: int | None = None) -> DataFrame:
    """One row per order paid in the period: its latest payment's amounts, the number
    of current payments, subtotal, tax and line discount counted once."""
    t = Tables(spark, root)
    return pr.payment_ledger(t.pos_payments, t.pos_orders, t.pos_lines, from_ts, to_ts, level, ident)


PAYMENT_LEDGER_SQL = f"""
WITH lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, lower(trim(payment_uuid))
                                 ORDER BY last_mod DESC, payment_id DESC) AS rn
    FROM pos_payments WHERE length(trim(payment_uuid)) > 0)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM pos_payments WHERE payment_uuid IS NULL OR length(trim(payment_uuid)) = 0
),
rp AS (
  SELECT * FROM lp WHERE order_id IS NOT NULL
    AND timezone('America/Los_Angeles', paid_at) >= TIMESTAMP '{POS_FROM}'
    AND timezone('America/Los_Angeles', paid_at) < TIMESTAMP '{POS_TO}'
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_mod DESC, payment_id DESC) AS r,
         count(*) OVER (PARTITION BY order_id) AS payments
  FROM rp
),
d AS (SELECT order_id, sum(discount * qty) AS disc FROM pos_lines GROUP BY 1)
SELECT w.order_id, o.merchant_id, o.terminal_id, w.payment_id, w.paid_at, w.last_mod, w.total, o.subtotal, o.tax,
       w.refund, w.fee, w.ref_number, w.payments, CAST(coalesce(d.disc, 0) AS DECIMAL(12,2)) AS discount
FROM w JOIN pos_orders o ON o.order_id = w.order_id LEFT JOIN d ON d.order_id = w.order_id
WHERE w.r = 1
"""


def merchants_for_serials(spark: SparkSession, root: str, serials: list[str] | None = None) -> DataFrame:
    """Accounts owning a terminal under any of ``serials``; by default every serial
    that sent an event to the card-terminal log."""
    t = Tables(spark, root)
    wanted = (
        t.gateway_log.select("serial") if serials is None
        else spark.createDataFrame([(s,) for s in serials], "serial string")
    )
    return tn.merchants_for_serials(wanted, t.terminals, t.accounts)


MERCHANTS_FOR_SERIALS_SQL = """
SELECT * FROM accounts
WHERE account_id IN (
  SELECT merchant_id FROM terminals
  WHERE upper(trim(serial)) IN (SELECT upper(trim(serial)) FROM gateway_log)
)
"""


def propagate_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders whose tip, total and fee a newer uploaded payment sets (from the
    same upload's order total when it has one); writes the updated orders."""
    t = Tables(spark, root)
    decoded = pd_.decode_pos_payloads(t.pos_log)
    pays = tn.attach_tenant(pd_.extract_payments(decoded), t.terminals)
    changes = rp.propagate_payment_totals(t.pos_orders, pays, pd_.extract_orders(decoded))
    base = run_folder(spark, "propagate_payment_totals")
    changes = write_table(changes, f"{base}/changes")
    upd = changes.select("order_id", F.col("tip").alias("_tip"), F.col("total").alias("_total"), F.col("fee").alias("_fee"))
    orders = t.pos_orders.join(upd, "order_id", "left").select(
        *[F.coalesce(f"_{c}", c).alias(c) if c in ("tip", "total", "fee") else F.col(c) for c in t.pos_orders.columns]
    )
    write_table(orders, f"{base}/orders")
    return changes


def repair_dual_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid in several payments whose stored lines differ from their newest
    upload as multisets of (item UUID, price): lines missing from or extra in the table."""
    t = Tables(spark, root)
    folder = run_folder(spark, "repair_dual_price_lines")
    decoded = write_table(pd_.decode_pos_payloads(t.pos_log), f"{folder}/decoded")
    heads = pd_.extract_orders(decoded)
    payload = pm.latest_payload_for_order(t.pos_orders.where(F.length("order_uuid") > 0), heads)
    return rp.repair_dual_price_lines(t.pos_lines, t.pos_payments, payload, pd_.extract_order_lines(decoded))


def backfill_fee_rates(spark: SparkSession, root: str) -> DataFrame:
    """Lines of card-paid orders whose fee rate (card price over base price), recomputed
    from the order's newest upload, differs from the stored one; writes the lines."""
    t = Tables(spark, root)
    decoded = write_table(pd_.decode_pos_payloads(t.pos_log), f"{run_folder(spark, 'backfill_fee_rates')}/decoded")
    heads = pd_.extract_orders(decoded)
    payload = pm.latest_payload_for_order(t.pos_orders.where(F.length("order_uuid") > 0), heads)
    changes = rp.backfill_fee_rates(t.pos_lines, t.pos_payments, t.pos_orders, payload, decoded)
    base = run_folder(spark, "backfill_fee_rates")
    changes = write_table(changes, f"{base}/changes")
    upd = changes.select("line_id", F.col("fee_rate").alias("_rate"))
    fixed = t.pos_lines.join(upd, "line_id", "left").select(
        *[F.coalesce("_rate", "fee_rate").alias("fee_rate") if c == "fee_rate" else F.col(c) for c in t.pos_lines.columns]
    )
    write_table(fixed, f"{base}/lines")
    return changes


def recover_deposits_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Deposits for stored lines without one, from the catalog item or else the
    uploads of the order's register since; one outcome row per such line."""
    t = Tables(spark, root)
    decoded = pd_.decode_pos_payloads(t.pos_log)
    return rp.recover_deposits_from_log(t.pos_lines, t.pos_orders, t.catalog, decoded, t.terminals)
