"""Back-office jobs: channels and accounts, inventory, customers, privacy and the accounting export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.core import local_instant
from tillflow.operators import accounting as ac
from tillflow.operators import customers as cu
from tillflow.operators import inventory as inv
from tillflow.operators import requests as rq
from tillflow.operators import tenants as tn
from tillflow.operators.audit import audit_changes
from tillflow.plans.params import POS_FROM, POS_TO, TODAY
from tillflow.session import run_folder
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import Tables


def _now(today: str = TODAY) -> dt.datetime:
    return local_instant(f"{today} 12:00:00")


ACCOUNT_DIRECTORY_SQL = """
SELECT a.account_id, lower(trim(a.role)) AS role_norm, concat_ws(' ', a.first_name, a.last_name) AS full_name,
       p.company AS parent_company
FROM accounts a LEFT JOIN accounts p ON p.account_id = a.parent_id
"""


def account_directory(spark: SparkSession, root: str, role: str | None = None) -> DataFrame:
    """Accounts with full name and their parent's company."""
    return tn.account_directory(Tables(spark, root).accounts, role)


def terminal_channel_lists(spark: SparkSession, root: str) -> DataFrame:
    """Channels per terminal, empty when none, and distinct channels per merchant."""
    t = Tables(spark, root)
    return tn.terminal_channel_lists(t.terminals, t.terminal_channels)


INFER_TERMINAL_CHANNELS_SQL = """
WITH seen AS (
  SELECT DISTINCT serial, 1 AS channel_id FROM pos_log
  UNION SELECT DISTINCT serial, 2 FROM gateway_log
)
SELECT DISTINCT t.terminal_id, CAST(s.channel_id AS INTEGER) AS channel_id
FROM terminals t JOIN seen s ON s.serial = t.serial
WHERE NOT EXISTS (SELECT 1 FROM terminal_channels l WHERE l.terminal_id = t.terminal_id AND l.channel_id = s.channel_id)
"""


def infer_terminal_channels(spark: SparkSession, root: str) -> DataFrame:
    """Missing channel links for terminals seen in either log; appends them to the link table."""
    t = Tables(spark, root)
    added = tn.infer_terminal_channels(t.terminals, t.terminal_channels, t.pos_log, t.gateway_log)
    base = run_folder(spark, "infer_terminal_channels")
    added = write_table(added, f"{base}/added")
    links = t.terminal_channels.unionByName(added.withColumn("linked_at", F.current_timestamp()))
    write_table(links, f"{base}/terminal_channels")
    return added


UPLOAD_COUNTS_SQL = """
SELECT serial, count(*) AS uploads FROM pos_log
WHERE serial IN (SELECT serial FROM terminals) GROUP BY serial
"""


def upload_counts(spark: SparkSession, root: str) -> DataFrame:
    """Register uploads per registered serial."""
    t = Tables(spark, root)
    return tn.upload_counts(t.pos_log, t.terminals)


STOCK_ON_HAND_SQL = """
WITH m AS (
  SELECT merchant_id, upper(trim(sku)) AS sku, CAST(sum(quantity) AS BIGINT) AS moved FROM stock_moves
  WHERE length(trim(sku)) > 0 GROUP BY 1, 2
),
s AS (
  SELECT merchant_id, upper(trim(notes)) AS sku, CAST(sum(qty) AS BIGINT) AS sold FROM pos_lines
  WHERE length(trim(notes)) > 0 GROUP BY 1, 2
)
SELECT m.merchant_id, m.sku, m.moved, coalesce(s.sold, 0) AS sold, m.moved - coalesce(s.sold, 0) AS on_hand
FROM m LEFT JOIN s USING (merchant_id, sku)
"""


def stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Stock per merchant SKU: summed movements minus quantity sold on lines naming the SKU."""
    t = Tables(spark, root)
    return inv.stock_on_hand(t.stock_moves, t.pos_lines)


SYNC_INVENTORY_SQL = """
WITH c AS (
  SELECT merchant_id, upper(trim(sku)) AS sku, upc, description, last_mod, item_id FROM catalog
  WHERE length(trim(sku)) > 0
),
w AS (
  SELECT merchant_id, sku, arg_max_null(upc, last_mod * 1000000000 + item_id) AS upc,
         arg_max_null(description, last_mod * 1000000000 + item_id) AS name
  FROM c GROUP BY 1, 2
)
SELECT w.merchant_id, w.sku, w.upc, w.name,
  NOT EXISTS (SELECT 1 FROM stock_moves m WHERE m.merchant_id = w.merchant_id AND upper(trim(m.sku)) = w.sku)
    AS needs_opening
FROM w
"""


def sync_inventory(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Upsert catalog items with a SKU into inventory; append a beginning balance where
    an item has no movement."""
    t = Tables(spark, root)
    rows = inv.sync_inventory(t.catalog, t.stock_moves)
    base = run_folder(spark, "sync_inventory")
    rows = write_table(rows, f"{base}/inventory")
    opening = inv.opening_moves(rows, _now(today))
    write_table(t.stock_moves.unionByName(opening.select(*t.stock_moves.columns)), f"{base}/stock_moves")
    return rows


DUPLICATE_CUSTOMER_PHONES_SQL = """
WITH c AS (
  SELECT customer_id, merchant_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits FROM customers
),
g AS (SELECT merchant_id, digits, count(*) AS n, min(customer_id) AS keeper FROM c WHERE digits IS NOT NULL GROUP BY 1, 2)
SELECT c.customer_id, c.merchant_id, c.digits, g.keeper FROM c JOIN g USING (merchant_id, digits) WHERE g.n > 1
"""


def duplicate_customer_phones(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose phone is held by another customer of the same merchant."""
    return cu.duplicate_customer_phones(Tables(spark, root).customers)


MASKED_CUSTOMERS_SQL = """
SELECT customer_id,
  CASE WHEN length(first_name) > 1 THEN left(first_name, 1) || repeat('*', length(first_name) - 1) ELSE first_name END AS first_name,
  CASE WHEN length(last_name) > 1 THEN left(last_name, 1) || repeat('*', length(last_name) - 1) ELSE last_name END AS last_name,
  CASE WHEN length(phone) > 4 THEN left(phone, 4) || repeat('*', length(phone) - 4) ELSE phone END AS phone,
  CASE WHEN length(email) > 3 THEN left(email, 3) || repeat('*', length(email) - 3) ELSE email END AS email
FROM customers
"""


def masked_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer list with personal fields masked."""
    return cu.masked_customers(Tables(spark, root).customers)


CONSENT_SUMMARY_SQL = """
SELECT count(*) AS customers, count(*) FILTER (WHERE gdpr_consent) AS gdpr,
       count(*) FILTER (WHERE marketing_consent) AS marketing
FROM customers WHERE lower(trim(status)) = 'active'
"""


def consent_summary(spark: SparkSession, root: str) -> DataFrame:
    """Consent counts among active customers."""
    return cu.consent_summary(Tables(spark, root).customers)


def erasure_requests(customers: DataFrame) -> DataFrame:
    """Customers who withdrew their data-protection consent: the erasure requests."""
    return customers.where(F.col("gdpr_consent") == F.lit(False)).select("customer_id")


FORGET_CUSTOMERS_SQL = """
SELECT customer_id,
  CASE WHEN gdpr_consent = false THEN 'Deleted' ELSE first_name END AS first_name,
  CASE WHEN gdpr_consent = false THEN 'User' ELSE last_name END AS last_name,
  CASE WHEN gdpr_consent = false THEN NULL ELSE phone END AS phone,
  CASE WHEN gdpr_consent = false THEN NULL ELSE email END AS email,
  CASE WHEN gdpr_consent = false THEN 'deleted' ELSE status END AS status
FROM customers
"""


def forget_customers(spark: SparkSession, root: str, ids: list[int] | None = None, today: str = TODAY) -> DataFrame:
    """Anonymise requested customers (by default those who withdrew consent); writes the
    customers and two audit rows per forgotten customer."""
    t = Tables(spark, root)
    c = t.customers
    req = erasure_requests(c) if ids is None else spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    out, audit = cu.forget_customers(c, req, _now(today))
    base = run_folder(spark, "forget_customers")
    write_table(audit, f"{base}/audit_log")
    out = write_table(out, f"{base}/customers")
    return out.select("customer_id", "first_name", "last_name", "phone", "email", "status")


def export_customer_data(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Per requested customer (all by default), a JSON profile without NULL fields."""
    t = Tables(spark, root)
    req = None if ids is None else spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    return cu.export_customer_data(t.customers, req)


def sales_receipt_export(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO) -> DataFrame:
    """Accounting export: receipt lines, receipts in local time, batches of 30 per
    merchant, written to an outbox. Returns the outbox rows."""
    t = Tables(spark, root)
    base = run_folder(spark, "sales_receipt_export")
    rows = write_table(ac.receipt_lines(t.pos_orders, t.pos_lines, t.pos_payments, from_ts, to_ts), f"{base}/receipt_lines")
    receipts = ac.sales_receipts(rows, t.pos_orders)
    batched = write_table(ac.batch_receipts(receipts), f"{base}/receipts")
    return write_table(ac.export_outbox(batched), f"{base}/outbox")


def export_progress(spark: SparkSession, root: str, acks: DataFrame, from_ts: str = POS_FROM,
                    to_ts: str = POS_TO) -> DataFrame:
    """Remove acknowledged export batches from the outbox and report progress per merchant.

    ``acks`` holds (merchant_id, batch_no, http_status) answers of the accounting service.
    """
    outbox = sales_receipt_export(spark, root, from_ts, to_ts)
    remaining, report = ac.export_progress(outbox, acks)
    write_table(remaining, f"{run_folder(spark, 'export_progress')}/outbox")
    return report


def loyalty_balances(spark: SparkSession, root: str, deltas: DataFrame) -> DataFrame:
    """Apply point deltas (merchant_id, phone, delta) by merchant and phone; rejected
    deltas of unknown customers are written beside the balances."""
    t = Tables(spark, root)
    applied, rejected = cu.loyalty_balances(t.customers, deltas)
    base = run_folder(spark, "loyalty_balances")
    write_table(rejected, f"{base}/rejected")
    return write_table(applied, f"{base}/balances")


def subscriptions_due(spark: SparkSession, root: str, subscriptions: DataFrame, today: str = TODAY) -> DataFrame:
    """Active subscriptions billed within the next 24 hours of noon on ``today``."""
    return cu.subscriptions_due(subscriptions, _now(today))


def subscription_summary(spark: SparkSession, root: str, subscriptions: DataFrame) -> DataFrame:
    """Total and active subscription counts per customer."""
    return cu.subscription_summary(Tables(spark, root).customers, subscriptions)


def replace_terminal_channels(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Apply channel-list requests ``(terminal_id, codes)``; returns the written link
    table and writes the unknown codes reported per terminal beside it."""
    t = Tables(spark, root)
    links, unknown = rq.replace_terminal_channels(t.terminal_channels, requests, rq.channel_codes(spark))
    base = run_folder(spark, "replace_terminal_channels")
    write_table(unknown, f"{base}/unknown_codes")
    return write_table(links, f"{base}/terminal_channels")


def apply_order_status(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply order status changes ``(change_id, serial, order_ref, last_mod, new_status)``;
    writes the orders and returns one outcome per change."""
    t = Tables(spark, root)
    orders, outcome = rq.apply_order_status(t.pos_orders, changes, t.terminals)
    base = run_folder(spark, "apply_order_status")
    write_table(orders, f"{base}/orders")
    return write_table(outcome, f"{base}/outcomes")


def lookup_customers(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Customers found for lookup requests ``(request_id, serial, phone)``."""
    t = Tables(spark, root)
    return rq.lookup_customers(requests, t.terminals, t.customers)


def inventory_history(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Movements per merchant SKU, newest first within each SKU, including the opening
    balances the inventory sync appends for items without any movement."""
    t = Tables(spark, root)
    opening = inv.opening_moves(inv.sync_inventory(t.catalog, t.stock_moves), _now(today))
    return inv.inventory_history(t.stock_moves, opening)


def upsert_customers(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply customer inserts and updates (rows shaped like the table); writes the
    customers and the rejected changes, and returns the customers."""
    t = Tables(spark, root)
    merged, rejected = cu.upsert_customers(t.customers, changes)
    base = run_folder(spark, "upsert_customers")
    write_table(rejected, f"{base}/rejected")
    return write_table(merged, f"{base}/customers")


def audit_customer_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Old and new JSON of every customer that an upsert inserted, updated or deleted."""
    t = Tables(spark, root)
    after = upsert_customers(spark, root, changes)
    before = t.customers.select(*after.columns)
    return audit_changes(before, after, ["customer_id"])
