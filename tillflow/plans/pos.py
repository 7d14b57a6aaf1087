"""Register jobs over a tables folder: decoding, ingest, replay, reports and purges.

Each job takes ``(spark, tables_root)`` plus keyword parameters whose defaults
cover the whole history. Jobs that maintain tables write them to a fresh
folder under the shared work root and return the written rows. ``*_SQL``
constants state results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.core import local_date
from tillflow.operators import ordering
from tillflow.operators import pos_decode as pd_
from tillflow.operators import pos_merge as pm
from tillflow.operators import pos_reports as pr
from tillflow.operators import tenants as tn
from tillflow.operators import upload_links
from tillflow.plans.params import POS_FROM, POS_TO, TODAY, TOP_K
from tillflow.session import run_folder
from tillflow.sources.sinks import write_csv, write_table
from tillflow.sources.tables import Tables, read_repair_worklist
from tillflow.sources.tables import scan_log as read_scan_log

# Default selection of the purge jobs: one merchant's orders changed since mid 2024.
PURGE_MERCHANT = 100001
PURGE_SINCE = 1719792000
PURGE_SERIAL = "PX0000000001"


def _decoded(t: Tables) -> DataFrame:
    return pd_.decode_pos_payloads(t.pos_log)


# Register uploads decoded in SQL: the document, one level of string encoding
# removed, and each section as JSON array text.
_POS_DOCS_SQL = """
pl0 AS (SELECT seq, serial, replace(content, '&quot;', '"') AS c1 FROM pos_log),
pl1 AS (SELECT seq, serial, c1, CASE WHEN json_valid(c1) THEN c1 END AS v1 FROM pl0),
pl2 AS (
  SELECT seq, serial,
    CASE WHEN ltrim(c1) LIKE '"%' THEN (CASE WHEN json_type(v1) = 'VARCHAR' THEN json_extract_string(v1, '$') END)
         ELSE c1 END AS doc
  FROM pl1
),
pl3 AS (SELECT seq, serial, CASE WHEN json_valid(doc) THEN doc END AS vd FROM pl2),
docs AS (
  SELECT seq, serial, coalesce(json_type(vd) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(vd) = 'OBJECT' THEN vd END AS d
  FROM pl3
),
sec0 AS (
  SELECT seq, serial, ok, d,
    json_extract_string(d, '$.termId') AS term_id,
    coalesce(lower(trim(json_extract_string(d, '$.isOnlinePlatform'))) IN ('true', '1'), false) AS online,
    CASE json_type(d, '$.orders') WHEN 'VARCHAR' THEN json_extract_string(d, '$.orders')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(d, '$.orders') AS VARCHAR) END AS orders_t,
    CASE json_type(d, '$.payments') WHEN 'VARCHAR' THEN json_extract_string(d, '$.payments')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(d, '$.payments') AS VARCHAR) END AS payments_t,
    CASE json_type(d, '$.items') WHEN 'VARCHAR' THEN json_extract_string(d, '$.items')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(d, '$.items') AS VARCHAR) END AS items_t,
    CASE json_type(d, '$.groups') WHEN 'VARCHAR' THEN json_extract_string(d, '$.groups')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(d, '$.groups') AS VARCHAR) END AS groups_t
  FROM docs
),
sec1 AS (
  SELECT seq, serial, ok, term_id, online,
    CASE WHEN json_valid(trim(orders_t)) THEN trim(orders_t) END AS orders_v,
    CASE WHEN json_valid(trim(payments_t)) THEN trim(payments_t) END AS payments_v,
    CASE WHEN json_valid(trim(items_t)) THEN trim(items_t) END AS items_v,
    CASE WHEN json_valid(trim(groups_t)) THEN trim(groups_t) END AS groups_v
  FROM sec0
),
secs AS (
  SELECT seq, serial, ok, term_id, online,
    CASE json_type(orders_v) WHEN 'ARRAY' THEN orders_v WHEN 'OBJECT' THEN '[' || orders_v || ']' END AS orders_a,
    CASE json_type(payments_v) WHEN 'ARRAY' THEN payments_v WHEN 'OBJECT' THEN '[' || payments_v || ']' END AS payments_a,
    CASE json_type(items_v) WHEN 'ARRAY' THEN items_v WHEN 'OBJECT' THEN '[' || items_v || ']' END AS items_a,
    CASE json_type(groups_v) WHEN 'ARRAY' THEN groups_v WHEN 'OBJECT' THEN '[' || groups_v || ']' END AS groups_a
  FROM sec1
)"""

DECODE_POS_PAYLOADS_SQL = f"""
WITH {_POS_DOCS_SQL.strip()}
SELECT seq, ok, CASE WHEN ok THEN term_id END AS term_id, CASE WHEN ok THEN online END AS online,
  CASE WHEN ok THEN CAST(coalesce(json_array_length(orders_a), 0) AS INTEGER) END AS n_orders,
  CASE WHEN ok THEN CAST(coalesce(json_array_length(payments_a), 0) AS INTEGER) END AS n_payments,
  CASE WHEN ok THEN CAST(coalesce(json_array_length(items_a), 0) AS INTEGER) END AS n_items,
  CASE WHEN ok THEN CAST(coalesce(json_array_length(groups_a), 0) AS INTEGER) END AS n_groups
FROM secs
"""


def decode_pos_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Unwrap register uploads into typed sections, one row per upload; unparsable
    uploads are written to a quarantine with their reason."""
    t = Tables(spark, root)
    base = run_folder(spark, "decode_pos_payloads")
    judged = pd_.with_rejection(_decoded(t), t.terminals)
    uploads = write_table(pd_.payload_summary(judged, "serial", "reason"), f"{base}/uploads")
    write_table(uploads.where("reason IS NOT NULL").select("seq", "serial", "reason"), f"{base}/quarantine")
    return uploads.drop("serial", "reason")


# Local device text read in Pacific time. A wall-clock time that occurs twice
# (the hour repeated when daylight saving ends) takes the earlier instant.
_LOCAL_SQL = """least(timezone('America/Los_Angeles', {t}),
            timezone('America/Los_Angeles', {t} - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)"""
_DEVICE_TIME_SQL = """coalesce(
      """ + _LOCAL_SQL.format(t="try_strptime({x}, '%b %-d, %Y %-I:%M:%S %p')") + """,
      """ + _LOCAL_SQL.format(t="try_strptime({x}, '%m/%d/%Y %I:%M:%S %p')") + """,
      CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T') THEN TRY_CAST({x} AS TIMESTAMPTZ) END)"""


def _elements_sql(section: str, alias: str) -> str:
    return f"""
{alias} AS (
  SELECT s.seq, s.serial, s.online, CAST(i AS INTEGER) AS pos, json_extract(s.{section}_a, '$[' || i || ']') AS e
  FROM secs s, generate_series(0, CAST(coalesce(json_array_length(s.{section}_a), 0) AS BIGINT) - 1) AS g(i)
  WHERE s.ok AND json_array_length(s.{section}_a) > 0
)"""


EXTRACT_ORDERS_SQL = f"""
WITH {_POS_DOCS_SQL.strip()},
{_elements_sql('orders', 'oe').strip()}
SELECT seq, pos, serial,
  coalesce(nullif(json_extract_string(e, '$.oUUID'), ''), nullif(json_extract_string(e, '$.uuid'), '')) AS order_uuid,
  TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS order_ref,
  TRY_CAST(json_extract_string(e, '$.lastMod') AS BIGINT) AS last_mod,
  {_DEVICE_TIME_SQL.format(x="json_extract_string(e, '$.orderDate')")} AS ordered_at,
  TRY_CAST(json_extract_string(e, '$.subTotal') AS DECIMAL(12,2)) AS subtotal,
  TRY_CAST(json_extract_string(e, '$.tax') AS DECIMAL(12,2)) AS tax,
  TRY_CAST(json_extract_string(e, '$.total') AS DECIMAL(12,2)) AS total,
  CAST(CASE upper(trim(json_extract_string(e, '$.delivery_type')))
       WHEN 'SELF-PICKUP' THEN 0 WHEN 'DOORDASH' THEN 1 WHEN 'UBER' THEN 2 WHEN 'GRUBHUB' THEN 3 ELSE 0 END AS INTEGER)
    AS delivery_type,
  online
FROM oe
"""

_ORDER_OUTPUT = [
    "seq", "pos", "serial", "order_uuid", "order_ref", "last_mod", "ordered_at", "subtotal", "tax", "total",
    "delivery_type", "online",
]


def extract_orders(spark: SparkSession, root: str) -> DataFrame:
    """One typed order header per order element of every upload, dialects unified."""
    return pd_.extract_orders(_decoded(Tables(spark, root))).select(*_ORDER_OUTPUT)


_PAYMENTS_SQL = f"""
{_elements_sql('payments', 'pe').strip()},
pays AS (
  SELECT seq, pos,
    coalesce(nullif(json_extract_string(e, '$.pUUID'), ''), nullif(json_extract_string(e, '$.paymentUuid'), '')) AS payment_uuid,
    coalesce(nullif(json_extract_string(e, '$.oUUID'), ''), nullif(json_extract_string(e, '$.orderUUID'), '')) AS order_uuid,
    TRY_CAST(json_extract_string(e, '$.orderReference') AS BIGINT) AS order_ref,
    {_DEVICE_TIME_SQL.format(x="json_extract_string(e, '$.payDate')")} AS paid_at,
    TRY_CAST(json_extract_string(e, '$.lastMod') AS BIGINT) AS last_mod,
    TRY_CAST(json_extract_string(e, '$.total') AS DECIMAL(12,2)) AS total,
    TRY_CAST(json_extract_string(e, '$.amtPaid') AS DECIMAL(12,2)) AS paid,
    TRY_CAST(json_extract_string(e, '$.tips') AS DECIMAL(12,2)) AS tip,
    TRY_CAST(json_extract_string(e, '$.techfee') AS DECIMAL(12,2)) AS fee,
    TRY_CAST(json_extract_string(e, '$.refund') AS DECIMAL(12,2)) AS refund,
    json_extract_string(e, '$.approvalId') AS approval_id,
    coalesce(nullif(json_extract_string(e, '$.other_paytype_code'), ''), json_extract_string(e, '$.refNumber')) AS tender
  FROM pe
)"""

EXTRACT_PAYMENTS_SQL = f"""
WITH {_POS_DOCS_SQL.strip()},
{_PAYMENTS_SQL.strip()}
SELECT * FROM pays
"""

_PAYMENT_OUTPUT = [
    "seq", "pos", "payment_uuid", "order_uuid", "order_ref", "paid_at", "last_mod", "total", "paid", "tip", "fee",
    "refund", "approval_id", "tender",
]


def extract_payments(spark: SparkSession, root: str) -> DataFrame:
    """One typed payment per payment element of every upload."""
    return pd_.extract_payments(_decoded(Tables(spark, root))).select(*_PAYMENT_OUTPUT)


def extract_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parent lines and their modifiers per upload, attached to the order of the same upload."""
    lines = pd_.extract_order_lines(_decoded(Tables(spark, root)))
    return lines.select(
        "seq", "order_pos", "line_pos", "is_modifier", "parent_pos", "item_uuid", "description", "price", "qty",
        "discount",
    )


QUARANTINE_POS_UPLOADS_SQL = f"""
WITH {_POS_DOCS_SQL.strip()},
k AS (SELECT serial, bool_and(coalesce(blocked, false)) AS all_blocked FROM terminals GROUP BY serial),
r AS (
  SELECT s.seq, s.serial,
    CASE WHEN NOT s.ok THEN 'invalid_json'
         WHEN nullif(s.term_id, '') IS NULL AND coalesce(json_array_length(s.orders_a), 0) = 0
              AND coalesce(json_array_length(s.payments_a), 0) = 0 THEN 'missing_field'
         WHEN k.all_blocked IS NULL THEN 'unknown_terminal'
         WHEN k.all_blocked THEN 'no_merchant' END AS reason
  FROM secs s LEFT JOIN k ON k.serial = s.serial
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def quarantine_pos_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Register uploads that ingest rejects, with one reason each."""
    t = Tables(spark, root)
    return pd_.quarantine_pos_uploads(_decoded(t), t.terminals)


def upsert_payments(spark: SparkSession, root: str) -> DataFrame:
    """Merge decoded payments into stored payments; writes the merged table."""
    t = Tables(spark, root)
    merged = pm.upsert_payments(t.pos_payments, pd_.extract_payments(_decoded(t)))
    return write_table(merged, f"{run_folder(spark, 'upsert_payments')}/payments").select(
        "payment_uuid", "order_uuid", "last_mod", "total", "paid", "tip", "refund", "fee", "approval_id"
    )


UPSERT_CATALOG_SQL = f"""
WITH {_POS_DOCS_SQL.strip()},
it0 AS (
  SELECT seq, serial,
    CASE json_type(d, '$.itemdata') WHEN 'VARCHAR' THEN json_extract_string(d, '$.itemdata')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(d, '$.itemdata') AS VARCHAR) END AS t
  FROM docs WHERE ok
),
it1 AS (SELECT seq, serial, CASE WHEN json_valid(trim(t)) THEN trim(t) END AS v FROM it0),
it2 AS (SELECT seq, serial, CASE json_type(v) WHEN 'ARRAY' THEN v WHEN 'OBJECT' THEN '[' || v || ']' END AS a FROM it1),
el AS (
  SELECT seq, serial, CAST(i AS INTEGER) AS pos, json_extract(a, '$[' || i || ']') AS e
  FROM it2, generate_series(0, CAST(coalesce(json_array_length(a), 0) AS BIGINT) - 1) AS g(i)
  WHERE json_array_length(a) > 0
),
r AS (
  SELECT serial, json_extract_string(e, '$.description') AS description,
    coalesce(nullif(json_extract_string(e, '$.iUUID'), ''), nullif(json_extract_string(e, '$.uuid'), '')) AS item_uuid,
    TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(12,2)) AS price, seq,
    row_number() OVER (PARTITION BY serial, json_extract_string(e, '$.description') ORDER BY seq DESC, pos DESC) AS rn
  FROM el
)
SELECT serial, description, item_uuid, price, seq FROM r WHERE rn = 1
"""


def upsert_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Latest item definition per terminal and description from uploaded item data; writes the catalog."""
    t = Tables(spark, root)
    items = pd_.extract_itemdata(_decoded(t))
    cat = tn.attach_tenant(pm.upsert_catalog(items), t.terminals)
    cat = write_table(cat, f"{run_folder(spark, 'upsert_catalog')}/catalog")
    return cat.select("serial", "description", "item_uuid", "price", "seq")


def _upload_orders_with_tenant(t: Tables, decoded: DataFrame) -> DataFrame:
    return tn.attach_tenant(pd_.extract_orders(decoded), t.terminals)


def upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Merge decoded order headers into stored orders under the three dialect keys; writes the orders."""
    t = Tables(spark, root)
    incoming = _upload_orders_with_tenant(t, _decoded(t)).where(F.col("terminal_id").isNotNull())
    merged = pm.upsert_orders(t.pos_orders, incoming)
    return write_table(merged, f"{run_folder(spark, 'upsert_orders')}/orders")


def _new_lines(t: Tables, orders: DataFrame, decoded: DataFrame, folder: str, any_terminal: bool = False) -> DataFrame:
    """The numbered lines of each order's last upload, completed and written.

    All uploaded lines are written first, so that ``decoded`` is read once.
    """
    lines = pd_.extract_order_lines(decoded, with_order_uuid=True, with_base_item=True)
    lines = write_table(lines, f"{folder}/uploaded_lines")
    order = [F.col(c) for c in pm.LINE_ORDER]
    chosen = pm.replacing_lines(orders, lines, None if any_terminal else t.terminals)
    chosen = upload_links.with_details(chosen, t.terminals, t.menu_parts, t.catalog)
    return ordering.number_rows(write_table(ordering.range_chunks(chosen, order), f"{folder}/new_lines"), order)


def _lines_replaced(t: Tables, orders: DataFrame, decoded: DataFrame, folder: str) -> DataFrame:
    """Stored lines after the last upload of each order replaced them; written."""
    return write_table(pm.replace_order_lines(t.pos_lines, _new_lines(t, orders, decoded, folder)), f"{folder}/lines")


def _payments_merged(t: Tables, orders: DataFrame, uploaded: DataFrame, decoded: DataFrame, folder: str) -> DataFrame:
    """Stored payments after the ``uploaded`` ones, linked to their orders, were merged in; written."""
    links = upload_links.link_payments_to_orders(decoded, orders, t.terminals, uploaded).where("outcome != 'dropped'")
    linked = tn.attach_tenant(uploaded, t.terminals).join(links.drop("outcome"), ["seq", "pos"])
    return write_table(pm.merge_payments(t.pos_payments, linked), f"{folder}/payments")


def replace_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines after the last non-empty upload from each order's terminal replaced them; written."""
    t = Tables(spark, root)
    folder = run_folder(spark, "replace_order_lines")
    return _lines_replaced(t, t.pos_orders, _decoded(t), folder)


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Stored payments after uploaded ones were merged in, each with its id, tenant, time and order; written."""
    t = Tables(spark, root)
    folder = run_folder(spark, "ingest_payments")
    decoded = write_table(_decoded(t), f"{folder}/decoded")
    return _payments_merged(t, t.pos_orders, pd_.extract_payments(decoded), decoded, folder)


def merge_uploads(t: Tables, decoded: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the tables that ``decoded`` uploads change to ``folder``: quarantine, orders, lines,
    payments and catalog."""
    return merge_judged(t, write_table(pd_.with_rejection(decoded, t.terminals), f"{folder}/decoded"), folder)


def merge_judged(t: Tables, judged: DataFrame, folder: str) -> dict[str, DataFrame]:
    """``merge_uploads`` of written uploads that carry the ``reason`` for which they are rejected, or NULL.

    Accepted uploads are told by that column alone; they are not compared with the quarantine.
    """
    rejected = judged.select("seq", "serial", "reason").where("reason IS NOT NULL")
    quarantine = write_table(rejected, f"{folder}/quarantine")
    accepted = judged.where("reason IS NULL").drop("reason")
    incoming = _upload_orders_with_tenant(t, accepted).where(F.col("terminal_id").isNotNull())
    orders = write_table(pm.upsert_orders(t.pos_orders, incoming), f"{folder}/orders")
    uploaded = write_table(pd_.extract_payments(accepted), f"{folder}/uploaded_payments")
    return {
        "quarantine": quarantine,
        "orders": orders,
        "lines": _lines_replaced(t, orders, accepted, folder),
        "payments": _payments_merged(t, orders, uploaded, accepted, folder),
        "catalog": write_table(pm.upsert_catalog(pd_.extract_itemdata(accepted)), f"{folder}/catalog"),
    }


def ingest_pos_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Whole register job: decode, quarantine, upsert orders, replace lines, upsert
    payments and catalog, and write the clean tables. Returns a change report."""
    t = Tables(spark, root)
    base = run_folder(spark, "ingest_pos_uploads")
    written = merge_uploads(t, _decoded(t), base)
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replay the register log newest first: create missing orders, keep existing headers
    and rebuild lines; writes orders and lines and returns what was done per uploaded order."""
    t = Tables(spark, root)
    base = run_folder(spark, "reconcile_orders")
    decoded = write_table(_decoded(t), f"{base}/decoded")
    uploaded = write_table(pd_.extract_orders(decoded, with_line_flag=True), f"{base}/uploaded_orders")
    outcomes = write_table(pm.reconcile_orders(t.pos_orders, uploaded), f"{base}/outcomes")
    missing = outcomes.where("outcome = 'created'").select(F.lower("order_uuid").alias("_ou"))
    incoming = tn.attach_tenant(uploaded, t.terminals).where(F.col("terminal_id").isNotNull()).join(
        missing, F.lower(F.trim("order_uuid")) == F.lower(F.trim("_ou")), "left_semi"
    )
    created = pm.upsert_orders(t.pos_orders.limit(0), incoming)
    orders = write_table(t.pos_orders.select(*created.columns).unionByName(created), f"{base}/orders")
    _lines_replaced(t, orders, decoded, base)
    return outcomes


# Columns of decoded uploads that hold payments and the times of the orders they name.
PAYMENT_PARTS = ["seq", "serial", "online", "has_inventory", "store_uuid", "orders", "payments"]


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Replay payments from the log into stored payments for known orders; writes the merged
    payments and the outcome counts."""
    t = Tables(spark, root)
    base = run_folder(spark, "reconcile_payments")
    # Lines are most of an upload; only the parts that payments are linked by are parsed and kept.
    decoded = write_table(_decoded(t).select(*PAYMENT_PARTS), f"{base}/decoded")
    uploaded = write_table(pd_.extract_payments(decoded), f"{base}/uploaded_payments")
    out = write_table(pm.reconcile_payments(uploaded, t.pos_payments, t.pos_orders), f"{base}/outcomes")
    known = t.pos_orders.where(F.length("order_uuid") > 0).select(F.lower("order_uuid").alias("_ou")).distinct()
    replayed = uploaded.join(known, F.lower("order_uuid") == F.col("_ou"), "left_semi")
    _payments_merged(t, t.pos_orders, replayed, decoded, base)
    write_table(out.groupBy("outcome").count(), f"{base}/outcome_counts")
    return out


def backfill_missing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fill orders without lines from the newest upload that holds them; writes the lines and
    returns an outcome per such order."""
    t = Tables(spark, root)
    base = run_folder(spark, "backfill_missing_lines")
    bare = t.pos_orders.join(t.pos_lines.select("order_id").distinct(), "order_id", "left_anti")
    new_lines = _new_lines(t, bare, _decoded(t), base, any_terminal=True)
    write_table(pm.replace_order_lines(t.pos_lines, new_lines), f"{base}/lines")
    return write_table(pm.lines_filled(bare, new_lines), f"{base}/outcomes")


BACKFILL_TIPS_SQL = f"""
WITH {_POS_DOCS_SQL.strip()},
{_PAYMENTS_SQL.strip()},
t AS (
  SELECT lower(order_uuid) AS ou, arg_max(tip, seq * 100000 + pos) AS new_tip
  FROM pays WHERE tip > 0 AND order_uuid IS NOT NULL GROUP BY lower(order_uuid)
)
SELECT o.order_id, o.tip AS old_tip, t.new_tip,
  CASE WHEN t.new_tip IS NULL THEN 'not_found' WHEN t.new_tip <> o.tip THEN 'updated' ELSE 'same' END AS outcome
FROM pos_orders o LEFT JOIN t ON t.ou = lower(o.order_uuid)
WHERE length(o.order_uuid) > 0
"""


def backfill_tips(spark: SparkSession, root: str) -> DataFrame:
    """Set each order's tip from the last positive tip in log order."""
    t = Tables(spark, root)
    return pm.backfill_tips(pd_.extract_payments(_decoded(t)), t.pos_orders)


def order_drift(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Stored order tip and total beside the latest payment of the latest upload (report only)."""
    t = Tables(spark, root)
    return pm.order_drift(pd_.extract_payments(_decoded(t)), t.pos_orders, day)


def attach_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each register upload's serial to terminal, merchant and agent."""
    t = Tables(spark, root)
    return tn.attach_tenant(t.pos_log.select("seq", "serial"), t.terminals).select(
        "seq", "terminal_id", "merchant_id", "agent_id"
    )


ATTACH_TENANT_SQL = """
WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY serial ORDER BY created_at DESC, terminal_id DESC) AS rn FROM terminals
)
SELECT l.seq, c.terminal_id, c.merchant_id, c.agent_id
FROM pos_log l LEFT JOIN cur c ON c.serial = l.serial AND c.rn = 1
"""


# Register reports -------------------------------------------------------------

_LATEST_PAYMENTS_SQL = """
lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, lower(trim(payment_uuid))
                                 ORDER BY last_mod DESC, payment_id DESC) AS rn
    FROM pos_payments WHERE length(trim(payment_uuid)) > 0)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM pos_payments WHERE payment_uuid IS NULL OR length(trim(payment_uuid)) = 0
)"""

_LATEST_ORDERS_SQL = f"""
ino AS (
  SELECT * FROM pos_orders
  WHERE timezone('America/Los_Angeles', ordered_at) >= TIMESTAMP '{POS_FROM}'
    AND timezone('America/Los_Angeles', ordered_at) < TIMESTAMP '{POS_TO}'
),
lo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(trim(order_uuid)) ORDER BY last_mod DESC, order_id DESC) AS rn
    FROM ino WHERE length(trim(order_uuid)) > 0)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM ino WHERE order_uuid IS NULL OR length(trim(order_uuid)) = 0
)"""

_PAID_IN_RANGE_SQL = f"""
rp AS (
  SELECT * FROM lp
  WHERE coalesce(upper(trim(receipt_label)), '') <> 'DRW'
    AND timezone('America/Los_Angeles', paid_at) >= TIMESTAMP '{POS_FROM}'
    AND timezone('America/Los_Angeles', paid_at) < TIMESTAMP '{POS_TO}'
),
paid AS (SELECT DISTINCT order_id FROM rp WHERE order_id IS NOT NULL)"""

LATEST_ORDERS_SQL = f"""
WITH {_LATEST_ORDERS_SQL.strip()}
SELECT order_id, order_uuid, terminal_id, last_mod, total FROM lo
"""


def latest_orders(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                  level: str | None = None, ident: int | None = None) -> DataFrame:
    """Current version of each stored order in a period."""
    o = pr.filter_scope(Tables(spark, root).pos_orders, level, ident).where(pr.period("ordered_at", from_ts, to_ts))
    return pr.latest_orders(o).select("order_id", "order_uuid", "terminal_id", "last_mod", "total")


LATEST_PAYMENTS_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()}
SELECT payment_id, payment_uuid, order_id, last_mod, total FROM lp
"""


def latest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each stored payment."""
    return pr.latest_payments(Tables(spark, root).pos_payments).select(
        "payment_id", "payment_uuid", "order_id", "last_mod", "total"
    )


REVENUE_SUMMARY_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
{_PAID_IN_RANGE_SQL.strip()},
t AS (
  SELECT *, CASE WHEN coalesce(upper(tender_code), '') LIKE '%CASH%' THEN 'cash'
                 WHEN coalesce(upper(tender_code), '') LIKE '%GIFTCARD%' THEN 'gift_card' ELSE 'card' END AS kind
  FROM rp
)
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(12,2)) AS total,
  CAST(coalesce(sum(total) FILTER (WHERE kind = 'cash'), 0) AS DECIMAL(12,2)) AS cash,
  CAST(coalesce(sum(total) FILTER (WHERE kind = 'gift_card'), 0) AS DECIMAL(12,2)) AS gift_card,
  CAST(coalesce(sum(total) FILTER (WHERE kind = 'card'), 0) AS DECIMAL(12,2)) AS card,
  count(*) AS payments, count(DISTINCT order_id) AS orders
FROM t
"""


def revenue_summary(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                    level: str | None = None, ident: int | None = None) -> DataFrame:
    """Register revenue by tender for a scope and period; refunds not subtracted."""
    return pr.revenue_summary(Tables(spark, root).pos_payments, from_ts, to_ts, level, ident)


REVENUE_SERIES_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
{_PAID_IN_RANGE_SQL.strip()},
per AS (
  SELECT CAST(timezone('America/Los_Angeles', paid_at) AS DATE) AS d, sum(total) AS total, count(*) AS n
  FROM rp GROUP BY 1
),
spine AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM per
)
SELECT timezone('America/Los_Angeles', CAST(s.d AS TIMESTAMP)) AS bucket,
  CAST(coalesce(p.total, 0) AS DECIMAL(12,2)) AS total, coalesce(p.n, 0) AS payments
FROM spine s LEFT JOIN per p ON p.d = s.d
"""


def revenue_series(spark: SparkSession, root: str, from_ts: str | None = None, to_ts: str | None = None,
                   grain: str = "day", level: str | None = None, ident: int | None = None) -> DataFrame:
    """Zero-filled revenue buckets over the period: hourly, daily or weekly.

    A bound that is not given is the first day with revenue, or the end of the last one.
    """
    payments = Tables(spark, root).pos_payments
    if from_ts is None or to_ts is None:
        paid = pr.revenue_payments(payments, from_ts or POS_FROM, to_ts or POS_TO, level, ident)
        first, end = paid.agg(F.min(local_date("paid_at")), F.date_add(F.max(local_date("paid_at")), 1)).first()
        from_ts = from_ts or str(first or to_ts or TODAY)
        to_ts = to_ts or str(end or from_ts)
    return pr.revenue_series(payments, from_ts, to_ts, grain, level, ident)


BEST_SELLING_ITEMS_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
{_PAID_IN_RANGE_SQL.strip()}
SELECT description, CAST(sum(qty) AS BIGINT) AS qty, CAST(coalesce(sum(price * qty), 0) AS DECIMAL(12,2)) AS amount,
       min(price) AS price
FROM pos_lines WHERE parent_line_id IS NULL AND order_id IN (SELECT order_id FROM paid)
GROUP BY description
"""


def best_selling_items(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                       level: str | None = None, ident: int | None = None) -> DataFrame:
    """Best-selling items by amount among orders paid in the period."""
    t = Tables(spark, root)
    return pr.best_selling_items(t.pos_lines, t.pos_payments, from_ts, to_ts, level, ident)


BEST_SELLING_GROUPS_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
{_PAID_IN_RANGE_SQL.strip()},
pl AS (SELECT * FROM pos_lines WHERE parent_line_id IS NULL AND length(group_name) > 0
       AND order_id IN (SELECT order_id FROM paid)),
s AS (SELECT group_name, CAST(sum(qty) AS BIGINT) AS qty, CAST(coalesce(sum(price * qty), 0) AS DECIMAL(12,2)) AS amount
      FROM pl GROUP BY group_name),
tx AS (SELECT g.group_name, sum(o.tax) AS tax FROM (SELECT DISTINCT group_name, order_id FROM pl) g
       JOIN pos_orders o ON o.order_id = g.order_id GROUP BY g.group_name)
SELECT s.group_name, s.qty, s.amount, CAST(coalesce(tx.tax, 0) AS DECIMAL(12,2)) AS tax
FROM s LEFT JOIN tx ON tx.group_name = s.group_name
"""


def best_selling_groups(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                        level: str | None = None, ident: int | None = None) -> DataFrame:
    """Best-selling item groups by amount, with order tax counted once per group."""
    t = Tables(spark, root)
    return pr.best_selling_groups(t.pos_lines, t.pos_payments, t.pos_orders, from_ts, to_ts, level, ident)


BEST_SELLING_MODIFIERS_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
{_PAID_IN_RANGE_SQL.strip()}
SELECT description, count(*) AS uses, description || '(' || count(*) || ')' AS label,
       CAST(coalesce(sum(price * qty), 0) AS DECIMAL(12,2)) AS amount
FROM pos_lines WHERE parent_line_id IS NOT NULL AND order_id IN (SELECT order_id FROM paid)
GROUP BY description
"""


def best_selling_modifiers(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                           level: str | None = None, ident: int | None = None) -> DataFrame:
    """Most-used modifiers among orders paid in the period."""
    t = Tables(spark, root)
    return pr.best_selling_modifiers(t.pos_lines, t.pos_payments, from_ts, to_ts, level, ident)


def order_ledger(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                 level: str | None = None, ident: int | None = None) -> DataFrame:
    """Newest-first ledger of current orders with discounts, payments and fee rate."""
    t = Tables(spark, root)
    return pr.order_ledger(t.pos_orders, t.pos_lines, t.pos_payments, t.terminals, from_ts, to_ts, level, ident)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Nested document per order: parent lines with their modifiers, and its payments."""
    t = Tables(spark, root)
    return pr.order_details(t.pos_orders, t.pos_lines, t.pos_payments)


ORDER_ACTIVITY_SQL = """
SELECT merchant_id AS id, count(*) AS orders, min(ordered_at) AS first_at, max(ordered_at) AS last_at
FROM pos_orders GROUP BY merchant_id
"""


def order_activity(spark: SparkSession, root: str, level: str = "merchant", since: str | None = None) -> DataFrame:
    """Order count and first and last order time per merchant or terminal."""
    return pr.order_activity(Tables(spark, root).pos_orders, level, since)


TOP_POS_MERCHANTS_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
ino AS (
  SELECT * FROM pos_orders
  WHERE timezone('America/Los_Angeles', ordered_at) BETWEEN TIMESTAMP '{POS_FROM}' AND TIMESTAMP '{POS_TO}'
),
lo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(trim(order_uuid)) ORDER BY last_mod DESC, order_id DESC) AS rn
    FROM ino WHERE length(trim(order_uuid)) > 0) WHERE rn = 1
  UNION ALL SELECT * FROM ino WHERE order_uuid IS NULL OR length(trim(order_uuid)) = 0
),
per AS (
  SELECT o.merchant_id, CAST(sum(p.total) AS DECIMAL(12,2)) AS total, CAST(sum(p.refund) AS DECIMAL(12,2)) AS refund,
         count(DISTINCT p.order_id) AS orders, count(*) AS payments
  FROM lp p JOIN lo o ON o.order_id = p.order_id
  WHERE coalesce(upper(trim(p.receipt_label)), '') <> 'DRW'
  GROUP BY o.merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, merchant_id) AS INTEGER) AS rank, per.merchant_id,
       a.company AS business, total, refund, orders, payments
FROM per LEFT JOIN accounts a ON a.account_id = per.merchant_id
ORDER BY total DESC, merchant_id LIMIT {TOP_K}
"""


def top_pos_merchants(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                      k: int = TOP_K) -> DataFrame:
    """Top register merchants by summed payment total for orders placed in a range."""
    t = Tables(spark, root)
    return pr.top_pos_merchants(t.pos_orders, t.pos_payments, t.accounts, from_ts, to_ts, k)


RECENT_ORDERS_SQL = """
SELECT terminal_id, CAST(rn AS INTEGER) AS rn, order_id, last_mod FROM (
  SELECT terminal_id, order_id, last_mod,
         row_number() OVER (PARTITION BY terminal_id ORDER BY last_mod DESC, order_id DESC) AS rn
  FROM pos_orders) WHERE rn <= 10
"""


def recent_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest n stored orders per terminal."""
    return pr.recent_orders(Tables(spark, root).pos_orders, n)


MERCHANT_SALES_TOTALS_SQL = f"""
SELECT merchant_id, CAST(sum(total) AS DECIMAL(12,2)) AS total FROM pos_payments
WHERE timezone('America/Los_Angeles', paid_at) >= TIMESTAMP '{POS_FROM}'
GROUP BY merchant_id
"""


def merchant_sales_totals(spark: SparkSession, root: str, since: str = POS_FROM) -> DataFrame:
    """Summed payment total per merchant after a cutoff."""
    return pr.merchant_sales_totals(Tables(spark, root).pos_payments, since)


EXPORT_PAYMENTS_CSV_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()}
SELECT receipt_label AS "orderId",
  CASE upper(tender_code) WHEN 'CASH' THEN 'cash' WHEN 'GIFT' THEN 'gift' ELSE 'card' END AS "payMethod",
  strftime(timezone('America/Los_Angeles', paid_at), '%Y-%m-%d %H:%M:%S') AS "orderTime",
  paid AS amount
FROM lp
WHERE timezone('America/Los_Angeles', paid_at) >= TIMESTAMP '{POS_FROM}'
  AND timezone('America/Los_Angeles', paid_at) < TIMESTAMP '{POS_TO}'
"""


def export_payments_csv(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO,
                        merchant_id: int | None = None, path: str | None = None) -> DataFrame:
    """CSV export of payments for a scope and period in time order; writes the CSV to the new
    folder ``path`` and returns its rows in the same order."""
    rows = pr.export_payments(Tables(spark, root).pos_payments, from_ts, to_ts, merchant_id)
    path, order = path or f"{run_folder(spark, 'export_payments_csv')}/payments_csv", ["paid_at", "payment_id"]
    write_csv(rows, path, order, single_file=merchant_id is not None)
    return rows.orderBy(*order).drop(*order)


CASH_AUDIT_SQL = f"""
SELECT terminal_id, CAST(date_trunc('month', timezone('UTC', paid_at)) AS DATE) AS month,
  CASE WHEN coalesce(upper(trim(receipt_label)), '') = 'DRW' AND total = 0 AND paid = 0 THEN 'drawer'
       WHEN total > 0 THEN 'actual' ELSE 'other' END AS class,
  count(*) AS rows, CAST(coalesce(sum(total), 0) AS DECIMAL(12,2)) AS total,
  CAST(coalesce(sum(paid), 0) AS DECIMAL(12,2)) AS paid
FROM pos_payments
WHERE upper(tender_code) = 'CASH'
  AND timezone('America/Los_Angeles', paid_at) >= TIMESTAMP '{POS_FROM}'
  AND timezone('America/Los_Angeles', paid_at) < TIMESTAMP '{POS_TO}'
GROUP BY ALL
"""


def cash_audit(spark: SparkSession, root: str, from_ts: str = POS_FROM, to_ts: str = POS_TO) -> DataFrame:
    """Cash payments classed as drawer openings, real sales or other, per terminal and month."""
    return pr.cash_audit(Tables(spark, root).pos_payments, from_ts, to_ts)


ORPHAN_PAYMENTS_SQL = """
SELECT payment_id, terminal_id, total FROM pos_payments p
WHERE upper(tender_code) = 'CASH' AND total > 0 AND coalesce(upper(trim(receipt_label)), '') <> 'DRW'
  AND (order_id IS NULL OR NOT EXISTS (SELECT 1 FROM pos_orders o WHERE o.order_id = p.order_id))
"""


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Real cash payments with no stored order."""
    t = Tables(spark, root)
    return pr.orphan_payments(t.pos_payments, t.pos_orders)


DUPLICATE_PAYMENT_SCAN_SQL = """
SELECT order_id, count(*) AS payments, count(DISTINCT payment_uuid) AS uuids,
       count(DISTINCT {'u': order_uuid, 'p': paid_at}) AS pay_keys
FROM pos_payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def duplicate_payment_scan(spark: SparkSession, root: str) -> DataFrame:
    """Orders with several payments: count, distinct UUIDs, distinct (uuid, pay time) pairs."""
    return pr.duplicate_payment_scan(Tables(spark, root).pos_payments)


RESOLVE_DUPLICATE_PAYMENTS_SQL = """
WITH k AS (
  SELECT payment_id, order_id, last_mod, total,
    CASE WHEN length(trim(payment_uuid)) > 0 THEN 'u' || lower(trim(payment_uuid)) ELSE 't' || CAST(paid_at AS VARCHAR) END AS gk
  FROM pos_payments WHERE order_id IS NOT NULL
),
r AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, gk) AS n,
         row_number() OVER (PARTITION BY order_id, gk ORDER BY last_mod DESC, payment_id) AS rn
  FROM k
)
SELECT payment_id, CASE WHEN rn = 1 THEN 'keep' ELSE 'delete' END AS action, total FROM r WHERE n > 1
"""


def resolve_duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Mark stored payments keep or delete within each order; writes the removed amount per order."""
    marks = pm.resolve_duplicate_payments(Tables(spark, root).pos_payments)
    base = run_folder(spark, "resolve_duplicate_payments")
    marks = write_table(marks, f"{base}/marks")
    removed = marks.where(F.col("action") == "delete").groupBy("order_id").agg(
        F.sum("total").cast("decimal(12,2)").alias("removed")
    )
    write_table(removed, f"{base}/removed_per_order")
    return marks.select("payment_id", "action", "total")


RESOLVE_DUPLICATE_ORDERS_SQL = """
WITH o AS (SELECT *, lower(trim(order_uuid)) AS ou FROM pos_orders WHERE length(trim(order_uuid)) > 0),
g AS (SELECT merchant_id, terminal_id, last_mod, ou, count(*) AS n, max(order_id) AS keep_id FROM o GROUP BY ALL),
c AS (SELECT order_id, count(*) AS nl FROM pos_lines GROUP BY order_id)
SELECT o.order_id, o.order_id = g.keep_id AS keep,
  CASE WHEN o.order_id = g.keep_id THEN 0 ELSE coalesce(c.nl, 0) END AS lines_removed
FROM o JOIN g USING (merchant_id, terminal_id, last_mod, ou) LEFT JOIN c ON c.order_id = o.order_id
WHERE g.n > 1
"""


def resolve_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Keep the highest order id among copies; write orders and lines without the dropped copies."""
    t = Tables(spark, root)
    marks = pm.resolve_duplicate_orders(t.pos_orders, t.pos_lines)
    base = run_folder(spark, "resolve_duplicate_orders")
    marks = write_table(marks, f"{base}/marks")
    dropped = marks.where(~F.col("keep")).select("order_id")
    write_table(t.pos_orders.join(dropped, "order_id", "left_anti"), f"{base}/orders")
    write_table(t.pos_lines.join(dropped, "order_id", "left_anti"), f"{base}/lines")
    return marks


REPAIR_SPLIT_TOTALS_SQL = f"""
WITH {_LATEST_PAYMENTS_SQL.strip()},
p AS (SELECT order_id, count(*) AS n, sum(paid) AS paid_sum FROM lp WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total, CAST(p.paid_sum AS DECIMAL(12,2)) AS paid_sum
FROM pos_orders o JOIN p ON p.order_id = o.order_id WHERE p.n >= 2 AND o.total <> p.paid_sum
"""


def repair_split_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from the summed paid amounts of their payments."""
    t = Tables(spark, root)
    return pr.repair_split_totals(t.pos_orders, t.pos_payments)


SYNC_HIGH_WATER_MARKS_SQL = """
SELECT t.terminal_id,
  coalesce((SELECT max(last_mod) FROM pos_orders o WHERE o.terminal_id = t.terminal_id), 0) AS order_mark,
  coalesce((SELECT max(last_mod) FROM gateway_log g WHERE g.serial = t.serial), 0) AS gateway_mark,
  coalesce((SELECT max(last_mod) FROM customers c WHERE c.merchant_id = t.merchant_id), 0) AS customer_mark
FROM terminals t
"""


def sync_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Newest modification time per terminal, serial and merchant; 0 when none."""
    t = Tables(spark, root)
    return pr.sync_high_water_marks(t.terminals, t.pos_orders, t.gateway_log, t.customers)


def trace_orders(spark: SparkSession, root: str, uuids: list[str] | None = None) -> DataFrame:
    """Trace order UUIDs: tenant, line and payment counts, and near matches for misses.

    Without a list, every order UUID named by a stored payment is traced, which
    finds payments whose order is missing.
    """
    t = Tables(spark, root)
    if uuids is None:
        requests = t.pos_payments.select(F.col("order_uuid").alias("uuid")).where(F.length("uuid") > 0)
    else:
        requests = spark.createDataFrame([(u,) for u in uuids], "uuid string")
    return pr.trace_orders(requests, t.pos_orders, t.pos_lines, t.pos_payments)


def reassign_agents(spark: SparkSession, root: str, moves: list[tuple[int, int]] | None = None) -> DataFrame:
    """Rewrite the copied agent id on orders, lines, payments and catalog after merchants move.

    ``moves`` are pairs of merchant and new agent. Without them they are the account
    tree's current parent of every merchant account, so stale agent copies are brought in
    line with it.
    """
    t = Tables(spark, root)
    parents = t.accounts.where(F.lower(F.trim("role")) == "vendor").where(F.col("parent_id").isNotNull()).select(
        F.col("account_id").alias("merchant_id"), F.col("parent_id").alias("new_agent_id")
    )
    moves = parents if moves is None else spark.createDataFrame(moves, "merchant_id bigint, new_agent_id bigint")
    base = run_folder(spark, "reassign_agents")
    orders = write_table(pr.reassign_agents(t.pos_orders, moves), f"{base}/orders")
    write_table(pr.reassign_agents(t.pos_lines, moves), f"{base}/lines")
    write_table(pr.reassign_agents(t.pos_payments, moves), f"{base}/payments")
    catalog = t.catalog
    cat_moves = moves
    if "agent_id" in catalog.columns:
        write_table(pr.reassign_agents(catalog, cat_moves), f"{base}/catalog")
    else:
        write_table(catalog, f"{base}/catalog")
    return orders.select("order_id", "agent_id")


REASSIGN_AGENTS_SQL = """
SELECT o.order_id, coalesce(a.parent_id, o.agent_id) AS agent_id
FROM pos_orders o
LEFT JOIN accounts a ON a.account_id = o.merchant_id AND lower(trim(a.role)) = 'vendor' AND a.parent_id IS NOT NULL
"""


PREVIEW_PURGE_SQL = f"""
WITH s AS (SELECT * FROM pos_orders WHERE merchant_id = {PURGE_MERCHANT} AND last_mod >= {PURGE_SINCE})
SELECT (SELECT count(*) FROM s) AS orders,
  (SELECT count(*) FROM pos_lines WHERE order_id IN (SELECT order_id FROM s)) AS lines,
  (SELECT count(*) FROM pos_payments WHERE order_id IN (SELECT order_id FROM s)) AS payments,
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(12,2)) FROM s) AS amount,
  (SELECT min(ordered_at) FROM s) AS first_at, (SELECT max(ordered_at) FROM s) AS last_at
"""


def preview_purge(spark: SparkSession, root: str, merchant_id: int | None = PURGE_MERCHANT,
                  since: int = PURGE_SINCE) -> DataFrame:
    """Rows per table that a purge by merchant and modification time would remove."""
    t = Tables(spark, root)
    return pr.preview_purge(t.pos_orders, t.pos_lines, t.pos_payments, merchant_id, since)


PURGE_ORDERS_SQL = f"""
SELECT order_id FROM pos_orders WHERE NOT (merchant_id = {PURGE_MERCHANT} AND last_mod >= {PURGE_SINCE})
"""


def purge_orders(spark: SparkSession, root: str, merchant_id: int | None = PURGE_MERCHANT,
                 since: int = PURGE_SINCE) -> DataFrame:
    """Remove selected orders with their lines and payments; writes the three tables and a change report."""
    t = Tables(spark, root)
    orders, lines, payments = pr.purge_orders(t.pos_orders, t.pos_lines, t.pos_payments, merchant_id, since)
    base = run_folder(spark, "purge_orders")
    kept = write_table(orders, f"{base}/orders")
    write_table(lines, f"{base}/lines")
    write_table(payments, f"{base}/payments")
    write_table(pr.preview_purge(t.pos_orders, t.pos_lines, t.pos_payments, merchant_id, since), f"{base}/report")
    return kept.select("order_id")


def purge_gateway_range(spark: SparkSession, root: str, serial: str = PURGE_SERIAL,
                        from_mod: int | None = None, to_mod: int | None = None) -> DataFrame:
    """Count and remove one serial's gateway events between optional inclusive last_mod bounds."""
    t = Tables(spark, root)

    def chosen(df: DataFrame):
        cond = F.col("serial") == serial
        if from_mod is not None:
            cond = cond & (F.col("last_mod") >= from_mod)
        if to_mod is not None:
            cond = cond & (F.col("last_mod") <= to_mod)
        return cond

    base = run_folder(spark, "purge_gateway_range")
    log, txns = t.gateway_log, t.gateway_txns
    write_table(log.where(~chosen(log)), f"{base}/gateway_log")
    write_table(txns.where(~chosen(txns)), f"{base}/gateway_txns")
    removed = log.where(chosen(log)).select(F.lit("gateway_log").alias("table_name")).unionByName(
        txns.where(chosen(txns)).select(F.lit("gateway_txns").alias("table_name"))
    )
    names = spark.createDataFrame([("gateway_log",), ("gateway_txns",)], "table_name string")
    counts = removed.groupBy("table_name").agg(F.count(F.lit(1)).alias("removed"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")
    )


PURGE_GATEWAY_RANGE_SQL = f"""
SELECT 'gateway_log' AS table_name, count(*) AS removed FROM gateway_log WHERE serial = '{PURGE_SERIAL}'
UNION ALL
SELECT 'gateway_txns', count(*) FROM gateway_txns WHERE serial = '{PURGE_SERIAL}'
"""


def purge_terminal(spark: SparkSession, root: str, terminal_ids: list[int] | None = None) -> DataFrame:
    """Remove a terminal's two logs, orders, lines and payments; returns rows removed per table.

    Pending online orders live in the orders table here (status 3), so they go
    with the terminal's orders. A log row belongs to the terminal that was last registered
    under its serial, so rows of a terminal that took over a serial stay.
    """
    t = Tables(spark, root)
    ids = [1] if terminal_ids is None else terminal_ids
    current = tn.attach_tenant(t.terminals.select("serial").distinct(), t.terminals)
    serials = current.where(F.col("terminal_id").isin(ids)).select("serial")
    base = run_folder(spark, "purge_terminal")
    parts = []
    for name, df in [("pos_log", t.pos_log), ("gateway_log", t.gateway_log)]:
        write_table(df.join(serials, "serial", "left_anti"), f"{base}/{name}")
        parts.append(df.join(serials, "serial", "left_semi").select(F.lit(name).alias("table_name")))
    for name, df in [("pos_orders", t.pos_orders), ("pos_lines", t.pos_lines), ("pos_payments", t.pos_payments)]:
        hit = F.col("terminal_id").isin(ids)
        write_table(df.where(~hit), f"{base}/{name}")
        parts.append(df.where(hit).select(F.lit(name).alias("table_name")))
    removed = parts[0]
    for p in parts[1:]:
        removed = removed.unionByName(p)
    return removed.groupBy("table_name").agg(F.count(F.lit(1)).alias("removed"))



def land_pos_log(spark: SparkSession, root: str) -> DataFrame:
    """Append register envelopes to a fresh copy of the raw log: quotes unescaped, each
    upload numbered after the log's highest arrival id in arrival order, written by
    arrival date. The envelopes are the stored log's uploads without their ids."""
    t = Tables(spark, root)
    envelopes = t.pos_log.select("serial", "content", "received_at")
    start = t.pos_log.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    rows = pd_.envelope_rows(envelopes)
    base = run_folder(spark, "land_pos_log")
    staged = write_table(ordering.range_chunks(rows, pd_.envelope_order()), f"{base}/ranges")
    landed = ordering.number_rows(staged, pd_.envelope_order()).select(
        (F.lit(start) + F.col("row_no")).alias("seq"), "serial", "content", "received_at", "arrival_date"
    )
    return write_table(landed, f"{base}/pos_log", ["arrival_date"])


def scan_log(spark: SparkSession, root: str, ids: tuple[int, int] | None = None, day: str | None = None,
             since: str | None = None, serials: list[str] | None = None, merchants: list[int] | None = None) -> DataFrame:
    """A replay slice of the register log (all of it by default) with merchant name
    and payload size; selections by arrival ids, day, start time, serials or merchants."""
    t = Tables(spark, root)
    s = None if serials is None else spark.createDataFrame([(x,) for x in serials], "serial string")
    m = None if merchants is None else spark.createDataFrame([(x,) for x in merchants], "merchant_id bigint")
    return read_scan_log(t.pos_log, t.terminals, t.accounts, ids, day, since, s, m).select(
        "seq", "serial", "received_at", "terminal_id", "merchant_id", "merchant_name", "payload_bytes"
    )


SCAN_LOG_SQL = """
WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY serial ORDER BY created_at DESC, terminal_id DESC) AS rn FROM terminals
)
SELECT l.seq, l.serial, l.received_at, c.terminal_id, c.merchant_id, a.company AS merchant_name,
       octet_length(encode(l.content)) AS payload_bytes
FROM pos_log l LEFT JOIN cur c ON c.serial = l.serial AND c.rn = 1
LEFT JOIN accounts a ON a.account_id = c.merchant_id
"""


def repair_worklist(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Orders named by a repair worklist CSV (``vendors_id, uuid, serial``), each with
    the stored order it resolves to (by merchant and lower-case UUID) or NULL."""
    t = Tables(spark, root)
    work = read_repair_worklist(spark, path).withColumn("_ou", F.lower("order_uuid"))
    o = t.pos_orders.where(F.length("order_uuid") > 0).select(
        "order_id", "merchant_id", "terminal_id", F.lower("order_uuid").alias("_ou")
    )
    return work.join(o, ["merchant_id", "_ou"], "left").drop("_ou")
