"""Typed scans of the operational tables.

Every table is read with an explicit schema, so a file written with a wider or
drifting schema is projected onto the columns the jobs rely on, and Parquet
column pruning and filter pushdown apply to each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.tenants import attach_tenant


def _schema(spec: str) -> str:
    return spec


# Column types of each table, as DDL text (parsed by the reader, so importing
# this module needs no Spark session).
TABLE_SCHEMAS: dict[str, str] = {
    "pos_log": _schema("seq bigint, serial string, content string, received_at timestamp"),
    "gateway_log": _schema(
        "seq bigint, serial string, content string, last_mod bigint, received_at timestamp"
    ),
    "gateway_txns": _schema(
        "seq bigint, serial string, last_mod bigint, order_label string, trans_id string, "
        "original_trans_id string, trans_date string, trans_type string, command string, "
        "status string, amount decimal(12,2), requested_amount decimal(12,2), "
        "subtotal decimal(12,2), tax decimal(12,2), fee decimal(12,2), tip decimal(12,2)"
    ),
    "pos_orders": _schema(
        "order_id bigint, order_uuid string, order_ref bigint, agent_id bigint, "
        "merchant_id bigint, terminal_id bigint, last_mod bigint, ordered_at timestamp, "
        "status int, order_type string, delivery_type int, online_order_ref string, "
        "store_uuid string, secondary_taxes string, subtotal decimal(12,2), tax decimal(12,2), "
        "total decimal(12,2), tip decimal(12,2), fee decimal(12,2), delivery_fee decimal(12,2)"
    ),
    "pos_lines": _schema(
        "line_id bigint, parent_line_id bigint, order_id bigint, order_uuid string, "
        "agent_id bigint, merchant_id bigint, terminal_id bigint, item_uuid string, "
        "description string, group_name string, notes string, qty int, taxable boolean, "
        "deposit_taxable boolean, fee_rate decimal(5,4), added_at timestamp, "
        "price decimal(12,2), cost decimal(12,2), discount decimal(12,2), "
        "item_discount decimal(12,2), deposit decimal(12,2)"
    ),
    "pos_payments": _schema(
        "payment_id bigint, payment_uuid string, order_id bigint, order_uuid string, "
        "agent_id bigint, merchant_id bigint, terminal_id bigint, receipt_label string, "
        "ref_number string, approval_id string, paid_at timestamp, last_mod bigint, "
        "tender_code string, tender_name string, total decimal(12,2), paid decimal(12,2), "
        "tip decimal(12,2), fee decimal(12,2), refund decimal(12,2), "
        "original_total decimal(12,2)"
    ),
    "accounts": _schema(
        "account_id bigint, parent_id bigint, role string, company string, first_name string, "
        "last_name string, email string, created_at timestamp"
    ),
    "terminals": _schema(
        "terminal_id bigint, merchant_id bigint, agent_id bigint, serial string, "
        "description string, online_store_name string, store_uuid string, blocked boolean, "
        "created_at timestamp"
    ),
    "terminal_channels": _schema("terminal_id bigint, channel_id int, linked_at timestamp"),
    "catalog": _schema(
        "item_id bigint, item_uuid string, merchant_id bigint, terminal_id bigint, sku string, "
        "upc string, description string, group_name string, price_cents bigint, on_hand int, "
        "deposit_json string, active boolean, last_mod bigint"
    ),
    "stock_moves": _schema(
        "move_id bigint, merchant_id bigint, sku string, upc string, item_name string, "
        "quantity int, reason string, entered_at timestamp"
    ),
    "customers": _schema(
        "customer_id bigint, merchant_id bigint, first_name string, last_name string, "
        "phone string, email string, points int, status string, last_mod bigint, "
        "gdpr_consent boolean, marketing_consent boolean, consent_at timestamp"
    ),
    "pending_orders": _schema(
        "pending_id bigint, order_uuid string, merchant_id bigint, serial string, status string, last_mod bigint"
    ),
    "menu_parts": _schema(
        "part_id bigint, kind string, part_uuid string, merchant_id bigint, group_no int, name string, "
        "last_mod bigint"
    ),
    "menu_links": _schema(
        "link_id bigint, kind string, child_uuid string, parent_uuid string, last_mod bigint"
    ),
    "audit_log": _schema(
        "audit_id bigint, entity_type string, entity_id string, user_id string, action string, "
        "old_values string, new_values string, ip_address string, created_at timestamp"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one operational table stored as Parquet under ``root``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).pos_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def scan_log(
    log: DataFrame,
    terminals: DataFrame,
    accounts: DataFrame,
    ids: tuple[int, int] | None = None,
    day: str | None = None,
    since: str | None = None,
    serials: DataFrame | None = None,
    merchants: DataFrame | None = None,
) -> DataFrame:
    """A replay slice of a raw log with its merchant's name and the payload size.

    Selections combine: an inclusive arrival-id range, one arrival day (UTC) or an
    open-ended start time, a table of serials (column ``serial``) and a table of
    merchant ids (column ``merchant_id``). Id and time bounds are plain column
    predicates, so they reach the Parquet scan; the lists are semi joins.
    """
    s = log
    if ids is not None:
        s = s.where(F.col("seq").between(ids[0], ids[1]))
    if day is not None:
        s = s.where((F.col("received_at") >= F.lit(day).cast("timestamp"))
                    & (F.col("received_at") < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")))
    if since is not None:
        s = s.where(F.col("received_at") >= F.lit(since).cast("timestamp"))
    if serials is not None:
        s = s.join(serials.select("serial").distinct(), "serial", "left_semi")
    s = attach_tenant(s, terminals)
    if merchants is not None:
        s = s.join(merchants.select("merchant_id").distinct(), "merchant_id", "left_semi")
    names = accounts.select(F.col("account_id").alias("merchant_id"), F.col("company").alias("merchant_name"))
    return s.join(names, "merchant_id", "left").withColumn("payload_bytes", F.octet_length("content"))


def read_repair_worklist(spark: SparkSession, path: str) -> DataFrame:
    """A repair worklist: quoted CSV with header ``vendors_id, uuid, serial``.

    Fields are trimmed; rows with a blank field or the literal ``NULL`` as UUID are
    dropped. Returns ``merchant_id bigint, order_uuid string, serial string``.
    """
    raw = spark.read.option("header", True).option("escape", '"').schema(
        "vendors_id string, uuid string, serial string"
    ).csv(path)
    t = raw.select(
        F.trim("vendors_id").alias("merchant_id"), F.trim("uuid").alias("order_uuid"), F.trim("serial").alias("serial")
    )
    keep = (
        (F.length("merchant_id") > 0) & (F.length("order_uuid") > 0) & (F.length("serial") > 0)
        & (F.upper("order_uuid") != "NULL")
    )
    return t.where(keep).select(F.col("merchant_id").try_cast("bigint").alias("merchant_id"), "order_uuid", "serial") \
        .where(F.col("merchant_id").isNotNull())
