"""Request tables applied to stored tables: channel lists, order status changes and
customer lookups.

Each request used to be one call against the database; here a whole table of
requests is applied in one pass with joins, and every request gets an outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.customers import phone_digits
from tillflow.operators.tenants import attach_tenant

# Channel codes a terminal can be linked to, with their ids in the link table.
CHANNELS = [(1, "pos"), (2, "gateway")]


def channel_codes(spark) -> DataFrame:
    """The channel code table (channel_id, code)."""
    return spark.createDataFrame(CHANNELS, "channel_id int, code string")


def replace_terminal_channels(
    links: DataFrame, requests: DataFrame, channels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply requests ``(terminal_id, codes array<string>)``: a request with a non-empty
    code list replaces all links of its terminal with the known codes (compared
    trimmed, lower-case; blank codes ignored). Returns (links after the requests,
    unknown codes per terminal). When a terminal has several requests, they
    all apply as one list."""
    asked = (
        requests.where(F.size("codes") > 0)
        .select("terminal_id", F.explode("codes").alias("code"))
        .select("terminal_id", F.lower(F.trim("code")).alias("code"))
    )
    replaced = asked.select("terminal_id").distinct()
    named = asked.where(F.length("code") > 0)
    known = F.broadcast(channels.select("channel_id", F.lower(F.trim("code")).alias("code")))
    new_links = named.join(known, "code").select("terminal_id", "channel_id").distinct().withColumn(
        "linked_at", F.current_timestamp()
    )
    unknown = named.join(known, "code", "left_anti").groupBy("terminal_id").agg(
        F.array_sort(F.collect_set("code")).alias("unknown_codes")
    )
    kept = links.join(replaced, "terminal_id", "left_anti")
    return kept.unionByName(new_links.select(*links.columns)), unknown


def apply_order_status(
    orders: DataFrame, changes: DataFrame, terminals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply status changes ``(change_id, serial, order_ref, last_mod, new_status)``.

    A change names orders by the sending register's terminal and the device order
    number, and by ``last_mod`` too when it is given. When several changes hit one
    order, the one with the greatest change_id wins. Returns (orders after the
    changes, one outcome per change: ``updated`` with the number of orders,
    ``no_terminal`` or ``no_order``).
    """
    c = attach_tenant(changes, terminals).select("change_id", "terminal_id", "order_ref", "last_mod", "new_status")
    hit = c.where(F.col("terminal_id").isNotNull()).join(
        orders.select("order_id", "terminal_id", "order_ref", F.col("last_mod").alias("_olm")),
        ["terminal_id", "order_ref"],
    ).where(F.col("last_mod").isNull() | (F.col("last_mod") == F.col("_olm")))
    winner = hit.groupBy("order_id").agg(F.max_by("new_status", "change_id").alias("_status"))
    updated = orders.join(winner, "order_id", "left").select(
        *[F.coalesce(F.col("_status").cast("int"), F.col("status")).alias("status") if x == "status" else F.col(x)
          for x in orders.columns]
    )
    counts = hit.groupBy("change_id").agg(F.count(F.lit(1)).alias("_n"))
    outcome = c.join(counts, "change_id", "left").select(
        "change_id",
        F.when(F.col("terminal_id").isNull(), "no_terminal")
        .when(F.col("_n").isNull(), "no_order")
        .otherwise("updated").alias("outcome"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
    )
    return updated, outcome


def lookup_customers(requests: DataFrame, terminals: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve requests ``(request_id, serial, phone)`` to customers of the merchant that
    owns the sending terminal. With a phone, customers whose phone has the same
    digits; without one, all of that merchant's customers. Requests that find
    nothing keep one row with outcome ``no_terminal`` or ``not_found``."""
    r = attach_tenant(requests, terminals).select(
        "request_id", "serial", "phone", "merchant_id", phone_digits("phone").alias("_digits")
    )
    c = customers.select(
        "customer_id", F.col("merchant_id").alias("_m"), phone_digits("phone").alias("_cdigits"),
        "first_name", "last_name", F.col("phone").alias("customer_phone"), "email", "points", "status",
    )
    by_phone = r.where(F.col("_digits").isNotNull()).join(
        c, (F.col("merchant_id") == F.col("_m")) & (F.col("_digits") == F.col("_cdigits"))
    )
    by_merchant = r.where(F.col("_digits").isNull() & F.col("merchant_id").isNotNull()).join(
        c, F.col("merchant_id") == F.col("_m")
    )
    found = by_phone.unionByName(by_merchant)
    cols = ["customer_id", "first_name", "last_name", "customer_phone", "email", "points", "status"]
    found_rows = found.select("request_id", "serial", "merchant_id", F.lit("found").alias("outcome"), *cols)
    missing = r.join(found.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", "serial", "merchant_id",
        F.when(F.col("merchant_id").isNull(), "no_terminal").otherwise("not_found").alias("outcome"),
        *[F.lit(None).cast(c.schema[x].dataType).alias(x) for x in cols],
    )
    return found_rows.unionByName(missing)
