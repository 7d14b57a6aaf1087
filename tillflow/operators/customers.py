"""Customers, loyalty points, subscriptions and privacy jobs (masking, export, erasure)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.core import blank_to_null, ts_lit

CUSTOMER_COLUMNS = [
    "customer_id", "merchant_id", "first_name", "last_name", "phone", "email", "points", "status", "last_mod",
    "gdpr_consent", "marketing_consent", "consent_at",
]


def phone_digits(c: str = "phone") -> Column:
    """A phone's digits only; NULL when it has none."""
    return blank_to_null(F.regexp_replace(F.col(c), r"[^0-9]", ""))


def duplicate_customer_phones(customers: DataFrame) -> DataFrame:
    """Customers whose phone digits are held by another customer of the same merchant,
    with the group's smallest customer id as keeper."""
    c = customers.select("customer_id", "merchant_id", phone_digits().alias("digits")).where(F.col("digits").isNotNull())
    g = c.groupBy("merchant_id", "digits").agg(F.count(F.lit(1)).alias("_n"), F.min("customer_id").alias("keeper"))
    return c.join(g.where("_n > 1"), ["merchant_id", "digits"]).select("customer_id", "merchant_id", "digits", "keeper")


def mask(c: str, keep: int) -> Column:
    """Keep the first ``keep`` characters and star the rest, one star per character.

    Values no longer than ``keep`` and NULLs pass through unchanged.
    """
    v = F.col(c)
    n = F.length(v)
    return F.when(n > keep, F.concat(F.substring(v, 1, keep), F.repeat(F.lit("*"), n - keep))).otherwise(v)


def masked_customers(customers: DataFrame) -> DataFrame:
    """Customer list with email (3 kept), phone (4) and names (1) masked."""
    return customers.select(
        "customer_id",
        mask("first_name", 1).alias("first_name"),
        mask("last_name", 1).alias("last_name"),
        mask("phone", 4).alias("phone"),
        mask("email", 3).alias("email"),
    )


def consent_summary(customers: DataFrame) -> DataFrame:
    """Consent counts among active customers."""
    active = customers.where(F.lower(F.trim("status")) == "active")
    return active.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce("gdpr_consent", F.lit(False))).alias("gdpr"),
        F.count_if(F.coalesce("marketing_consent", F.lit(False))).alias("marketing"),
    )


def forget_customers(customers: DataFrame, requests: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Anonymise the requested customers (``requests``: customer_id); others are unchanged.

    Returns (customers, audit rows): two audit rows per forgotten customer, one
    for the profile and one for the contact fields. They name the erased fields
    that had a value, never the values.
    """
    req = requests.select("customer_id").distinct().withColumn("_forget", F.lit(True))
    j = customers.join(req, "customer_id", "left")
    f = F.coalesce("_forget", F.lit(False))
    out = j.select(
        "customer_id", "merchant_id",
        F.when(f, F.lit("Deleted")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(f, F.lit("User")).otherwise(F.col("last_name")).alias("last_name"),
        F.when(f, F.lit(None).cast("string")).otherwise(F.col("phone")).alias("phone"),
        F.when(f, F.lit(None).cast("string")).otherwise(F.col("email")).alias("email"),
        "points",
        F.when(f, F.lit("deleted")).otherwise(F.col("status")).alias("status"),
        "last_mod", "gdpr_consent", "marketing_consent", "consent_at",
    )
    forgotten = j.where(f)

    def erased(*fields: str) -> Column:
        held = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in fields]))
        return F.to_json(F.struct(held.alias("erased")))

    old, old_contact = erased("first_name", "last_name"), erased("phone", "email")
    audit = forgotten.select(
        F.lit("customer").alias("entity_type"), F.col("customer_id").cast("string").alias("entity_id"),
        F.lit("anonymize_profile").alias("action"), old.alias("old_values"),
        F.to_json(F.struct(F.lit("Deleted").alias("first_name"), F.lit("User").alias("last_name"),
                           F.lit("deleted").alias("status"))).alias("new_values"),
        ts_lit(now).alias("created_at"),
    ).unionByName(forgotten.select(
        F.lit("customer").alias("entity_type"), F.col("customer_id").cast("string").alias("entity_id"),
        F.lit("anonymize_contact").alias("action"), old_contact.alias("old_values"),
        F.lit("{}").alias("new_values"), ts_lit(now).alias("created_at"),
    ))
    return out, audit


def export_customer_data(customers: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per requested customer present, a JSON profile of its columns by name, NULLs
    omitted; times are written in UTC. ``requests`` None exports every customer."""
    c = customers if requests is None else customers.join(
        requests.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return c.select(
        "customer_id",
        F.to_json(F.struct(*CUSTOMER_COLUMNS), {"timeZone": "UTC", "ignoreNullFields": "true"}).alias("profile"),
    )


def loyalty_balances(customers: DataFrame, deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply point deltas (merchant_id, phone, delta) by merchant and phone digits.

    Deltas are summed per key before the join. Returns (balances of customers
    with a delta, rejected deltas whose customer is unknown). When a phone is
    shared inside a merchant, the smallest customer id receives the points.
    """
    d = deltas.select("merchant_id", phone_digits().alias("digits"), "delta").where(F.col("digits").isNotNull())
    summed = d.groupBy("merchant_id", "digits").agg(F.sum("delta").alias("delta"), F.count(F.lit(1)).alias("entries"))
    owner = (
        customers.select("customer_id", "merchant_id", phone_digits().alias("digits"), "points")
        .where(F.col("digits").isNotNull())
        .groupBy("merchant_id", "digits")
        .agg(F.min_by(F.struct("customer_id", "points"), F.col("customer_id")).alias("c"))
    )
    j = summed.join(owner, ["merchant_id", "digits"], "left")
    applied = j.where(F.col("c").isNotNull()).select(
        F.col("c.customer_id").alias("customer_id"), "merchant_id", "digits",
        F.col("c.points").alias("old_points"), F.col("delta").cast("bigint").alias("delta"),
        (F.col("c.points") + F.col("delta")).cast("bigint").alias("new_points"),
    )
    rejected = j.where(F.col("c").isNull()).select(
        "merchant_id", "digits", F.col("delta").cast("bigint").alias("delta"), "entries",
        F.lit("unknown_customer").alias("reason"),
    )
    return applied, rejected


def subscriptions_due(subscriptions: DataFrame, now: dt.datetime) -> DataFrame:
    """Active subscriptions whose next billing time lies within the next 24 hours, ends inclusive."""
    lo, hi = ts_lit(now), ts_lit(now + dt.timedelta(hours=24))
    return subscriptions.where(
        (F.lower(F.trim("status")) == "active") & F.col("next_billing_at").between(lo, hi)
    )


def subscription_summary(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Total and active subscription counts per customer, with summed active price
    (not normalised by billing cycle); customers without any get zeros."""
    active = F.lower(F.trim("status")) == "active"
    s = subscriptions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(active).alias("_active"),
        F.sum(F.when(active, F.col("price"))).alias("_price"),
    )
    return customers.select("customer_id", "merchant_id").join(s, "customer_id", "left").select(
        "customer_id", "merchant_id",
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("subscriptions"),
        F.coalesce("_active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("_price", F.lit(0)).cast("decimal(12,2)").alias("active_price"),
    )


def upsert_customers(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk insert and update of customers (same columns as the table).

    A change needs a phone and both names; one whose phone digits are held by
    another customer of the merchant is rejected. The newest change per
    customer id wins; of several customers that ask for one free phone, the one with
    the smallest id gets it. Returns (customers, rejected changes with a reason).
    """

    def blank(c: str) -> Column:
        return F.coalesce(F.length(F.trim(c)), F.lit(0)) == 0

    ch = changes.withColumn("_digits", phone_digits())
    bad = F.col("_digits").isNull() | blank("first_name") | blank("last_name")
    holders = customers.select(
        F.col("customer_id").alias("_holder"), "merchant_id", phone_digits().alias("_digits")
    ).where(F.col("_digits").isNotNull())
    clash = ch.join(holders, ["merchant_id", "_digits"], "left").where(
        F.col("_holder").isNotNull() & (F.col("_holder") != F.col("customer_id"))
    ).select("customer_id", "last_mod").distinct().withColumn("_clash", F.lit(True))
    ch = ch.join(clash, ["customer_id", "last_mod"], "left")
    reason = F.when(bad, "missing_field").when(F.coalesce("_clash", F.lit(False)), "phone_taken")
    ch = ch.withColumn("reason", reason)
    rejected = ch.where(F.col("reason").isNotNull()).select(*CUSTOMER_COLUMNS, "reason")
    good = ch.where(F.col("reason").isNull()).select(*CUSTOMER_COLUMNS, "_digits")
    w = Window.partitionBy("customer_id").orderBy(F.col("last_mod").desc(), F.xxhash64(*CUSTOMER_COLUMNS))
    newest = good.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    phone = ["merchant_id", "_digits"]
    newest = newest.join(newest.groupBy(*phone).agg(F.min("customer_id").alias("_keeper")), phone)
    second = newest.where(F.col("customer_id") != F.col("_keeper"))
    rejected = rejected.unionByName(second.select(*CUSTOMER_COLUMNS, F.lit("phone_taken").alias("reason")))
    newest = newest.where(F.col("customer_id") == F.col("_keeper")).select(*CUSTOMER_COLUMNS)
    merged = customers.select(*CUSTOMER_COLUMNS).join(newest.select("customer_id"), "customer_id", "left_anti").unionByName(newest)
    return merged, rejected
