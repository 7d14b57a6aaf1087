"""The tenant tree and terminal channels: who owns a serial, which merchants are card-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.core import blank_to_null
from tillflow.session import broadcast_small

POS_CHANNEL = 1
GATEWAY_CHANNEL = 2


def gateway_only_merchants(terminals: DataFrame, links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merchants with a gateway-linked terminal and no register-linked terminal.

    One row per merchant_id with ``business`` = the account's company. Duplicate
    links change nothing: the channel flags are aggregated per merchant.
    """
    per_merchant = (
        terminals.select("terminal_id", "merchant_id")
        .join(links.select("terminal_id", "channel_id"), "terminal_id")
        .groupBy("merchant_id")
        .agg(
            F.bool_or(F.col("channel_id") == GATEWAY_CHANNEL).alias("has_gateway"),
            F.bool_or(F.col("channel_id") == POS_CHANNEL).alias("has_pos"),
        )
        .where(F.col("has_gateway") & ~F.col("has_pos"))
        .select("merchant_id")
    )
    companies = accounts.select(F.col("account_id").alias("merchant_id"), F.col("company").alias("business"))
    return per_merchant.join(companies, "merchant_id", "left")


def merchant_serials(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct (serial, merchant_id, business) pairs for the given merchants' terminals.

    A re-registered serial can belong to several merchants; each pair appears once.
    """
    return (
        terminals.select("serial", "merchant_id")
        .join(merchants.select("merchant_id", "business"), "merchant_id")
        .dropDuplicates(["serial", "merchant_id"])
    )


def attach_tenant(df: DataFrame, terminals: DataFrame, serial_col: str = "serial") -> DataFrame:
    """Resolve each row's serial to terminal, merchant and agent ids.

    When several terminal rows share a serial the newest registration wins
    (latest created_at, ties greatest terminal_id). Unknown serials get NULL ids.
    """
    w = Window.partitionBy("serial").orderBy(F.col("created_at").desc(), F.col("terminal_id").desc())
    current = (
        terminals.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            F.col("serial").alias("_tenant_serial"),
            "terminal_id",
            "merchant_id",
            "agent_id",
        )
    )
    return df.join(
        broadcast_small(current), F.col(serial_col) == F.col("_tenant_serial"), "left"
    ).drop("_tenant_serial")


def account_directory(accounts: DataFrame, role: str | None = None) -> DataFrame:
    """Accounts with a normalised role, full name and the parent account's company."""
    parents = accounts.select(
        F.col("account_id").alias("_parent_id"), F.col("company").alias("parent_company")
    )
    out = (
        accounts.withColumn("role_norm", F.lower(F.trim("role")))
        .withColumn("full_name", F.concat_ws(" ", "first_name", "last_name"))
        .join(parents, F.col("parent_id") == F.col("_parent_id"), "left")
    )
    if role is not None:
        out = out.where(F.col("role_norm") == role.strip().lower())
    return out.select("account_id", "role_norm", "full_name", "parent_company")


def terminal_channel_lists(terminals: DataFrame, links: DataFrame) -> DataFrame:
    """Sorted distinct channels per terminal (empty when none) and per merchant."""
    per_terminal = links.groupBy("terminal_id").agg(
        F.array_sort(F.collect_set("channel_id")).alias("channels")
    )
    per_merchant = (
        terminals.select("terminal_id", "merchant_id")
        .join(links.select("terminal_id", "channel_id"), "terminal_id")
        .groupBy("merchant_id")
        .agg(F.array_sort(F.collect_set("channel_id")).alias("merchant_channels"))
    )
    empty = F.array().cast("array<int>")
    return (
        terminals.select("terminal_id", "merchant_id")
        .join(per_terminal, "terminal_id", "left")
        .join(per_merchant, "merchant_id", "left")
        .select(
            "terminal_id",
            "merchant_id",
            F.coalesce("channels", empty).alias("channels"),
            F.coalesce("merchant_channels", empty).alias("merchant_channels"),
        )
    )


def infer_terminal_channels(
    terminals: DataFrame, links: DataFrame, pos_log: DataFrame, gateway_log: DataFrame
) -> DataFrame:
    """Links to add: channel 1 for terminals whose serial sent register uploads,
    channel 2 for those whose serial sent card events, unless already linked."""
    seen = (
        pos_log.select("serial").distinct().withColumn("channel_id", F.lit(POS_CHANNEL))
        .unionByName(
            gateway_log.select("serial").distinct().withColumn("channel_id", F.lit(GATEWAY_CHANNEL))
        )
    )
    needed = terminals.select("terminal_id", "serial").join(seen, "serial").select(
        "terminal_id", F.col("channel_id").cast("int").alias("channel_id")
    )
    return needed.join(links.select("terminal_id", "channel_id"), ["terminal_id", "channel_id"], "left_anti").distinct()


def upload_counts(pos_log: DataFrame, terminals: DataFrame) -> DataFrame:
    """Register uploads per registered serial (exact match); unregistered serials are left out."""
    registered = terminals.select("serial").distinct()
    return (
        pos_log.groupBy("serial").agg(F.count(F.lit(1)).alias("uploads"))
        .join(registered, "serial", "left_semi")
    )


def physical_terminals(terminals: DataFrame, excluded_merchants: list[int] | None = None) -> DataFrame:
    """Card terminals in a store: no online store name. Some merchants may be excluded."""
    out = terminals.where(blank_to_null(F.trim("online_store_name")).isNull())
    if excluded_merchants:
        out = out.where(~F.col("merchant_id").isin(list(excluded_merchants)))
    return out


def merchants_for_serials(serials: DataFrame, terminals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that own a terminal registered under any serial of ``serials``
    (column ``serial``; compared trimmed and upper-case, as devices report it)."""
    wanted = serials.select(F.upper(F.trim("serial")).alias("_s")).distinct()
    owners = (
        terminals.select("merchant_id", F.upper(F.trim("serial")).alias("_s"))
        .join(wanted, "_s", "left_semi")
        .select(F.col("merchant_id").alias("account_id"))
        .distinct()
    )
    return accounts.join(owners, "account_id", "left_semi")
