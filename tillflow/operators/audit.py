"""Change audit between two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row per key that was inserted, updated or deleted between ``before`` and
    ``after`` (same columns): the key, ``change`` and the old and new row as JSON.

    A full outer join on the key; columns compare NULL-safe, so a NULL that stays
    NULL is no change. Keys must be unique in each version.
    """
    cols = [c for c in before.columns if c not in key]
    b = before.select(*key, F.struct(*cols).alias("_old"), F.lit(True).alias("_in_b"))
    a = after.select(*key, F.struct(*cols).alias("_new"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full")
    same = reduce(lambda x, y: x & y, [F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in cols], F.lit(True))
    change = (
        F.when(F.col("_in_b").isNull(), "insert")
        .when(F.col("_in_a").isNull(), "delete")
        .when(~same, "update")
    )
    return j.select(
        *key, change.alias("change"),
        F.when(F.col("_in_b").isNotNull(), F.to_json("_old", {"timeZone": "UTC"})).alias("old_json"),
        F.when(F.col("_in_a").isNotNull(), F.to_json("_new", {"timeZone": "UTC"})).alias("new_json"),
    ).where(F.col("change").isNotNull())
