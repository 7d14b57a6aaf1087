"""Merchant reports against SQL, built rows and the reports they summarise."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from tillflow.plans import pos


def test_exported_parts_join_to_one_csv(spark, small, tmp_path):
    path = tmp_path / "csv"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several parts of few rows
    try:
        rows = pos.export_payments_csv(spark, small, path=str(path)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    text = "".join(part.read_text() for part in sorted(path.glob("part-*")))
    table = list(csv.DictReader(io.StringIO(text)))
    assert len(list(path.glob("part-*"))) > 1 and text.count("orderId") == 1
    assert [tuple(r.values()) for r in table] == [tuple("" if v is None else str(v) for v in r) for r in rows]
