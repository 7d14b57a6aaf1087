"""Jobs that store new orders and payments serve logs whose upload numbers are very large."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillflow.functions.core import derived_id
from tillflow.operators import pos_decode as pd_
from tillflow.operators import pos_merge as pm
from tillflow.plans import pos, streams
from tillflow.sources.tables import Tables

FAR = 10**15


@pytest.fixture(scope="module")
def far(spark, small, tmp_path_factory) -> str:
    """The small tables with upload numbers that start after ``FAR``."""
    root = tmp_path_factory.mktemp("far")
    for name in os.listdir(small):
        if name != "pos_log.parquet":
            os.symlink(f"{small}/{name}", root / name)
    log = spark.read.parquet(f"{small}/pos_log.parquet")
    log.withColumn("seq", F.col("seq") + FAR).write.parquet(f"{root}/pos_log.parquet")
    return str(root)


def but(df, *left_out: str) -> list[str]:
    """The rows of ``df`` without the columns ``left_out``, in a fixed order."""
    return sorted(map(str, df.drop(*left_out).collect()))


def test_ids_of_elements_never_meet(spark):
    uploads = [1, 2**42 - 1, 2**42, 2**42 + 1, 2**43, FAR, FAR + 1]
    rows = spark.createDataFrame([(u, p) for u in uploads for p in range(50)], "upload bigint, position int")
    ids = [r[0] for r in rows.select(derived_id("upload", "position")).collect()]
    assert len(set(ids)) == len(ids) and all(i < 0 or i > 2**62 for i in ids)


def test_payments_are_merged(spark, small, far):
    merged = pos.ingest_payments(spark, far)
    assert merged.select("payment_id").distinct().count() == merged.count()
    assert but(merged, "payment_id") == but(pos.ingest_payments(spark, small), "payment_id")


def test_orders_are_merged(spark, small, far):
    merged = pos.upsert_orders(spark, far)
    assert merged.select("order_id").distinct().count() == merged.count()
    assert but(merged, "order_id") == but(pos.upsert_orders(spark, small), "order_id")


def test_missing_orders_are_created(spark, small, far):
    t = Tables(spark, small)
    sent = pd_.extract_orders(pd_.decode_pos_payloads(t.pos_log), with_line_flag=True)
    expected = but(pm.reconcile_orders(t.pos_orders, sent), "seq", "lines_from")
    assert but(pos.reconcile_orders(spark, far), "seq", "lines_from") == expected


def test_payments_are_replayed(spark, small, far):
    t = Tables(spark, small)
    sent = pd_.extract_payments(pd_.decode_pos_payloads(t.pos_log))
    expected = but(pm.reconcile_payments(sent, t.pos_payments, t.pos_orders), "seq")
    assert but(pos.reconcile_payments(spark, far), "seq") == expected


@pytest.fixture(scope="module")
def written(spark, far) -> dict[str, int]:
    """The number of rows of each table that the whole register job writes."""
    return {r["table_name"]: r["rows"] for r in pos.ingest_pos_uploads(spark, far).collect()}


def test_the_whole_register_job_keeps_what_is_stored(spark, small, written):
    t = Tables(spark, small)
    assert written["orders"] >= t.pos_orders.count() and written["payments"] >= t.pos_payments.count()


def test_arriving_uploads_are_merged_as_in_one_go(spark, far, written):
    ids = streams.stream_pos_ingest(spark, far).select("payment_id")
    assert ids.count() == ids.distinct().count() == written["payments"]
