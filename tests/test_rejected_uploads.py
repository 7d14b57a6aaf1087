"""An upload that cannot be read is rejected alone, even if another one has its number."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillflow.operators import pos_decode as pd_
from tillflow.plans import pos, streams
from tillflow.session import run_folder
from tillflow.sources.tables import Tables


@pytest.fixture(scope="module")
def twins(spark, small, tmp_path_factory) -> str:
    """The small tables; every upload has a twin of its number that is cut off, made up for the test."""
    root = tmp_path_factory.mktemp("twins")
    for name in os.listdir(small):
        if name != "pos_log.parquet":
            os.symlink(f"{small}/{name}", root / name)
    log = spark.read.parquet(f"{small}/pos_log.parquet")
    log.unionByName(log.withColumn("content", F.lit('{"orders":[{"id":1}'))).write.parquet(f"{root}/pos_log.parquet")
    return str(root)


@pytest.fixture(scope="module")
def payments(spark, small):
    """The payments after all uploads of the small tables were merged."""
    t = Tables(spark, small)
    decoded = pd_.decode_pos_payloads(t.pos_log)
    return sorted(map(str, pos.merge_uploads(t, decoded, run_folder(spark, "expected"))["payments"].collect()))


def test_the_batch_job_merges_the_readable_uploads(spark, twins, payments):
    t = Tables(spark, twins)
    merged = pos.merge_uploads(t, pd_.decode_pos_payloads(t.pos_log), run_folder(spark, "twins"))["payments"]
    assert sorted(map(str, merged.collect())) == payments


def test_the_stream_merges_the_readable_uploads(spark, twins, payments):
    assert sorted(map(str, streams.stream_pos_ingest(spark, twins).collect())) == payments
