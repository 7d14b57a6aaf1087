"""Structured Streaming jobs give the same tables as their batch definitions.

Each stream lands its input log by arrival month and consumes it in several
micro-batches; the maintained table must not depend on that batching.
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same
from tillflow.operators import pos_decode as pd_
from tillflow.plans import gateway as gw
from tillflow.plans import pos
from tillflow.plans import rollup as ru
from tillflow.plans import streams as sm
from tillflow.session import run_folder
from tillflow.sources.tables import Tables


@pytest.mark.parametrize("query, sql", [
    (sm.stream_gateway_dedup, gw.STREAM_GATEWAY_DEDUP_SQL),
    (sm.stream_daily_stats, ru.STREAM_DAILY_STATS_SQL),
    (sm.stream_chain_state, gw.STREAM_CHAIN_STATE_SQL),
    (sm.stream_upload_bursts, sm.STREAM_UPLOAD_BURSTS_SQL),
], ids=["gateway_dedup", "daily_stats", "chain_state", "upload_bursts"])
def test_stream_matches_sql(spark, small, query, sql):
    assert_same(query(spark, small), sql, small)


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_stream_pos_ingest_equals_batch_ingest(spark, small):
    streamed = sm.stream_pos_ingest(spark, small)
    _same_rows(streamed, _ingested_at_once(spark, small))


def _ingested_at_once(spark, root):
    t = Tables(spark, root)
    decoded = pd_.decode_pos_payloads(t.pos_log)
    return pos.merge_uploads(t, decoded, run_folder(spark, "at-once"))["payments"]


def test_a_log_in_more_files_is_not_read_in_more_batches(spark, small, tmp_path):
    log = Tables(spark, small).gateway_log
    few = sm.land_by_month(log.coalesce(1), str(tmp_path), "few")
    many = sm.land_by_month(log.repartition(8), str(tmp_path), "many")
    assert sm.files_per_batch(spark, few) == sm.MONTHS_PER_BATCH
    assert sm.files_per_batch(spark, many) > 4 * sm.MONTHS_PER_BATCH
