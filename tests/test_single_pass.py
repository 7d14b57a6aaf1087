"""Jobs over a log read and parse it once, and a page of a stored listing reads only its ranges."""

from __future__ import annotations

import re

import pytest

from tillflow.operators import pos_decode as pd_
from tillflow.operators.accounting import receipt_lines
from tillflow.operators.pos_merge import replacing_lines
from tillflow.plans import gateway, pos, streams
from tillflow.session import tasks_for
from tillflow.sources.commits import PartitionedTables
from tillflow.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_and_modifiers_come_from_one_scan(spark, small):
    assert plan_of(pos.extract_order_lines(spark, small)).count("FileScan") == 1


@pytest.mark.parametrize(
    "extract", [pd_.extract_orders, pd_.extract_payments, pd_.extract_itemdata, pd_.extract_order_lines]
)
def test_no_filter_parses_uploads_once_more(spark, small, extract):
    plan = plan_of(extract(pd_.decode_pos_payloads(Tables(spark, small).pos_log)))
    assert not re.search(r"Filter .*(from_json|parseJson)", plan)


def test_uploads_that_do_not_parse_have_no_elements(spark):
    # Made up for the test: one upload with an empty and a missing section, and one cut off in the middle.
    sent = [(1, "A", '{"termId":"A","orders":[{"id":1},null],"payments":[]}'), (2, "A", '{"orders":[{"id":1}')]
    log = spark.createDataFrame(sent, "seq bigint, serial string, content string").selectExpr(
        "*", "timestamp_seconds(0) AS received_at"
    )
    decoded = pd_.decode_pos_payloads(log)
    assert [r["ok"] for r in decoded.orderBy("seq").collect()] == [True, False]
    found = pd_.extract_orders(decoded).select("seq", "pos", "order_ref").orderBy("pos").collect()
    assert [tuple(r) for r in found] == [(1, 0, 1), (1, 1, None)]
    assert pd_.extract_payments(decoded).count() == pd_.extract_itemdata(decoded).count() == 0


def test_the_upload_summary_and_its_quarantine_share_one_parse(spark, small):
    assert "from_json" not in plan_of(pos.decode_pos_payloads(spark, small))


def test_rejection_reasons_do_not_drop_uploads(spark, small):
    t = Tables(spark, small)
    judged = pd_.with_rejection(pd_.decode_pos_payloads(t.pos_log), t.terminals)
    assert judged.count() == t.pos_log.count()


@pytest.mark.parametrize("page", [1, 3, 10_000])
def test_a_page_equals_its_part_of_the_whole_listing(spark, small, tmp_path, page):
    base = str(tmp_path / "log")
    whole = gateway.page_terminal_log(spark, small, page_size=20, base=base)
    one = gateway.page_terminal_log(spark, small, page_size=20, page=page, base=base)
    expected = sorted(map(tuple, whole.where(f"page = {page}").collect()))
    assert sorted(map(tuple, one.collect())) == expected
    assert len(expected) == (20 if page < 10_000 else 0)


def test_a_page_reads_only_the_ranges_that_hold_it(spark, small, tmp_path):
    base = str(tmp_path / "log")
    everything = gateway.page_terminal_log(spark, small, page_size=20, base=base).count()
    # The stored ranges serve further pages, so the tables are not needed any more.
    one = gateway.page_terminal_log(spark, "no tables here", page_size=20, page=2, base=base)
    assert one.count() == 20 < everything
    assert re.search(r"PartitionFilters: \[[^\]]*_chunk#\d+ (IN|=)", plan_of(one))


def test_discounts_and_fees_are_summed_in_tasks_of_bounded_size(spark, small):
    t = Tables(spark, small)
    lines = receipt_lines(t.pos_orders, t.pos_lines, t.pos_payments, "2024-01-01", "2026-01-01")
    # Partitions of a given number are not merged, however well their rows compress.
    assert plan_of(lines).count("REPARTITION_BY_NUM") >= 4


def test_modifiers_meet_their_parents_in_tasks_of_bounded_size(spark, small):
    t = Tables(spark, small)
    plan = plan_of(receipt_lines(t.pos_orders, t.pos_lines, t.pos_payments, "2024-01-01", "2026-01-01"))
    assert set(re.findall(r"hashpartitioning\(parent_line_id#\d+L, \d+\), (\w+)", plan)) == {"REPARTITION_BY_NUM"}


def test_more_rows_get_more_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10)) == cores
    assert tasks_for(spark.range(100 * cores), rows=10) > 10 * cores


def test_lines_are_reduced_to_their_last_upload_before_they_meet_orders(spark, small):
    t = Tables(spark, small)
    lines = pd_.extract_order_lines(pd_.decode_pos_payloads(t.pos_log), with_order_uuid=True)
    plan = replacing_lines(t.pos_orders, lines, t.terminals)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[_ou#\d+, serial#\d+\]", plan)


def test_payments_are_replayed_without_parsing_lines(spark, small, monkeypatch):
    written, write = [], pos.write_table
    monkeypatch.setattr(pos, "write_table", lambda df, path: written.extend(df.columns) or write(df, path))
    pos.reconcile_payments(spark, small)
    assert "payments" in written and "items" not in written


def test_stored_days_are_shuffled_once_to_be_merged_and_written(spark, small, monkeypatch):
    plans, write = [], PartitionedTables._write

    def watched(tables, table, rows, part):
        if table == "txns":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(tables, table, rows, part)

    monkeypatch.setattr(PartitionedTables, "_write", watched)
    streams.stream_backfill(spark, small)
    shuffles = [re.findall(r"hashpartitioning\((\w+)#", p) for p in plans]
    assert len(shuffles) > 1 and all(keys == ["_part"] for keys in shuffles)
