"""Completing uploads, clean-up jobs and reports, against row-by-row versions of the same rules."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators import accounting, pos_decode, pos_merge, upkeep
from tillflow.plans import gateway, pos, rollup
from tillflow.plans import upkeep as jobs
from tillflow.operators.rollup import REGISTRY_SCHEMA, ROLLUP_SCHEMA
from tillflow.sources.commits import PartitionedTables
from tillflow.sources.tables import TABLE_SCHEMAS, Tables


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def decoded(tables):
    return pos_decode.decode_pos_payloads(tables.pos_log).persist()


def test_replaced_lines_keep_their_groups_and_have_ids_of_their_own(spark, small):
    lines = pos.replace_order_lines(spark, small).persist()
    ids = [r.line_id for r in lines.select("line_id").collect()]
    assert len(ids) == len(set(ids))
    parents = lines.where("parent_line_id is null").select(F.col("line_id").alias("parent_line_id"), "order_id")
    orphans = lines.where("parent_line_id is not null").join(parents, ["parent_line_id", "order_id"], "left_anti")
    assert orphans.count() == 0
    assert lines.where("taxable is null or group_name is null or fee_rate is null").count() == 0
    # Uploads often leave the group out; then an item keeps the one it had in its order.
    held = Tables(spark, small).pos_lines.where("parent_line_id is null and group_name != '' and item_uuid is not null")
    named = held.select("order_id", F.lower("item_uuid").alias("item")).distinct()
    now = lines.where("parent_line_id is null").withColumn("item", F.lower("item_uuid")).join(named, ["order_id", "item"])
    assert now.count() > 0 and now.where("group_name = ''").count() == 0
    before = Tables(spark, small).pos_lines.select("order_id").distinct()
    assert before.join(lines, "order_id", "left_anti").count() == 0


def test_replaced_lines_keep_what_an_upload_leaves_out(spark):
    # Made-up lines: an upload with neither group nor rate, at the stored price and at another one.
    def line(item, price, **more):
        return {"line_id": len(item), "order_id": 1, "item_uuid": item, "price": Decimal(price), **more}

    stored = _rows(spark, "pos_lines", [
        line("A", "5.20", group_name="Food", fee_rate=Decimal("1.0400")),
        line("BB", "3.12", group_name="Drinks", fee_rate=Decimal("1.0400")),
        line("CCC", "9.00", group_name="Food", fee_rate=Decimal("0")),
    ])
    sent = [("a", "5.20", None, "0"), ("bb", "3.00", "", "0"), ("ccc", "9.00", "Sweets", "1.0300"), ("d", "1.00", None, "0")]
    fields = {f.name: f.dataType.simpleString() for f in stored.schema}
    rows = [(1, k + 1, k, item, Decimal(price), group, Decimal(rate), False) for k, (item, price, group, rate) in enumerate(sent)]
    new = spark.createDataFrame(
        rows, "order_id long, row_no long, line_pos int, item_uuid string, price decimal(12,2), group_name string,"
        "fee_rate decimal(5,4), is_modifier boolean")
    empty = {c: F.lit(None).cast(t) for c, t in fields.items() if c not in new.columns and not c.startswith(("line_id", "parent_line"))}
    flags = {"taxable": F.lit("true"), "deposit_taxable": F.lit("false"), "deposit_is_taxable": F.lit(False), "parent_pos": F.lit(0)}
    merged = pos_merge.replace_order_lines(stored, new.withColumns({**empty, **flags})).collect()
    assert {r.item_uuid: (r.group_name, str(r.fee_rate)) for r in merged} == {
        "a": ("Food", "1.0400"), "bb": ("Drinks", "0.0000"), "ccc": ("Sweets", "1.0300"), "d": ("", "0.0000")}


def test_upserted_orders_keep_every_stored_id(spark, odd):
    stored = Tables(spark, odd).pos_orders
    merged = pos.upsert_orders(spark, odd)
    assert stored.join(merged, "order_id", "left_anti").count() == 0
    assert merged.columns == ["order_id", *[c for c in merged.columns if c != "order_id"]]
    assert set(stored.columns) == set(merged.columns)
    assert merged.select("order_id").distinct().count() == merged.count()


def _rows(spark, name, rows):
    """Rows of a stored table from dicts; columns left out are null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_merged_payments_keep_stored_rows_and_link_new_ones(spark):
    # Made-up payments: two stored copies, one without any key, one that adopts its UUID.
    noon = datetime(2024, 5, 1, 12)
    stored = _rows(spark, "pos_payments", [
        {"payment_id": 1, "payment_uuid": "a", "order_uuid": "o", "last_mod": 10, "total": Decimal(5), "fee": Decimal(1)},
        {"payment_id": 2, "payment_uuid": "a", "order_uuid": "o", "last_mod": 20, "total": Decimal(6)},
        {"payment_id": 3, "total": Decimal(7)},
        {"payment_id": 4, "order_uuid": "p", "paid_at": noon, "last_mod": 5, "total": Decimal(8)},
    ])
    schema = ("seq long, pos int, payment_uuid string, order_uuid string, order_id long, paid_at timestamp, "
              "last_mod long, total decimal(12,2), fee decimal(12,2)")
    uploaded = spark.createDataFrame([
        (1, 0, "a", "o", 70, noon, 30, Decimal(9), Decimal(2)),
        (1, 1, "b", "p", 71, noon, 6, Decimal(8), None),
        (2, 0, None, None, 72, noon, 7, Decimal(3), None),
        (3, 0, None, None, 72, noon, 8, Decimal(4), None),
        (3, 1, None, None, 73, noon, 8, Decimal(4), None),
    ], schema)
    rest = {"tender": "string", "paid": "decimal(12,2)", "tip": "decimal(12,2)", "refund": "decimal(12,2)",
            "original_total": "decimal(12,2)", "tender_name": "string", "ref_number": "string", "approval_id": "string",
            "receipt_label": "string", "agent_id": "long", "merchant_id": "long", "terminal_id": "long"}
    uploaded = uploaded.withColumns({c: F.lit(None).cast(t) for c, t in rest.items()})
    merged = {r.payment_id: r for r in pos_merge.merge_payments(stored, uploaded).collect()}
    held = {k: (r.payment_uuid, r.order_id, r.total, r.fee) for k, r in merged.items() if k < 5}
    assert held == {1: ("a", 70, 9, 1), 2: ("a", None, 6, None), 3: (None, None, 7, None), 4: ("b", 71, 8, None)}
    assert sorted((r.order_id, r.total) for k, r in merged.items() if k > 4) == [(72, 4), (73, 4)]


def test_only_the_latest_copy_of_an_order_gets_a_receipt(spark):
    # Made-up copies of one order.
    order = {"order_uuid": "o", "ordered_at": datetime(2024, 5, 1), "tax": Decimal(1)}
    orders = _rows(spark, "pos_orders", [{"order_id": 1, "last_mod": 1, **order}, {"order_id": 2, "last_mod": 2, **order}])
    none = [_rows(spark, name, []) for name in ("pos_lines", "pos_payments")]
    lines = accounting.receipt_lines(orders, *none, "2024-01-01 00:00:00", "2025-01-01 00:00:00")
    assert [(r.order_id, r.kind) for r in lines.collect()] == [(2, "tax")]


def test_backfill_takes_lines_from_any_terminal(spark):
    # Made-up orders: one was last uploaded by a terminal that does not own it.
    orders = _rows(spark, "pos_orders", [{"order_id": 1, "order_uuid": "O", "terminal_id": 5}, {"order_id": 2, "order_uuid": "p"}])
    terminals = _rows(spark, "terminals", [{"terminal_id": 5, "serial": "own"}])
    lines = spark.createDataFrame(
        [(1, 0, "own", "o", 0), (2, 0, "other", "o", 0), (2, 0, "other", "o", 1)],
        "seq long, order_pos int, serial string, order_uuid string, line_pos int",
    )
    assert [r.seq for r in pos_merge.replacing_lines(orders, lines, terminals).collect()] == [1]
    filled = pos_merge.lines_filled(orders, pos_merge.replacing_lines(orders, lines, None))
    assert sorted(map(tuple, filled.collect())) == [(1, "fixed", 2, 2), (2, "missing", None, 0)]


def test_carts_go_once_paid(spark):
    pending = spark.createDataFrame(
        [(1, "A-1"), (2, "a-1"), (3, "b"), (4, None), (5, ""), (6, "a-1 ")], "pending_id long, order_uuid string"
    )
    paid = spark.createDataFrame([("a-1",), (None,), ("",), ("a-1",)], "order_uuid string")
    kept = upkeep.unpaid_carts(pending, paid)
    assert sorted(r.pending_id for r in kept.collect()) == [3, 4, 5, 6]
    assert upkeep.unpaid_carts(kept, paid).count() == 4


def test_purged_menus_take_groups_items_and_links(spark):
    parts = spark.createDataFrame(
        [(1, "menu", "M"), (2, "menu", "n"), (3, "group", "G"), (4, "group", "g"), (5, "group", "h"), (6, "menu", None)],
        "part_id long, kind string, part_uuid string",
    )
    links = spark.createDataFrame(
        [(1, "group", "g", "m"), (2, "group", "G", "N"), (3, "item", "I", "g"), (4, "item", "j", "h"),
         (5, "item", None, "g"), (6, "group", None, None), (7, "item", "x", "m")],
        "link_id long, kind string, child_uuid string, parent_uuid string",
    )
    catalog = spark.createDataFrame([(1, "i"), (2, "J"), (3, None), (4, "I")], "item_id long, item_uuid string")
    menus = spark.createDataFrame([("m",)], "uuid string")
    for keep, gone in ((True, [3, 4]), (False, [1, 3, 4])):
        removed = upkeep.menu_removals(parts, links, catalog, menus, keep)
        ids = {name: sorted(r[0] for r in rows.collect()) for name, rows in removed.items()}
        assert ids == {"menu_parts": gone, "menu_links": [1, 3, 5], "catalog": [1, 4]}


def test_items_bought_together_counts_each_order_once(spark):
    bought = {1: "aab", 2: "abc", 3: "c", 4: "ba", 5: "ac"}
    rows = [(7, o, None, item) for o, items in bought.items() for item in items] + [(7, 3, 1, "b"), (8, 6, None, "a")]
    lines = spark.createDataFrame(rows, "merchant_id long, order_id long, parent_line_id long, description string")
    paid = spark.createDataFrame([(o,) for o in (1, 2, 3, 4, 6)], "order_id long")
    kept = [set(bought[o]) for o in (1, 2, 3, 4)]
    single = Counter(i for s in kept for i in s)
    pairs = Counter(p for s in kept for p in combinations(sorted(s), 2))
    want = {(7, a, b, n, single[a], single[b], n * 4 / (single[a] * single[b])) for (a, b), n in pairs.items()}
    assert {tuple(r) for r in upkeep.items_bought_together(lines, paid).collect()} == want


def test_sensitive_access_is_newest_first(spark, odd):
    found = jobs.sensitive_access_log(spark, odd).collect()
    times = [r.created_at for r in found]
    assert found and times == sorted(times, reverse=True)


def stored_days(base):
    return {p.name.removeprefix("_part=") for p in base.glob("rollup/*/_part=*")}


def test_a_new_rollup_replaces_the_last_one_by_day(spark, small, tmp_path):
    base = tmp_path / "rollup"
    first = rollup.daily_merchant_stats(spark, small, base=str(base))
    assert stored_days(base) == {str(r.day) for r in first.select("day").distinct().collect()}
    second = rollup.daily_merchant_stats(spark, small, today="2025-01-31", base=str(base))
    held = PartitionedTables(spark, str(base)).read("rollup", ROLLUP_SCHEMA)
    assert held.count() == second.count() < first.count()


def test_a_refresh_touches_the_named_days_only(spark, small, tmp_path):
    base = str(tmp_path / "rollup")
    whole = rollup.daily_merchant_stats(spark, small, base=base)
    rows = sorted(map(tuple, whole.collect()))
    before = PartitionedTables(spark, base).state["tables"]["rollup"]
    first, last = min(before), max(before)
    # A day without transactions is stored with a made-up row, which the refresh has to drop.
    spoiled = PartitionedTables(spark, base)
    spoiled.replace("rollup", whole.limit(1).withColumn("day", F.lit("2031-01-01").cast("date")), "day", ["2031-01-01"])
    spoiled.commit()
    for days in ([last, "2031-01-01"], [first]):
        fresh = rollup.refresh_daily_stats(spark, small, days=days, base=base)
        assert {str(r.day) for r in fresh.collect()} == {days[0]}
    stored = PartitionedTables(spark, base)
    assert sorted(map(tuple, stored.read("rollup", ROLLUP_SCHEMA).collect())) == rows
    after = stored.state["tables"]["rollup"]
    assert {d for d in before if before[d] != after[d]} == {first, last}
    # The refresh of an old day does not take the merchants' last days back.
    registry = stored.read("registry", REGISTRY_SCHEMA)
    assert sorted(map(tuple, registry.collect()), key=str) == sorted(
        map(tuple, rollup.merchant_registry(spark, small).collect()), key=str)


def test_top_merchants_from_stored_and_live_days_agree(spark, small, tmp_path):
    rollup.daily_merchant_stats(spark, small, base=str(tmp_path))
    stored = rollup.top_merchants_hybrid(spark, small, base=str(tmp_path), from_day="2024-03-01").collect()
    assert stored == rollup.top_merchants_hybrid(spark, small, from_day="2024-03-01").collect()


def test_quarantine_holds_exactly_the_events_left_out(spark, odd, tmp_path):
    gateway.ingest_gateway_events(spark, odd, str(tmp_path / "run"))
    tables = Tables(spark, odd)
    serials = {r.serial for r in tables.terminals.collect()}
    left_out = set()
    for r in tables.gateway_log.collect():
        try:
            known = isinstance(json.loads(r.content), dict) and r.serial in serials
        except ValueError:
            known = False
        if not known:
            left_out.add(r.seq)
    held = spark.read.parquet(str(tmp_path / "run" / "quarantine")).collect()
    assert len(held) == len(left_out) > 0 and {r.seq for r in held} == left_out
    assert all(r.reason in ("invalid_json", "not_object", "unknown_terminal") for r in held)
