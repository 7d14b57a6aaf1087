"""Operators checked on small rows built here, against results worked out by hand
or by a brute-force pass in plain Python. All names, phones and amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillflow.functions import core
from tillflow.operators import accounting as ac
from tillflow.operators import customers as cu
from tillflow.operators import pos_merge as pm
from tillflow.operators import tenants as tn
from tillflow.sources.sinks import publish_snapshot, read_snapshot
from tillflow.sources.tables import TABLE_SCHEMAS

PAY_STORED = TABLE_SCHEMAS["pos_payments"]
PAY_IN = (
    "payment_uuid string, order_uuid string, paid_at timestamp, last_mod bigint, total decimal(12,2), "
    "paid decimal(12,2), tip decimal(12,2), refund decimal(12,2), fee decimal(12,2), approval_id string, "
    "original_total decimal(12,2), tender string, ref_number string, seq bigint, pos int"
)
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _stored_payment(pid, puuid, ouuid, last_mod, total, fee, approval, paid_at=T0):
    return (pid, puuid, 1, ouuid, 1, 2, 3, "R1", "CASH", approval, paid_at, last_mod, "CASH", "Cash",
            D(total), D(total), D("0"), D(fee), D("0"), D(total))


def _incoming_payment(puuid, ouuid, last_mod, total, fee, approval, seq, paid_at=T0):
    return (puuid, ouuid, paid_at, last_mod, D(total), D(total), D("0"), D("0"), D(fee), approval,
            D(total), "CARD", "CARD", seq, 0)


def test_upsert_payments_newest_wins_and_first_values_stay(spark):
    stored = spark.createDataFrame([
        _stored_payment(1, "p-1", "o-1", 100, "10.00", "0.30", "A1"),
        _stored_payment(2, None, "o-2", 100, "5.00", "0.10", "A2"),   # UUID-less: adopts p-2
        _stored_payment(3, "p-3", "o-3", 300, "7.00", "0.20", "A3"),  # newer than the upload
    ], PAY_STORED)
    incoming = spark.createDataFrame([
        _incoming_payment("p-1", "o-1", 200, "12.00", "0.99", "B1", 1),
        _incoming_payment("p-1", "o-1", 150, "11.00", "0.98", "C1", 2),
        _incoming_payment("p-2", "o-2", 100, "6.00", "0.50", "B2", 3),  # tie: stored wins
        _incoming_payment("p-3", "o-3", 200, "8.00", "0.70", "B3", 4),
        _incoming_payment("p-4", "o-4", 50, "3.00", "0.05", "B4", 5),   # new payment
    ], PAY_IN)
    got = {r.payment_uuid: r for r in pm.upsert_payments(stored, incoming).collect()}
    assert sorted(got) == ["p-1", "p-2", "p-3", "p-4"]
    assert (got["p-1"].total, got["p-1"].last_mod, got["p-1"].fee, got["p-1"].approval_id) == (
        D("12.00"), 200, D("0.30"), "A1")
    assert (got["p-2"].total, got["p-2"].fee) == (D("5.00"), D("0.10"))
    assert (got["p-3"].total, got["p-3"].last_mod) == (D("7.00"), 300)
    assert (got["p-4"].total, got["p-4"].fee, got["p-4"].approval_id) == (D("3.00"), D("0.05"), "B4")


def test_terminal_channel_lists_matches_brute_force(spark, small):
    terminals = spark.read.parquet(f"{small}/terminals.parquet")
    links = spark.read.parquet(f"{small}/terminal_channels.parquet")
    got = {r.terminal_id: (r.merchant_id, list(r.channels), list(r.merchant_channels))
           for r in tn.terminal_channel_lists(terminals, links).collect()}
    t_rows = terminals.select("terminal_id", "merchant_id").collect()
    l_rows = links.select("terminal_id", "channel_id").collect()
    per_t: dict[int, set] = {}
    for r in l_rows:
        per_t.setdefault(r.terminal_id, set()).add(r.channel_id)
    per_m: dict[int, set] = {}
    for r in t_rows:
        per_m.setdefault(r.merchant_id, set()).update(per_t.get(r.terminal_id, set()))
    want = {r.terminal_id: (r.merchant_id, sorted(per_t.get(r.terminal_id, set())), sorted(per_m[r.merchant_id]))
            for r in t_rows}
    assert got == want


def test_loyalty_balances_shared_phone_and_unknown(spark):
    # Made-up customers: two share a phone in merchant 1 under different formats.
    customers = spark.createDataFrame([
        (10, 1, "(555) 010-0001", 100),
        (11, 1, "555-010-0001", 40),
        (12, 2, "555 010 0002", 5),
    ], "customer_id bigint, merchant_id bigint, phone string, points int")
    deltas = spark.createDataFrame([
        (1, "5550100001", 5), (1, "555.010.0001", -2), (2, "5550100002", 1), (2, "5559999999", 7),
    ], "merchant_id bigint, phone string, delta int")
    applied, rejected = cu.loyalty_balances(customers, deltas)
    a = {r.customer_id: (r.old_points, r.delta, r.new_points) for r in applied.collect()}
    assert a == {10: (100, 3, 103), 12: (5, 1, 6)}
    r = rejected.collect()
    assert [(x.merchant_id, x.digits, x.delta, x.reason) for x in r] == [(2, "5559999999", 7, "unknown_customer")]


def test_subscriptions_due_window_is_inclusive(spark):
    now = dt.datetime(2025, 3, 1, 12, 0, 0)
    subs = spark.createDataFrame([
        (1, "active", now), (2, "active", now + dt.timedelta(hours=24)), (3, "active", now + dt.timedelta(hours=25)),
        (4, " Active ", now + dt.timedelta(hours=1)), (5, "cancelled", now + dt.timedelta(hours=1)),
        (6, "active", now - dt.timedelta(seconds=1)),
    ], "subscription_id int, status string, next_billing_at timestamp")
    due = sorted(r.subscription_id for r in cu.subscriptions_due(subs, now).collect())
    assert due == [1, 2, 4]


def test_batch_receipts_numbers_newest_first_in_batches_of_30(spark):
    base = dt.datetime(2024, 6, 1, 18, 0, 0)
    rows = [(i, 7, base + dt.timedelta(hours=7 * i)) for i in range(65)]
    rows += [(1000, 8, base)]
    receipts = spark.createDataFrame(rows, "order_id bigint, merchant_id bigint, ordered_at timestamp")
    got = ac.batch_receipts(receipts).collect()
    m7 = sorted((r for r in got if r.merchant_id == 7), key=lambda r: r["rank"])
    assert [r.order_id for r in m7] == list(range(64, -1, -1))
    assert [r["rank"] for r in m7] == list(range(1, 66))
    sizes = {}
    for r in m7:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sizes == {1: 30, 2: 30, 3: 5}
    assert m7[0].batch_item_id == "bid1" and m7[29].batch_item_id == "bid30" and m7[30].batch_item_id == "bid1"
    m8 = [r for r in got if r.merchant_id == 8]
    assert [(r.batch_no, r["rank"]) for r in m8] == [(1, 1)]


def test_export_progress_removes_acknowledged_batches(spark):
    outbox = spark.createDataFrame([
        (1, 1, "{}", 3, 1), (1, 2, "{}", 3, 1), (1, 3, "{}", 3, 1), (2, 1, "{}", 1, 1),
    ], "merchant_id bigint, batch_no bigint, payload string, batch_count bigint, status int")
    acks = spark.createDataFrame([(1, 1, 200), (1, 2, 503), (1, 3, 201), (2, 1, 204)],
                                 "merchant_id bigint, batch_no bigint, http_status int")
    remaining, report = ac.export_progress(outbox, acks)
    assert [(r.merchant_id, r.batch_no) for r in remaining.collect()] == [(1, 2)]
    rep = {r.merchant_id: (r.pending, r.latest_batch_count, r.finished) for r in report.collect()}
    assert rep == {1: (1, 3, False), 2: (0, 1, True)}


def test_publish_snapshot_keeps_previous_version_when_rebuild_fails(spark, tmp_path):
    base = str(tmp_path / "table")
    publish_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), base)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("rebuild failed")))
                                   .otherwise(F.col("id")).cast("int").alias("x"))
    with pytest.raises(Exception):
        publish_snapshot(broken, base)
    assert sorted(r.x for r in read_snapshot(spark, base).collect()) == [1, 2]
    publish_snapshot(spark.createDataFrame([(5,)], "x int"), base)
    assert [r.x for r in read_snapshot(spark, base).collect()] == [5]


def test_deposit_parts_reads_every_form(spark):
    from tillflow.functions.core import deposit_parts

    # Deposit texts in the forms registers send them.
    texts = ["0.05", '{"val": 0.10, "is_taxable": 1}', '"0.10"', '"{\\"val\\":\\"0.05\\",\\"is_taxable\\":0}"',
             '{"val":"0.25","is_taxable":true}', "abc", None, "0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [tuple(r.d) for r in df.select("i", deposit_parts("t").alias("d")).orderBy("i").collect()]
    assert got == [(D("0.05"), False), (D("0.10"), True), (D("0.10"), False), (D("0.05"), False),
                   (D("0.25"), True), (None, False), (None, False), (D("0.00"), False)]


def test_propagate_payment_totals_newer_payment_sets_order(spark):
    from tillflow.operators import repairs as rp

    orders = spark.createDataFrame([
        (1, "O-1", 5, 100, D("1.00"), D("10.00"), D("0.10")),
        (2, "o-2", 5, 500, D("0.00"), D("20.00"), D("0.00")),   # stored version newer than uploads
        (3, "o-3", 6, 100, D("0.00"), D("30.00"), D("0.00")),   # other terminal uploads it
    ], "order_id bigint, order_uuid string, terminal_id bigint, last_mod bigint, tip decimal(12,2), "
       "total decimal(12,2), fee decimal(12,2)")
    pays = spark.createDataFrame([
        (10, 0, "p-1", "o-1", 5, 200, D("2.00"), D("0.20"), D("5.00")),
        (11, 0, "p-1", "o-1", 5, 150, D("3.00"), D("0.30"), D("6.00")),   # later in the log: wins
        (12, 0, "p-2", "o-2", 5, 400, D("9.00"), D("0.90"), D("9.00")),
        (13, 0, "p-3", "o-3", 5, 900, D("9.00"), D("0.90"), D("9.00")),
    ], "seq bigint, pos int, payment_uuid string, order_uuid string, terminal_id bigint, last_mod bigint, "
       "tip decimal(12,2), fee decimal(12,2), total decimal(12,2)")
    heads = spark.createDataFrame([(11, 0, "O-1", D("12.50"))],
                                  "seq bigint, pos int, order_uuid string, total decimal(12,2)")
    got = [(r.order_id, r.tip, r.total, r.fee, r.from_seq)
           for r in rp.propagate_payment_totals(orders, pays, heads).collect()]
    assert got == [(1, D("3.00"), D("12.50"), D("0.30"), 11)]


def test_repair_dual_price_lines_multiset_difference(spark):
    from tillflow.operators import repairs as rp

    payments = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, "c", 8)],
                                     "payment_id bigint, payment_uuid string, order_id bigint")
    payload = spark.createDataFrame([(7, 100, 0), (8, 101, 0)], "order_id bigint, seq bigint, order_pos int")
    upload_lines = spark.createDataFrame([
        (100, 0, False, "I-1", D("2.00")), (100, 0, False, "i-1", D("2.00")), (100, 0, False, "i-1", D("2.10")),
        (100, 0, False, None, D("1.00")), (100, 0, True, "m-1", D("0.50")), (101, 0, False, "i-9", D("9.00")),
    ], "seq bigint, order_pos int, is_modifier boolean, item_uuid string, price decimal(12,2)")
    lines = spark.createDataFrame([
        (1, None, 7, "i-1", D("2.00")), (2, None, 7, None, D("1.00")), (3, None, 7, "i-2", D("3.00")),
        (4, 1, 7, "m-1", D("0.50")),
    ], "line_id bigint, parent_line_id bigint, order_id bigint, item_uuid string, price decimal(12,2)")
    got = sorted((r.order_id, r.item_uuid, r.price, r.side, r.copies)
                 for r in rp.repair_dual_price_lines(lines, payments, payload, upload_lines).collect())
    assert got == [(7, "i-1", D("2.00"), "missing", 1), (7, "i-1", D("2.10"), "missing", 1),
                   (7, "i-2", D("3.00"), "extra", 1)]


def test_backfill_fee_rates_from_newest_upload(spark):
    import json

    from tillflow.operators import pos_decode as pd_
    from tillflow.operators import repairs as rp

    # A made-up register upload: order 7 paid by card, one marked-up line, one at base price.
    doc = {
        "termId": "1",
        "orders": [{"id": "7", "oUUID": "OU-7", "total": "12.36"}],
        "payments": [{"orderReference": "7", "refNumber": "VISA", "total": "12.36"}],
        "items": [
            {"item": {"iUUID": "i-1", "price": "10.00"}, "orderItem": {"iUUID": "i-1", "price": "10.30", "orderReference": "7"}},
            {"item": {"iUUID": "i-2", "price": "2.00"}, "orderItem": {"iUUID": "i-2", "price": "2.00", "orderReference": "7"}},
            {"item": {"iUUID": "i-3", "price": "0.00"}, "orderItem": {"iUUID": "i-3", "price": "1.00", "orderReference": "7"}},
        ],
    }
    log = spark.createDataFrame([(100, "S1", json.dumps(doc), T0)], TABLE_SCHEMAS["pos_log"])
    decoded = pd_.decode_pos_payloads(log)
    orders = spark.createDataFrame([(70, "ou-7", 7)], "order_id bigint, order_uuid string, order_ref bigint")
    payments = spark.createDataFrame([(70, "OU-7", "VISA")], "order_id bigint, order_uuid string, ref_number string")
    lines = spark.createDataFrame([
        (1, 70, "I-1", D("0.0000")), (2, 70, "i-2", D("1.0300")), (3, 70, "i-3", D("0.0000")), (4, 70, None, D("1.5"))
    ], "line_id bigint, order_id bigint, item_uuid string, fee_rate decimal(5,4)")
    payload = spark.createDataFrame([(70, 100)], "order_id bigint, seq bigint")
    got = sorted((r.line_id, r.old_fee_rate, r.fee_rate)
                 for r in rp.backfill_fee_rates(lines, payments, orders, payload, decoded).collect())
    assert got == [(1, D("0.0000"), D("1.0300")), (2, D("1.0300"), D("0.0000"))]


def test_number_rows_matches_one_global_order(spark, tmp_path):
    from tillflow.operators import ordering

    # One hot key holding most rows, ties broken by a second column.
    rows = [("a", i) for i in range(300)] + [("b", i) for i in range(7)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    order = [F.col("k").asc_nulls_first(), F.col("v").desc()]
    path = str(tmp_path / "ranges")
    ordering.range_chunks(df, order, chunks=5).write.parquet(path)
    got = [(r.k, r.v, r.row_no) for r in ordering.number_rows(spark.read.parquet(path), order).orderBy("row_no").collect()]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1]))
    assert [(k, v) for k, v, _ in got] == want
    assert [n for _, _, n in got] == list(range(1, len(rows) + 1))


def test_land_pos_log_round_trip(spark, small):
    from tillflow.plans import pos

    log = spark.read.parquet(f"{small}/pos_log.parquet")
    landed = pos.land_pos_log(spark, small)
    n, top = log.count(), log.agg(F.max("seq")).first()[0]
    assert landed.count() == n
    seqs = sorted(r.seq for r in landed.select("seq").collect())
    assert seqs == list(range(top + 1, top + n + 1))
    unescaped = log.select("serial", F.replace("content", F.lit("&quot;"), F.lit('"')).alias("content"), "received_at")
    assert landed.select("serial", "content", "received_at").exceptAll(unescaped).count() == 0
    assert unescaped.exceptAll(landed.select("serial", "content", "received_at")).count() == 0
    assert landed.where(F.col("content").contains("&quot;")).count() == 0
    # arrival ids follow arrival time
    ordered = [r.received_at for r in landed.orderBy("seq").select("received_at").collect()]
    assert ordered == sorted(ordered)


def test_replace_terminal_channels(spark):
    from tillflow.operators import requests as rq

    links = spark.createDataFrame([(1, 1, T0), (1, 2, T0), (2, 1, T0), (3, 2, T0)],
                                  "terminal_id bigint, channel_id int, linked_at timestamp")
    reqs = spark.createDataFrame([(1, [" Gateway ", "fax", ""]), (2, []), (3, ["fax"])],
                                 "terminal_id bigint, codes array<string>")
    new, unknown = rq.replace_terminal_channels(links, reqs, rq.channel_codes(spark))
    assert sorted((r.terminal_id, r.channel_id) for r in new.collect()) == [(1, 2), (2, 1)]
    assert sorted((r.terminal_id, list(r.unknown_codes)) for r in unknown.collect()) == [(1, ["fax"]), (3, ["fax"])]


def test_apply_order_status(spark):
    from tillflow.operators import requests as rq

    terminals = spark.createDataFrame([(5, 50, 500, "S5", T0)],
                                      "terminal_id bigint, merchant_id bigint, agent_id bigint, serial string, created_at timestamp")
    orders = spark.createDataFrame([(1, 5, 11, 100, 0), (2, 5, 12, 100, 0), (3, 5, 13, 100, 0)],
                                   "order_id bigint, terminal_id bigint, order_ref bigint, last_mod bigint, status int")
    changes = spark.createDataFrame([
        (1, "S5", 11, 100, 1), (2, "S5", 11, None, 2),   # both hit order 1; change 2 wins
        (3, "S5", 12, 99, 1),                            # stale last_mod
        (4, "XX", 13, None, 1),                          # unknown register
    ], "change_id bigint, serial string, order_ref bigint, last_mod bigint, new_status int")
    upd, outcome = rq.apply_order_status(orders, changes, terminals)
    assert sorted((r.order_id, r.status) for r in upd.collect()) == [(1, 2), (2, 0), (3, 0)]
    assert sorted((r.change_id, r.outcome, r.orders) for r in outcome.collect()) == [
        (1, "updated", 1), (2, "updated", 1), (3, "no_order", 0), (4, "no_terminal", 0)]


def test_lookup_customers(spark):
    from tillflow.operators import requests as rq

    # Made-up terminals, customers and phones.
    terminals = spark.createDataFrame([(5, 50, 500, "S5", T0)],
                                      "terminal_id bigint, merchant_id bigint, agent_id bigint, serial string, created_at timestamp")
    customers = spark.createDataFrame([
        (1, 50, "Ann", "Lee", "(555) 010-0001", None, 3, "active"),
        (2, 50, "Bo", "Kim", "555 010 0002", None, 0, "active"),
        (3, 60, "Cy", "Ray", "5550100001", None, 9, "active"),
    ], "customer_id bigint, merchant_id bigint, first_name string, last_name string, phone string, "
       "email string, points int, status string")
    reqs = spark.createDataFrame([("a", "S5", "555-010-0001"), ("b", "S5", None), ("c", "S5", "5559999999"),
                                  ("d", "XX", "5550100001")], "request_id string, serial string, phone string")
    got = sorted((r.request_id, r.outcome, r.customer_id) for r in rq.lookup_customers(reqs, terminals, customers).collect())
    assert got == [("a", "found", 1), ("b", "found", 1), ("b", "found", 2), ("c", "not_found", None),
                   ("d", "no_terminal", None)]


def test_extract_order_lines_dedup_and_numbering(spark):
    import json

    from tillflow.operators import pos_decode as pd_

    def item(uuid, price, ref, mods=(), disc="0"):
        return {"orderItem": {"iUUID": uuid, "price": price, "orderReference": ref, "itemDiscount": disc, "qty": "1"},
                "mods": [{"iUUID": m, "price": "0.50"} for m in mods]}

    # A made-up upload with two orders: a repeated line, a cash/card price pair,
    # UUID-less repeats, a line naming no order, and modifiers.
    doc = {"termId": "1", "orders": [{"id": "7"}, {"id": "8"}], "items": [
        item("a", "1.00", "7", mods=["m1", "m2"]),
        item("a", "1.00", "7"),                 # same uuid, price, discount: dropped
        item("a", "1.03", "7", mods=["m3"]),    # card price of the same item: kept
        item(None, "2.00", "7"), item(None, "2.00", "7"),   # NULL uuids never collide
        item("b", "3.00", "9"),                 # no order 9 in this upload: dropped
        item("a", "1.00", "8"),                 # same item in another order: kept
    ]}
    log = spark.createDataFrame([(1, "S1", json.dumps(doc), T0)], TABLE_SCHEMAS["pos_log"])
    got = sorted(
        (r.order_pos, r.line_pos, r.is_modifier, r.parent_pos, r.item_uuid, str(r.price), r.item_pos, r.mod_pos)
        for r in pd_.extract_order_lines(pd_.decode_pos_payloads(log)).collect()
    )
    assert got == [
        (0, 0, False, None, "a", "1.00", 0, None),
        (0, 1, False, None, "a", "1.03", 2, None),
        (0, 2, False, None, None, "2.00", 3, None),
        (0, 3, False, None, None, "2.00", 4, None),
        (0, 4, True, 0, "m1", "0.50", 0, 0),
        (0, 5, True, 0, "m2", "0.50", 0, 1),
        (0, 6, True, 1, "m3", "0.50", 2, 0),
        (1, 0, False, None, "a", "1.00", 6, None),
    ]


def test_stream_upload_bursts_counts_every_row(spark, tmp_path):
    from tillflow.streaming import jobs as sj

    # Made-up arrivals: 31 uploads from one sender in one second, split over two files,
    # the later file holding the older rows; 30 from another sender.
    base = dt.datetime(2024, 5, 1, 12, 0, 0)
    first = [("HOT", base + dt.timedelta(milliseconds=10 * i)) for i in range(20)]
    first += [("CALM", base + dt.timedelta(milliseconds=10 * i)) for i in range(30)]
    second = [("HOT", base + dt.timedelta(milliseconds=500 + 10 * i)) for i in range(11)]
    second += [("HOT", base - dt.timedelta(hours=3))]
    folder = tmp_path / "landing"
    schema = "serial string, received_at timestamp"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(folder))
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(str(folder))
    stream = sj.log_stream(spark, str(folder), "*.parquet", schema, 1).select("serial", "received_at")
    got = [(r.serial, r.uploads) for r in sj.stream_upload_bursts(spark, [stream], str(tmp_path / "out")).collect()]
    assert got == [("HOT", 31)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_terminal_record_rows_flatten_terminal_records(spark, data_dir, tables):
    from tillflow.plans import gateway as gw

    root = f"{data_dir}/{tables}"
    nested = gw.terminal_records(spark, root).select("terminal_id", "serial", F.explode("txns").alias("t")).select(
        "terminal_id", "serial", "t.*")
    flat = gw.terminal_record_rows(spark, root)
    assert nested.exceptAll(flat).count() == 0 and flat.exceptAll(nested).count() == 0


def test_recover_deposits_from_log_prefers_catalog_then_newest_upload(spark):
    import json

    from tillflow.operators import pos_decode as pd_
    from tillflow.operators import repairs as rp

    def upload(seq, when, items):
        doc = {"termId": "1", "items": [
            {"orderItem": {"iUUID": u, "crv": own}, "item": {"iUUID": u, "crv": base}} for u, own, base in items
        ]}
        return (seq, "S1", json.dumps(doc), when)

    t1 = dt.datetime(2024, 5, 1, 12, 0, 0)
    # Made-up uploads of one register; the oldest predates the order and must be ignored.
    log = spark.createDataFrame([
        upload(1, t1 - dt.timedelta(days=1), [("x", "0.30", None)]),
        upload(2, t1 + dt.timedelta(hours=1), [("x", "0", '{"val": "0.10", "is_taxable": 1}')]),
        upload(3, t1 + dt.timedelta(hours=2), [("y", "0.05", None), ("x", "0", "0")]),
        *[upload(k, t1 + dt.timedelta(hours=k), [("q", "0", None)]) for k in range(4, 12)],
    ], TABLE_SCHEMAS["pos_log"])
    newest = pd_.decode_pos_payloads(log)
    terminals = spark.createDataFrame([(5, "S1")], "terminal_id bigint, serial string")
    orders = spark.createDataFrame([(70, "ou-7", int(t1.replace(tzinfo=dt.timezone.utc).timestamp()), 5)],
                                   "order_id bigint, order_uuid string, last_mod bigint, terminal_id bigint")
    orders = orders.withColumn("last_mod", F.unix_seconds(F.lit(t1).cast("timestamp")))
    lines = spark.createDataFrame([
        (1, 70, "X", None), (2, 70, "y", D("0")), (3, 70, "z", None), (4, 70, "c", None), (5, 70, "x", D("0.20")),
    ], "line_id bigint, order_id bigint, item_uuid string, deposit decimal(12,2)")
    catalog = spark.createDataFrame([(1, "C", 1, '"0.15"')],
                                    "item_id bigint, item_uuid string, last_mod bigint, deposit_json string")
    got = sorted((r.line_id, r.deposit, r.deposit_taxable, r.outcome) for r in
                 rp.recover_deposits_from_log(lines, orders, catalog, newest, terminals).collect())
    assert got == [(1, D("0.10"), True, "log"), (2, D("0.05"), False, "log"), (3, None, None, "not_found"),
                   (4, D("0.15"), False, "catalog")]


def test_audit_changes_insert_update_delete(spark):
    from tillflow.operators.audit import audit_changes

    before = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", None)], "id int, name string, pts int")
    after = spark.createDataFrame([(1, "a", None), (2, "b", 6), (4, "d", 1)], "id int, name string, pts int")
    got = sorted((r.id, r.change, r.old_json, r.new_json) for r in audit_changes(before, after, ["id"]).collect())
    assert got == [
        (2, "update", '{"name":"b","pts":5}', '{"name":"b","pts":6}'),
        (3, "delete", '{"name":"c"}', None),
        (4, "insert", None, '{"name":"d","pts":1}'),
    ]


def test_read_repair_worklist_drops_blank_and_null(spark, tmp_path):
    from tillflow.sources.tables import read_repair_worklist

    # A made-up worklist export, quoted, with padding, blanks and a literal NULL.
    path = tmp_path / "worklist.csv"
    path.write_text(
        'vendors_id,uuid,serial\n'
        '" 100001 "," ab-1 ","S1"\n'
        '"100001","NULL","S1"\n'
        '"100002","","S2"\n'
        '"","cd-2","S2"\n'
        '"100003","ef-3"," S3 "\n'
        '"x9","gh-4","S4"\n'
    )
    got = sorted(tuple(r) for r in read_repair_worklist(spark, str(path)).collect())
    assert got == [(100001, "ab-1", "S1"), (100003, "ef-3", "S3")]


def test_scan_log_selections(spark):
    from tillflow.sources.tables import scan_log

    log = spark.createDataFrame([
        (1, "S1", "{}", dt.datetime(2024, 5, 1, 1)), (2, "S1", "{\"a\":\"é\"}", dt.datetime(2024, 5, 2, 1)),
        (3, "S2", "{}", dt.datetime(2024, 5, 2, 2)), (4, "S9", "{}", dt.datetime(2024, 5, 3, 2)),
    ], TABLE_SCHEMAS["pos_log"])
    terminals = spark.createDataFrame([(1, 10, 7, "S1", T0), (2, 20, 7, "S2", T0)],
                                      "terminal_id bigint, merchant_id bigint, agent_id bigint, serial string, created_at timestamp")
    accounts = spark.createDataFrame([(10, "Shop A"), (20, "Shop B")], "account_id bigint, company string")

    def seqs(**kw):
        return sorted(r.seq for r in scan_log(log, terminals, accounts, **kw).collect())

    assert seqs() == [1, 2, 3, 4]
    assert seqs(ids=(2, 3)) == [2, 3]
    assert seqs(day="2024-05-02") == [2, 3]
    assert seqs(since="2024-05-02 01:30:00") == [3, 4]
    assert seqs(serials=spark.createDataFrame([("S1",)], "serial string")) == [1, 2]
    assert seqs(merchants=spark.createDataFrame([(20,)], "merchant_id bigint")) == [3]
    row = [r for r in scan_log(log, terminals, accounts).collect() if r.seq == 2][0]
    assert (row.merchant_name, row.payload_bytes) == ("Shop A", 10)  # nine characters, é takes two bytes


def test_upsert_orders_creator_terminal_and_versions(spark):
    from tillflow.operators import pos_merge as pm

    stored_schema = TABLE_SCHEMAS["pos_orders"]
    money = D("1.00")

    def stored(order_id, uuid, term, last_mod, total, otype="pos", online_ref=None):
        return (order_id, uuid, 1, 7, 50, term, last_mod, T0, 1, otype, 0, online_ref, None, None,
                money, money, D(total), money, money, money)

    st = spark.createDataFrame([
        stored(10, "U-1", 5, 100, "10.00"),
        stored(11, "u-1", 5, 100, "10.00"),        # stored copy of the same order
        stored(20, "U-2", 5, 100, "20.00"),
        stored(30, None, 5, 100, "30.00", "online", "W-1"),
    ], stored_schema)
    inc_schema = (
        "seq bigint, pos int, order_uuid string, order_ref bigint, agent_id bigint, merchant_id bigint, "
        "terminal_id bigint, last_mod bigint, ordered_at timestamp, status int, online boolean, delivery_type int, "
        "online_order_ref string, store_uuid string, secondary_taxes string, subtotal decimal(12,2), "
        "tax decimal(12,2), total decimal(12,2), tip decimal(12,2), delivery_fee decimal(12,2)"
    )

    def inc(seq, uuid, term, last_mod, total, online=False, online_ref=None):
        return (seq, 0, uuid, 1, 7, 50, term, last_mod, T0, 1, online, 0, online_ref, None, None, money, money,
                D(total), None, money)

    upl = spark.createDataFrame([
        inc(1, "u-1", 5, 200, "11.00"),                 # newer from the creating terminal: wins
        inc(2, "u-1", 6, 900, "99.00"),                 # another terminal: ignored
        inc(3, "u-2", 5, 50, "19.00"),                  # older version: ignored
        inc(4, None, 5, 10, "31.00", True, "W-1"),      # online: latest arrival overwrites, even if older
        inc(5, "u-3", 6, 10, "40.00"),                  # new order
    ], inc_schema)
    merged = pm.upsert_orders(st.withColumn("secondary_taxes", F.lit("{}")), upl).collect()
    got = sorted((r.order_id, r.terminal_id, str(r.total), str(r.fee), r.secondary_taxes) for r in merged)
    new = core.DERIVED_IDS + 5 * core.POSITIONS
    # The stored copy of the first order stays; fee and taxes that uploads leave out stay too.
    assert got == [(10, 5, "10.00", "1.00", "{}"), (11, 5, "11.00", "1.00", "{}"), (20, 5, "20.00", "1.00", "{}"),
                   (30, 5, "31.00", "1.00", "{}"), (new, 6, "40.00", "0.00", None)]


def test_reconcile_orders_newest_upload_and_lines(spark):
    import json

    from tillflow.operators import pos_decode as pd_
    from tillflow.operators import pos_merge as pm

    def upload(seq, orders, refs_with_lines):
        doc = {"termId": "1", "orders": [{"id": str(i), "oUUID": u, "total": "1.00"} for i, u in orders],
               "items": [{"orderItem": {"iUUID": "x", "price": "1.00", "orderReference": str(r)}} for r in refs_with_lines]}
        return (seq, "S1", json.dumps(doc), T0)

    # Made-up uploads: order A re-sent without lines later; order B only in the log; a UUID-less order.
    log = spark.createDataFrame([
        upload(1, [(1, "A"), (2, "B")], [1, 2]),
        upload(2, [(1, "a")], []),
        upload(3, [(3, None)], [3]),
    ], TABLE_SCHEMAS["pos_log"])
    heads = pd_.extract_orders(pd_.decode_pos_payloads(log), with_line_flag=True)
    assert sorted((r.seq, r.pos, r.has_lines) for r in heads.collect()) == [
        (1, 0, True), (1, 1, True), (2, 0, False), (3, 0, True)]
    stored = spark.createDataFrame([("a",)], "order_uuid string")
    got = sorted((r.order_uuid, r.seq, r.outcome, r.lines_from) for r in pm.reconcile_orders(stored, heads).collect())
    assert got == [("B", 1, "created", 1), ("a", 2, "existing", 1)]


def test_spread_for_parsing_only_spreads_narrow_input(spark):
    from tillflow.session import spread_for_parsing

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    spread = spread_for_parsing(narrow)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread_for_parsing(wide).rdd.getNumPartitions() == cores * 2


def test_upsert_customers_newest_change_and_rejections(spark):
    from tillflow.operators import customers as cu

    schema = ("customer_id bigint, merchant_id bigint, first_name string, last_name string, phone string, "
              "email string, points int, status string, last_mod bigint, gdpr_consent boolean, "
              "marketing_consent boolean, consent_at timestamp")
    # Made-up customers and changes.
    stored = spark.createDataFrame([
        (1, 10, "Ann", "Lee", "555-010-0001", None, 5, "active", 100, None, True, None),
        (2, 10, "Bo", "Kim", "555-010-0002", None, 0, "active", 100, None, False, None),
    ], schema)
    changes = spark.createDataFrame([
        (1, 10, "Ann", "Lee", "(555) 010-0001", None, 6, "active", 200, None, True, None),   # update
        (1, 10, "Ann", "Lee", "555 010 0001", None, 7, "active", 300, None, True, None),     # newer update wins
        (3, 10, "Cy", "Ray", "555.010.0002", None, 0, "active", 200, None, False, None),     # phone of customer 2
        (4, 10, " ", "Day", "555-010-0004", None, 0, "active", 200, None, False, None),      # blank first name
        (5, 10, "Di", "Fox", "555-010-0005", None, 1, "active", 200, None, False, None),     # insert
        (6, 10, None, "Day", "555-010-0006", None, 0, "active", 200, None, False, None),      # no first name
        (7, 10, "Ed", " ", "555-010-0007", None, 0, "active", 200, None, False, None),        # blank last name
        (8, 10, "Flo", "Fox", "5550100005", None, 0, "active", 200, None, False, None),       # phone of new customer 5
    ], schema)
    merged, rejected = cu.upsert_customers(stored, changes)
    assert sorted((r.customer_id, r.points, r.last_mod) for r in merged.collect()) == [
        (1, 7, 300), (2, 0, 100), (5, 1, 200)]
    assert sorted((r.customer_id, r.reason) for r in rejected.collect()) == [
        (3, "phone_taken"), (4, "missing_field"), (6, "missing_field"), (7, "missing_field"), (8, "phone_taken")]


def test_erasure_audit_names_fields_not_values(spark):
    from tillflow.operators import customers as cu

    schema = ("customer_id bigint, merchant_id bigint, first_name string, last_name string, phone string, "
              "email string, points int, status string, last_mod bigint, gdpr_consent boolean, "
              "marketing_consent boolean, consent_at timestamp")
    # A made-up customer.
    stored = spark.createDataFrame(
        [(1, 10, "Ann", "Lee", "555-010-0001", None, 5, "active", 100, None, True, None)], schema)
    _, audit = cu.forget_customers(stored, stored.select("customer_id"), dt.datetime(2025, 1, 1))
    assert sorted(r.old_values for r in audit.collect()) == [
        '{"erased":["first_name","last_name"]}', '{"erased":["phone"]}']


def test_export_customer_data_round_trips_requested_profiles(spark):
    import json

    from tillflow.operators import customers as cu

    schema = ("customer_id bigint, merchant_id bigint, first_name string, last_name string, phone string, "
              "email string, points int, status string, last_mod bigint, gdpr_consent boolean, "
              "marketing_consent boolean, consent_at timestamp")
    # Made-up customers; one without email or consent time.
    rows = [
        (1, 10, "Ann", "Lee", "555-010-0001", "ann@example.com", 5, "active", 100, True, True,
         dt.datetime(2024, 1, 2, 3, 4, 5)),
        (2, 10, "Bo", None, None, None, 0, "inactive", 100, None, False, None),
        (3, 11, "Cy", "Ray", "555-010-0003", None, 1, "active", 100, None, False, None),
    ]
    customers = spark.createDataFrame(rows, schema).withColumn("extra_secret", F.lit("x"))
    req = spark.createDataFrame([(2,), (1,), (1,), (99,)], "customer_id bigint")
    got = {r.customer_id: json.loads(r.profile) for r in cu.export_customer_data(customers, req).collect()}
    assert sorted(got) == [1, 2]
    assert got[2] == {"customer_id": 2, "merchant_id": 10, "first_name": "Bo", "points": 0, "status": "inactive",
                      "last_mod": 100, "marketing_consent": False}
    assert "extra_secret" not in got[1] and got[1]["email"] == "ann@example.com"
    assert len(got[1]) == 12


def test_payment_ledger_counts_discount_once(spark):
    from tillflow.operators import pos_reports as pr

    paid = dt.datetime(2025, 3, 1, 20, 0, 0)
    payments = spark.createDataFrame([
        (1, "p-1", 7, 100, paid, D("6.00"), D("0"), D("0.10"), "VISA"),
        (2, "p-2", 7, 200, paid, D("4.00"), D("0"), D("0.20"), "CASH"),
        (3, "p-2", 7, 150, paid, D("3.00"), D("0"), D("0.30"), "CASH"),   # older version of p-2
    ], "payment_id bigint, payment_uuid string, order_id bigint, last_mod bigint, paid_at timestamp, "
       "total decimal(12,2), refund decimal(12,2), fee decimal(12,2), ref_number string")
    orders = spark.createDataFrame([(7, 50, 5, D("9.00"), D("1.00"))],
                                   "order_id bigint, merchant_id bigint, terminal_id bigint, subtotal decimal(12,2), tax decimal(12,2)")
    lines = spark.createDataFrame([(7, D("0.50"), 2), (7, D("1.00"), 1)], "order_id bigint, discount decimal(12,2), qty int")
    got = pr.payment_ledger(payments, orders, lines, "2025-01-01 00:00:00", "2025-06-01 00:00:00").collect()
    assert [(r.order_id, r.payment_id, r.total, r.payments, r.discount) for r in got] == [
        (7, 2, D("4.00"), 2, D("2.00"))]
