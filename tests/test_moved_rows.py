"""Reports over stored orders move only the rows and columns that their results need."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillflow.operators import pos_reports as pr
from tillflow.operators import upkeep
from tillflow.plans import pos
from tillflow.plans import upkeep as jobs


def test_traced_orders_with_repeated_empty_and_short_requests(spark):
    requests = ["aaaaaaaa-1", "AAAAAAAA-1", "aaaaaaaa-1", "bbbbbbbb-9", "bb", "nothing-", "", None]
    stored = [(1, "Aaaaaaaa-1", 10), (1, "Aaaaaaaa-1", 10), (2, "xxBBBBBBBByy", 11), (5, "zbbbbbbbb", 12), (3, None, 13), (4, "", 14)]
    found = pr.trace_orders(
        spark.createDataFrame([(r,) for r in requests], "uuid string"),
        spark.createDataFrame(stored, "order_id long, order_uuid string, terminal_id long"),
        spark.createDataFrame([(1,), (1,), (2,)], "order_id long"),
        spark.createDataFrame([(1,), (None,)], "order_id long"),
    )
    hits = [(u, 1, 10, 2, 1, None) for u in ("AAAAAAAA-1", "aaaaaaaa-1") for _ in range(2)]
    near = {"": [], "bb": [2, 5], "bbbbbbbb-9": [2, 5], "nothing-": []}
    assert sorted(map(tuple, found.collect())) == sorted(hits + [(u, None, None, None, None, c) for u, c in near.items()])


def test_stored_text_that_no_traced_order_searches_is_dropped_where_it_is_made(spark, small):
    steps = pos.trace_orders(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
    made = next(i for i, step in enumerate(steps) if "Generate explode" in step)
    dropped = max(i for i, step in enumerate(steps[:made]) if re.search(r"Join \[_slot.* LeftSemi", step))
    assert not any("Exchange" in step for step in steps[dropped:made])


def test_order_details_with_repeated_and_stray_rows(spark):
    lines = [
        (10, None, 1, "tea", 2, 3, 1), (11, None, 1, "pie", 1, 5, 0), (11, None, 1, "pie", 1, 5, 0),
        (20, 10, 1, "milk", 1, 0, 9), (21, 10, 7, "ice", 1, 1, 9), (22, 99, 1, "lost", 1, 1, 9),
        (12, None, None, "no order", 1, 1, 1), (None, None, 2, "no id", 1, 1, None),
    ]
    payments = [(1, "p", 1, 5, 6, "CASH"), (2, "P", 1, 6, 7, "gift"), (3, None, 1, 1, 1, None), (4, "q", None, 1, 1, "CASH")]
    found = pr.order_details(
        spark.createDataFrame([(1,), (2,), (3,), (3,)], "order_id long"),
        spark.createDataFrame(lines, "line_id long, parent_line_id long, order_id long, description string, "
                              "qty int, price int, discount int").selectExpr(
            "* except (price, discount)", "cast(price as decimal(12,2)) price", "cast(discount as decimal(12,2)) discount"),
        spark.createDataFrame(payments, "payment_id long, payment_uuid string, order_id long, last_mod long, "
                              "total int, tender_code string").withColumn("total", F.col("total").cast("decimal(12,2)")),
    )
    pie = (11, "pie", 1, 5, [])
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, [(10, "tea", 2, 3, [(20, "milk", 0), (21, "ice", 1)]), pie, pie], [(2, 7, "gift"), (3, 1, "card")]),
        (2, 0, [(None, "no id", 1, 1, [])], []), (3, 0, [], []), (3, 0, [], []),
    ]


def test_order_lines_are_shuffled_as_rows_and_not_as_lists(spark, small):
    steps = pos.order_details(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
    collected = [i for i, step in enumerate(steps) if "partial_collect_list(struct(line_id" in step]
    assert len(collected) == 2 and not any("Exchange" in steps[i - 1] for i in collected)


def test_only_current_payments_in_the_period_count(spark):
    rows = [
        (1, "a", 1, 1, "2024-05-01", "x"), (2, "A", 1, 2, "2023-05-01", "x"), (3, None, 2, 1, "2024-05-01", None),
        (4, "b", 3, 1, "2024-05-01", " drw"), (5, "c", 4, 1, None, "x"), (6, "d", None, 1, "2024-05-01", "x"),
        (7, "e", 5, 2, "2024-05-01", "x"), (7, "e", 5, 2, "2024-05-01", "x"),
    ]
    payments = spark.createDataFrame(
        rows, "payment_id long, payment_uuid string, order_id long, last_mod long, paid_at string, receipt_label string"
    ).withColumn("paid_at", F.col("paid_at").cast("timestamp"))
    counted = pr.revenue_payments(payments, "2024-01-01 00:00:00", "2025-01-01 00:00:00")
    assert counted.columns == payments.columns
    assert sorted(r.payment_id for r in counted.collect()) == [3, 6, 7]
    paid = pr.paid_orders(payments, "2024-01-01 00:00:00", "2025-01-01 00:00:00")
    assert sorted(r.order_id for r in paid.collect()) == [2, 5]


def test_versions_of_payments_are_compared_without_their_receipt_label(spark, small):
    steps = jobs.items_bought_together(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
    compared = [i for i, step in enumerate(steps) if "WindowGroupLimit" in step and "Partial" in step]
    rows = next(step for step in steps[compared[0]:] if "Project [" in step)
    assert "AS _counts" in rows and not re.search(r"[\[ ]receipt_label#\d+,", rows)


def test_pairs_with_missing_merchants_orders_and_items(spark):
    rows = [(7, 1, "a"), (7, 1, "a"), (7, 1, "b"), (7, 1, None), (7, 2, None), (8, 1, "b"), (8, 1, "c"),
            (None, 3, "a"), (None, 3, "b"), (7, None, "a"), (7, None, "b"), (7, 4, "")]
    lines = spark.createDataFrame(rows, "merchant_id long, order_id long, description string").withColumn(
        "parent_line_id", F.lit(None).cast("long"))
    found = upkeep.items_bought_together(lines, spark.createDataFrame([(1,), (2,), (3,), (4,)], "order_id long"))
    assert sorted(map(tuple, found.collect())) == [(7, "a", "b", 1, 1, 1, 2.0), (8, "b", "c", 1, 1, 1, 1.0)]


def test_pairs_are_not_brought_together_by_merchant(spark, small):
    plan = jobs.items_bought_together(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "item_b" in re.search(r"Join \[(.*?)\]", plan)[1]
