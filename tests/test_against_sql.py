"""Every batch query that SQL can state, compared row for row with that SQL.

Each query runs on Spark over the Parquet tables; its SQL runs in DuckDB over
views of the same files. Both the small clean tables and the odd tables (nulls,
repeated rows and repeated keys) are used.
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same
from tillflow.plans import back_office as bo
from tillflow.plans import gateway as gw
from tillflow.plans import pos
from tillflow.plans import repairs as rp
from tillflow.plans import rollup as ru

CASES = [
    # card terminals
    (gw.top_gateway_merchants, gw.TOP_GATEWAY_MERCHANTS_SQL),
    (gw.settle_chains, gw.SETTLE_CHAINS_SQL),
    (gw.display_subtotal, gw.DISPLAY_SUBTOTAL_SQL),
    (gw.gateway_only_merchants, gw.GATEWAY_ONLY_MERCHANTS_SQL),
    (gw.gateway_only_txns, gw.GATEWAY_ONLY_TXNS_SQL),
    (gw.page_terminal_log, gw.PAGE_TERMINAL_LOG_SQL),
    (gw.terminal_record_rows, gw.TERMINAL_RECORD_ROWS_SQL),
    (gw.ingest_gateway_events, gw.INGEST_GATEWAY_EVENTS_SQL),
    (gw.quarantine_gateway_uploads, gw.QUARANTINE_GATEWAY_UPLOADS_SQL),
    (gw.sync_gateway_txns, gw.SYNC_GATEWAY_TXNS_SQL),
    (gw.rebase_event_times, gw.REBASE_EVENT_TIMES_SQL),
    (gw.duplicate_event_report, gw.DUPLICATE_EVENT_REPORT_SQL),
    (gw.gateway_summary, gw.GATEWAY_SUMMARY_SQL),
    # daily rollup
    (ru.daily_merchant_stats, ru.DAILY_MERCHANT_STATS_SQL),
    (ru.refresh_daily_stats, ru.REFRESH_DAILY_STATS_SQL),
    (ru.merchant_registry, ru.MERCHANT_REGISTRY_SQL),
    (ru.daily_summary, ru.DAILY_SUMMARY_SQL),
    (ru.rollup_overview, ru.ROLLUP_OVERVIEW_SQL),
    (ru.top_merchants_from_rollup, ru.TOP_MERCHANTS_FROM_ROLLUP_SQL),
    (ru.top_merchants_hybrid, ru.TOP_MERCHANTS_HYBRID_SQL),
    (ru.rollup_integrity, ru.ROLLUP_INTEGRITY_SQL),
    (ru.apply_retention, ru.APPLY_RETENTION_SQL),
    (ru.top_merchants_from_log, ru.TOP_MERCHANTS_FROM_LOG_SQL),
    # register uploads
    (pos.scan_log, pos.SCAN_LOG_SQL),
    (pos.decode_pos_payloads, pos.DECODE_POS_PAYLOADS_SQL),
    (pos.extract_orders, pos.EXTRACT_ORDERS_SQL),
    (pos.extract_payments, pos.EXTRACT_PAYMENTS_SQL),
    (pos.quarantine_pos_uploads, pos.QUARANTINE_POS_UPLOADS_SQL),
    (pos.upsert_catalog, pos.UPSERT_CATALOG_SQL),
    (pos.backfill_tips, pos.BACKFILL_TIPS_SQL),
    (pos.attach_tenant, pos.ATTACH_TENANT_SQL),
    # register reports and repairs
    (pos.latest_orders, pos.LATEST_ORDERS_SQL),
    (pos.latest_payments, pos.LATEST_PAYMENTS_SQL),
    (pos.revenue_summary, pos.REVENUE_SUMMARY_SQL),
    (pos.revenue_series, pos.REVENUE_SERIES_SQL),
    (pos.best_selling_items, pos.BEST_SELLING_ITEMS_SQL),
    (pos.best_selling_groups, pos.BEST_SELLING_GROUPS_SQL),
    (pos.best_selling_modifiers, pos.BEST_SELLING_MODIFIERS_SQL),
    (pos.order_activity, pos.ORDER_ACTIVITY_SQL),
    (pos.top_pos_merchants, pos.TOP_POS_MERCHANTS_SQL),
    (pos.recent_orders, pos.RECENT_ORDERS_SQL),
    (pos.merchant_sales_totals, pos.MERCHANT_SALES_TOTALS_SQL),
    (pos.export_payments_csv, pos.EXPORT_PAYMENTS_CSV_SQL),
    (pos.cash_audit, pos.CASH_AUDIT_SQL),
    (pos.orphan_payments, pos.ORPHAN_PAYMENTS_SQL),
    (pos.duplicate_payment_scan, pos.DUPLICATE_PAYMENT_SCAN_SQL),
    (pos.resolve_duplicate_payments, pos.RESOLVE_DUPLICATE_PAYMENTS_SQL),
    (pos.resolve_duplicate_orders, pos.RESOLVE_DUPLICATE_ORDERS_SQL),
    (pos.repair_split_totals, pos.REPAIR_SPLIT_TOTALS_SQL),
    (pos.sync_high_water_marks, pos.SYNC_HIGH_WATER_MARKS_SQL),
    (pos.reassign_agents, pos.REASSIGN_AGENTS_SQL),
    (pos.preview_purge, pos.PREVIEW_PURGE_SQL),
    (pos.purge_orders, pos.PURGE_ORDERS_SQL),
    (pos.purge_gateway_range, pos.PURGE_GATEWAY_RANGE_SQL),
    # repairs and lookups
    (rp.payment_ledger, rp.PAYMENT_LEDGER_SQL),
    (rp.backfill_deposits, rp.BACKFILL_DEPOSITS_SQL),
    (rp.merchants_for_serials, rp.MERCHANTS_FOR_SERIALS_SQL),
    # back office
    (bo.account_directory, bo.ACCOUNT_DIRECTORY_SQL),
    (bo.infer_terminal_channels, bo.INFER_TERMINAL_CHANNELS_SQL),
    (bo.upload_counts, bo.UPLOAD_COUNTS_SQL),
    (bo.stock_on_hand, bo.STOCK_ON_HAND_SQL),
    (bo.sync_inventory, bo.SYNC_INVENTORY_SQL),
    (bo.duplicate_customer_phones, bo.DUPLICATE_CUSTOMER_PHONES_SQL),
    (bo.masked_customers, bo.MASKED_CUSTOMERS_SQL),
    (bo.consent_summary, bo.CONSENT_SUMMARY_SQL),
    (bo.forget_customers, bo.FORGET_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, tables):
    root = f"{data_dir}/{tables}"
    assert_same(query(spark, root), sql, root)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_deposit_backfill_report_matches_sql(spark, data_dir, tables):
    from pyspark.sql import functions as F

    root = f"{data_dir}/{tables}"
    got = rp.deposit_backfill_report(spark, root).withColumn("top_items", F.array_join("top_items", " | "))
    assert_same(got, rp.DEPOSIT_BACKFILL_REPORT_SQL, root)
