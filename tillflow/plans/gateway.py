"""Card-terminal jobs over a tables folder: settlement, rankings, ingest and sync.

Each job takes ``(spark, tables_root)`` plus keyword parameters whose defaults
cover the whole history. Jobs that maintain a table write it under the shared
work folder (``spark.checkpoint.dir``) and return the written rows. The
``*_SQL`` constants state the same results in plain SQL over views named after
the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.core import local_instant
from tillflow.operators import gateway_events as ge
from tillflow.operators import ordering
from tillflow.operators.pos_decode import first_payment_approvals
from tillflow.operators import settlement as st
from tillflow.operators import tenants as tn
from tillflow.plans.params import GATEWAY_FROM, GATEWAY_TO, TOP_K
from tillflow.session import run_folder
from tillflow.sources.commits import written_once
from tillflow.sources.sinks import publish_and_read, write_table
from tillflow.sources.tables import Tables


def _merchants(t: Tables) -> DataFrame:
    return tn.gateway_only_merchants(t.terminals, t.terminal_channels, t.accounts)


# Shared SQL fragments: typed card rows and the gateway-only merchants.
_TXN_CODES_SQL = """
txn AS (
  SELECT *, upper(trim(trans_type)) AS t, upper(trim(status)) AS s, upper(trim(command)) AS c,
         try_strptime(trans_date, '%m/%d/%Y %I:%M:%S %p') AS local_ts,
         CAST(try_strptime(substr(trans_date, 1, 10), '%m/%d/%Y') AS DATE) AS day
  FROM gateway_txns
)"""

GATEWAY_ONLY_MERCHANTS_SQL = """
SELECT m.merchant_id, a.company AS business
FROM (
  SELECT t.merchant_id
  FROM terminals t JOIN terminal_channels l ON l.terminal_id = t.terminal_id
  GROUP BY t.merchant_id
  HAVING bool_or(l.channel_id = 2) AND NOT bool_or(l.channel_id = 1)
) m LEFT JOIN accounts a ON a.account_id = m.merchant_id
"""

_GOM_SQL = f"""
gom AS ({GATEWAY_ONLY_MERCHANTS_SQL}),
owners AS (
  SELECT DISTINCT t.serial, t.merchant_id, g.business
  FROM terminals t JOIN gom g ON g.merchant_id = t.merchant_id
)"""


def gateway_only_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that take card payments on gateway terminals and have no register terminal."""
    return _merchants(Tables(spark, root))


def _settle_sql(from_ts: str, to_ts: str) -> str:
    return f"""
{_TXN_CODES_SQL},
f AS (
  SELECT * FROM txn
  WHERE length(trans_id) > 0
    AND t IS NOT NULL AND t NOT IN ('RETURN CASH', 'AUTH', '')
    AND s IS NOT NULL AND s NOT IN ('FAIL', 'CREATED', 'CANCELLED', '')
    AND local_ts BETWEEN TIMESTAMP '{from_ts}' AND TIMESTAMP '{to_ts}'
),
g AS (
  SELECT serial, trans_id,
    coalesce(max(CASE WHEN t IN ('SALE', 'SALE CASH', 'DEBIT') THEN coalesce(nullif(subtotal, 0), amount, 0) END), 0) AS base,
    coalesce(max(CASE WHEN t IN ('SALE', 'SALE CASH', 'DEBIT') THEN tax END), 0) AS tax0,
    coalesce(max(CASE WHEN t IN ('SALE', 'SALE CASH', 'DEBIT') THEN fee END), 0) AS fee0,
    coalesce(max(CASE WHEN t IN ('SALE', 'SALE CASH', 'TIPADJUSTMENT') OR c = 'TIPADJUSTMENT' THEN tip END), 0) AS tip0,
    bool_or(s = 'TIPPED' OR c = 'TIPADJUSTMENT') AS tipped,
    bool_or(t IN ('VOID', 'VOIDED') OR s = 'VOIDED') AS voided,
    coalesce(sum(CASE WHEN t IN ('REFUND', 'RETURN', 'REFUNDED', 'RETURNED', 'DEBIT RETURN') THEN amount END), 0) AS refund
  FROM f GROUP BY serial, trans_id
),
n AS (
  SELECT serial, trans_id,
    CASE WHEN voided THEN 0 WHEN tipped THEN base - tax0 - fee0 ELSE base END AS net,
    CASE WHEN voided THEN 0 ELSE tip0 END AS tip,
    CASE WHEN voided THEN 0 ELSE fee0 END AS fee,
    CASE WHEN voided THEN 0 ELSE tax0 END AS tax,
    refund, voided, tipped
  FROM g
),
chains AS (
  SELECT serial, trans_id, net, tip, fee, tax, refund,
    CASE WHEN net - refund <= 0.0001 THEN 0 ELSE net + tip + fee + tax - refund END AS amount,
    voided, tipped
  FROM n
)"""


SETTLE_CHAINS_SQL = f"""
WITH {_settle_sql(GATEWAY_FROM, GATEWAY_TO).strip()}
SELECT serial, trans_id, CAST(net AS DECIMAL(12,2)) AS net, CAST(tip AS DECIMAL(12,2)) AS tip,
       CAST(fee AS DECIMAL(12,2)) AS fee, CAST(tax AS DECIMAL(12,2)) AS tax,
       CAST(refund AS DECIMAL(12,2)) AS refund, CAST(amount AS DECIMAL(12,2)) AS amount, voided, tipped
FROM chains
"""


def settle_chains(spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO) -> DataFrame:
    """Net revenue, tip, fee, tax and refund per card transaction chain over a date range."""
    return st.settle_chains(Tables(spark, root).gateway_txns, from_ts, to_ts)


TOP_GATEWAY_MERCHANTS_SQL = f"""
WITH {_settle_sql(GATEWAY_FROM, GATEWAY_TO).strip()},
{_GOM_SQL.strip()},
per AS (
  SELECT o.merchant_id, o.business, count(*) AS transactions, sum(c.refund) AS refund,
         sum(c.net) AS net_sale, sum(c.amount) AS amount
  FROM chains c JOIN owners o ON o.serial = c.serial
  GROUP BY o.merchant_id, o.business
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, business, transactions, CAST(refund AS DECIMAL(12,2)) AS refund,
       CAST(net_sale AS DECIMAL(12,2)) AS net_sale, CAST(amount AS DECIMAL(12,2)) AS amount
FROM per ORDER BY amount DESC, merchant_id LIMIT {TOP_K}
"""


def top_gateway_merchants(
    spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO, k: int = TOP_K
) -> DataFrame:
    """Flagship: top gateway-only merchants by settled card amount over a date range."""
    t = Tables(spark, root)
    return st.top_gateway_merchants(t.gateway_txns, _merchants(t), t.terminals, from_ts, to_ts, k)


DISPLAY_SUBTOTAL_SQL = f"""
WITH {_TXN_CODES_SQL.strip()},
first_sale AS (
  SELECT *, row_number() OVER (PARTITION BY serial, trans_id
                               ORDER BY local_ts NULLS LAST, seq) AS rn
  FROM txn WHERE t IN ('SALE', 'SALE CASH', 'DEBIT') AND length(trans_id) > 0
)
SELECT serial, trans_id, status AS first_status,
  CAST(CASE WHEN upper(trim(status)) = 'PASS' THEN coalesce(nullif(subtotal, 0), amount, 0)
       ELSE coalesce(nullif(subtotal, 0), amount, 0) - coalesce(tax, 0) - coalesce(fee, 0) END
       AS DECIMAL(12,2)) AS display_subtotal
FROM first_sale WHERE rn = 1
"""


def display_subtotal(spark: SparkSession, root: str) -> DataFrame:
    """Documented per-chain subtotal that depends on the first sale's status only."""
    return st.display_subtotal(Tables(spark, root).gateway_txns)


GATEWAY_ONLY_TXNS_SQL = f"""
WITH {_TXN_CODES_SQL.strip()},
rows AS (
  SELECT * FROM txn
  WHERE length(trans_id) > 0 AND t IS NOT NULL AND t NOT IN ('RETURN CASH', 'AUTH')
    AND s IS NOT NULL AND s NOT IN ('FAIL', '')
    AND local_ts >= TIMESTAMP '{GATEWAY_FROM}' AND local_ts < TIMESTAMP '{GATEWAY_TO}'
)
SELECT r.seq, r.serial, r.trans_id, r.trans_type, r.status, r.amount
FROM rows r
WHERE NOT EXISTS (
    SELECT 1 FROM pos_payments p JOIN terminals tm ON tm.terminal_id = p.terminal_id
    WHERE tm.serial = r.serial AND p.approval_id = r.trans_id)
  AND NOT EXISTS (
    SELECT 1 FROM pos_payments p
    WHERE length(p.approval_id) > 0
      AND timezone('America/Los_Angeles', p.paid_at) >= TIMESTAMP '{GATEWAY_FROM}'
      AND timezone('America/Los_Angeles', p.paid_at) < TIMESTAMP '{GATEWAY_TO}'
      AND p.approval_id = split_part(r.order_label, '-', 1))
"""


def gateway_only_txns(spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO) -> DataFrame:
    """Card transactions in range not already counted by a register payment."""
    t = Tables(spark, root)
    return st.gateway_only_txns(t.gateway_txns, t.pos_payments, t.terminals, from_ts, to_ts)


def terminal_records(
    spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO,
    excluded_merchants: list[int] | None = None,
) -> DataFrame:
    """Per physical card terminal, its listed transactions in range newest first."""
    t = Tables(spark, root)
    return st.terminal_records(t.gateway_txns, t.terminals, from_ts, to_ts, excluded_merchants)


TERMINAL_RECORD_ROWS_SQL = f"""
WITH {_TXN_CODES_SQL.strip()},
phys AS (
  SELECT terminal_id, serial FROM terminals WHERE online_store_name IS NULL OR length(trim(online_store_name)) = 0
)
SELECT p.terminal_id, p.serial, x.seq, x.trans_id, x.trans_type, x.status, x.amount, x.trans_date
FROM txn x JOIN phys p ON p.serial = x.serial
WHERE x.t IS NOT NULL AND x.t NOT IN ('RETURN CASH', 'AUTH', '')
  AND x.s IS NOT NULL AND x.s NOT IN ('FAIL', 'REFUNDED', '')
  AND x.local_ts >= TIMESTAMP '{GATEWAY_FROM}' AND x.local_ts < TIMESTAMP '{GATEWAY_TO}'
"""


def terminal_record_rows(
    spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO,
    excluded_merchants: list[int] | None = None,
) -> DataFrame:
    """The terminal records as one row per listed transaction, for ranges where a
    terminal's history is too large to nest in one row."""
    t = Tables(spark, root)
    return st.terminal_records_flat(t.gateway_txns, t.terminals, from_ts, to_ts, excluded_merchants)


def transaction_chains(spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO) -> DataFrame:
    """Per terminal, gateway-only transactions plus linked events, ordered chains with the sale first."""
    t = Tables(spark, root)
    return st.transaction_chains(t.gateway_txns, t.pos_payments, t.terminals, from_ts, to_ts)


# Decoded gateway log as SQL: every field read as text, money cast to cents.
_DECODED_LOG_SQL = """
dl0 AS (
  SELECT seq, serial, last_mod, json_valid(content) AS parsed,
         CASE WHEN json_valid(content) THEN content END AS valid_text
  FROM gateway_log
),
dl AS (
  SELECT seq, serial, last_mod, parsed,
         coalesce(json_type(valid_text) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS content
  FROM dl0
),
dec AS (
  SELECT seq, serial, last_mod, parsed, is_object,
    json_extract_string(content, '$.orderID') AS order_label,
    json_extract_string(content, '$.trans_id') AS trans_id,
    json_extract_string(content, '$.original_trans_id') AS original_trans_id,
    json_extract_string(content, '$.trans_date') AS trans_date,
    json_extract_string(content, '$.trans_type') AS trans_type,
    json_extract_string(content, '$.command') AS command,
    json_extract_string(content, '$.Status') AS status,
    TRY_CAST(json_extract_string(content, '$.amount') AS DECIMAL(12,2)) AS amount,
    coalesce(TRY_CAST(json_extract_string(content, '$.requested_amount') AS DECIMAL(12,2)),
             TRY_CAST(json_extract_string(content, '$.amount') AS DECIMAL(12,2))) AS requested_amount,
    TRY_CAST(json_extract_string(content, '$.subtotal') AS DECIMAL(12,2)) AS subtotal,
    TRY_CAST(json_extract_string(content, '$.tax') AS DECIMAL(12,2)) AS tax,
    TRY_CAST(json_extract_string(content, '$.tech_fee_amount') AS DECIMAL(12,2)) AS fee,
    TRY_CAST(json_extract_string(content, '$.tip') AS DECIMAL(12,2)) AS tip
  FROM dl WHERE is_object
)"""

_TXN_COLS_SQL = (
    "seq, serial, last_mod, order_label, trans_id, original_trans_id, trans_date, trans_type, "
    "command, status, amount, requested_amount, subtotal, tax, fee, tip"
)

INGEST_GATEWAY_EVENTS_SQL = f"""
WITH {_DECODED_LOG_SQL.strip()},
acc AS (SELECT * FROM dec WHERE serial IN (SELECT serial FROM terminals)),
v AS (
  SELECT *, row_number() OVER (PARTITION BY serial, trans_id, trans_type, status, requested_amount, trans_date
                               ORDER BY last_mod DESC, seq) AS rn
  FROM acc WHERE length(trans_id) > 0
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY serial, order_label, trans_date, trans_id ORDER BY seq) AS rn2
  FROM v WHERE rn = 1
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY serial, order_label, status ORDER BY last_mod DESC, seq) AS rn
  FROM acc WHERE trans_id IS NULL OR length(trans_id) = 0
)
SELECT {_TXN_COLS_SQL} FROM w WHERE rn2 = 1
UNION ALL
SELECT {_TXN_COLS_SQL} FROM p WHERE rn = 1
"""


def ingest_gateway_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn the raw card-terminal log into one typed, deduplicated row per event version.

    Writes the transaction table, the uploads left out of it and the losers of the stored
    key to the new folder ``out`` and returns the written transaction rows.
    """
    t = Tables(spark, root)
    out = out or run_folder(spark, "ingest_gateway_events")
    # The log is parsed once and the versions ranked once; each output is a
    # filter of those two written tables.
    staged = write_table(ge.staged_events(t.gateway_log, t.terminals), f"{out}/staged")
    write_table(ge.left_out_of(staged), f"{out}/quarantine")
    ranked = write_table(ge.ranked_gateway_events(ge.accepted_of(staged)), f"{out}/ranked")
    write_table(ranked.where(~F.col("winner")).select(*ge.TXN_COLUMNS), f"{out}/key_losers")
    return write_table(ranked.where("winner").select(*ge.TXN_COLUMNS), f"{out}/gateway_txns")


QUARANTINE_GATEWAY_UPLOADS_SQL = """
WITH d0 AS (
  SELECT seq, serial, json_valid(content) AS parsed,
         CASE WHEN json_valid(content) THEN content END AS valid_text
  FROM gateway_log
),
d1 AS (
  SELECT seq, serial, parsed, coalesce(json_type(valid_text) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS obj
  FROM d0
),
d AS (
  SELECT seq, serial, parsed, is_object,
         json_extract_string(obj, '$.trans_date') AS trans_date,
         json_extract_string(obj, '$.trans_type') AS trans_type
  FROM d1
),
k AS (SELECT serial, bool_and(coalesce(blocked, false)) AS all_blocked FROM terminals GROUP BY serial),
r AS (
  SELECT d.seq, d.serial,
    CASE WHEN NOT d.parsed THEN 'invalid_json'
         WHEN NOT d.is_object THEN 'not_object'
         WHEN d.trans_date IS NULL OR d.trans_type IS NULL THEN 'missing_field'
         WHEN k.all_blocked IS NULL THEN 'unknown_terminal'
         WHEN k.all_blocked THEN 'no_merchant' END AS reason
  FROM d LEFT JOIN k ON k.serial = d.serial
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def quarantine_gateway_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Gateway log rows that ingest rejects, with one reason each."""
    t = Tables(spark, root)
    return ge.quarantine_gateway_uploads(t.gateway_log, t.terminals)


SYNC_GATEWAY_TXNS_SQL = f"""
WITH {_DECODED_LOG_SQL.replace('FROM dl WHERE is_object', 'FROM dl').strip()},
usable AS (
  SELECT * FROM dec
  WHERE is_object AND length(serial) > 0 AND length(order_label) > 0
    AND length(trans_date) > 0 AND length(trans_id) > 0
),
stored AS (
  SELECT serial, order_label, trans_date, trans_id, max(last_mod) AS stored_max
  FROM gateway_txns
  WHERE length(serial) > 0 AND length(order_label) > 0 AND length(trans_date) > 0 AND length(trans_id) > 0
  GROUP BY ALL
),
k AS (
  SELECT u.seq, u.last_mod, s.stored_max,
    max(u.last_mod) OVER (PARTITION BY u.serial, u.order_label, u.trans_date, u.trans_id ORDER BY u.seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM usable u LEFT JOIN stored s USING (serial, order_label, trans_date, trans_id)
)
SELECT seq,
  CASE WHEN coalesce(stored_max >= last_mod, false) OR coalesce(prev_max >= last_mod, false) THEN 'existing'
       WHEN stored_max IS NOT NULL THEN 'updated' ELSE 'inserted' END AS outcome
FROM k
UNION ALL
SELECT seq,
  CASE WHEN NOT is_object THEN 'error'
       WHEN trans_id IS NULL OR length(trans_id) = 0 OR trans_date IS NULL OR length(trans_date) = 0 THEN 'skipped'
       ELSE 'inserted' END AS outcome
FROM dec
WHERE seq NOT IN (SELECT seq FROM usable)
"""


def sync_gateway_txns(spark: SparkSession, root: str) -> DataFrame:
    """Backfill stored transactions from the raw log, labelling each log event.

    Writes the merged table and the outcome counts; returns one outcome per log row.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "sync_gateway_txns")
    # The outcomes and the merged table both read the decoded log; it is parsed once.
    decoded = write_table(ge.decode_gateway_events(t.gateway_log), f"{out}/decoded")
    outcomes, merged = ge.sync_decoded(decoded, t.gateway_txns)
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_table(merged, f"{out}/gateway_txns")
    write_table(outcomes.groupBy("outcome").count(), f"{out}/outcome_counts")
    return outcomes


REBASE_EVENT_TIMES_SQL = """
WITH d0 AS (
  SELECT seq, last_mod, CASE WHEN json_valid(content) THEN content END AS valid_text FROM gateway_log
),
d AS (
  SELECT seq, last_mod,
    try_strptime(json_extract_string(CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END, '$.trans_date'),
                 '%m/%d/%Y %I:%M:%S %p') AS local_ts
  FROM d0
)
SELECT seq, last_mod, CAST(epoch(local_ts) AS BIGINT) + 7 * 3600 AS new_last_mod,
       CAST(epoch(local_ts) AS BIGINT) + 7 * 3600 <> last_mod AS changed
FROM d WHERE local_ts IS NOT NULL
"""


def rebase_event_times(spark: SparkSession, root: str, zone: str = "-07:00") -> DataFrame:
    """Reset each raw event's device time from its transaction date where they differ."""
    return ge.rebase_event_times(Tables(spark, root).gateway_log, zone)


DUPLICATE_EVENT_REPORT_SQL = f"""
WITH {_DECODED_LOG_SQL.strip()}
SELECT serial, trans_id, trans_type, status, requested_amount, trans_date,
       count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM dec WHERE length(trans_id) > 0
GROUP BY serial, trans_id, trans_type, status, requested_amount, trans_date
HAVING count(*) > 1
"""


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw gateway event versions seen more than once, with copies and seq span."""
    return ge.duplicate_event_report(Tables(spark, root).gateway_log)


GATEWAY_SUMMARY_SQL = f"""
WITH {_TXN_CODES_SQL.strip()},
r AS (
  SELECT trans_type, coalesce(nullif(status, ''), 'UNKNOWN') AS status_label, amount
  FROM txn WHERE local_ts BETWEEN TIMESTAMP '{GATEWAY_FROM}' AND TIMESTAMP '{GATEWAY_TO}'
)
SELECT 'type' AS grouping, trans_type AS value, count(*) AS rows, CAST(sum(amount) AS DECIMAL(12,2)) AS amount
FROM r GROUP BY trans_type
UNION ALL
SELECT 'status', status_label, count(*), CAST(sum(amount) AS DECIMAL(12,2)) FROM r GROUP BY status_label
UNION ALL
SELECT 'all', NULL, count(*), CAST(sum(amount) AS DECIMAL(12,2)) FROM r
"""


def gateway_summary(spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO) -> DataFrame:
    """Counts of stored gateway rows by type and by status, with totals, over a range."""
    txns = Tables(spark, root).gateway_txns
    return ge.gateway_summary(txns, st.in_range(st.trans_time(), from_ts, to_ts, to_inclusive=True))


def land_gateway_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Land raw single or array gateway uploads as one log row per event."""
    return ge.land_gateway_uploads(Tables(spark, root).gateway_log)


def publish_snapshot(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish the settled chains as the current version of the table at ``base`` and read it back.

    A run that fails, or that another one overtakes, leaves the current version in use.
    """
    chains = st.settle_chains(Tables(spark, root).gateway_txns)
    return publish_and_read(chains, base or run_folder(spark, "settled_chains"))


def _approvals_of_uploads(pos_log: DataFrame) -> DataFrame:
    return first_payment_approvals(pos_log)


def match_gateway_to_pos(spark: SparkSession, root: str) -> DataFrame:
    """Match card events to register uploads by approval id, per merchant."""
    t = Tables(spark, root)
    return ge.match_gateway_to_pos(t.gateway_log, _approvals_of_uploads(t.pos_log), t.terminals)



# The streamed transaction table equals the batch ingest, projected.
STREAM_GATEWAY_DEDUP_SQL = f"""
SELECT seq, serial, last_mod, trans_id, trans_type, status, amount FROM ({INGEST_GATEWAY_EVENTS_SQL})
"""

# The latest emission per chain equals settlement over the whole table, without a range.
STREAM_CHAIN_STATE_SQL = f"""
WITH {_settle_sql('0001-01-01 00:00:00', '9999-12-31 23:59:59').strip()}
SELECT serial, trans_id, CAST(net AS DECIMAL(12,2)) AS net, CAST(tip AS DECIMAL(12,2)) AS tip,
       CAST(fee AS DECIMAL(12,2)) AS fee, CAST(tax AS DECIMAL(12,2)) AS tax,
       CAST(refund AS DECIMAL(12,2)) AS refund, CAST(amount AS DECIMAL(12,2)) AS amount
FROM chains
"""


def page_terminal_log(
    spark: SparkSession, root: str, from_ts: str = GATEWAY_FROM, to_ts: str = GATEWAY_TO, page_size: int = 1000,
    excluded_merchants: list[int] | None = None, page: int | None = None, base: str | None = None,
) -> DataFrame:
    """Raw card-terminal events per physical terminal in range, ordered by serial then
    newest first and numbered into pages of ``page_size`` rows: all pages, or only ``page``.

    The ordered log is stored in ranges at ``base``, with an index of the rows in each. Calls with the
    ``base`` of an earlier one page through what that one stored: a page reads only the
    ranges that hold it, and neither the log nor the bounds are looked at again.
    """
    order = ge.terminal_log_order()

    def store(folder: str) -> None:
        t = Tables(spark, root)
        lo = int(local_instant(from_ts).timestamp())
        hi = int(local_instant(to_ts).timestamp())
        rows = ge.terminal_log_rows(t.gateway_log, t.terminals, lo, hi, excluded_merchants)
        ranges = write_table(ordering.range_chunks(rows, order), f"{folder}/ranges", ["_chunk"])
        write_table(ordering.range_offsets(ranges), f"{folder}/index")

    folder = written_once(spark, base or run_folder(spark, "page_terminal_log"), store)
    stored, index = spark.read.parquet(f"{folder}/ranges"), spark.read.parquet(f"{folder}/index")
    if page is None:
        numbered = ordering.number_rows(stored, order)
    else:
        numbered = ordering.numbered_slice(stored, index, order, (page - 1) * page_size + 1, page * page_size)
    return numbered.select(
        "row_no", (F.floor((F.col("row_no") - 1) / page_size) + 1).cast("bigint").alias("page"),
        "terminal_id", "merchant_id", "serial", "description", "seq", "last_mod", "content",
    )


PAGE_TERMINAL_LOG_SQL = f"""
WITH t AS (
  SELECT terminal_id, merchant_id, serial, description FROM terminals
  WHERE online_store_name IS NULL OR length(trim(online_store_name)) = 0
),
j AS (
  SELECT t.*, g.seq, g.last_mod, g.content FROM t LEFT JOIN gateway_log g
    ON upper(trim(g.serial)) = upper(trim(t.serial))
   AND g.last_mod > epoch(TIMESTAMPTZ '{GATEWAY_FROM} America/Los_Angeles')
   AND g.last_mod < epoch(TIMESTAMPTZ '{GATEWAY_TO} America/Los_Angeles')
),
n AS (
  SELECT *, row_number() OVER (ORDER BY serial NULLS FIRST, terminal_id, last_mod DESC NULLS LAST,
                                        seq DESC NULLS LAST) AS row_no
  FROM j
)
SELECT row_no, CAST(floor((row_no - 1) / 1000) + 1 AS BIGINT) AS page, terminal_id, merchant_id, serial,
       description, seq, last_mod, content
FROM n
"""
