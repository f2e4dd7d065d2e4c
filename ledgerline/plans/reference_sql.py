"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one query over the input tables registered as views under
their names, written the plain way: window functions and full scans, with
the deployed rules spelled out and the sample-data key's HMAC pads inlined.
Tests run these next to the Spark jobs and compare the results.
"""

from __future__ import annotations

from ledgerline.functions.hmac import _pads
from ledgerline.plans.config import SAMPLE_DATA_KEY

_IPAD, _OPAD = (p.hex() for p in _pads(SAMPLE_DATA_KEY))


def _hmac(expr: str) -> str:
    return f"lower(sha256(unhex('{_OPAD}') || unhex(sha256(unhex('{_IPAD}') || encode(CAST({expr} AS VARCHAR))))))"


_VALID_DAY = (
    "(regexp_full_match(substr(occurredAt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(substr(occurredAt, 1, 10), '%Y-%m-%d') IS NOT NULL)"
)
_USABLE_ID = "(transactionId IS NOT NULL AND transactionId <> '')"

# Silver: earliest arrival per id among usable, dated deliveries, pseudonymized.
SILVER_CTE = f"""
eligible AS (
  SELECT * FROM bank_events WHERE {_USABLE_ID} AND coalesce({_VALID_DAY}, false)
),
first_arrival AS (
  SELECT * FROM eligible
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY received_at, delivery_id) = 1
),
silver AS (
  SELECT transactionId, {_hmac('accountId')} AS accountId, {_hmac('customerId')} AS customerId,
         occurredAt, settledAt, amountCents, currency, balanceAfterCents, balanceCurrency,
         transactionType, status, accountBic, {_hmac('counterpartyIban')} AS counterpartyIban,
         counterpartyBic, eventId, isInternal,
         substr(occurredAt, 1, 4) AS year, substr(occurredAt, 6, 2) AS month, substr(occurredAt, 9, 2) AS day,
         CAST(substr(occurredAt, 1, 10) AS DATE) AS day_date
  FROM first_arrival
)"""

SILVER_TRANSACTIONS_SQL = f"""WITH {SILVER_CTE}
SELECT transactionId, accountId, customerId, occurredAt, settledAt, amountCents, currency, balanceAfterCents,
       balanceCurrency, transactionType, status, accountBic, counterpartyIban, counterpartyBic, eventId,
       isInternal, year, month, day
FROM silver"""

DAILY_SPEND_BY_ACCOUNT_SQL = f"""WITH {SILVER_CTE}
SELECT accountId, day_date AS day, CAST(sum(amountCents) AS BIGINT) AS totalCents, count(*) AS txCount
FROM silver GROUP BY accountId, day_date"""

DAILY_VOLUME_BY_TYPE_SQL = f"""WITH {SILVER_CTE}
SELECT transactionType, day_date AS day, count(*) AS txCount, CAST(sum(amountCents) AS BIGINT) AS totalCents
FROM silver GROUP BY transactionType, day_date"""

DAILY_NET_FLOW_BY_ACCOUNT_SQL = f"""WITH {SILVER_CTE}
SELECT accountId, day_date AS day,
       CAST(sum(CASE WHEN amountCents > 0 THEN amountCents ELSE 0 END) AS BIGINT) AS creditCents,
       CAST(sum(CASE WHEN amountCents < 0 THEN -amountCents ELSE 0 END) AS BIGINT) AS debitCents,
       CAST(sum(amountCents) AS BIGINT) AS netCents
FROM silver GROUP BY accountId, day_date"""

GOLD_CONTROL_TOTALS_SQL = f"""WITH {SILVER_CTE},
nf AS (
  SELECT day_date AS day, accountId,
         sum(CASE WHEN amountCents > 0 THEN amountCents ELSE 0 END) AS c,
         sum(CASE WHEN amountCents < 0 THEN -amountCents ELSE 0 END) AS d,
         sum(amountCents) AS n
  FROM silver GROUP BY 1, 2
),
vo AS (SELECT day_date AS day, transactionType, sum(amountCents) AS t FROM silver GROUP BY 1, 2),
rows_per_day AS (SELECT day_date AS day, count(*) AS tx_count FROM silver GROUP BY 1),
nf_day AS (SELECT day, sum(c) AS credit_cents, sum(d) AS debit_cents, sum(n) AS net_cents FROM nf GROUP BY day),
vo_day AS (SELECT day, sum(t) AS volume_cents FROM vo GROUP BY day)
SELECT r.day, r.tx_count, CAST(credit_cents AS BIGINT) AS credit_cents, CAST(debit_cents AS BIGINT) AS debit_cents,
       CAST(net_cents AS BIGINT) AS net_cents, CAST(net_cents AS BIGINT) AS spend_cents,
       CAST(volume_cents AS BIGINT) AS volume_cents
FROM rows_per_day r LEFT JOIN nf_day USING (day) LEFT JOIN vo_day USING (day)"""


def _card(source_sql: str, measure: str, key: str, columns: str) -> str:
    return f"""WITH g AS ({source_sql})
SELECT CAST(row_number() OVER (ORDER BY day DESC, {measure} DESC NULLS LAST, {key} ASC NULLS LAST) AS INTEGER) AS rank, {columns}
FROM g ORDER BY day DESC, {measure} DESC NULLS LAST, {key} ASC NULLS LAST LIMIT 1000"""


DASHBOARD_DAILY_SPEND_SQL = _card(DAILY_SPEND_BY_ACCOUNT_SQL, "totalCents", "accountId", "accountId, day, totalCents, txCount")
DASHBOARD_DAILY_VOLUME_SQL = _card(DAILY_VOLUME_BY_TYPE_SQL, "txCount", "transactionType", "transactionType, day, txCount, totalCents")
DASHBOARD_DAILY_NET_FLOW_SQL = _card(
    DAILY_NET_FLOW_BY_ACCOUNT_SQL, "netCents", "accountId", "accountId, day, creditCents, debitCents, netCents"
)

SILVER_DEDUP_SQL = f"""WITH {SILVER_CTE}
SELECT transactionId, delivery_id, received_at, occurredAt, amountCents, status FROM first_arrival"""

SILVER_SCAN_MARCH_2025_SQL = f"""WITH {SILVER_CTE}
SELECT transactionId, accountId, occurredAt, amountCents, transactionType, status, day_date AS day
FROM silver WHERE day_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""

DERIVE_PARTITIONS_SQL = f"""WITH once AS (
  SELECT * FROM bank_events WHERE {_USABLE_ID}
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY received_at) = 1
)
SELECT delivery_id,
       CASE WHEN v THEN substr(occurredAt, 1, 4) END AS year,
       CASE WHEN v THEN substr(occurredAt, 6, 2) END AS month,
       CASE WHEN v THEN substr(occurredAt, 9, 2) END AS day,
       CASE WHEN v THEN CAST(substr(occurredAt, 1, 10) AS DATE) END AS day_date,
       v AS valid
FROM (SELECT *, coalesce({_VALID_DAY}, false) AS v FROM once)"""

_ARRIVAL_DATE = "CAST(received_at AT TIME ZONE 'UTC' AS DATE)"

DUPLICATE_DELIVERY_REPORT_SQL = f"""WITH d AS (SELECT * FROM bank_events WHERE {_USABLE_ID}),
firsts AS (
  SELECT transactionId, delivery_id AS first_delivery FROM d
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY received_at, delivery_id) = 1
)
SELECT {_ARRIVAL_DATE} AS arrival_date, count(*) AS deliveries, count(DISTINCT delivery_id) AS distinct_deliveries,
       count(DISTINCT transactionId) AS transactions,
       count(DISTINCT CASE WHEN delivery_id <> first_delivery THEN delivery_id END) AS resent
FROM d JOIN firsts USING (transactionId) GROUP BY 1"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH once AS (
  SELECT * FROM bank_events WHERE {_USABLE_ID}
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY received_at) = 1
),
dated AS (
  SELECT {_ARRIVAL_DATE} AS arrival_date, CAST(substr(occurredAt, 1, 10) AS DATE) AS event_day
  FROM once WHERE coalesce({_VALID_DAY}, false)
)
SELECT arrival_date, count(*) AS events, sum(CASE WHEN event_day < arrival_date THEN 1 ELSE 0 END) AS late_events,
       CAST(greatest(max(arrival_date - event_day), 0) AS INTEGER) AS max_days_late
FROM dated GROUP BY arrival_date"""

RAW_STORE_LATEST_SQL = f"""SELECT transactionId, accountId, customerId, occurredAt, settledAt, amountCents, currency,
       balanceAfterCents, balanceCurrency, description, transactionType, status, accountBic, counterpartyName,
       counterpartyIban, counterpartyBic, bankReference, eventId, isInternal, received_at, delivery_id
FROM bank_events WHERE {_USABLE_ID}
QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY received_at DESC, delivery_id DESC) = 1"""

RAW_SILVER_DIVERGENCE_SQL = f"""WITH {SILVER_CTE},
raw AS ({RAW_STORE_LATEST_SQL})
SELECT s.transactionId, s.status AS silver_status, r.status AS raw_status, s.amountCents AS silver_amount,
       r.amountCents AS raw_amount, s.occurredAt AS silver_occurred_at, r.occurredAt AS raw_occurred_at
FROM silver s JOIN raw r USING (transactionId)
WHERE s.status IS DISTINCT FROM r.status OR s.amountCents IS DISTINCT FROM r.amountCents
   OR s.occurredAt IS DISTINCT FROM r.occurredAt"""

HASH_ONLY_RULES_SQL = f"""SELECT delivery_id, {_hmac('accountId')} AS accountId, {_hmac('customerId')} AS customerId,
       {_hmac('settledAt')} AS settledAt, {_hmac('amountCents')} AS amountCents,
       {_hmac('isInternal')} AS isInternal
FROM bank_events"""

IDLE_ALERT_SQL = """WITH once AS (
  SELECT DISTINCT instance_id, ts, cpu_percent FROM cpu_samples
),
periods AS (
  SELECT instance_id, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start, avg(cpu_percent) AS avg_cpu
  FROM once WHERE cpu_percent IS NOT NULL GROUP BY 1, 2
),
low AS (SELECT * FROM periods WHERE avg_cpu < 5)
SELECT a.instance_id, a.period_start, a.avg_cpu, b.avg_cpu AS prev_avg_cpu
FROM low a JOIN low b ON a.instance_id = b.instance_id AND b.period_start = a.period_start - INTERVAL 300 SECOND"""

PARSE_FIELD_RULES_SQL = """WITH r AS (SELECT DISTINCT rule_set, position, selector, action FROM field_rules),
s AS (
  SELECT rule_set,
         bool_or(action NOT IN ('keep', 'hash', 'drop', 'partition-key')) AS bad_action,
         bool_or(NOT regexp_full_match(selector, '\\$\\.[A-Za-z0-9_]+')) AS bad_selector,
         count(DISTINCT position) AS rules
  FROM r GROUP BY rule_set
)
SELECT rule_set, NOT (bad_action OR bad_selector) AS valid,
       CASE WHEN bad_action THEN 'unknown_action' WHEN bad_selector THEN 'bad_selector' END AS error, rules
FROM s"""

BRONZE_SILVER_RECONCILIATION_SQL = f"""WITH {SILVER_CTE},
lines AS (SELECT * FROM bank_events WHERE {_USABLE_ID} AND coalesce({_VALID_DAY}, false)),
b AS (SELECT CAST(substr(occurredAt, 1, 10) AS DATE) AS day, count(*) AS bronze_lines,
             count(DISTINCT transactionId) AS bronze_ids FROM lines GROUP BY 1),
s AS (SELECT day_date AS day, count(*) AS silver_rows FROM silver GROUP BY 1)
SELECT day, bronze_lines, bronze_ids, coalesce(silver_rows, 0) AS silver_rows FROM b LEFT JOIN s USING (day)"""


TRANSACTION_HISTORY_SQL = """
WITH once AS (
  SELECT DISTINCT transactionId AS id, received_at, delivery_id, status, amountCents, occurredAt, settledAt
  FROM bank_events WHERE transactionId <> ''
), compared AS (
  SELECT *, row_number() OVER w = 1
    OR status IS DISTINCT FROM lag(status) OVER w OR amountCents IS DISTINCT FROM lag(amountCents) OVER w
    OR occurredAt IS DISTINCT FROM lag(occurredAt) OVER w OR settledAt IS DISTINCT FROM lag(settledAt) OVER w AS starts
  FROM once WINDOW w AS (PARTITION BY id ORDER BY received_at, delivery_id)
)
SELECT id AS transactionId, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  status, amountCents, occurredAt, settledAt
FROM compared WHERE starts WINDOW w AS (PARTITION BY id ORDER BY received_at, delivery_id)
"""

SETTLEMENT_BACKLOG_SQL = """
WITH latest AS (
  SELECT * FROM bank_events WHERE transactionId <> ''
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY received_at DESC, delivery_id DESC) = 1
), dated AS (
  SELECT currency, coalesce(amountCents, 0) AS cents,
    CASE WHEN regexp_matches(occurredAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(occurredAt[1:10] AS DATE) END AS occurred,
    CASE WHEN regexp_matches(settledAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(settledAt[1:10] AS DATE) END AS settled
  FROM latest
), steps AS (
  SELECT currency, occurred AS day, 1 AS o, 0 AS s, cents FROM dated WHERE occurred IS NOT NULL
  UNION ALL
  SELECT currency, greatest(occurred, settled), 0, 1, -cents FROM dated WHERE occurred IS NOT NULL AND settled IS NOT NULL
), days AS (
  SELECT currency, day, sum(o) AS occurred_count, sum(s) AS settled_count, sum(cents) AS cents FROM steps GROUP BY ALL
)
SELECT currency, day, occurred_count, settled_count, sum(occurred_count - settled_count) OVER w AS open_count, sum(cents) OVER w AS open_cents
FROM days WINDOW w AS (PARTITION BY currency ORDER BY day)
"""
