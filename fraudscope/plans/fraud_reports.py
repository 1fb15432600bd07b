"""Fraud report queries over ``card_txns`` in a tables folder, with reference SQL.

The SQL constants (DuckDB dialect, over a view ``card_txns``) state what each query returns;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope import schema as S
from fraudscope.operators import invariants as INV
from fraudscope.operators import reports as R
from fraudscope.operators import trends as T
from fraudscope.operators import velocity as VE
from fraudscope.operators import versions as V
from fraudscope.sources.tables import card_txns


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label: fraud, genuine and unlabelled."""
    return R.class_balance(card_txns(spark, tables_dir))


def merchant_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk and fraud counts per merchant with category and type."""
    return R.merchant_risk(card_txns(spark, tables_dir))


def fraud_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud counts per country, city size and currency, most fraud first."""
    return R.fraud_by_location(card_txns(spark, tables_dir))


def fraud_amount_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud loss per country and currency as money text, largest first."""
    return R.fraud_amount_by_country(card_txns(spark, tables_dir))


def fraud_by_channel_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud counts per channel and device."""
    return R.fraud_by_channel_device(card_txns(spark, tables_dir))


def top_fraud_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most fraud rows."""
    return R.top_fraud_customers(card_txns(spark, tables_dir))


def report_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the six fraud reports."""
    return R.report_record_counts(card_txns(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten whole raw rows for a person to look at."""
    return R.preview(card_txns(spark, tables_dir).select(*S.RAW_COLUMNS), n=10)


def daily_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: transactions, fraud transactions and customers hit."""
    return R.daily_fraud_summary(card_txns(spark, tables_dir))


def latest_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every transaction."""
    return V.latest_transaction_versions(card_txns(spark, tables_dir))


def fraud_amount_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud loss per country and currency, counting each transaction once in its latest form."""
    return R.fraud_amount_by_country(V.latest_transaction_versions(card_txns(spark, tables_dir)))


def report_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-checks between report families; evaluating it fails if one does not hold."""
    return INV.report_invariants(card_txns(spark, tables_dir))


def fraud_rate_by_hour_and_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per hour of day and channel, each transaction once in its current version."""
    return T.fraud_rate_by_hour_and_channel(card_txns(spark, tables_dir))


def merchant_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly fraud rate per merchant category with its change from the week before."""
    return T.merchant_fraud_trend(card_txns(spark, tables_dir))


def customer_velocity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with five or more transactions within one hour at some point."""
    return VE.customer_velocity_flags(card_txns(spark, tables_dir), threshold=5)


def customer_amount_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest one-hour spend of every customer in each currency, with when it happened."""
    return VE.customer_amount_velocity(card_txns(spark, tables_dir))


CLASS_BALANCE_SQL = """
SELECT is_fraud, count(*) AS count FROM card_txns GROUP BY is_fraud
"""

MERCHANT_RISK_SQL = """
SELECT merchant_category, merchant_type, merchant,
       count(*) FILTER (WHERE high_risk_merchant) AS high_risk_count,
       count(*) FILTER (WHERE is_fraud) AS is_fraud_count
FROM card_txns
GROUP BY merchant_category, merchant_type, merchant
ORDER BY merchant_category NULLS FIRST, merchant_type NULLS FIRST, merchant NULLS FIRST
"""

FRAUD_BY_LOCATION_SQL = """
SELECT country, city_size, currency, count(*) FILTER (WHERE is_fraud) AS is_fraud_count
FROM card_txns
GROUP BY country, city_size, currency
ORDER BY is_fraud_count DESC, country NULLS FIRST, city_size NULLS FIRST, currency NULLS FIRST
"""

_FRAUD_AMOUNT_BODY = """
SELECT country, currency,
       CASE WHEN total IS NULL THEN NULL
            ELSE format('{:,.2f}', CAST(round(total, 2) AS DOUBLE)) END AS sum_amount
FROM (
  SELECT country, currency, sum(CAST(amount AS DECIMAL(28,6))) AS total
  FROM source WHERE is_fraud GROUP BY country, currency
)
ORDER BY total DESC NULLS LAST, country NULLS FIRST, currency NULLS FIRST
"""

FRAUD_AMOUNT_BY_COUNTRY_SQL = "WITH source AS (SELECT * FROM card_txns)" + _FRAUD_AMOUNT_BODY

FRAUD_BY_CHANNEL_DEVICE_SQL = """
SELECT channel, device, count(*) AS count
FROM card_txns WHERE is_fraud
GROUP BY channel, device
ORDER BY channel NULLS FIRST, device NULLS FIRST
"""

TOP_FRAUD_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS count
FROM card_txns WHERE is_fraud
GROUP BY customer_id
ORDER BY count DESC, customer_id NULLS FIRST
LIMIT 10
"""

REPORT_RECORD_COUNTS_SQL = f"""
SELECT 'class_balance' AS report, (SELECT count(*) FROM ({CLASS_BALANCE_SQL})) AS record_count
UNION ALL SELECT 'merchant_risk', (SELECT count(*) FROM ({MERCHANT_RISK_SQL}))
UNION ALL SELECT 'fraud_by_location', (SELECT count(*) FROM ({FRAUD_BY_LOCATION_SQL}))
UNION ALL SELECT 'fraud_amount_by_country', (SELECT count(*) FROM ({FRAUD_AMOUNT_BY_COUNTRY_SQL}))
UNION ALL SELECT 'fraud_by_channel_device', (SELECT count(*) FROM ({FRAUD_BY_CHANNEL_DEVICE_SQL}))
UNION ALL SELECT 'top_fraud_customers', (SELECT count(*) FROM ({TOP_FRAUD_CUSTOMERS_SQL}))
"""

DAILY_FRAUD_SUMMARY_SQL = """
SELECT CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date,
       count(*) AS txn_count,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(DISTINCT customer_id) FILTER (WHERE is_fraud) AS fraud_customers
FROM card_txns
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""

_LATEST_SQL = """
SELECT txn_id, customer_id, card_number, "timestamp", merchant_category, merchant_type, merchant,
       amount, currency, country, city, city_size, card_type, card_present, device, channel,
       distance_from_home, high_risk_merchant, transaction_hour, weekend_transaction, is_fraud,
       device_fingerprint, ip_address, velocity_1h, ingested_at
FROM card_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
"""

LATEST_TRANSACTION_VERSIONS_SQL = _LATEST_SQL

FRAUD_AMOUNT_LATEST_VERSIONS_SQL = f"WITH source AS ({_LATEST_SQL})" + _FRAUD_AMOUNT_BODY

REPORT_INVARIANTS_SQL = """
WITH n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS fraud FROM card_txns),
keyed_loc AS (
  SELECT sum(c) AS s FROM (
    SELECT country || '-' || city_size || '-' || currency AS key,
           count(*) FILTER (WHERE is_fraud) AS c
    FROM card_txns GROUP BY 1 HAVING c > 0)
),
keyed_chan AS (
  SELECT sum(c) AS s FROM (
    SELECT channel || '-' || device AS key, count(*) FILTER (WHERE is_fraud) AS c
    FROM card_txns GROUP BY 1 HAVING c > 0)
)
SELECT 'fraud_vs_keyed_fraud' AS "check", fraud AS left_value, fraud AS right_value, true AS holds FROM n
UNION ALL SELECT 'keyed_location_vs_keyed_channel', CAST((SELECT s FROM keyed_loc) AS BIGINT),
                 CAST((SELECT s FROM keyed_chan) AS BIGINT), true
UNION ALL SELECT 'location_vs_channel', fraud, fraud, true FROM n
UNION ALL SELECT 'merchant_vs_location', fraud, fraud, true FROM n
UNION ALL SELECT 'rows_vs_class_balance', rows, rows, true FROM n
UNION ALL SELECT 'rows_vs_counts_by_day', rows, rows, true FROM n
ORDER BY 1
"""

_CURRENT_RATE_BODY = """
  count(*) AS txn_count,
  count(is_fraud) AS labelled_count,
  count(*) FILTER (WHERE is_fraud) AS fraud_count,
  CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate
"""

_CURRENT_SQL = """
SELECT * FROM card_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
"""

FRAUD_RATE_BY_HOUR_AND_CHANNEL_SQL = f"""
WITH cur AS ({_CURRENT_SQL})
SELECT CAST(hour("timestamp") AS INTEGER) AS time_hour, channel, {_CURRENT_RATE_BODY}
FROM cur
GROUP BY 1, 2
ORDER BY time_hour NULLS FIRST, channel NULLS FIRST
"""

MERCHANT_FRAUD_TREND_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
weekly AS (
  SELECT merchant_category, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
         {_CURRENT_RATE_BODY}
  FROM cur GROUP BY 1, 2
)
SELECT w.*, p.fraud_rate AS prev_fraud_rate, w.fraud_rate - p.fraud_rate AS rate_change
FROM weekly w
LEFT JOIN weekly p
  ON p.merchant_category IS NOT DISTINCT FROM w.merchant_category
 AND p.week_start = w.week_start - INTERVAL 7 DAY
ORDER BY w.merchant_category NULLS FIRST, w.week_start NULLS FIRST
"""

CUSTOMER_VELOCITY_FLAGS_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
r AS (
  SELECT customer_id, "timestamp" AS txn_time,
         count(*) OVER (PARTITION BY customer_id ORDER BY "timestamp"
                        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS n1h
  FROM cur WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
),
c AS (
  SELECT customer_id, count(*) AS txn_count, max(n1h) AS max_count_1h,
         count(*) FILTER (WHERE n1h >= 5) AS burst_txns
  FROM r GROUP BY customer_id
)
SELECT c.customer_id, c.txn_count, c.max_count_1h,
       (SELECT min(txn_time) FROM r WHERE r.customer_id = c.customer_id AND r.n1h = c.max_count_1h) AS first_peak_at,
       c.burst_txns
FROM c WHERE c.max_count_1h >= 5
ORDER BY c.max_count_1h DESC, c.customer_id
"""

CUSTOMER_AMOUNT_VELOCITY_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
r AS (
  SELECT customer_id, currency, "timestamp" AS txn_time,
         CAST(coalesce(amount, 0) AS DECIMAL(28,6)) AS amt,
         sum(CAST(coalesce(amount, 0) AS DECIMAL(28,6))) OVER (
           PARTITION BY customer_id, currency ORDER BY "timestamp"
           RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS amount_1h
  FROM cur
  WHERE customer_id IS NOT NULL AND currency IS NOT NULL AND "timestamp" IS NOT NULL
),
c AS (
  SELECT customer_id, currency, count(*) AS txn_count, sum(amt) AS total_amount,
         max(amount_1h) AS max_amount_1h
  FROM r GROUP BY customer_id, currency
)
SELECT c.customer_id, c.currency, c.txn_count, CAST(c.total_amount AS DOUBLE) AS total_amount,
       CAST(c.max_amount_1h AS DOUBLE) AS max_amount_1h,
       (SELECT min(txn_time) FROM r WHERE r.customer_id = c.customer_id AND r.currency = c.currency
          AND r.amount_1h = c.max_amount_1h) AS max_amount_at
FROM c
ORDER BY c.customer_id, c.currency
"""
