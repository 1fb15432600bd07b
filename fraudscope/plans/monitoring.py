"""Queries that watch the data and the customers: profiles, spellings, histories, links and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope import schema as S
from fraudscope.operators import (
    day_summaries,
    drift,
    fraud_patterns,
    history,
    isolation,
    linkage,
    linked_risk,
    profile,
    rate_periods,
    sessions,
    trends,
    typing_errors,
)
from fraudscope.operators.prepare import prepare
from fraudscope.operators.versions import latest_transaction_versions
from fraudscope.session import run_folder
from fraudscope.sources.tables import card_txns, pending_txns


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and range of every raw column."""
    return profile.column_profile(card_txns(spark, tables_dir))


def merchant_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merchant spelling with the common one that stands for it."""
    return profile.merchant_spelling_map(card_txns(spark, tables_dir))


def merchant_typing_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants grouped with those that differ by a typing error."""
    return typing_errors.merchant_typing_errors(card_txns(spark, tables_dir))


def card_country_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards physically used in two countries within an hour."""
    return history.card_country_jumps(card_txns(spark, tables_dir))


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current transaction with what its customer did before it."""
    return history.customer_history_features(card_txns(spark, tables_dir))


def linked_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped by shared cards and devices."""
    return linkage.linked_customer_groups(card_txns(spark, tables_dir))


def pending_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature of the pending transactions has moved from the history."""
    labelled = prepare(latest_transaction_versions(card_txns(spark, tables_dir)))
    pending = pending_txns(spark, tables_dir).selectExpr("*", "CAST(NULL AS BOOLEAN) AS is_fraud")
    return drift.feature_drift(labelled, prepare(pending))


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' sessions between half hours of quiet, with spend and fraud per currency."""
    return sessions.customer_sessions(card_txns(spark, tables_dir))


def pending_previous_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer's last transaction before each pending one."""
    return history.previous_transactions(card_txns(spark, tables_dir), pending_txns(spark, tables_dir))


def fraud_rate_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rates at every level of country, city size and channel."""
    return trends.fraud_rate_subtotals(card_txns(spark, tables_dir))


def customers_by_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers in the 1, 7 and 30 days up to each day, from summaries stored first."""
    folder = run_folder(spark, "customers-by-day")
    summaries = day_summaries.customer_summaries(card_txns(spark, tables_dir))
    summaries.write.parquet(folder)
    return day_summaries.customers_in_ranges(spark.read.schema(summaries.schema).parquet(folder))


def fraud_attribute_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of attributes that are more frequent in fraud than elsewhere."""
    return fraud_patterns.fraud_attribute_patterns(card_txns(spark, tables_dir))


def linked_fraud_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' fraud risk, with what reaches them over shared cards and devices."""
    return linked_risk.linked_fraud_risk(card_txns(spark, tables_dir))


def fraud_rate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant categories' histories, cut where their fraud rate changed."""
    return rate_periods.fraud_rate_periods(card_txns(spark, tables_dir))


def unusual_pending_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each pending transaction is among all of them."""
    return isolation.unusual_transactions(pending_txns(spark, tables_dir))


_CURRENT = "SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1"

_PROFILED = {c: f'"{c}"' for c in S.FULL_RAW_COLUMNS if c != "velocity_1h"} | {
    f"velocity_1h.{f.name}": f"velocity_1h.{f.name}" for f in S.VELOCITY_TYPE
}
_WITHOUT_RANGE = {n for n, t in S.RAW_FIELDS if t.typeName() in ("string", "timestamp_ntz")} | {"device_fingerprint", "ip_address", "ingested_at"}
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    + ", ".join(
        f"CAST(NULL AS DOUBLE) AS {f}_value" if name in _WITHOUT_RANGE else f"CAST({f}(CAST({c} AS DOUBLE)) AS DOUBLE) AS {f}_value"
        for f in ("min", "max")
    )
    + (", CAST(NULL AS DOUBLE)" if name in _WITHOUT_RANGE else f", avg(CAST({c} AS DOUBLE))")
    + " AS mean_value FROM card_txns"
    for name, c in _PROFILED.items()
)

MERCHANT_SPELLING_MAP_SQL = """
SELECT merchant,
       first(merchant) OVER (PARTITION BY lower(trim(merchant, ' ')) ORDER BY row_count DESC, merchant) AS common_merchant,
       row_count
FROM (SELECT merchant, count(*) AS row_count FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant)
"""

#: Compares all names of similar length, from the first character (at p + 1) in which they differ.
MERCHANT_TYPING_ERRORS_SQL = f"""
WITH RECURSIVE m AS (
  SELECT common_merchant, CAST(sum(row_count) AS BIGINT) AS row_count, lower(trim(common_merchant, ' ')) AS name
  FROM ({MERCHANT_SPELLING_MAP_SQL}) GROUP BY common_merchant
), pairs AS (
  SELECT a.name AS a, b.name AS b, len(list_filter(range(1, length(b.name) + 1), lambda k: substr(a.name, 1, k) = substr(b.name, 1, k))) AS p
  FROM m a JOIN m b ON length(a.name) - length(b.name) IN (0, 1) AND a.name <> b.name AND length(b.name) >= 8
), one_way AS (
  SELECT a, b FROM pairs
  WHERE length(a) > length(b) AND substr(a, p + 2) = substr(b, p + 1)
     OR length(a) = length(b) AND (substr(a, p + 2) = substr(b, p + 2)
        OR substr(a, p + 1, 2) = reverse(substr(b, p + 1, 2)) AND substr(a, p + 3) = substr(b, p + 3))
), links AS (
  SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), reached AS (
  SELECT name AS a, name AS b FROM m UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT x.common_merchant, first(y.common_merchant ORDER BY y.row_count DESC, y.common_merchant) AS likely_merchant,
       count(*) AS group_size, x.row_count
FROM m x JOIN reached ON x.name = a JOIN m y ON y.name = b GROUP BY x.common_merchant, x.row_count
"""

CARD_COUNTRY_JUMPS_SQL = f"""
WITH used AS (
  SELECT card_number, txn_id, "timestamp", country,
         lag(txn_id) OVER w AS previous_txn_id,
         lag("timestamp") OVER w AS previous_timestamp,
         lag(country) OVER w AS previous_country
  FROM ({_CURRENT})
  WHERE card_present AND card_number IS NOT NULL AND "timestamp" IS NOT NULL AND country IS NOT NULL
  WINDOW w AS (PARTITION BY card_number ORDER BY "timestamp", txn_id)
)
SELECT * FROM used
WHERE country <> previous_country AND "timestamp" - previous_timestamp <= INTERVAL 1 HOUR
"""

CUSTOMER_HISTORY_FEATURES_SQL = f"""
WITH t AS ({_CURRENT}), known AS (
  SELECT a.txn_id, count(b.txn_id) AS prior_count,
         epoch_us(any_value(a."timestamp")) - epoch_us(max(b."timestamp")) AS since,
         avg(b.amount) FILTER (WHERE a.currency = b.currency) AS prior_mean_amount,
         count(*) FILTER (WHERE a.merchant = b.merchant) = 0 AS new_merchant,
         count(*) FILTER (WHERE a.device = b.device) = 0 AS new_device,
         count(*) FILTER (WHERE a.country = b.country) = 0 AS new_country
  FROM t a LEFT JOIN t b ON a.customer_id = b.customer_id AND b."timestamp" < a."timestamp"
  WHERE a.customer_id IS NOT NULL AND a."timestamp" IS NOT NULL
  GROUP BY a.txn_id
)
SELECT t.txn_id, prior_count, since / 1000000 AS seconds_since_previous, prior_mean_amount,
       CASE WHEN merchant IS NOT NULL THEN new_merchant END AS new_merchant,
       CASE WHEN device IS NOT NULL THEN new_device END AS new_device,
       CASE WHEN country IS NOT NULL THEN new_country END AS new_country
FROM t LEFT JOIN known USING (txn_id)
"""

LINKED_CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE uses AS (
  SELECT DISTINCT customer_id, 'card ' || card_number AS shared FROM card_txns WHERE customer_id IS NOT NULL AND card_number IS NOT NULL
  UNION SELECT DISTINCT customer_id, 'device ' || device_fingerprint FROM card_txns WHERE customer_id IS NOT NULL AND device_fingerprint IS NOT NULL
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM uses a JOIN uses b USING (shared)
), reached AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM card_txns WHERE customer_id IS NOT NULL
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
"""

CUSTOMER_SESSIONS_SQL = f"""
WITH t AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE, true) AS opens
  FROM ({_CURRENT}) WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp", txn_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer_id ORDER BY "timestamp", txn_id) AS session FROM t
), whole AS (
  SELECT *, min("timestamp") OVER s AS session_start, max("timestamp") OVER s AS session_end
  FROM numbered WINDOW s AS (PARTITION BY customer_id, session)
)
SELECT customer_id, session_start, session_end, currency, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE) AS amount
FROM whole GROUP BY customer_id, session_start, session_end, currency
"""

PENDING_PREVIOUS_TRANSACTION_SQL = f"""
WITH known AS (
  SELECT txn_id, false AS pending, customer_id, "timestamp", distance_from_home, device_fingerprint FROM ({_CURRENT})
  UNION ALL SELECT txn_id, true, customer_id, "timestamp", distance_from_home, device_fingerprint FROM pending_txns
), pairs AS (
  SELECT p.txn_id, k.txn_id AS previous_txn_id, epoch_us(p."timestamp") - epoch_us(k."timestamp") AS since,
         p.distance_from_home - k.distance_from_home AS distance_change, p.device_fingerprint = k.device_fingerprint AS same_device,
         row_number() OVER (PARTITION BY p.txn_id ORDER BY k."timestamp" DESC, k.txn_id DESC, k.pending DESC) AS place
  FROM pending_txns p JOIN known k ON p.customer_id = k.customer_id AND k."timestamp" < p."timestamp"
)
SELECT txn_id, previous_txn_id, since / 1000000 AS seconds_since, distance_change, same_device
FROM pending_txns LEFT JOIN (SELECT * FROM pairs WHERE place = 1) USING (txn_id)
"""

FRAUD_RATE_SUBTOTALS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END,
                                      CASE WHEN grouping(city_size) = 0 THEN 'city_size' END,
                                      CASE WHEN grouping(channel) = 0 THEN 'channel' END), ''), 'total') AS level,
       country, city_size, channel, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM ({_CURRENT}) WHERE is_fraud IS NOT NULL
GROUP BY CUBE (country, city_size, channel) HAVING count(*) > 0
"""

#: The exact numbers that the estimates of ``customers_by_day_range`` stand for.
EXACT_CUSTOMERS_BY_DAY_RANGE_SQL = """
WITH t AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day, customer_id FROM card_txns WHERE "timestamp" IS NOT NULL)
SELECT last_day, day_count, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT day AS last_day FROM t) CROSS JOIN (VALUES (1), (7), (30)) AS r(day_count)
JOIN t ON day > last_day - day_count AND day <= last_day
GROUP BY last_day, day_count
"""

_FEATURES = [f.removesuffix("_index") for f in S.FEATURE_COLUMNS]
_PARTS = {
    "date": 'year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp")',
    "time_hour": 'hour("timestamp")',
    "time_minute": 'minute("timestamp")',
    "time_second": 'second("timestamp")',
}


def _drift_sql(feature: str) -> str:
    value = _PARTS.get(feature, feature)
    sides = f"""
SELECT v, count(*) FILTER (WHERE h) AS h, count(*) FILTER (WHERE NOT h) AS p
FROM (SELECT {value} AS v, true AS h FROM ({_CURRENT}) UNION ALL SELECT {value}, false FROM pending_txns) GROUP BY v"""
    if feature in S.CATEGORICAL_COLUMNS:
        return f"""
SELECT '{feature}' AS feature, sum(abs(h / all_h - p / all_p)) / 2 AS drift,
       CAST(coalesce(sum(p) FILTER (WHERE h = 0 AND v IS NOT NULL), 0) AS BIGINT) AS unseen_count
FROM (SELECT *, nullif(sum(h) OVER (), 0) AS all_h, nullif(sum(p) OVER (), 0) AS all_p FROM ({sides}))"""
    return f"""
SELECT '{feature}' AS feature, max(abs(upto_h / all_h - upto_p / all_p)) AS drift, CAST(NULL AS BIGINT) AS unseen_count
FROM (SELECT sum(h) OVER (ORDER BY v) AS upto_h, sum(p) OVER (ORDER BY v) AS upto_p,
             nullif(sum(h) OVER (), 0) AS all_h, nullif(sum(p) OVER (), 0) AS all_p
      FROM ({sides}) WHERE v IS NOT NULL)"""


PENDING_FEATURE_DRIFT_SQL = "\nUNION ALL\n".join(map(_drift_sql, _FEATURES))

_ATTRIBUTE_VALUES = {c: c for c in fraud_patterns.ATTRIBUTES} | {
    "distance_from_home": "CASE WHEN distance_from_home = 1 THEN 1 END",
    "high_risk_merchant": "CASE WHEN high_risk_merchant THEN true END",
}
#: Counts every combination of attributes, once values that are too rare for any pattern are left out.
FRAUD_ATTRIBUTE_PATTERNS_SQL = f"""
WITH t AS (
  SELECT is_fraud, {", ".join(f"{v} AS {c}" for c, v in _ATTRIBUTE_VALUES.items())}
  FROM ({_CURRENT}) WHERE is_fraud IS NOT NULL
), n AS (
  SELECT count(*) AS txns, count(*) FILTER (WHERE is_fraud) AS frauds FROM t
), kept AS (
  SELECT is_fraud, {", ".join(f"CASE WHEN count(*) FILTER (WHERE is_fraud) OVER (PARTITION BY {c}) * 20 >= frauds THEN {c} END AS {c}" for c in _ATTRIBUTE_VALUES)}
  FROM t, n
), combined AS (
  SELECT {", ".join(_ATTRIBUTE_VALUES)}, count(*) AS txns, count(*) FILTER (WHERE is_fraud) AS frauds FROM kept GROUP BY ALL
), chosen AS (
  SELECT {", ".join(f"CASE WHEN chosen & {1 << k} > 0 THEN {c} END AS {c}" for k, c in enumerate(_ATTRIBUTE_VALUES))}, txns, frauds
  FROM combined, (SELECT unnest(range(1, {1 << len(_ATTRIBUTE_VALUES)})) AS chosen)
  WHERE chosen & ({" + ".join(f"CASE WHEN {c} IS NULL THEN {1 << k} ELSE 0 END" for k, c in enumerate(_ATTRIBUTE_VALUES))}) = 0
), patterns AS (
  SELECT {", ".join(_ATTRIBUTE_VALUES)}, CAST(sum(txns) AS BIGINT) AS txn_count, CAST(sum(frauds) AS BIGINT) AS fraud_count
  FROM chosen GROUP BY {", ".join(_ATTRIBUTE_VALUES)}
)
SELECT {", ".join(_ATTRIBUTE_VALUES)}, txn_count, fraud_count,
       fraud_count / frauds AS support, (fraud_count / frauds) / (txn_count / txns) AS lift
FROM patterns, n WHERE fraud_count * 20 >= frauds AND fraud_count * txns > txn_count * frauds
"""
