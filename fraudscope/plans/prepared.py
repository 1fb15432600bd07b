"""Queries over the prepared table and its building blocks, read from a tables folder.

Each query takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``card_txns.parquet``.
The SQL constants state the same results in plain SQL (DuckDB dialect) over the raw table;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope import schema as S
from fraudscope.operators import prepare as P
from fraudscope.operators.sql_view import query
from fraudscope.sources.tables import card_txns


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23-column prepared table over every raw row, repeats included."""
    return P.prepare(card_txns(spark, tables_dir))


def prepare_transactions_null_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table with null flags counted as 0 (the keyed-report variant)."""
    return P.prepare(card_txns(spark, tables_dir), null_as_zero=True)


def split_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction id and timestamp with the integer date key and whole time parts."""
    raw = card_txns(spark, tables_dir).select("txn_id", "timestamp")
    return P.split_timestamp(raw)


def flags_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction id and the four flags as 1/0 integers, null kept."""
    raw = card_txns(spark, tables_dir).select("txn_id", *S.FLAG_COLUMNS)
    return P.flags_to_int(raw)


def flags_to_int_null_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction id and the four flags as 1/0 integers, null counted as 0."""
    raw = card_txns(spark, tables_dir).select("txn_id", *S.FLAG_COLUMNS)
    return P.flags_to_int(raw, null_as_zero=True)


def select_prepared_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 raw columns the prepared table carries, in prepared order, types unchanged."""
    return P.select_prepared(card_txns(spark, tables_dir))


def fraud_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled fraud, repeats kept."""
    return P.fraud_only(card_txns(spark, tables_dir).select(*S.RAW_COLUMNS))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with the date key cut into year, month and day text."""
    return P.date_parts(prepare_transactions(spark, tables_dir))


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table restricted to its numeric columns."""
    return P.numeric_columns(prepare_transactions(spark, tables_dir))


_DATE_KEY_SQL = 'CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER)'

# The prepared table in SQL: date key, whole time parts, flags as integers.
PREPARED_SQL = f"""
SELECT customer_id, card_number,
       {_DATE_KEY_SQL} AS date,
       CAST(hour("timestamp") AS INTEGER) AS time_hour,
       CAST(minute("timestamp") AS INTEGER) AS time_minute,
       CAST(second("timestamp") AS INTEGER) AS time_second,
       merchant_category, merchant_type, merchant, amount, currency, country, city,
       city_size, card_type, CAST(card_present AS INTEGER) AS card_present, device, channel,
       distance_from_home, CAST(high_risk_merchant AS INTEGER) AS high_risk_merchant,
       transaction_hour, CAST(weekend_transaction AS INTEGER) AS weekend_transaction,
       CAST(is_fraud AS INTEGER) AS is_fraud
FROM card_txns
"""

# The prepared table with null flags counted as 0.
PREPARED_NULL_AS_ZERO_SQL = f"""
SELECT customer_id, card_number,
       {_DATE_KEY_SQL} AS date,
       CAST(hour("timestamp") AS INTEGER) AS time_hour,
       CAST(minute("timestamp") AS INTEGER) AS time_minute,
       CAST(second("timestamp") AS INTEGER) AS time_second,
       merchant_category, merchant_type, merchant, amount, currency, country, city,
       city_size, card_type, CAST(coalesce(card_present, false) AS INTEGER) AS card_present,
       device, channel, distance_from_home,
       CAST(coalesce(high_risk_merchant, false) AS INTEGER) AS high_risk_merchant,
       transaction_hour, CAST(coalesce(weekend_transaction, false) AS INTEGER) AS weekend_transaction,
       CAST(coalesce(is_fraud, false) AS INTEGER) AS is_fraud
FROM card_txns
"""

SPLIT_TIMESTAMP_SQL = f"""
SELECT txn_id, "timestamp", {_DATE_KEY_SQL} AS date,
       CAST(hour("timestamp") AS INTEGER) AS time_hour,
       CAST(minute("timestamp") AS INTEGER) AS time_minute,
       CAST(second("timestamp") AS INTEGER) AS time_second
FROM card_txns
"""

FLAGS_TO_INT_SQL = """
SELECT txn_id, CAST(card_present AS INTEGER) AS card_present,
       CAST(high_risk_merchant AS INTEGER) AS high_risk_merchant,
       CAST(weekend_transaction AS INTEGER) AS weekend_transaction,
       CAST(is_fraud AS INTEGER) AS is_fraud
FROM card_txns
"""

FLAGS_TO_INT_NULL_AS_ZERO_SQL = """
SELECT txn_id, CAST(coalesce(card_present, false) AS INTEGER) AS card_present,
       CAST(coalesce(high_risk_merchant, false) AS INTEGER) AS high_risk_merchant,
       CAST(coalesce(weekend_transaction, false) AS INTEGER) AS weekend_transaction,
       CAST(coalesce(is_fraud, false) AS INTEGER) AS is_fraud
FROM card_txns
"""

SELECT_PREPARED_COLUMNS_SQL = """
SELECT customer_id, card_number, merchant_category, merchant_type, merchant, amount, currency,
       country, city, city_size, card_type, card_present, device, channel, distance_from_home,
       high_risk_merchant, transaction_hour, weekend_transaction, is_fraud
FROM card_txns
"""

FRAUD_ONLY_SQL = """
SELECT txn_id, customer_id, card_number, "timestamp", merchant_category, merchant_type, merchant,
       amount, currency, country, city, city_size, card_type, card_present, device, channel,
       distance_from_home, high_risk_merchant, transaction_hour, weekend_transaction, is_fraud
FROM card_txns
WHERE is_fraud
"""

DATE_PARTS_SQL = f"""
WITH prepared AS ({PREPARED_SQL})
SELECT date, time_hour, merchant_type, country, channel, is_fraud,
       substr(CAST(date AS VARCHAR), 1, 4) AS year,
       substr(CAST(date AS VARCHAR), 5, 2) AS month,
       substr(CAST(date AS VARCHAR), 7, 2) AS day
FROM prepared
"""

NUMERIC_COLUMNS_SQL = f"""
WITH prepared AS ({PREPARED_SQL})
SELECT card_number, date, time_hour, time_minute, time_second, amount, card_present,
       distance_from_home, high_risk_merchant, transaction_hour, weekend_transaction, is_fraud
FROM prepared
"""


# A caller's statement over the prepared rows bound to the view ``transactions``: label
# totals per channel.
CHANNEL_LABEL_TOTALS_STATEMENT = """
SELECT channel, count(*) AS txn_count, sum(is_fraud) AS fraud_count
FROM transactions
GROUP BY channel
"""


def sql_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a SQL statement against the prepared rows bound to the view ``transactions``."""
    return query(prepare_transactions(spark, tables_dir), CHANNEL_LABEL_TOTALS_STATEMENT)


SQL_VIEW_QUERY_SQL = f"""
WITH transactions AS ({PREPARED_SQL})
SELECT channel, count(*) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
FROM transactions
GROUP BY channel
"""
