"""Keyed report queries over ``card_txns`` in a tables folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions import columns as C
from fraudscope.operators import keyed as K
from fraudscope.sources.tables import card_txns


def keyed_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud versus genuine counts, unlabelled rows counted as genuine."""
    return K.keyed_class_balance(card_txns(spark, tables_dir))


def keyed_merchant_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk and fraud counts per joined category-type-merchant key."""
    return K.keyed_merchant_risk(card_txns(spark, tables_dir))


def keyed_fraud_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud counts per joined country-city size-currency key."""
    return K.keyed_fraud_by_location(card_txns(spark, tables_dir))


def keyed_fraud_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive fraud totals per joined country-city size-currency key."""
    return K.keyed_fraud_amount(card_txns(spark, tables_dir))


def keyed_fraud_by_channel_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud counts per joined channel-device key."""
    return K.keyed_fraud_by_channel_device(card_txns(spark, tables_dir))


def first_customers_with_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud counts of the ten lowest customer ids, those without fraud dropped."""
    return K.first_customers_with_fraud(card_txns(spark, tables_dir))


def keyed_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic keyed report in use: per 'merchant_category-currency' key, the fraud rows
    and the exact fraud amount, keys with neither positive dropped."""
    raw = card_txns(spark, tables_dir)
    fraud = C.is_true("is_fraud")
    out = K.keyed_sums(
        raw,
        C.joined_key("merchant_category", "currency"),
        {
            "is_fraud_count": F.when(fraud, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
            "sum_amount": F.when(fraud, C.exact_amount("amount")).otherwise(
                F.lit(0).cast(C.EXACT_AMOUNT_TYPE)
            ),
        },
    )
    return out.select("key", "is_fraud_count", F.col("sum_amount").cast("double").alias("sum_amount"))


KEYED_CLASS_BALANCE_SQL = """
SELECT CASE WHEN is_fraud THEN 'fraud' ELSE 'genuine' END AS key, count(*) AS count
FROM card_txns GROUP BY 1 ORDER BY 1
"""

KEYED_MERCHANT_RISK_SQL = """
SELECT merchant_category || '-' || merchant_type || '-' || merchant AS key,
       count(*) FILTER (WHERE high_risk_merchant) AS high_risk_count,
       count(*) FILTER (WHERE is_fraud) AS is_fraud_count
FROM card_txns GROUP BY 1
HAVING count(*) FILTER (WHERE high_risk_merchant) > 0 OR count(*) FILTER (WHERE is_fraud) > 0
ORDER BY 1 NULLS FIRST
"""

KEYED_FRAUD_BY_LOCATION_SQL = """
SELECT country || '-' || city_size || '-' || currency AS key,
       count(*) FILTER (WHERE is_fraud) AS is_fraud_count
FROM card_txns GROUP BY 1 HAVING count(*) FILTER (WHERE is_fraud) > 0
ORDER BY 1 NULLS FIRST
"""

KEYED_FRAUD_AMOUNT_SQL = """
SELECT key, CAST(total AS DOUBLE) AS sum_amount FROM (
  SELECT country || '-' || city_size || '-' || currency AS key,
         sum(CASE WHEN is_fraud THEN CAST(amount AS DECIMAL(28,6)) ELSE 0 END) AS total
  FROM card_txns GROUP BY 1
) WHERE total > 0
ORDER BY key NULLS FIRST
"""

KEYED_FRAUD_BY_CHANNEL_DEVICE_SQL = """
SELECT channel || '-' || device AS key, count(*) FILTER (WHERE is_fraud) AS is_fraud_count
FROM card_txns GROUP BY 1 HAVING count(*) FILTER (WHERE is_fraud) > 0
ORDER BY 1 NULLS FIRST
"""

FIRST_CUSTOMERS_WITH_FRAUD_SQL = """
SELECT key, is_fraud_count FROM (
  SELECT customer_id AS key, count(*) FILTER (WHERE is_fraud) AS is_fraud_count
  FROM card_txns GROUP BY 1 ORDER BY 1 NULLS FIRST LIMIT 10
) WHERE is_fraud_count > 0
ORDER BY key NULLS FIRST
"""

KEYED_SUMS_SQL = """
SELECT key, is_fraud_count, CAST(total AS DOUBLE) AS sum_amount FROM (
  SELECT merchant_category || '-' || currency AS key,
         count(*) FILTER (WHERE is_fraud) AS is_fraud_count,
         sum(CASE WHEN is_fraud THEN CAST(amount AS DECIMAL(28,6)) ELSE 0 END) AS total
  FROM card_txns GROUP BY 1
) WHERE is_fraud_count > 0 OR total > 0
ORDER BY key NULLS FIRST
"""
