"""Approximate summaries of ``card_txns`` with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators import approx as A
from fraudscope.sources.tables import card_txns


def approx_top_fraud_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with the most fraud, counts within F/1000 of the truth (F = fraud rows)."""
    return A.approx_top_fraud_customers(card_txns(spark, tables_dir))


def approx_distinct_customers_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per merchant, about 1% relative standard error."""
    return A.approx_distinct_customers_by_merchant(card_txns(spark, tables_dir))


def approx_amount_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per country and label, rank error 0.1%."""
    return A.approx_amount_quantiles_by_country(card_txns(spark, tables_dir))
