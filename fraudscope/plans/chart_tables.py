"""Chart-table queries over the prepared form of ``card_txns``, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators import charts as CH
from fraudscope.operators.prepare import prepare
from fraudscope.plans.prepared import PREPARED_SQL
from fraudscope.sources.tables import card_txns


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(card_txns(spark, tables_dir))


def counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day of month and label (months pooled)."""
    return CH.counts_by(_prepared(spark, tables_dir), "day")


def counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour of day and label."""
    return CH.counts_by(_prepared(spark, tables_dir), "time_hour")


def counts_by_merchant_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per merchant type and label."""
    return CH.counts_by(_prepared(spark, tables_dir), "merchant_type")


def counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country and label."""
    return CH.counts_by(_prepared(spark, tables_dir), "country")


def counts_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per channel and label."""
    return CH.counts_by(_prepared(spark, tables_dir), "channel")


def amounts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount per country and label."""
    return CH.amounts_by(_prepared(spark, tables_dir), "country")


def amounts_by_category_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount per merchant category, type and label."""
    return CH.amounts_by(_prepared(spark, tables_dir), "merchant_category", "merchant_type")


def amounts_by_currency_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount per currency, channel and label."""
    return CH.amounts_by(_prepared(spark, tables_dir), "currency", "channel")


def amounts_by_city_size_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount per city size, card type and label."""
    return CH.amounts_by(_prepared(spark, tables_dir), "city_size", "card_type")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric prepared columns (144 rows)."""
    return CH.correlation_matrix(_prepared(spark, tables_dir))


def _counts_sql(dim_expr: str, dim: str) -> str:
    return (
        f"WITH prepared AS ({PREPARED_SQL}) SELECT {dim_expr} AS {dim}, is_fraud, count(*) AS count "
        f"FROM prepared GROUP BY 1, 2"
    )


def _amounts_sql(*dims: str) -> str:
    keys = ", ".join(dims)
    return (
        f"WITH prepared AS ({PREPARED_SQL}) SELECT {keys}, is_fraud, "
        f"CAST(sum(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount "
        f"FROM prepared GROUP BY {keys}, is_fraud"
    )


COUNTS_BY_DAY_SQL = _counts_sql("substr(CAST(date AS VARCHAR), 7, 2)", "day")
COUNTS_BY_HOUR_SQL = _counts_sql("time_hour", "time_hour")
COUNTS_BY_MERCHANT_TYPE_SQL = _counts_sql("merchant_type", "merchant_type")
COUNTS_BY_COUNTRY_SQL = _counts_sql("country", "country")
COUNTS_BY_CHANNEL_SQL = _counts_sql("channel", "channel")
AMOUNTS_BY_COUNTRY_SQL = _amounts_sql("country")
AMOUNTS_BY_CATEGORY_TYPE_SQL = _amounts_sql("merchant_category", "merchant_type")
AMOUNTS_BY_CURRENCY_CHANNEL_SQL = _amounts_sql("currency", "channel")
AMOUNTS_BY_CITY_SIZE_CARD_TYPE_SQL = _amounts_sql("city_size", "card_type")

_NUMERIC = [
    "card_number",
    "date",
    "time_hour",
    "time_minute",
    "time_second",
    "amount",
    "card_present",
    "distance_from_home",
    "high_risk_merchant",
    "transaction_hour",
    "weekend_transaction",
    "is_fraud",
]


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(_NUMERIC):
        for j, b in enumerate(_NUMERIC):
            if a == b:
                value = (
                    f"CASE WHEN count({a}) >= 2 AND var_pop(CAST({a} AS DOUBLE)) > 0 "
                    f"THEN 1.0 ELSE NULL END"
                )
            else:
                value = (
                    f"CASE WHEN isnan(corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))) THEN NULL "
                    f"ELSE corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END"
                )
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({value} AS DOUBLE) AS corr, "
                f"{i} AS i, {j} AS j FROM prepared"
            )
    body = "\nUNION ALL ".join(parts)
    return f"WITH prepared AS ({PREPARED_SQL}) SELECT col_a, col_b, corr FROM ({body}) ORDER BY i, j"


CORRELATION_MATRIX_SQL = _corr_sql()

