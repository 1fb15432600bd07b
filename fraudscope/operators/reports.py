"""The fraud reports over raw transactions.

Each report is one aggregation: Spark computes partial aggregates before the shuffle, so a
hot merchant or customer never lands whole on one task. Ties in every sort are broken by
the keys, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions import columns as C
from fraudscope.operators.prepare import fraud_only

TOP_CUSTOMERS = 10


def _asc(*keys: str) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def class_balance(raw: DataFrame) -> DataFrame:
    """Rows per label value: true, false and null each form a row when they occur."""
    return raw.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("count"))


def merchant_risk(raw: DataFrame) -> DataFrame:
    """High-risk and fraud row counts per merchant with its category and type, zeros kept."""
    keys = ["merchant_category", "merchant_type", "merchant"]
    return (
        raw.groupBy(*keys)
        .agg(
            F.count_if(C.is_true("high_risk_merchant")).alias("high_risk_count"),
            F.count_if(C.is_true("is_fraud")).alias("is_fraud_count"),
        )
        .orderBy(*_asc(*keys))
    )


def fraud_by_location(raw: DataFrame) -> DataFrame:
    """Fraud rows per country, city size and currency, most fraud first, zero groups kept."""
    keys = ["country", "city_size", "currency"]
    return (
        raw.groupBy(*keys)
        .agg(F.count_if(C.is_true("is_fraud")).alias("is_fraud_count"))
        .orderBy(F.col("is_fraud_count").desc(), *_asc(*keys))
    )


def fraud_amount_totals(raw: DataFrame) -> DataFrame:
    """Exact fraud total ``_total`` per country and currency (six decimals, no conversion)."""
    return fraud_only(raw).groupBy("country", "currency").agg(F.sum(C.exact_amount("amount")).alias("_total"))


def fraud_amount_report(totals: DataFrame) -> DataFrame:
    """Totals as money text, largest numeric total first, ties by country and currency."""
    keys = ["country", "currency"]
    return totals.orderBy(F.col("_total").desc_nulls_last(), *_asc(*keys)).select(
        *keys, C.money_text("_total").alias("sum_amount")
    )


def fraud_amount_by_country(raw: DataFrame) -> DataFrame:
    """Fraud total per country and currency as money text, largest numeric total first.

    Amounts are summed exactly at six decimals and never converted between currencies.
    """
    return fraud_amount_report(fraud_amount_totals(raw))


def fraud_by_channel_device(raw: DataFrame) -> DataFrame:
    """Fraud rows per channel and device (only groups with fraud), sorted by the keys."""
    keys = ["channel", "device"]
    return (
        fraud_only(raw)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(*_asc(*keys))
    )


def fraud_customer_counts(raw: DataFrame) -> DataFrame:
    """Fraud row ``count`` per customer."""
    return fraud_only(raw).groupBy("customer_id").agg(F.count(F.lit(1)).alias("count"))


def top_customers_report(counts: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` customers with the highest ``count``, ties by customer id (null first)."""
    return counts.orderBy(F.col("count").desc(), F.col("customer_id").asc_nulls_first()).limit(k)


def top_fraud_customers(raw: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` customers with the most fraud rows, ties by customer id (null first).

    Planned as a partial aggregate, a shuffle by customer and a bounded top-k: no task ever
    holds more than ``k`` rows per partition for the final ordering.
    """
    return top_customers_report(fraud_customer_counts(raw), k)


def daily_fraud_summary(raw: DataFrame) -> DataFrame:
    """Per calendar day: rows, fraud rows and distinct customers with fraud that day."""
    fraud = C.is_true("is_fraud")
    return (
        raw.select(
            C.date_key("timestamp").alias("date"),
            fraud.alias("_fraud"),
            F.when(fraud, F.col("customer_id")).alias("_fraud_customer"),
        )
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if("_fraud").alias("fraud_count"),
            F.countDistinct("_fraud_customer").alias("fraud_customers"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """A few whole rows for a person to inspect: any ``n``, or the first ``n`` by ``order_by``."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


# The six fraud reports, in the order the reporting job runs them.
FRAUD_REPORTS = {
    "class_balance": class_balance,
    "merchant_risk": merchant_risk,
    "fraud_by_location": fraud_by_location,
    "fraud_amount_by_country": fraud_amount_by_country,
    "fraud_by_channel_device": fraud_by_channel_device,
    "top_fraud_customers": top_fraud_customers,
}


def report_record_counts(raw: DataFrame) -> DataFrame:
    """Row count of each fraud report over ``raw``, one row per report.

    A report has a row per group, so its groups are counted; one scan serves all reports.
    """
    fraud = C.is_true("is_fraud")
    groups = {
        "class_balance": F.struct("is_fraud"),
        "merchant_risk": F.struct("merchant_category", "merchant_type", "merchant"),
        "fraud_by_location": F.struct("country", "city_size", "currency"),
        "fraud_amount_by_country": F.when(fraud, F.struct("country", "currency")),
        "fraud_by_channel_device": F.when(fraud, F.struct("channel", "device")),
        "top_fraud_customers": F.when(fraud, F.struct("customer_id")),
    }
    counts = raw.agg(*[F.count_distinct(g).alias(name) for name, g in groups.items()])
    counts = counts.withColumn("top_fraud_customers", F.least("top_fraud_customers", F.lit(TOP_CUSTOMERS)))
    return counts.unpivot([], list(groups), "report", "record_count")
