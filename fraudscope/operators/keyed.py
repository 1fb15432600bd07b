"""Keyed reports: sums of measures under one text key.

A keyed report groups on a single string key (composite keys are joined with '-'), sums one
or two measures, sorts by key, optionally keeps the first ``limit`` keys, and only then
drops groups whose measures are all zero or below. These are different questions from the
fraud reports of the same names: unlabelled rows count as genuine, zero groups are
dropped, and joined keys can collide, e.g. parts (a-b, c) and (a, b-c) form one group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions import columns as C


def keyed_sums(
    df: DataFrame,
    key: Column,
    measures: Mapping[str, Column],
    limit: int | None = None,
) -> DataFrame:
    """Sum each measure per ``key``, order by key (null first), take ``limit`` if positive,
    then keep the groups where at least one measure total is above 0.

    The limit is applied before the positivity filter on purpose: it selects the first keys,
    not the first positive keys.
    """
    if not measures:
        raise ValueError("keyed_sums needs at least one measure")
    grouped = df.groupBy(key.alias("key")).agg(
        *[F.sum(m).alias(name) for name, m in measures.items()]
    )
    out = grouped.orderBy(F.col("key").asc_nulls_first())
    if limit is not None and limit > 0:
        out = out.limit(limit)
    positive = None
    for name in measures:
        cond = F.coalesce(F.col(name) > 0, F.lit(False))
        positive = cond if positive is None else positive | cond
    return out.where(positive)


def _count_of(flag: str) -> Column:
    return F.when(C.is_true(flag), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def keyed_class_balance(raw: DataFrame) -> DataFrame:
    """Rows under key 'fraud' (label true) or 'genuine' (false or null)."""
    key = F.when(C.is_true("is_fraud"), F.lit("fraud")).otherwise(F.lit("genuine"))
    return keyed_sums(raw, key, {"count": F.lit(1).cast("bigint")})


def keyed_merchant_risk(raw: DataFrame) -> DataFrame:
    """High-risk and fraud rows per 'category-type-merchant' key, dropping all-zero keys."""
    key = C.joined_key("merchant_category", "merchant_type", "merchant")
    return keyed_sums(
        raw,
        key,
        {"high_risk_count": _count_of("high_risk_merchant"), "is_fraud_count": _count_of("is_fraud")},
    )


def keyed_fraud_by_location(raw: DataFrame) -> DataFrame:
    """Fraud rows per 'country-city_size-currency' key; keys without fraud are dropped."""
    key = C.joined_key("country", "city_size", "currency")
    return keyed_sums(raw, key, {"is_fraud_count": _count_of("is_fraud")})


def keyed_fraud_amount(raw: DataFrame) -> DataFrame:
    """Exact fraud amount per 'country-city_size-currency' key; only totals above 0 remain."""
    key = C.joined_key("country", "city_size", "currency")
    amount = F.when(C.is_true("is_fraud"), C.exact_amount("amount")).otherwise(
        F.lit(0).cast(C.EXACT_AMOUNT_TYPE)
    )
    return keyed_sums(raw, key, {"sum_amount": amount}).select(
        "key", F.col("sum_amount").cast("double").alias("sum_amount")
    )


def keyed_fraud_by_channel_device(raw: DataFrame) -> DataFrame:
    """Fraud rows per 'channel-device' key; keys without fraud are dropped."""
    key = C.joined_key("channel", "device")
    return keyed_sums(raw, key, {"is_fraud_count": _count_of("is_fraud")})


def first_customers_with_fraud(raw: DataFrame, k: int = 10) -> DataFrame:
    """Fraud rows of the ``k`` lowest customer ids (null first), minus those without fraud.

    This is not a top-k by fraud: it looks at the first ``k`` customers in key order and can
    return fewer than ``k`` rows even when more customers have fraud.
    """
    return keyed_sums(
        raw, F.col("customer_id"), {"is_fraud_count": _count_of("is_fraud")}, limit=k
    )


# The six keyed reports, in the order the keyed-report job runs them.
KEYED_REPORTS = {
    "keyed_class_balance": keyed_class_balance,
    "keyed_merchant_risk": keyed_merchant_risk,
    "keyed_fraud_by_location": keyed_fraud_by_location,
    "keyed_fraud_amount": keyed_fraud_amount,
    "keyed_fraud_by_channel_device": keyed_fraud_by_channel_device,
    "first_customers_with_fraud": first_customers_with_fraud,
}
