"""Fraud rates over time: when each channel is attacked and how each category trends.

Rates count every transaction once, in its current version, so a double delivery does not
count twice and a corrected label replaces the first one. The rate is fraud over labelled
transactions; unlabelled ones are counted in ``txn_count`` but left out of the rate.

Both reports project the few columns they need before the version window, aggregate with
map-side partial aggregates, and only then apply any window, so the window runs over a few
hundred grouped rows, never over transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import columns as C
from fraudscope.operators.versions import latest_versions


def _current(raw: DataFrame, *cols: str) -> DataFrame:
    return latest_versions(raw.select("txn_id", "ingested_at", *cols))


def _rate_columns() -> list[Column]:
    fraud = F.count_if(C.is_true("is_fraud"))
    labelled = F.count("is_fraud")
    return [
        F.count(F.lit(1)).alias("txn_count"),
        labelled.alias("labelled_count"),
        fraud.alias("fraud_count"),
        F.try_divide(fraud.cast("double"), F.nullif(labelled, F.lit(0)).cast("double")).alias("fraud_rate"),
    ]


def fraud_rate_by_hour_and_channel(raw: DataFrame) -> DataFrame:
    """Per hour of day (0-23, from the transaction time) and channel: counts and fraud rate.

    A null hour or channel forms its own group. Sorted by hour, then channel, nulls first.
    """
    return (
        _current(raw, "timestamp", "channel", "is_fraud")
        .groupBy(C.hour_of("timestamp").alias("time_hour"), "channel")
        .agg(*_rate_columns())
        .orderBy(F.col("time_hour").asc_nulls_first(), F.col("channel").asc_nulls_first())
    )


def merchant_fraud_trend(raw: DataFrame) -> DataFrame:
    """Per merchant category and calendar week (starting Monday): counts, fraud rate and its
    change from the category's previous calendar week.

    ``prev_fraud_rate`` is null when the category had no transactions in the week before, or
    none of them were labelled; ``rate_change`` is then null too.
    """
    weekly = (
        _current(raw, "timestamp", "merchant_category", "is_fraud")
        .groupBy("merchant_category", F.trunc(F.to_date("timestamp"), "week").alias("week_start"))
        .agg(*_rate_columns())
    )
    by_week = Window.partitionBy("merchant_category").orderBy(F.col("week_start").asc_nulls_first())
    follows = F.date_diff(F.col("week_start"), F.lag("week_start").over(by_week)) == 7
    prev = F.when(follows, F.lag("fraud_rate").over(by_week))
    return (
        weekly.withColumn("prev_fraud_rate", prev)
        .withColumn("rate_change", F.col("fraud_rate") - F.col("prev_fraud_rate"))
        .orderBy(F.col("merchant_category").asc_nulls_first(), F.col("week_start").asc_nulls_first())
    )


def fraud_rate_subtotals(raw: DataFrame, levels: Sequence[str] = ("country", "city_size", "channel")) -> DataFrame:
    """``(level, *levels, txn_count, fraud_count, fraud_rate)`` for every subset of ``levels``.

    ``level`` names the subset's columns, or is ``total`` for none; columns outside it are null. A null value
    inside it is a group of its own. Labelled current versions count.

    Transactions are counted once per full combination; the subtotals are made from those few rows.
    """
    labelled = _current(raw, *levels, "is_fraud").where(F.col("is_fraud").isNotNull())
    counts = labelled.groupBy(*levels).agg(F.count("*").alias("n"), F.count_if("is_fraud").alias("f"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    totals = counts.cube(*levels).agg(names.alias("level"), F.sum("n").alias("txn_count"), F.sum("f").alias("fraud_count"))
    level = F.coalesce(F.nullif("level", F.lit("")), F.lit("total"))
    return totals.select(level.alias("level"), *levels, "txn_count", "fraud_count", (F.col("fraud_count") / F.col("txn_count")).alias("fraud_rate"))
