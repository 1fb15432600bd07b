"""Card-testing and burst detection: customers with many transactions in one hour.

For every transaction, its customer's rolling count is the number of that customer's
transactions in the hour up to and including it, [t - 1 hour, t] by transaction time. A
customer is flagged when that count reaches a threshold at any time.

Plan, chosen so that a customer holding a large share of all rows never lands in one task:

1. Current versions only (a double delivery is one transaction); times as microseconds.
2. Rows are combined per (customer, time) with their multiplicity.
3. Each point is copied into its own clock hour and the next one. A window per (customer,
   clock hour) then sees everything up to an hour before each point of that hour; only the
   points in their own hour are kept. The largest group is one customer's two hours.
4. Per customer: transactions, the peak rolling count, when it was first reached, and how
   many transactions arrived while the count was at or above the threshold.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import columns as C
from fraudscope.operators.versions import latest_versions

HOUR_MICROS = 3_600_000_000


def _rolling_hour(points: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Rolling one-hour totals of ``measures`` per ``keys``, for points unique per (keys, pos).

    Returns ``(*keys, pos, *measures, *<measure>_1h)``: each point's own totals and the totals
    of all points of the same keys with pos in [pos - 1 hour, pos].
    """
    own_hour = F.floor(F.col("pos") / HOUR_MICROS)
    both = points.withColumn("hour", F.explode(F.array(own_hour, own_hour + 1)))
    last_hour = Window.partitionBy(*keys, "hour").orderBy("pos").rangeBetween(-HOUR_MICROS, Window.currentRow)
    sums = both.select("*", *[F.sum(m).over(last_hour).alias(f"{m}_1h") for m in measures])
    return sums.where(F.col("hour") == own_hour).drop("hour")


def _current_points(raw: DataFrame, keys: list[str], **measures: F.Column) -> DataFrame:
    cols = ["txn_id", "ingested_at", "timestamp", *keys, *(["amount"] if "amount" in raw.columns else [])]
    present = reduce(operator.and_, [F.col(c).isNotNull() for c in [*keys, "timestamp"]])
    return (
        latest_versions(raw.select(*cols))
        .where(present)
        .groupBy(*keys, C.wall_clock_micros("timestamp").alias("pos"))
        .agg(*[agg.alias(name) for name, agg in measures.items()])
    )


def _at(pos: str = "pos") -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(pos), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("at")


def rolling_hour_counts(raw: DataFrame) -> DataFrame:
    """``(customer_id, at, txns, count_1h)`` for every distinct (customer, transaction time):
    ``txns`` transactions happened at ``at``, and ``count_1h`` of the customer's transactions
    happened in [at - 1 hour, at]. Rows without a customer or a time are left out."""
    points = _current_points(raw, ["customer_id"], n=F.count(F.lit(1)))
    return _rolling_hour(points, ["customer_id"], ["n"]).select(
        "customer_id", _at(), F.col("n").alias("txns"), F.col("n_1h").alias("count_1h")
    )


def rolling_hour_amounts(raw: DataFrame) -> DataFrame:
    """``(customer_id, currency, at, txns, amount, count_1h, amount_1h)`` per distinct
    (customer, currency, transaction time): the customer's transactions and their exact
    amount total in that currency in [at - 1 hour, at]. Amounts of different currencies are
    never added together. Rows without a customer, currency or time are left out; a null
    amount counts as a transaction but adds nothing."""
    keys = ["customer_id", "currency"]
    points = _current_points(
        raw, keys, n=F.count(F.lit(1)), amount=F.sum(F.coalesce(C.exact_amount("amount"), F.lit(0).cast("decimal(18,2)")))
    )
    return _rolling_hour(points, keys, ["n", "amount"]).select(
        *keys, _at(), F.col("n").alias("txns"), "amount", F.col("n_1h").alias("count_1h"), F.col("amount_1h")
    )


def customer_velocity_flags(raw: DataFrame, threshold: int = 5) -> DataFrame:
    """Customers whose rolling one-hour transaction count reaches ``threshold``.

    ``(customer_id, txn_count, max_count_1h, first_peak_at, burst_txns)``: all current
    transactions of the customer, the peak rolling count, the earliest time it was reached,
    and the transactions made while the count was at least ``threshold``. Sorted by peak
    descending, then customer.
    """
    counts = rolling_hour_counts(raw)
    per_customer = counts.groupBy("customer_id").agg(
        F.sum("txns").alias("txn_count"),
        F.max("count_1h").alias("max_count_1h"),
        F.min_by("at", F.struct(-F.col("count_1h"), F.col("at"))).alias("first_peak_at"),
        F.sum(F.when(F.col("count_1h") >= threshold, F.col("txns")).otherwise(0)).alias("burst_txns"),
    )
    return per_customer.where(F.col("max_count_1h") >= threshold).orderBy(
        F.col("max_count_1h").desc(), "customer_id"
    )


def customer_amount_velocity(raw: DataFrame) -> DataFrame:
    """Per customer and currency: transactions, exact amount total, the largest amount
    spent within one hour (refunds subtract), and the earliest time that peak was reached.
    Sums are exact decimals; the two totals are returned as doubles.

    ``(customer_id, currency, txn_count, total_amount, max_amount_1h, max_amount_at)``,
    sorted by customer and currency. Amounts stay in their own currency.
    """
    sums = rolling_hour_amounts(raw)
    return (
        sums.groupBy("customer_id", "currency")
        .agg(
            F.sum("txns").alias("txn_count"),
            F.sum("amount").cast("double").alias("total_amount"),
            F.max("amount_1h").cast("double").alias("max_amount_1h"),
            F.min_by("at", F.struct(-F.col("amount_1h"), F.col("at"))).alias("max_amount_at"),
        )
        .orderBy("customer_id", "currency")
    )
