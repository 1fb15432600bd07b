"""Customer sessions: activity without a quiet half hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import columns as C
from fraudscope.operators.velocity import HOUR_MICROS
from fraudscope.operators.versions import latest_versions


def customer_sessions(raw: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """``(customer_id, session_start, session_end, currency, txn_count, fraud_count, amount)``.

    A customer's transactions belong together while less than ``quiet_minutes`` lie between one and the
    next. There is a row per session and currency; start and end are those of the whole session. Null is
    a currency of its own, and ``amount`` is null if no amount is known. Current versions with a customer
    and a time count.

    The transactions of each clock hour are joined first. What is left to sort per customer has a few
    rows per hour, however many transactions the customer has.
    """
    quiet = quiet_minutes * 60_000_000
    cols = ["txn_id", "ingested_at", "customer_id", "timestamp", "currency", "amount", "is_fraud"]
    rows = latest_versions(raw.select(*cols)).dropna(subset=["customer_id", "timestamp"])
    rows = rows.withColumn("pos", C.wall_clock_micros("timestamp")).withColumn("hour", F.floor(F.col("pos") / HOUR_MICROS))
    in_hour = Window.partitionBy("customer_id", "hour").orderBy("pos")
    opens = F.coalesce(F.col("pos") - F.lag("pos").over(in_hour) >= quiet, F.lit(True))
    rows = rows.withColumn("opens", opens).withColumn("run", F.sum(F.col("opens").cast("int")).over(in_hour))

    totals = rows.groupBy("customer_id", "hour", "run", "currency").agg(
        F.min("pos").alias("first"), F.max("pos").alias("last"), F.count("*").alias("txn_count"),
        F.count_if(C.is_true("is_fraud")).alias("fraud_count"), F.sum(C.exact_amount("amount")).alias("amount"),
    )
    of_run = Window.partitionBy("customer_id", "hour", "run")
    totals = totals.withColumns({"first": F.min("first").over(of_run), "last": F.max("last").over(of_run)})
    in_order = Window.partitionBy("customer_id").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= quiet, F.lit(True))
    session = F.last(F.when(F.col("starts"), F.col("first")), ignorenulls=True).over(in_order)
    totals = totals.withColumn("starts", starts).withColumn("session", session)
    end = F.max("last").over(Window.partitionBy("customer_id", "session"))
    return (
        totals.withColumn("end", end)
        .groupBy("customer_id", "session", "end", "currency")
        .agg(F.sum("txn_count").alias("txn_count"), F.sum("fraud_count").alias("fraud_count"), F.sum("amount").cast("double").alias("amount"))
        .select(
            "customer_id", C.instant_wall_clock(F.timestamp_micros("session")).alias("session_start"),
            C.instant_wall_clock(F.timestamp_micros("end")).alias("session_end"), "currency", "txn_count", "fraud_count", "amount",
        )
    )
