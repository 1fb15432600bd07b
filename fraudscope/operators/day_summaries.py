"""Distinct customers over any range of days, from one small stored summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a summary's registers: 16 KB a day at most, for a standard error under 1 %.
REGISTERS_LOG2 = 14


def customer_summaries(raw: DataFrame) -> DataFrame:
    """``(day, customers)``: a mergeable sketch of each calendar day's customer ids.

    A day on which no customer is known has an empty sketch. Repeated rows change nothing, so days can be
    summarised again, or in parts whose sketches are merged later.
    """
    days = raw.where(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("day"))
    return days.agg(F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("customers"))


def customers_in_ranges(summaries: DataFrame, day_counts: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """``(last_day, day_count, est_customers)``: distinct customers in the ranges that end on each day.

    Reads ``summaries`` alone. Each day is merged into the ranges it belongs to, so the work grows with the
    number of days and the longest range.
    """
    ranges = F.explode(F.array(*[F.struct(F.lit(n).alias("day_count")) for n in day_counts])).alias("range")
    spread = summaries.select("day", "customers", ranges).select("day", "customers", "range.day_count")
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", F.col("day_count") - 1))).alias("last_day")
    merged = spread.select(ends, "day_count", "customers").join(summaries.select(F.col("day").alias("last_day")), "last_day")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return merged.groupBy("last_day", "day_count").agg(F.coalesce(estimate, F.lit(0)).alias("est_customers"))
