"""Approximate aggregates with stated error bounds and bounded memory per task.

- Heavy hitters use the frequent-items sketch behind ``approx_top_k``: each task tracks a fixed
  number of values, and sketches are merged.
- Distinct counts use HyperLogLog++ (``approx_count_distinct``).
- Quantiles use Greenwald-Khanna summaries (``percentile_approx``) with rank error
  1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions import columns as C


def heavy_hitters(df: DataFrame, key: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Approximate top-``k`` values of ``key`` by row count, with ``est_count`` per value.

    A sketch tracks up to ``tracked`` values; with 10,000 an estimate is off by less than a
    thousandth of all rows. Null is one group of its own.
    """
    text = F.col(key).cast("string")
    marked = df.select(F.when(text.isNull(), "null").otherwise(F.concat(F.lit("="), text)).alias("marked"))
    top = marked.select(F.expr(f"inline(approx_top_k(marked, {int(k)}, {int(tracked)}))")).where("item IS NOT NULL")
    value = F.when(F.col("item").startswith("="), F.substring("item", 2, 1 << 30)).alias("key")
    return top.select(value, F.col("count").alias("est_count")).orderBy(F.desc("est_count"), F.col("key").asc_nulls_first())


def approx_top_fraud_customers(raw: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the most fraud rows, each count within F/1000 of the truth, F being all fraud rows."""
    return heavy_hitters(raw.where(C.is_true("is_fraud")), "customer_id", k=k).withColumnRenamed("key", "customer_id")


def approx_distinct_customers_by_merchant(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customers per merchant (HyperLogLog++, relative error rsd)."""
    return raw.groupBy("merchant").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers")
    )


def approx_amount_quantiles_by_country(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile amount per (country, is_fraud), rank error 1/accuracy.

    Only groups with at least one non-null amount appear; each value is an amount of the
    group.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        raw.where(F.col("amount").isNotNull())
        .groupBy("country", "is_fraud")
        .agg(q.alias("_q"))
        .select(
            "country",
            "is_fraud",
            F.col("_q")[0].alias("q50"),
            F.col("_q")[1].alias("q90"),
            F.col("_q")[2].alias("q99"),
        )
    )
