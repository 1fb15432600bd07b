"""How far the transactions to be scored differ from those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope import schema as S


def feature_drift(history: DataFrame, pending: DataFrame) -> DataFrame:
    """``(feature, drift, unseen_count)`` for each model feature of two prepared tables.

    Categorical features: half the summed differences between the values' shares, null being a
    value, and the pending rows with a value that history lacks. Numeric features: the greatest
    difference between the two distribution functions (Kolmogorov-Smirnov), without nulls.
    ``drift`` is null when either side has no values.

    Each side is counted per value in one pass. Running totals of numbers are taken within
    narrow value ranges, on top of the ranges' own totals, so that no task sorts a whole feature.
    """
    features = [f.removesuffix("_index") for f in S.FEATURE_COLUMNS]
    texts = [f for f in features if f in S.CATEGORICAL_COLUMNS]
    numbers = [f for f in features if f not in S.CATEGORICAL_COLUMNS]

    def values(columns: list[str], dtype: str) -> DataFrame:
        cells = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(dtype).alias("value")) for c in columns]))
        sides = history.select(cells, F.lit(1).alias("h")).unionByName(pending.select(cells, F.lit(0).alias("h")))
        return sides.groupBy("feature", "value").agg(F.sum("h").alias("h"), F.sum(1 - F.col("h")).alias("p"))

    def with_shares(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("feature").agg(F.sum("h").alias("all_h"), F.sum("p").alias("all_p"))
        return counts.join(F.broadcast(totals), "feature")  # one row per feature

    gap = F.abs(F.try_divide("h", "all_h") - F.try_divide("p", "all_p"))
    unseen = F.when((F.col("h") == 0) & F.col("value").isNotNull(), F.col("p")).otherwise(0)
    categorical = with_shares(values(texts, "string")).groupBy("feature").agg((F.sum(gap) / 2).alias("drift"), F.sum(unseen).alias("unseen_count"))

    # Ranges grow with the value: about 2 % wide, in the values' own order.
    near = F.signum("value") * F.floor(32 * F.log2(1 + F.abs("value")))
    counts = values(numbers, "double").where(F.col("value").isNotNull()).withColumn("range", near)
    ranges = counts.groupBy("feature", "range").agg(F.sum("h").alias("range_h"), F.sum("p").alias("range_p"))
    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = ranges.select("feature", "range", *[F.coalesce(F.sum(f"range_{s}").over(below), F.lit(0)).alias(f"below_{s}") for s in "hp"])
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = with_shares(counts).join(lower, ["feature", "range"]).select(
        "feature", "all_h", "all_p", *[(F.col(f"below_{s}") + F.sum(s).over(upto)).alias(s) for s in "hp"]
    )
    numeric = running.groupBy("feature").agg(F.max(gap).alias("drift"), F.lit(None).cast("bigint").alias("unseen_count"))

    listed = history.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    found = listed.join(categorical.unionByName(numeric), "feature", "left")
    is_text = F.col("feature").isin(texts)
    return found.select("feature", "drift", F.when(is_text, F.coalesce("unseen_count", F.lit(0))).alias("unseen_count"))
