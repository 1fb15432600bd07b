"""Cross-checks between the report families and the chart tables.

Each check compares a total computed through one report with the same total computed
through another; all of them hold on any input, so a failing check means a broken report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.operators import charts, keyed, reports
from fraudscope.operators.prepare import prepare


def _total(df: DataFrame, measure: Column | None, check: str, side: str) -> DataFrame:
    value = F.count(F.lit(1)) if measure is None else F.sum(measure)
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("value")).select(
        F.lit(check).alias("check"), F.lit(side).alias("side"), "value"
    )


def report_invariants(raw: DataFrame, fail: bool = True) -> DataFrame:
    """One row per check with left and right totals and whether they agree.

    With ``fail`` (the default) evaluating the result raises as soon as a check does not
    hold, so a job that writes or shows it stops.
    """
    balance = reports.class_balance(raw)
    fraud_balance = balance.where(F.col("is_fraud"))
    keyed_balance = keyed.keyed_class_balance(raw).where(F.col("key") == "fraud")
    sides = [
        _total(raw, None, "rows_vs_class_balance", "left"),
        _total(balance, F.col("count"), "rows_vs_class_balance", "right"),
        _total(fraud_balance, F.col("count"), "fraud_vs_keyed_fraud", "left"),
        _total(keyed_balance, F.col("count"), "fraud_vs_keyed_fraud", "right"),
        _total(reports.merchant_risk(raw), F.col("is_fraud_count"), "merchant_vs_location", "left"),
        _total(reports.fraud_by_location(raw), F.col("is_fraud_count"), "merchant_vs_location", "right"),
        _total(reports.fraud_by_location(raw), F.col("is_fraud_count"), "location_vs_channel", "left"),
        _total(reports.fraud_by_channel_device(raw), F.col("count"), "location_vs_channel", "right"),
        _total(
            keyed.keyed_fraud_by_location(raw),
            F.col("is_fraud_count"),
            "keyed_location_vs_keyed_channel",
            "left",
        ),
        _total(
            keyed.keyed_fraud_by_channel_device(raw),
            F.col("is_fraud_count"),
            "keyed_location_vs_keyed_channel",
            "right",
        ),
        _total(raw, None, "rows_vs_counts_by_day", "left"),
        _total(charts.counts_by(prepare(raw), "day"), F.col("count"), "rows_vs_counts_by_day", "right"),
    ]
    stacked = sides[0]
    for s in sides[1:]:
        stacked = stacked.unionByName(s)
    out = stacked.groupBy("check").agg(
        F.max(F.when(F.col("side") == "left", F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("value"))).alias("right_value"),
    )
    holds = F.coalesce(F.col("left_value") == F.col("right_value"), F.lit(False))
    if fail:
        holds = F.when(
            holds, F.lit(True)
        ).otherwise(
            F.raise_error(F.concat(F.lit("report invariant does not hold: "), F.col("check")))
        )
    return out.select("check", "left_value", "right_value", holds.cast("boolean").alias("holds")).orderBy(
        "check"
    )
