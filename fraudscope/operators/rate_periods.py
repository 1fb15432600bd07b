"""Days on which a fraud rate changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.versions import latest_transaction_versions


def _misfit(n: np.ndarray, f: np.ndarray) -> np.ndarray:
    """-2 log likelihood of ``f`` fraud rows among ``n`` at the steady rate f / n."""
    g = n - f
    with np.errstate(divide="ignore", invalid="ignore"):
        return -2 * (np.where(f > 0, f * np.log(f / n), 0) + np.where(g > 0, g * np.log(g / n), 0))


def steady_periods(n: np.ndarray, f: np.ndarray, penalty: float) -> list[int]:
    """Where periods of a steady rate start, given the rows ``n`` and fraud rows ``f`` of each day.

    The cut has the least misfit plus ``penalty`` per period; ties go to fewer periods, then to
    the earliest changes.
    """
    days = len(n)
    n, f = (np.concatenate([[0], np.cumsum(x)]) for x in (n, f))
    cost, periods, until = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for k in range(days - 1, -1, -1):  # best cut of the days from k on, by where its first period ends
        totals = _misfit(n[k + 1 :] - n[k], f[k + 1 :] - f[k]) + penalty + cost[k + 1 :]
        tied = np.flatnonzero(totals <= totals.min() + 1e-9 * max(1.0, totals.min()))
        best = tied[np.argmin(periods[k + 1 :][tied])]
        cost[k], periods[k], until[k] = totals[best], periods[k + 1 + best] + 1, k + 1 + best
    starts = [0]
    while until[starts[-1]] < days:
        starts.append(int(until[starts[-1]]))
    return starts


def fraud_rate_periods(raw: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each merchant category's history, cut into periods of a steady fraud rate.

    Over current transactions with a time and a label. Each ``first_day`` but a category's earliest
    is a day on which its rate changed. A null category is one of its own. Transactions are counted per day
    first, so what one task gets of a category is a row per calendar day.
    """
    current = latest_transaction_versions(raw).where("timestamp IS NOT NULL AND is_fraud IS NOT NULL")
    daily = current.groupBy("merchant_category", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("txn_count"), F.count_if("is_fraud").alias("fraud_count")
    )

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = steady_periods(days["txn_count"].to_numpy(), days["fraud_count"].to_numpy(), penalty)
        period = np.searchsorted(starts, days.index, side="right")
        return days.groupby(period).agg(
            merchant_category=("merchant_category", lambda c: c.iloc[0]), first_day=("day", "min"), last_day=("day", "max"),
            txn_count=("txn_count", "sum"), fraud_count=("fraud_count", "sum"),
        )

    schema = "merchant_category string, first_day date, last_day date, txn_count long, fraud_count long"
    found = daily.groupBy("merchant_category").applyInPandas(cut, schema)
    return found.withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
