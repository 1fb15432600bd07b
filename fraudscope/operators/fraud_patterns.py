"""Combinations of transaction attributes that are typical of fraud."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope import schema as S
from fraudscope.operators.versions import latest_transaction_versions

#: Attributes whose presence matters, with the one value that takes part in patterns.
FLAGS = {"distance_from_home": 1, "high_risk_merchant": True}
ATTRIBUTES = [*S.CATEGORICAL_COLUMNS, *FLAGS]


def _value(c: str) -> Column:
    value = F.col(c) if c not in FLAGS else F.when(F.col(c) == F.lit(FLAGS[c]), F.col(c))
    return value.cast("string")


def _frequent_values(fraud: DataFrame, least: int) -> dict[str, list[str]]:
    """Per attribute, the values of at least ``least`` fraud rows."""
    pairs = fraud.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), _value(c).alias("value")) for c in ATTRIBUTES])))
    counts = pairs.dropna().groupBy("name", "value").agg(F.count("*").alias("rows")).where(F.col("rows") >= least)
    found: dict[str, list[str]] = {c: [] for c in ATTRIBUTES}
    for r in counts.orderBy("name", "value").collect():
        found[r.name].append(r.value)
    return found


def _matches(combinations: DataFrame, patterns: Sequence[tuple[int, ...]], width: int) -> DataFrame:
    """``(pattern, txn_count, fraud_count)``, summed over the weighted ``combinations`` of item codes.

    A pattern's rows are sought among those of the pattern without its last item, which is frequent too.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(patterns), 2), np.int64)
        for batch in batches:
            items = np.stack(batch["items"].to_list()) if len(batch) else np.zeros((0, len(ATTRIBUTES)), int)
            weights = batch[["txns", "frauds"]].to_numpy(np.int64)
            path = [((), np.arange(len(batch)))]
            for k, pattern in enumerate(patterns):  # in text order, so a pattern follows its beginnings
                while path[-1][0] != pattern[: len(path[-1][0])]:
                    path.pop()
                rows = path[-1][1]
                for item in pattern[len(path[-1][0]) :]:
                    rows = rows[items[rows, item // width] == item]
                path.append((pattern, rows))
                totals[k] += weights[rows].sum(axis=0)
        yield pd.DataFrame({"pattern": range(len(patterns)), "txn_count": totals[:, 0], "fraud_count": totals[:, 1]})

    partial = combinations.mapInPandas(count, "pattern int, txn_count long, fraud_count long")
    return partial.groupBy("pattern").agg(F.sum("txn_count").alias("txn_count"), F.sum("fraud_count").alias("fraud_count"))


def fraud_attribute_patterns(raw: DataFrame, min_percent: int = 5) -> DataFrame:
    """Attribute values, alone and combined, that mark fraud: one row per pattern.

    Over current transactions with a label. A pattern is matched by at least ``min_percent`` percent
    of the fraud and is more frequent there than among all transactions; attributes outside it are null.
    ``support`` is its share of the fraud, ``lift`` that share over its share of all transactions.
    Without fraud there are no patterns.

    A frequent-pattern tree over the fraud rows finds the candidates. A transaction matches at most
    4,096 patterns, so at most 409,600 / ``min_percent`` are frequent (81,920 for 5 percent): a bounded
    list, which every task counts in its share of the distinct attribute combinations.
    """
    spark = raw.sparkSession
    labelled = latest_transaction_versions(raw).where("is_fraud IS NOT NULL").select(*ATTRIBUTES, "is_fraud")
    total, frauds = labelled.agg(F.count("*"), F.count_if("is_fraud")).first()
    fraud = labelled.where("is_fraud")
    values = _frequent_values(fraud, max(1, -(-frauds * min_percent // 100)))
    width = 1 + max(map(len, values.values()))
    # Item codes: a block of numbers per attribute, whose first stands for all values that are not frequent.
    codes = [
        F.coalesce(F.array_position(F.array(*map(F.lit, values[c])).cast("array<string>"), _value(c)), F.lit(0)) + k * width
        for k, c in enumerate(ATTRIBUTES)
    ]
    coded = labelled.select(F.array(*[c.cast("int") for c in codes]).alias("items"), "is_fraud")
    baskets = coded.where("is_fraud").select(F.filter("items", lambda i: i % width > 0).alias("items"))
    patterns = []
    if frauds:
        # Slightly lower, as the tree rounds the least count up; the exact limit follows.
        tree = FPGrowth(itemsCol="items", minSupport=min_percent / 100 * (1 - 1e-9)).fit(baskets)
        patterns = sorted(tuple(sorted(r["items"])) for r in tree.freqItemsets.select("items").collect())
    combinations = coded.groupBy("items").agg(F.count("*").alias("txns"), F.count_if("is_fraud").alias("frauds"))
    named = [(k, *[next((values[c][i % width - 1] for i in p if i // width == a), None) for a, c in enumerate(ATTRIBUTES)]) for k, p in enumerate(patterns)]
    names = spark.createDataFrame(named, "pattern int, " + ", ".join(f"{c} string" for c in ATTRIBUTES))
    support, share = F.col("fraud_count") / F.lit(frauds), F.col("txn_count") / F.lit(total)
    exact = [F.col(c).cast("decimal(19,0)") for c in ("fraud_count", "txn_count")]
    found = _matches(combinations, patterns, width).where(exact[0] * 100 >= frauds * min_percent).where(exact[0] * total > exact[1] * frauds)
    kinds = {"distance_from_home": "int", "high_risk_merchant": "boolean"}
    return names.join(found, "pattern").select(
        *[F.col(c).cast(kinds.get(c, "string")).alias(c) for c in ATTRIBUTES],
        "txn_count", "fraud_count", support.alias("support"), (support / share).alias("lift"),
    )
