"""How unusual a transaction is, without labels: isolation trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 256  # rows that a tree is grown from
DEPTH = 8  # most splits on a row's way
TREES = 200
POOL = TREES * SAMPLE  # rows from which the trees draw theirs


def transaction_features(txns: DataFrame) -> DataFrame:
    """``txn_id`` and seven numbers; those that are missing count as 0.

    An amount is measured in its currency's median absolute amount, which is within 0.01 % in rank.
    """
    usual = txns.where("currency IS NOT NULL").groupBy("currency").agg(F.percentile_approx(F.abs("amount"), 0.5, 10000).alias("usual"))
    values = {
        "amount": F.try_divide("amount", "usual"),
        "hour": F.hour("timestamp"),
        "distance": F.col("distance_from_home"),
        "risky": F.col("high_risk_merchant").cast("int"),
        **{c: F.col(f"velocity_1h.{c}") for c in ("txn_count", "merchant_count", "country_count")},
    }
    numbers = [F.coalesce(F.nanvl(v.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(name) for name, v in values.items()]
    return txns.join(usual, "currency", "left").select("txn_id", *numbers)


def _usual_depth(rows: np.ndarray | int) -> np.ndarray:
    """Mean number of random splits that part one of so many rows from the others."""
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, SAMPLE + 1))])
    rows = np.asarray(rows)
    before = np.maximum(rows - 1, 0)
    return np.where(rows > 1, 2 * harmonic[before] - 2 * before / np.maximum(rows, 1), 0.0)


def grow_tree(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bound and depth of every node; node k parts into 2k + 1 (below the bound) and 2k + 2.

    The feature is -1 where a part stays whole.
    """
    size = 2 ** (DEPTH + 1) - 1
    feature, bound, depth = np.full(size, -1), np.zeros(size), np.zeros(size)
    parts = [(0, 0, rows)]
    while parts:
        node, level, part = parts.pop()
        low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(low < high)
        if level == DEPTH or not len(varied):
            depth[node] = level + _usual_depth(len(part))
            continue
        feature[node] = random.choice(varied)
        bound[node] = random.uniform(low[feature[node]], high[feature[node]])
        below = part[:, feature[node]] <= bound[node]
        parts += [(2 * node + 1, level + 1, part[below]), (2 * node + 2, level + 1, part[~below])]
    return feature, bound, depth


def isolation_scores(features: DataFrame, key: str = "txn_id", seed: int = 42) -> DataFrame:
    """``(key, score)``: how quickly random splits set a row apart, from 0 (usual) to 1.

    Each of ``TREES`` trees grows from ``SAMPLE`` random rows, or all if there are fewer, drawn from
    a random pool of at most ``POOL`` rows. Every row is then scored by every tree. A single row scores 0.5.
    """
    names = [c for c in features.columns if c != key]
    pool = features.orderBy(F.xxhash64(F.lit(seed), key)).limit(POOL).select(names).toPandas().to_numpy(float)
    random = np.random.default_rng(seed)
    drawn = min(SAMPLE, len(pool))
    trees = [grow_tree(pool[random.choice(len(pool), drawn, replace=False)], random) for _ in range(TREES)] if drawn > 1 else []
    usual = float(_usual_depth(drawn))

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, rows = batch[names].to_numpy(float), np.arange(len(batch))
            total = np.zeros(len(batch))
            for feature, bound, depth in trees:
                node = np.zeros(len(batch), int)
                for _ in range(DEPTH):
                    split = feature[node]
                    below = values[rows, split] <= bound[node]
                    node = np.where(split < 0, node, 2 * node + 2 - below)
                total += depth[node]
            scores = 2 ** (-total / (len(trees) * usual)) if trees else 0.5
            yield pd.DataFrame({key: batch[key], "score": scores})

    return features.mapInPandas(score, f"{key} long, score double")


def unusual_transactions(txns: DataFrame) -> DataFrame:
    """``(txn_id, score)`` for every transaction; the higher the score, the more unusual it is."""
    return isolation_scores(transaction_features(txns))
