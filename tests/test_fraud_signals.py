"""Patterns, linked risk, periods, unusual transactions and label waits, against plain versions."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators import isolation, linked_risk, rate_periods
from fraudscope.plans import late_labels, monitoring
from tests.oracle import assert_same

NOW = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_patterns_equal_a_count_of_all_combinations(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    assert_same(monitoring.fraud_attribute_patterns(spark, tables), tables, monitoring.FRAUD_ATTRIBUTE_PATTERNS_SQL)


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_label_waits_equal_a_count_per_day(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    assert_same(late_labels.label_arrival_curve(spark, tables), tables, late_labels.LABEL_ARRIVAL_CURVE_SQL, ordered=True)


def test_linked_risk_solves_its_equations(spark):
    dice = random.Random(5)
    rows = [(k, f"c{dice.randrange(40)}", dice.choice([True, False, False, None]), dice.choice([None, *range(45)]), dice.choice([None, "hot", *"abcdefgh"])) for k in range(150)]
    rows += [(200, "alone", True, 900, None), (201, "alone", False, 900, None), (202, "bare", True, None, None), (203, None, True, 1, "hot")]
    raw = spark.createDataFrame(rows, "txn_id long, customer_id string, is_fraud boolean, card_number long, device_fingerprint string")
    found = {r.customer_id: (r.own_risk, r.risk) for r in linked_risk.linked_fraud_risk(raw.withColumn("ingested_at", F.lit(NOW))).collect()}
    names = sorted({r[1] for r in rows if r[1]})
    own = np.array([np.mean([r[2] for r in rows if r[1] == c and r[2] is not None] or [0]) for c in names])
    uses = [(names.index(r[1]), (k, r[k])) for r in rows if r[1] for k in (3, 4) if r[k] is not None]
    identifiers = sorted({i for _, i in uses}, key=str)
    shared = np.zeros((len(names), len(identifiers)))
    for c, i in uses:
        shared[c, identifiers.index(i)] += 1
    near = (shared / np.maximum(shared.sum(1, keepdims=True), 1)) @ (shared / shared.sum(0)).T
    near[shared.sum(1) == 0] = np.eye(len(names))[shared.sum(1) == 0]
    risk = np.linalg.solve(np.eye(len(names)) - near / 2, own / 2)
    assert found.keys() == set(names) and found["alone"] == (0.5, 0.5) and found["bare"] == (1, 1)
    assert max(abs(found[c][0] - o) + abs(found[c][1] - r) for c, o, r in zip(names, own, risk)) < 1e-7


def test_periods_are_the_cheapest_cut():
    def cost(n, f):
        return -2 * sum(x * math.log(x / n) for x in (f, n - f) if x)

    dice = random.Random(3)
    for days in range(1, 9):
        n = [dice.randrange(1, 60) for _ in range(days)]
        f = [round(x * dice.choice([0, 0.1, 0.9])) for x in n]
        cuts = [(0, *c) for k in range(days) for c in itertools.combinations(range(1, days), k)]
        price = lambda c: sum(cost(sum(n[a:b]), sum(f[a:b])) + 10 for a, b in zip(c, (*c[1:], days)))
        best = min(cuts, key=lambda c: (round(price(c), 6), len(c), c))
        assert rate_periods.steady_periods(np.array(n), np.array(f), 10) == list(best)


def test_periods_cover_every_labelled_transaction(spark):
    rows = [(k, None if k % 2 else "x", NOW + dt.timedelta(days=k // 40), k // 40 >= 5) for k in range(400)]
    rows += [(900, "x", None, True), (901, "x", NOW, None)]
    raw = spark.createDataFrame(rows, "txn_id long, merchant_category string, timestamp timestamp_ntz, is_fraud boolean")
    raw = raw.withColumn("ingested_at", F.lit(NOW))
    day = lambda k: (NOW + dt.timedelta(days=k)).date()
    expected = {(c, day(a), day(a + 4), 100, f, f / 100) for c in (None, "x") for a, f in ((0, 0), (5, 100))}
    assert {tuple(r) for r in rate_periods.fraud_rate_periods(raw).collect()} == expected
    assert rate_periods.fraud_rate_periods(raw.limit(0)).isEmpty()


def test_odd_rows_are_set_apart_first(spark):
    rows = [(k, float(k % 10), float(k % 7)) for k in range(200)] + [(5000, 500.0, 3.0)]
    table = spark.createDataFrame(rows, "txn_id long, a double, b double")
    scores = {r.txn_id: r.score for r in isolation.isolation_scores(table).collect()}
    assert len(scores) == 201 and max(scores, key=scores.get) == 5000
    # With more rows than a tree takes, other trees find much the same.
    many = spark.range(20000).selectExpr("id AS txn_id", "double(id % 10) AS a", "double(id % 77) AS b")
    once, again = ({r.txn_id: r.score for r in isolation.isolation_scores(many, seed=s).collect()} for s in (1, 2))
    assert len(once) == 20000 and max(abs(once[k] - again[k]) for k in once) < 0.05
    assert [r.score for r in isolation.isolation_scores(table.limit(1)).collect()] == [0.5]
    # Two different rows part at the first split, and equal ones never do.
    assert [r.score for r in isolation.isolation_scores(table.limit(2)).collect()] == [0.5, 0.5]
    same = table.limit(2).withColumns({"a": F.lit(0.0), "b": F.lit(0.0)})
    assert [r.score for r in isolation.isolation_scores(same).collect()] == [0.5, 0.5]
    assert isolation.isolation_scores(table.limit(0)).isEmpty()
