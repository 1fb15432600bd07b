"""Operators with no SQL statement, checked against brute force on rows built here."""

import collections
import math
import random

import pytest

from fraudscope.operators import approx, charts, feed, velocity
from fraudscope.sources import versioned


def test_heavy_hitters_stay_within_the_bound_on_a_hot_key(spark):
    rng = random.Random(7)
    # One key holds a third of the rows; nulls form a group of their own.
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 400)}" for _ in range(5500)] + [None] * 500
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    got = approx.heavy_hitters(df, "key", k=10, tracked=96).collect()  # fewer than the distinct keys
    true = collections.Counter(keys)
    bound = len(keys) / 21
    assert got[0]["key"] == "hot"
    for row in got:
        assert abs(true[row["key"]] - row["est_count"]) <= bound


def _pearson(xs, ys):
    """Textbook two-pass Pearson correlation in Python over the rows with both values."""
    pts = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pts) < 2:
        return None
    px, py = [p[0] for p in pts], [p[1] for p in pts]
    if min(px) == max(px) or min(py) == max(py):
        return None
    mx, my = math.fsum(px) / len(px), math.fsum(py) / len(py)
    sxy = math.fsum((x - mx) * (y - my) for x, y in pts)
    sxx = math.fsum((x - mx) ** 2 for x in px)
    syy = math.fsum((y - my) ** 2 for y in py)
    return sxy / math.sqrt(sxx * syy)


def test_correlation_matrix_matches_brute_force_across_tasks_and_batches(spark):
    rng = random.Random(11)
    rows = []
    for k in range(3000):
        card = 4_000_000_000_000_000 + rng.randint(0, 10**6)  # huge mean, small spread
        amount = None if k % 7 == 0 else rng.gauss(50, 20)
        hour = None if k % 11 == 0 else rng.randint(0, 23)
        lone = 3.5 if k == 17 else None  # one value only
        rows.append((card, amount, hour, 2.0, lone, (amount or 0.0) * 2 + rng.random()))
    rows += rows[:40]  # repeated rows count each time
    cols = ["card", "amount", "hour", "constant", "lone", "linked"]
    df = spark.createDataFrame(rows, "card long, amount double, hour int, constant double, lone double, linked double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "250")
    try:
        got = charts.correlation_matrix(df.repartition(5), cols).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r["col_a"], r["col_b"]) for r in got] == [(a, b) for a in cols for b in cols]
    values = {c: [float(r[k]) if r[k] is not None else None for r in rows] for k, c in enumerate(cols)}
    for r in got:
        want = _pearson(values[r["col_a"]], values[r["col_b"]])
        if want is None:
            assert r["corr"] is None, r
        elif r["col_a"] == r["col_b"]:
            assert r["corr"] == 1.0
        else:
            assert r["corr"] == pytest.approx(want, abs=1e-9), r
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in got}
    assert all(cells[(a, b)] == cells[(b, a)] for a in cols for b in cols)


def test_correlation_matrix_keeps_nan_and_an_empty_input(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 3.0), (3.0, 5.0)], "x double, y double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in charts.correlation_matrix(df, ["x", "y"]).collect()}
    assert math.isnan(got[("x", "y")]) and math.isnan(got[("y", "x")])
    # NaN sorts above every number in Spark, so this keeps the NaN row alone: one row, all null.
    single = charts.correlation_matrix(df.where("x > 100"), ["x", "y"]).collect()
    assert len(single) == 4 and all(r["corr"] is None for r in single)
    empty = charts.correlation_matrix(df.where("y > 100"), ["x", "y"]).collect()
    assert [(r["col_a"], r["col_b"], r["corr"]) for r in empty] == [(a, b, None) for a in "xy" for b in "xy"]
    unlabelled = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in charts.correlation_matrix(unlabelled, ["x", "y"]).collect()}
    assert cells == {("x", "x"): 1.0, ("x", "y"): None, ("y", "x"): None, ("y", "y"): None}


def test_approx_quantiles_are_within_rank_error(spark):
    rows = [("A", False, float(v)) for v in range(1, 1001)] + [("A", True, None), ("B", True, 5.0)]
    raw = spark.createDataFrame(rows, "country string, is_fraud boolean, amount double")
    got = {(r["country"], r["is_fraud"]): r for r in approx.approx_amount_quantiles_by_country(raw).collect()}
    assert set(got) == {("A", False), ("B", True)}
    a = got[("A", False)]
    for q, v in ((0.5, a["q50"]), (0.9, a["q90"]), (0.99, a["q99"])):
        assert abs(v - q * 1000) <= 0.001 * 1000 + 1
    assert got[("B", True)]["q50"] == 5.0


def test_approx_distinct_customers_close_to_exact(spark):
    rows = [("m1", f"c{i % 3000}") for i in range(9000)] + [("m2", "c1"), ("m2", None)]
    raw = spark.createDataFrame(rows, "merchant string, customer_id string")
    got = {r["merchant"]: r["est_customers"] for r in approx.approx_distinct_customers_by_merchant(raw).collect()}
    assert abs(got["m1"] - 3000) <= 0.05 * 3000
    assert got["m2"] == 1


def _brute_areas(pairs):
    """ROC by counting ranked pairs (ties half), PR by the trapezoid over distinct thresholds."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    roc = wins / (len(pos) * len(neg))
    tp = fp = 0
    prev_r, prev_p, pr = 0.0, None, 0.0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp += sum(1 for x, y in pairs if x == s and y == 1)
        fp += sum(1 for x, y in pairs if x == s and y == 0)
        r, p = tp / len(pos), tp / (tp + fp)
        if prev_p is None:
            prev_p = p
        pr += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return roc, pr


def _f1(p, r):
    return 2 * p * r / (p + r)



def test_rolling_hour_counts_match_brute_force_on_a_hot_customer(spark):
    import datetime as dt

    rng = random.Random(9)
    base = dt.datetime(2024, 3, 1)
    rows, txn = [], 0
    ingested = dt.datetime(2024, 5, 1)
    for cust, n, spread in [("CUST_HOT", 1200, 20), ("CUST_B", 60, 30), ("CUST_C", 5, 2000)]:
        for _ in range(n):
            txn += 1
            at = base + dt.timedelta(seconds=rng.randint(0, spread * 3600))
            rows.append((txn, cust, at, ingested))
    hot_at = base + dt.timedelta(hours=3)
    rows += [(txn + 1, "CUST_D", hot_at, ingested), (txn + 2, "CUST_D", hot_at, ingested)]  # same time
    rows.append((txn + 3, "CUST_D", hot_at + dt.timedelta(hours=1), ingested))  # exactly one hour later
    rows.append((txn + 4, "CUST_D", hot_at + dt.timedelta(hours=1, microseconds=1), ingested))
    rows += rows[:30]  # double deliveries count once
    # a re-sent transaction moved to another customer: only its newer record counts
    rows.append((1, "CUST_C", base, ingested + dt.timedelta(days=1)))
    rows += [(txn + 5, None, base, ingested), (txn + 6, "CUST_C", None, ingested)]
    raw = spark.createDataFrame(rows, "txn_id long, customer_id string, timestamp timestamp_ntz, ingested_at timestamp_ntz")

    got = {(r["customer_id"], r["at"]): (r["txns"], r["count_1h"])
           for r in velocity.rolling_hour_counts(raw).collect()}

    current = {}
    for t, c, at, ing in rows:
        if t not in current or ing > current[t][2]:
            current[t] = (c, at, ing)
    by_customer = collections.defaultdict(list)
    for c, at, _ in current.values():
        if c is not None and at is not None:
            by_customer[c].append(at)
    want = {}
    for c, times in by_customer.items():
        for at in set(times):
            lo = at - dt.timedelta(hours=1)
            want[(c, at)] = (times.count(at), sum(1 for x in times if lo <= x <= at))
    assert got == want
    assert want[("CUST_D", hot_at + dt.timedelta(hours=1))] == (1, 3)
    assert want[("CUST_D", hot_at + dt.timedelta(hours=1, microseconds=1))] == (1, 2)

    flags = velocity.customer_velocity_flags(raw, threshold=5).collect()
    peaks = {c: max(n for (cc, _), (_, n) in want.items() if cc == c) for c in by_customer}
    assert [r["customer_id"] for r in flags] == sorted(
        [c for c in peaks if peaks[c] >= 5], key=lambda c: (-peaks[c], c)
    )
    for r in flags:
        c = r["customer_id"]
        assert r["txn_count"] == len(by_customer[c]) and r["max_count_1h"] == peaks[c]
        assert r["first_peak_at"] == min(at for (cc, at), (_, n) in want.items() if cc == c and n == peaks[c])
        assert r["burst_txns"] == sum(k for (cc, _), (k, n) in want.items() if cc == c and n >= 5)



def test_rolling_hour_amounts_match_brute_force_with_refunds_and_currencies(spark):
    import datetime as dt
    from decimal import Decimal

    rng = random.Random(21)
    base = dt.datetime(2024, 3, 1)
    ingested = dt.datetime(2024, 5, 1)
    rows = []
    for k in range(900):
        cust = "CUST_HOT" if k < 800 else f"CUST_{k % 7}"
        cur = "USD" if k % 3 else "JPY"
        amount = None if k % 41 == 0 else round(rng.uniform(-50, 200), 2)  # negatives are refunds
        at = base + dt.timedelta(seconds=rng.randint(0, 12 * 3600))
        rows.append((k, cust, cur, amount, at, ingested))
    rows += rows[:20]  # double deliveries count once
    rows += [(5000, "CUST_HOT", None, 10.0, base, ingested)]  # no currency: left out
    raw = spark.createDataFrame(
        rows, "txn_id long, customer_id string, currency string, amount double, timestamp timestamp_ntz, ingested_at timestamp_ntz"
    )
    got = {(r["customer_id"], r["currency"], r["at"]): (r["txns"], r["amount"], r["count_1h"], r["amount_1h"])
           for r in velocity.rolling_hour_amounts(raw).collect()}
    current = {t: (c, cur, a, at) for t, c, cur, a, at, _ in rows if cur is not None}
    groups = collections.defaultdict(list)
    for c, cur, a, at in current.values():
        groups[(c, cur)].append((at, Decimal(str(a)) if a is not None else Decimal(0)))
    want = {}
    for (c, cur), items in groups.items():
        for at in {x for x, _ in items}:
            here = [v for x, v in items if x == at]
            window = [v for x, v in items if at - dt.timedelta(hours=1) <= x <= at]
            want[(c, cur, at)] = (len(here), sum(here), len(window), sum(window))
    assert got == want
    summary = {(r["customer_id"], r["currency"]): r for r in velocity.customer_amount_velocity(raw).collect()}
    for (c, cur), items in groups.items():
        peak = max(v[3] for k, v in want.items() if k[:2] == (c, cur))
        r = summary[(c, cur)]
        assert r["txn_count"] == len(items) and r["max_amount_1h"] == pytest.approx(float(peak))
        assert r["max_amount_at"] == min(k[2] for k, v in want.items() if k[:2] == (c, cur) and v[3] == peak)


HEADER = (
    "transaction_id,customer_id,card_number,timestamp,merchant_category,merchant_type,merchant,"
    "amount,currency,country,city,city_size,card_type,card_present,device,channel,"
    "distance_from_home,high_risk_merchant,transaction_hour,weekend_transaction,is_fraud"
)


def _line(txn_id, merchant="Shop", amount="12.50", ts="2024-01-02 03:04:05"):
    return (
        f"{txn_id},CUST_1,4000123412341234,{ts},Retail,online,{merchant},{amount},USD,USA,Town,"
        "medium,Classic Credit,True,Chrome,web,0,False,3,False,False"
    )


def test_feed_lines_are_bound_by_header_and_bad_lines_quarantined(spark):
    # Made-up delivered lines for the test, with the usual delivery faults.
    lines = [
        ("a.csv", 1, "﻿" + HEADER + "\r"),
        ("a.csv", 2, _line(1) + "\r"),
        ("a.csv", 3, _line(2, merchant='"Armar, ""Best"" Inc"')),
        ("a.csv", 4, ""),
        ("a.csv", 5, HEADER),
        ("a.csv", 6, _line(3)[: -len(",False")]),
        ("a.csv", 7, _line(4, amount="12,5x")),
        ("a.csv", 8, _line(5, amount="abc")),
        ("a.csv", 9, _line(6, merchant='"open quote')),
        ("b.csv", 1, "customer_id,amount"),
        ("b.csv", 2, "CUST_1,3.0"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows = {(r["file_name"], r["line_no"]): r for r in feed.ingest(df).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3)}
    assert rows[("a.csv", 3)]["merchant"] == 'Armar, "Best" Inc'
    assert rows[("a.csv", 2)]["amount"] == 12.5
    assert rows[("a.csv", 2)]["is_fraud"] is False
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in feed.rejects(df).collect()}
    assert reasons == {
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "field_count",
        ("a.csv", 8): "bad_value",
        ("a.csv", 9): "field_count",
        ("b.csv", 2): "missing_column",
    }


def test_keyed_upsert_keeps_newest_and_ignores_a_replayed_batch(spark, scratch):
    schema = "txn_id long, amount double, ingested_at long"
    first = spark.createDataFrame([(1, 1.0, 1), (1, 2.0, 2), (2, 5.0, 1), (None, 7.0, 1)], schema)
    second = spark.createDataFrame([(2, 6.0, 3), (3, 9.0, 3), (1, 0.5, 1)], schema)
    root = f"{scratch}/table"
    assert versioned.apply_batch(spark, root, first, 0, "txn_id", "ingested_at")
    assert versioned.apply_batch(spark, root, second, 1, "txn_id", "ingested_at")
    assert not versioned.apply_batch(spark, root, second, 1, "txn_id", "ingested_at")
    current = versioned.read_current(spark, root, "txn_id", "ingested_at")
    got = sorted((r["txn_id"], r["amount"]) for r in current.collect() if r["txn_id"] is not None)
    assert got == [(1, 2.0), (2, 6.0), (3, 9.0)]
    versioned.compact(spark, root, "txn_id", "ingested_at")
    again = versioned.read_current(spark, root, "txn_id", "ingested_at")
    assert sorted(map(tuple, again.select("txn_id", "amount").collect()), key=str) == sorted(
        map(tuple, current.select("txn_id", "amount").collect()), key=str
    )
