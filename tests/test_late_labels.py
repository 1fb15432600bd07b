"""Late labels: which label counts, and what the monthly and retraining reports say."""

import datetime as dt

import pytest
from fraudscope.plans import late_labels as LL
from tests.oracle import duckdb_result

LATEST_LABELS = """
WITH l AS (SELECT txn_id, is_fraud FROM txn_late_labels QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY labelled_at DESC) = 1)
SELECT CAST(date_trunc('month', p."timestamp") AS DATE) AS month, count(*) AS pending, count(is_fraud) AS labelled,
       count(*) FILTER (WHERE is_fraud) AS fraud
FROM pending_txns p LEFT JOIN l USING (txn_id) GROUP BY 1
"""


def test_latest_label_wins_and_others_change_nothing(spark):
    day = dt.datetime(2024, 6, 1)
    pending = spark.createDataFrame([(1,), (2,), (3,)], "txn_id bigint")
    late = day + dt.timedelta(days=3)
    # Made-up labels: one corrected, one repeated and inconclusive, one of an unknown transaction.
    labels = [(1, day, False), (1, late, True), (2, day, None), (2, day, None), (9, day, True)]
    found = LL.with_late_labels(pending, spark.createDataFrame(labels, "txn_id bigint, labelled_at timestamp_ntz, is_fraud boolean"))
    assert sorted((r.txn_id, r.is_fraud) for r in found.collect()) == [(1, True), (2, None), (3, None)]


def test_evaluation_counts_every_pending_transaction(spark, sf001):
    found = LL.late_label_evaluation_job(spark, sf001)
    expected = {tuple(r) for r in duckdb_result(sf001, LATEST_LABELS).astype({"month": str}).itertuples(index=False)}
    got = {(str(r.month), r.pending_count, r.labelled_count, r.fraud_count) for r in found.collect()}
    assert {(m[:10].replace("None", "NaT"), *rest) for m, *rest in got} == {(m[:10], *rest) for m, *rest in expected}


def test_retraining_compares_both_models_on_the_same_rows(spark, sf001):
    rows = LL.model_retraining_job(spark, sf001).collect()
    assert len({(r.model, r.metric) for r in rows}) == len(rows) == 12
    assert len({r.test_count for r in rows}) == 1 and rows[0].test_count > 0
    learned = {r.model: r.train_count for r in rows}
    assert learned["retrained"] > learned["current"]
    value = {(r.model, r.metric): r.value for r in rows}
    for model in learned:
        assert value[model, "weighted_recall"] == pytest.approx(value[model, "accuracy"])
