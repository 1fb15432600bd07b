"""Small rows, with results worked out by hand, for sessions, predecessors, bursts, subtotals and spellings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fraudscope import schema as S
from fraudscope.operators import day_summaries, history, sessions, trends, typing_errors
from fraudscope.operators.prepare import prepare
from fraudscope.plans import fraud_reports, monitoring
from fraudscope.sources import csv_files
from fraudscope.streaming import jobs as SJ
from fraudscope.streaming import sources as SS
from fraudscope.streaming import velocity as SV
from tests.oracle import duckdb_result

START = dt.datetime(2024, 3, 1, 10, 50)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_a_session_ends_with_thirty_quiet_minutes(spark):
    schema = "txn_id long, customer_id string, timestamp timestamp_ntz, currency string, amount double, is_fraud boolean"
    rows = [(1, "a", at(0), "EUR", 5.0, True), (2, "a", at(29), None, None, None), (3, "a", at(59), "EUR", -1.5, False), (4, "a", at(75), "EUR", 0.1, None)]
    rows += [(5, "A", at(30), "EUR", 1.0, True), (6, None, at(1), "EUR", 1.0, True), (7, "a", None, "EUR", 1.0, True)]
    raw = spark.createDataFrame(rows, schema).withColumn("ingested_at", F.lit(at(500)))
    found = {tuple(r) for r in sessions.customer_sessions(raw.unionByName(raw)).collect()}
    assert found == {
        ("a", at(0), at(29), "EUR", 1, 1, 5.0), ("a", at(0), at(29), None, 1, 0, None),
        ("a", at(59), at(75), "EUR", 2, 0, -1.4), ("A", at(30), at(30), "EUR", 1, 1, 1.0),
    }


def test_the_previous_transaction_is_strictly_earlier(spark):
    schema = "txn_id long, customer_id string, timestamp timestamp_ntz, distance_from_home int, device_fingerprint string"
    raw = spark.createDataFrame([(1, "a", at(0), 0, "x"), (9, "a", at(0), 1, None), (3, "b", at(-9000), 1, "x")], schema)
    pending = spark.createDataFrame([(9, "a", at(0), 0, "x"), (5, "a", at(1), 1, "x"), (6, "b", at(1), 0, "y"), (7, None, at(1), 0, "y"), (8, "c", None, 0, "y")], schema)
    found = {r.txn_id: tuple(r)[1:] for r in history.previous_transactions(raw.withColumn("ingested_at", F.lit(at(9))), pending).collect()}
    nothing = (None,) * 4
    assert found == {9: nothing, 5: (9, 60.0, 1, True), 6: (3, 9001 * 60.0, -1, False), 7: nothing, 8: nothing}


def test_subtotals_tell_null_values_from_totals(spark):
    raw = spark.createDataFrame([(1, None, "web", True), (2, None, "web", False), (3, "x", None, False), (4, "x", "web", None)], "txn_id long, country string, channel string, is_fraud boolean")
    found = trends.fraud_rate_subtotals(raw.withColumn("ingested_at", F.lit(at(0))), ["country", "channel"])
    assert {tuple(r) for r in found.collect()} == {
        ("country,channel", None, "web", 2, 1, 0.5), ("country,channel", "x", None, 1, 0, 0.0), ("country", None, None, 2, 1, 0.5),
        ("country", "x", None, 1, 0, 0.0), ("channel", None, "web", 2, 1, 0.5), ("channel", None, None, 1, 0, 0.0), ("total", None, None, 3, 1, 1 / 3),
    }
    assert trends.fraud_rate_subtotals(raw.limit(0).withColumn("ingested_at", F.lit(at(0))), ["country"]).isEmpty()


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_estimated_customers_are_near_the_exact_number(spark, data_dir, which):
    tables = os.path.join(data_dir, which)
    exact = {(r.last_day.date(), r.day_count): r.customers for r in duckdb_result(tables, monitoring.EXACT_CUSTOMERS_BY_DAY_RANGE_SQL).itertuples()}
    found = {(r.last_day, r.day_count): r.est_customers for r in monitoring.customers_by_day_range(spark, tables).collect()}
    assert found.keys() == exact.keys()
    errors = sorted(abs(found[k] - n) / max(n, 1) for k, n in exact.items())
    assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.15


def test_days_without_customers_count_none(spark):
    raw = spark.createDataFrame([(None, at(0)), ("a", at(-1440)), ("a", None)], "customer_id string, timestamp timestamp_ntz")
    found = day_summaries.customers_in_ranges(day_summaries.customer_summaries(raw), [1, 2]).collect()
    assert {(r.last_day.day, r.day_count, r.est_customers) for r in found} == {(1, 1, 0), (1, 2, 1), (29, 1, 1), (29, 2, 1)}


def test_links_are_one_typing_error_apart(spark):
    names = ["brightcart", "brihgtcart", "brightcar", "brightcaart", "brightcørt", "brightxxrt", "cartbright", "brightcratt"]
    found = typing_errors.typing_error_links(spark.createDataFrame([(n,) for n in names], "name string"))
    links = {frozenset(r) for r in found.collect()}
    assert links == {frozenset(("brightcart", n)) for n in ("brihgtcart", "brightcar", "brightcaart", "brightcørt")}


def test_bursts_follow_corrections_and_restarts(spark, scratch):
    schema = "txn_id long, customer_id string, timestamp timestamp_ntz, ingested_at timestamp_ntz"
    # Made-up deliveries, the stream restarting after each: a burst of five over a change of blocks, its copies,
    # a correction that moves one of them to another customer, one that takes another's time away, and new ones.
    burst = [(k, "a", at(60 + 3 * k), at(80 + k)) for k in range(5)]
    steps = [
        (burst, {("a", 5, at(72), 1)}),
        ([*burst, (9, None, at(70), at(90))], {("a", 5, at(72), 1)}),
        ([(0, "b", at(60), at(95)), (5, "a", at(120), at(125))], {("a", 5, at(120), 1)}),
        ([(1, "a", None, at(3000))], set()),
        ([(k, "b", at(60), at(4000 + k)) for k in range(10, 14)], {("b", 5, at(60), 5)}),
    ]
    for rows, expected in steps:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/feed")
        feed = SS.arriving_parquet(spark, f"{scratch}/feed", spark.createDataFrame([], schema).schema)
        SJ.run_to_end(SV.velocity_flags_stream(feed, f"{scratch}/flags", f"{scratch}/checkpoint", groups=2, available_now=True))
        assert {tuple(r) for r in SV.read_velocity_flags(spark, f"{scratch}/flags").collect()} == expected


def test_samples_and_previews_are_rows_of_the_table(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/card_txns.parquet")
    prepared = prepare(raw)
    csv_files.write_sample(prepared, f"{scratch}/sample", 50)
    sample = csv_files.read_prepared(spark, f"{scratch}/sample")
    assert sample.count() == 50 and sample.exceptAll(prepared).isEmpty()
    preview = fraud_reports.preview_rows(spark, sf001)
    assert preview.count() == 10 and preview.exceptAll(raw.select(preview.columns)).isEmpty()
