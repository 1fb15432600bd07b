"""Small rows, with results worked out by hand, for profiles, histories, links, drift and exports."""

import datetime as dt

from pyspark.sql import functions as F

from fraudscope import schema as S
from fraudscope.operators import drift, history, linkage, profile
from fraudscope.plans import jobs as J
from fraudscope.sources import versioned
from fraudscope.streaming import jobs as SJ
from fraudscope.streaming import sources as SS

START = dt.datetime(2024, 3, 1, 10, 30)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_profile_of_an_empty_table_lists_every_column(spark):
    empty = spark.createDataFrame([], "a int, b struct<c: double, d: string>")
    assert sorted(map(tuple, profile.column_profile(empty).collect())) == [(n, 0, 0, None, None, None) for n in ("a", "b.c", "b.d")]


def test_spellings_differ_in_case_and_outer_spaces_only(spark):
    texts = ["Café", "CAFÉ ", "CAFÉ ", " café", "Cafe", "Ca fé", None]
    found = profile.merchant_spelling_map(spark.createDataFrame([(t,) for t in texts], "merchant string"))
    common = {r.merchant: r.common_merchant for r in found.collect()}
    assert common == {"Café": "CAFÉ ", "CAFÉ ": "CAFÉ ", " café": "CAFÉ ", "Cafe": "Cafe", "Ca fé": "Ca fé"}


def test_country_jumps_reach_back_exactly_one_hour(spark):
    uses = [(1, at(0), "A"), (2, at(60), "B"), (3, at(121), "A"), (4, at(121), "B"), (5, at(130), "B")]
    schema = "txn_id long, timestamp timestamp_ntz, country string"
    raw = spark.createDataFrame(uses, schema).withColumns(
        {"card_number": F.lit(7), "card_present": F.lit(True), "ingested_at": F.col("timestamp")}
    )
    jumps = history.card_country_jumps(raw.unionByName(raw)).collect()
    assert sorted((r.txn_id, r.previous_txn_id) for r in jumps) == [(2, 1), (4, 3)]


def test_links_reach_through_long_chains(spark):
    chain = [f"c{k:02d}" for k in range(40)]
    rows = [(c, k, None) for k, c in enumerate(chain)] + [(c, k + 1, None) for k, c in enumerate(chain)]
    rows += [("x", None, "dev"), ("X", None, "dev"), ("lone", None, None), (None, 3, "dev")]
    raw = spark.createDataFrame(rows, "customer_id string, card_number long, device_fingerprint string")
    found = {r.customer_id: (r.group_id, r.group_size) for r in linkage.linked_customer_groups(raw).collect()}
    assert found == {c: ("c00", 40) for c in chain} | {"x": ("X", 2), "X": ("X", 2), "lone": ("lone", 1)}


def test_drift_is_none_without_rows_and_one_without_overlap(spark):
    fields = {n: t for n, t in S.PREPARED_FIELDS}
    def table(text, number, rows=3):
        values = [F.lit(text if n in S.CATEGORICAL_COLUMNS else number).cast(t).alias(n) for n, t in fields.items()]
        return spark.range(rows).select(*values)
    apart = drift.feature_drift(table("a", 1), table("b", -5)).collect()
    assert len(apart) == 20 and {r.drift for r in apart} == {1.0}
    assert {r.unseen_count for r in apart} == {3, None}
    empty = drift.feature_drift(table("a", 1), table("b", 2, rows=0)).collect()
    assert len(empty) == 20 and {r.drift for r in empty} == {None}


def test_an_empty_export_is_one_file_with_a_header(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/card_txns.parquet")
    raw.limit(0).write.parquet(f"{scratch}/raw")
    row = J.single_file_export_job(spark, f"{scratch}/raw", f"{scratch}/out").first()
    assert tuple(row) == (1, ",".join(S.PREPARED_COLUMNS), 0)


def test_labels_meet_their_transactions_in_any_order_of_arrival(spark, scratch):
    transactions = "txn_id long, customer_id string, timestamp timestamp_ntz, amount double, currency string, ingested_at timestamp_ntz"
    labels = "txn_id long, labelled_at timestamp_ntz, is_fraud boolean"
    day = 24 * 60
    # Made-up deliveries: each step lands transactions and labels, then restarts the stream.
    steps = [
        ([], [(2, at(0), True)]),
        ([(1, "a", at(0), 5.0, "EUR", at(1)), (2, "b", at(0), None, None, at(2))], [(1, at(day), None), (1, at(day), None)]),
        ([], [(1, at(day), None), (1, at(2 * day), True), (9, at(2 * day), True)]),
    ]
    for arrived, judged in steps:
        for folder, rows, schema in (("txns", arrived, transactions), ("labels", judged, labels)):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/{folder}")
        feeds = [SS.arriving_parquet(spark, f"{scratch}/{f}", spark.createDataFrame([], s).schema) for f, s in (("txns", transactions), ("labels", labels))]
        SJ.run_to_end(SJ.match_late_labels_stream(*feeds, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True))
    found = [(r.txn_id, r.labelled_at, r.is_fraud, r.customer_id) for r in SJ.read_appended(spark, f"{scratch}/out").collect()]
    assert sorted(found, key=str) == sorted([(2, at(0), True, "b"), (1, at(day), None, "a"), (1, at(2 * day), True, "a")], key=str)


def test_scheduled_compaction_changes_no_result(spark, scratch):
    for epoch in range(5):
        batch = spark.createDataFrame([(k, epoch) for k in range(epoch, 5)], "k int, v int")
        assert versioned.apply_batch(spark, scratch, batch, epoch, "k", "v")
        assert not versioned.apply_batch(spark, scratch, batch, epoch, "k", "v")
        versioned.compact_every(spark, scratch, epoch, "k", "v", batches=2)
    assert sorted(map(tuple, versioned.read_current(spark, scratch, "k", "v").collect())) == [(k, k) for k in range(5)]


def test_customer_history_moves_each_transaction_once(spark):
    hour = dt.datetime(2024, 3, 1, 10)
    rows = [
        (1, "c", hour, "EUR", 10.0, "m"), (2, "c", hour, "EUR", 20.0, "m"),  # the same instant: not in each other's history
        (3, "c", hour + dt.timedelta(minutes=5), "EUR", None, "m"), (4, "c", hour + dt.timedelta(hours=3), "USD", 7.0, "n"),
        (5, "c", hour + dt.timedelta(hours=4), "EUR", 1.0, None), (6, None, hour, "EUR", 5.0, "m"), (7, "c", None, "EUR", 5.0, "m"),
    ]
    raw = spark.createDataFrame(rows, "txn_id long, customer_id string, timestamp timestamp_ntz, currency string, amount double, merchant string")
    raw = raw.withColumns({"ingested_at": F.current_timestamp(), "device": F.lit("d"), "country": F.lit(None).cast("string")})
    found = history.customer_history_features(raw)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()  # a join would shuffle all columns again
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 0, None, None, True, True, None), (2, 0, None, None, True, True, None),
        (3, 2, 300.0, 15.0, False, False, None), (4, 3, 10500.0, None, True, False, None),
        (5, 4, 3600.0, 15.0, None, False, None), (6, None, None, None, None, None, None), (7, None, None, None, None, None, None),
    ]
