"""CSV files read back unchanged, and results that must not depend on the session's time zone."""

import datetime as dt
import os

import pytest

from fraudscope import schema as S
from fraudscope.operators import approx, feed, features, velocity
from fraudscope.operators.prepare import prepare
from fraudscope.sources import csv_files
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = [("id", T.LongType()), ("name", T.StringType()), ("city", T.StringType())]


def test_text_survives_a_csv_round_trip(spark, scratch):
    texts = ["a\nb", "a\r\nb", "c\rd", "", None, ' "x", y ', "\\", '"', "é,ß", " ", "\n", "\r", "''", "end\\"]
    rows = [(k, t, texts[-k - 1]) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField(n, t) for n, t in FIELDS]))
    csv_files.write_csv(df.repartition(3), f"{scratch}/a+b c%")
    back = csv_files.read_csv_by_header(spark, f"{scratch}/a+b c%", FIELDS)
    assert sorted(back.collect(), key=lambda r: r.id) == rows


def test_records_are_counted_in_many_blocks_of_one_file(spark, scratch):
    texts = ["a\nb", "\n\n", 'say "x"\n', '"', "", None, "c\rd", "plain", '""\n"'] * 40
    df = spark.createDataFrame([(k, t, texts[-k - 1]) for k, t in enumerate(texts)], T.StructType([T.StructField(n, t) for n, t in FIELDS]))
    csv_files.write_csv(df, scratch, single_file=True)
    name, old = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("64b", "1000b", old):
        spark.conf.set(name, size)
        try:
            assert size == old or spark.read.text(scratch).rdd.getNumPartitions() > 1
            assert csv_files.count_records(spark, scratch) == len(texts)
        finally:
            spark.conf.set(name, old)


def test_files_may_order_their_columns_differently(spark, scratch):
    for name, text in {"a.csv": "id,name,city\n1,Ann,Rome\n", "b.csv": "city,id,more,name\nOslo,2,x,Bo\n"}.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    back = csv_files.read_csv_by_header(spark, scratch, FIELDS)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Ann", "Rome"), (2, "Bo", "Oslo")]


def test_a_broken_line_fails_the_read(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("id,name,city\n1,Ann\n")  # made up for the test: one field is missing
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_files.read_csv_by_header(spark, scratch, FIELDS).collect()


def test_encoded_values_equal_the_index_map(spark, odd_dir):
    prepared = prepare(spark.read.parquet(os.path.join(odd_dir, "card_txns.parquet")))
    columns = ["currency", "channel", "merchant"]
    codes = {(r["column_name"], r["value"]): r["index"] for r in features.categorical_index_map(prepared, columns).collect()}
    encoded = features.fit_encoder(prepared, columns).transform(prepared).collect()
    assert any(r["currency"] is None for r in encoded)
    assert all(r[f"{c}_index"] == codes[c, r[c]] for r in encoded for c in columns)


@pytest.mark.parametrize("limit", [features.BROADCAST_BYTES, 0])
def test_saved_codes_cover_nulls_and_new_values(spark, scratch, monkeypatch, limit):
    monkeypatch.setattr(features, "BROADCAST_BYTES", limit)  # 0: every column is joined by a shuffle
    seen = spark.createDataFrame([("b", None)] * 3 + [("c", None), ("a", None), (None, None)], "x string, y string")
    features.fit_encoder(seen, ["x", "y"]).save(f"{scratch}/codes")
    encoder = features.load_encoder(spark, f"{scratch}/codes", ["x", "y"])
    new = spark.createDataFrame([("a", "a"), ("b", None), ("c", None), ("B", ""), (None, None)], "x string, y string")
    found = encoder.transform(new).select("x", "x_index", "y_index").collect()
    assert {tuple(r) for r in found} == {("b", 0, 0), ("a", 1, 0), ("c", 2, 0), ("B", 3, 0), (None, 3, 0)}
    assert encoder.largest_category_count() == 4


def test_velocity_is_the_same_in_every_session_zone(spark):
    start = dt.datetime(2024, 3, 10, 1, 45)  # New York skips the hour from 2 to 3 that night
    times = [start + dt.timedelta(minutes=m) for m in (0, 40, 60, 75, 100, 161)]
    schema = "txn_id long, ingested_at timestamp_ntz, timestamp timestamp_ntz, customer_id string"
    raw = spark.createDataFrame([(k, t, t, "c") for k, t in enumerate(times)], schema)
    expected = [(t, sum(dt.timedelta() <= t - o <= dt.timedelta(hours=1) for o in times)) for t in times]
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = velocity.rolling_hour_counts(raw).select(F.col("at").cast("string").alias("at"), "count_1h").collect()
            assert sorted((r["at"], r["count_1h"]) for r in found) == [(str(t), n) for t, n in expected]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_inner_quotes_are_part_of_a_field(spark):
    lines = ['Joe "Big" Shop,1', '"a, ""b""",2', 'say "x, y" now,3', 'half " open,4', '"",5', '"a" b "c",6']  # made up for the test
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    found = rows.select(feed.well_formed(F.col("line")).alias("ok"), feed.unquote(feed.split_fields(F.col("line"))).alias("fields")).collect()
    assert [r["ok"] for r in found] == [True, True, True, False, True, True]
    good = [r["fields"] for r in found if r["ok"]]
    assert good == [['Joe "Big" Shop', "1"], ['a, "b"', "2"], ['say "x, y" now', "3"], [None, "5"], ['"a" b "c"', "6"]]


def test_top_customers_are_within_the_stated_error(spark):
    counts = {f"c{k}": 4000 // (k + 1) for k in range(3000)} | {None: 1500, "null": 3}
    rows = spark.createDataFrame(list(counts.items()), "customer_id string, n int").selectExpr("customer_id", "explode(sequence(1, greatest(n, 1)))", "true AS is_fraud")
    total = sum(max(n, 1) for n in counts.values())
    found = {r["customer_id"]: r["est_count"] for r in approx.approx_top_fraud_customers(rows.repartition(5)).collect()}
    assert len(found) == 10 and all(abs(n - counts[c]) <= total / 1000 for c, n in found.items())
    tenth = sorted(counts.values())[-10]
    assert {c for c, n in counts.items() if n > tenth + 2 * total / 1000} <= set(found)
    assert approx.approx_top_fraud_customers(rows.where("is_fraud = false")).count() == 0
