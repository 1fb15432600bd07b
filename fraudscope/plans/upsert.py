"""The prepared table kept current by transaction id as feed batches arrive.

Every record is prepared as usual and stored with its transaction id and ``ingested_at``;
the current table holds, per transaction id, the record with the greatest ``ingested_at``.
Batches go through ``sources.versioned``: each batch is written once under its id and
committed with a marker, so a restart resumes with the first uncommitted batch and a batch
that arrives again is skipped.

``upsert_in_batches`` replays a history table (or a backfill) through the same path, one
ingest period per batch; each period is a range filter on ``ingested_at`` that reaches the
Parquet scan, so a table laid out by ingest time reads only that period's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope import schema as S
from fraudscope.operators.prepare import prepare
from fraudscope.session import run_folder
from fraudscope.sources import versioned
from fraudscope.sources.tables import card_txns

KEY = "txn_id"
VERSION = "ingested_at"
PREPARED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [(KEY, T.LongType()), *S.PREPARED_FIELDS, S.INGESTED_FIELD]])


def prepared_with_version(raw: DataFrame) -> DataFrame:
    """txn_id, the 23 prepared columns, then ``ingested_at``."""
    prep = prepare(raw, keep=[KEY, VERSION])
    return prep.select(KEY, *[c for c in prep.columns if c not in (KEY, VERSION)], VERSION)


def apply_prepared_batch(spark: SparkSession, root: str, raw_batch: DataFrame, batch_id: str) -> bool:
    """Prepare one batch of raw records and merge it into the table at ``root``."""
    return versioned.apply_batch(spark, root, prepared_with_version(raw_batch), batch_id, KEY, VERSION)


def read_prepared_current(spark: SparkSession, root: str) -> DataFrame:
    """The current prepared table at ``root``: one row per transaction id."""
    return versioned.read_current(spark, root, KEY, VERSION, PREPARED_SCHEMA)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (no time zone is applied to it)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ingest_periods(raw: DataFrame, unit: str = "week") -> list:
    """Start times of the ingest periods present in ``raw`` (a few values, one per period)."""
    starts = raw.select(F.date_trunc(unit, VERSION).alias("start")).distinct().orderBy("start")
    return [r["start"] for r in starts.collect() if r["start"] is not None]


def upsert_in_batches(
    spark: SparkSession, raw: DataFrame, root: str, unit: str = "week"
) -> list[str]:
    """Replay ``raw`` into the table at ``root`` one ingest period at a time.

    Batch ids are the period starts, so running the replay again (or resuming it after a
    stop) applies only the periods not yet committed. Returns the ids applied now.
    """
    starts = ingest_periods(raw, unit)
    applied = []
    for i, start in enumerate(starts):
        batch_id = start.strftime("%Y%m%dT%H%M%S")
        period = F.col(VERSION) >= ntz_literal(start)
        if i + 1 < len(starts):
            period = period & (F.col(VERSION) < ntz_literal(starts[i + 1]))
        if apply_prepared_batch(spark, root, raw.where(period), batch_id):
            applied.append(batch_id)
    return applied


def prepared_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current prepared table from ``card_txns`` arriving in weekly batches.

    The replay is run twice: the second pass finds every batch committed and writes
    nothing, as after a restart. The batches are then compacted into one snapshot.
    """
    root = run_folder(spark, "prepared_table_upsert")
    raw = card_txns(spark, tables_dir)
    upsert_in_batches(spark, raw, root)
    upsert_in_batches(spark, raw, root)
    versioned.compact(spark, root, KEY, VERSION)
    return read_prepared_current(spark, root)


# The current table in SQL: per transaction id, its newest record, prepared.
PREPARED_TABLE_UPSERT_SQL = """
SELECT txn_id, customer_id, card_number,
       CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date,
       CAST(hour("timestamp") AS INTEGER) AS time_hour,
       CAST(minute("timestamp") AS INTEGER) AS time_minute,
       CAST(second("timestamp") AS INTEGER) AS time_second,
       merchant_category, merchant_type, merchant, amount, currency, country, city,
       city_size, card_type, CAST(card_present AS INTEGER) AS card_present, device, channel,
       distance_from_home, CAST(high_risk_merchant AS INTEGER) AS high_risk_merchant,
       transaction_hour, CAST(weekend_transaction AS INTEGER) AS weekend_transaction,
       CAST(is_fraud AS INTEGER) AS is_fraud, ingested_at
FROM card_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
"""
