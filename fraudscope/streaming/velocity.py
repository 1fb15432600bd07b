"""Bursts of a customer's transactions, reported while the feed arrives.

A transaction's rolling count is the number of its customer's transactions in the hour up to it. State is
kept per quarter of a day and group of customers, with a copy of the hour before. So a customer with a
large share of all transactions is spread over many keys, and each key is forgotten after some days.

A transaction may be sent again with other values. The stream is joined with itself to find the records
that a newer one replaces; these are taken out of the counts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fraudscope.functions import columns as C
from fraudscope.sources import versioned
from fraudscope.streaming.jobs import BATCH_VERSION, merge_groups, start_stream

HOUR_MICROS = 3_600_000_000
BLOCK_MICROS = 6 * HOUR_MICROS
DAY_MILLIS = 86_400_000
#: A record as state holds it; ``replaced`` is 1 once a newer record of its transaction is known.
RECORD_COLUMNS = ["customer_id", "txn_id", "ingested", "pos", "replaced"]
FLAG_KEYS = ["customer_id", "block"]
FLAG_SCHEMA = "customer_id string, block long, peak_count long, first_peak long, burst_txns long"


def _events(raw: DataFrame, days: int) -> DataFrame:
    """All records of the feed, and again, marked as replaced, those that a newer record replaces."""
    pos, ingested = C.wall_clock_micros("timestamp"), C.wall_clock_micros("ingested_at")
    records = raw.select("customer_id", "txn_id", ingested.alias("ingested"), pos.alias("pos"), F.timestamp_micros(ingested).alias("arrived"))
    # A record that comes later than this could belong to a transaction that has been forgotten.
    records = records.where(f"pos IS NULL OR ingested <= pos + {days * 24 * HOUR_MICROS}").withWatermark("arrived", f"{days} days")
    newer = records.select(F.col("txn_id").alias("newer_id"), F.col("arrived").alias("newer_arrived"))
    replaces = F.expr(f"newer_id = txn_id AND newer_arrived > arrived AND newer_arrived <= arrived + INTERVAL {days} DAYS")
    replaced = records.join(newer, replaces).drop("arrived", "newer_id").withColumnRenamed("newer_arrived", "arrived")
    return records.withColumn("replaced", F.lit(0)).unionByName(replaced.withColumn("replaced", F.lit(1)))


def _to_bytes(records: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(records, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def burst_flags(records: pd.DataFrame, start: int) -> pd.DataFrame:
    """Rolling counts of the customers' transactions from ``start`` on: ``(customer_id, pos, count)``.

    ``records`` reach back at least an hour before ``start`` and less than a day after it.
    """
    live = records[records["replaced"] == 0]
    codes, customers = pd.factorize(live["customer_id"])
    # Customers one after the other on one line, further apart than an hour.
    place = np.sort(codes * (1 << 40) + (live["pos"].to_numpy() - start + HOUR_MICROS))
    counts = np.searchsorted(place, place, "right") - np.searchsorted(place, place - HOUR_MICROS, "left")
    pos = place % (1 << 40) - HOUR_MICROS + start
    found = pd.DataFrame({"customer_id": np.asarray(customers, object)[place >> 40], "pos": pos, "count": counts})
    return found[pos >= start]


def velocity_flags_stream(
    raw: DataFrame, root: str, checkpoint: str, threshold: int = 5, days: int = 8, groups: int = 4, available_now: bool = False
) -> StreamingQuery:
    """Keep the bursts of every customer current, micro-batch by micro-batch, in the table at ``root``.

    Each transaction counts once, by its newest record, and not at all if that has no customer or time.
    Records may come ``days`` after their transaction's time and ``days`` after its first record; later
    ones may be left out. State is dropped when the watermark says that no record can change it any more.
    ``groups`` of customers share out each quarter of a day; feeds with more rows want more of them.
    """

    def count(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        block = int(key[0])
        if state.hasTimedOut:
            state.remove()
            return
        packed, flagged = state.get if state.exists else (None, [])
        known = [pa.ipc.open_stream(packed).read_pandas()] if packed else []
        records = pd.concat([*known, *(batch[RECORD_COLUMNS] for batch in batches)])
        # Of the copies of a record one stays: if any is replaced, that one.
        records = records.sort_values("replaced", ascending=False).drop_duplicates(["customer_id", "txn_id", "ingested"])
        counts = burst_flags(records, block * BLOCK_MICROS)
        bursts = counts[counts["count"] >= threshold].sort_values(["customer_id", "count", "pos"], ascending=[True, False, True])
        found = bursts.groupby("customer_id").agg(peak_count=("count", "first"), first_peak=("pos", "first"), burst_txns=("pos", "size"))
        state.update((_to_bytes(records), found.index.tolist()))
        forgotten = (block + 1) * BLOCK_MICROS // 1000 + (days + 1) * DAY_MILLIS
        state.setTimeoutTimestamp(max(forgotten, state.getCurrentWatermarkMs() + 1))
        # A correction may end a burst that has been reported.
        found = found.reindex(found.index.union(flagged), fill_value=0)
        yield found.rename_axis("customer_id").reset_index().assign(block=block)[["customer_id", "block", "peak_count", "first_peak", "burst_txns"]]

    blocks = F.array_distinct(F.array(F.floor(F.col("pos") / BLOCK_MICROS), F.floor((F.col("pos") + HOUR_MICROS) / BLOCK_MICROS)))
    events = _events(raw, days).where("customer_id IS NOT NULL AND pos IS NOT NULL").withColumn("block", F.explode(blocks))
    events = events.withColumn("customers", F.pmod(F.xxhash64("customer_id"), F.lit(groups)))
    flags = events.groupBy("block", "customers").applyInPandasWithState(
        count, FLAG_SCHEMA, "records binary, flagged array<string>", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = flags.writeStream.outputMode("append").foreachBatch(merge_groups(root, FLAG_KEYS))
    return start_stream(writer, checkpoint, available_now)


def read_velocity_flags(spark: SparkSession, root: str) -> DataFrame:
    """``(customer_id, peak_count, first_peak_at, burst_txns)`` of the customers with a burst."""
    flags = versioned.read_current(spark, root, FLAG_KEYS, BATCH_VERSION, f"{FLAG_SCHEMA}, {BATCH_VERSION} long")
    per_customer = flags.where("peak_count > 0").groupBy("customer_id").agg(
        F.max("peak_count").alias("peak_count"),
        F.min_by("first_peak", F.struct(-F.col("peak_count"), "first_peak")).alias("first_peak"),
        F.sum("burst_txns").alias("burst_txns"),
    )
    return per_customer.select("customer_id", "peak_count", C.instant_wall_clock(F.timestamp_micros("first_peak")).alias("first_peak_at"), "burst_txns")
