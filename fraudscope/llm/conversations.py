"""Turns of conversations in their order, and digests of texts that many rows make up.

A conversation may hold a large share of all turns. It is numbered in slices, so that no task sorts
more than one slice, and its texts pass through a digest one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that make up a slice of a conversation.
SLICE_TURNS = 1024


def with_totals_before(turns: DataFrame, totals: dict[str, Column], ties: list[str]) -> DataFrame:
    """Add to each turn what the turns before it in its conversation sum up to.

    ``totals`` maps each new column to what a turn adds to it; adding 1 numbers the turns from 0.
    Turns go by ``turn``, nulls first, and those with the same number by the columns ``ties``. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    slice_ = F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-(1 << 60)))
    turns = turns.where(F.col("conv_id").isNotNull()).withColumns({"_slice": slice_} | totals)
    earlier = Window.partitionBy("conv_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "_slice").agg(*[F.sum(t).alias(t) for t in totals])
    carried = sums.select("conv_id", "_slice", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_{t}") for t in totals])
    before = Window.partitionBy("conv_id", "_slice").orderBy("turn", *ties).rowsBetween(Window.unboundedPreceding, -1)
    within = turns.withColumns({t: F.coalesce(F.sum(t).over(before), F.lit(0)) for t in totals})
    joined = within.join(carried, ["conv_id", "_slice"])
    return joined.withColumns({t: F.col(t) + F.col(f"_{t}") for t in totals}).drop("_slice", *[f"_{t}" for t in totals])


def text_digests(rows: DataFrame, order: str, columns: list[str], separator: str = "") -> DataFrame:
    """Per ``conv_id`` and text column ``x``: ``x_chars`` and ``x_sha256`` of its texts joined in ``order``.

    Nulls are left out. Only one batch of rows is held at a time.
    """

    def row(conv_id: int, joined: list) -> dict:
        return {"conv_id": conv_id} | {f"{c}_{k}": v for c, (n, digest) in zip(columns, joined) for k, v in (("chars", n), ("sha256", digest.hexdigest()))}

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, joined = None, []
        for batch in batches:
            done = []
            texts = zip(*(batch.column(c).to_pylist() for c in columns))
            for conv_id, own in zip(batch.column("conv_id").to_pylist(), texts):
                if conv_id != current:
                    done += [row(current, joined)] if joined else []
                    current, joined = conv_id, [(None, hashlib.sha256()) for _ in columns]
                for k, text in enumerate(own):
                    if text is not None:
                        chars, sha = joined[k]
                        if chars is not None:
                            text = separator + text
                        sha.update(text.encode())
                        joined[k] = ((chars or 0) + len(text), sha)
            yield pa.RecordBatch.from_pylist(done, schema)
        if joined:
            yield pa.RecordBatch.from_pylist([row(current, joined)], schema)

    schema = pa.schema([("conv_id", pa.int64()), *((f"{c}_{k}", t) for c in columns for k, t in (("chars", pa.int64()), ("sha256", pa.string())))])
    ddl = ", ".join(["conv_id long", *(f"{c}_chars long, {c}_sha256 string" for c in columns)])
    in_order = rows.select(F.col("conv_id").cast("long"), order, *columns).repartition("conv_id").sortWithinPartitions("conv_id", order)
    found = in_order.drop(order).mapInArrow(digest, ddl)
    return found.fillna(0, [f"{c}_chars" for c in columns])
