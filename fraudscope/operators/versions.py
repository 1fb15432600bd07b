"""Record versions: double deliveries and re-sent corrections in the raw feed.

A transaction may arrive twice with identical content (a repeat) or again later with a
newer ``ingested_at`` (a correction). The current version of a transaction is its record
with the greatest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope import schema as S


def latest_versions(raw: DataFrame, key: str = "txn_id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: its record with the greatest ``version``.

    Records tied on key and version are identical, so which copy survives does not matter.
    Planned as a shuffle on the key with a per-key top-1; Spark inserts a partial
    group limit before the shuffle, so repeats are thinned map-side. A transaction has a
    handful of records at most, so no key is hot.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        raw.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_transaction_versions(raw: DataFrame) -> DataFrame:
    """The current version of every transaction, with all feed columns."""
    cols = [c for c in S.FULL_RAW_COLUMNS if c in raw.columns]
    return latest_versions(raw.select(*cols))


def distinct_records(raw: DataFrame, key: str = "txn_id", version: str = "ingested_at") -> DataFrame:
    """One row per (key, version): double deliveries collapse to one record."""
    return raw.dropDuplicates([key, version])
