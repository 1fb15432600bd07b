"""A keyed table kept current by batches, restart-safe and idempotent.

Layout under the table folder:

- ``batches/batch_id=<id>/``: the records of one applied batch (Parquet), each already
  reduced to its newest record per key;
- ``commits/batch_id=<id>/``: a small marker written only after that batch's records are
  complete;
- ``snapshots/snapshot=<n>/`` and ``snapshot_commits/snapshot=<n>/``: an optional compacted
  copy of the table and the list of batch ids it covers, the list written last.

Applying a batch writes only that batch, so its cost grows with the batch, not the table.
A batch whose marker exists is never written again, so re-running it changes nothing; a
batch interrupted before its marker is written again in full on restart, replacing its
partial files (dynamic partition overwrite touches only that batch's folder). Readers see
only committed batches and keep, per key, the record with the greatest version: a record
older than the stored one never wins, whatever order batches arrive in. ``compact`` folds
every committed batch into a new snapshot so later reads scan one folder plus the batches
applied since.

Picking the newest record per key is one aggregation (``max_by`` over a struct of the row) with map-side partial aggregation, so a key repeated in many batches is collapsed
before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fraudscope.session import join_path

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "snapshot"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` (rows tied on both are interchangeable).

    Null keys form a group of their own, as in ``groupBy``. Column order is kept.
    """
    keys = _keys(key)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(row, F.col(version)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def _partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a string partition column (read as text, so ids like '007' keep their form)."""
    try:
        markers = spark.read.schema(f"{column} string").parquet(path)
    except AnalysisException:
        return []
    return sorted(r[0] for r in markers.select(column).distinct().collect())


def _marker(spark: SparkSession, column: str, value: str, has_data: bool = True) -> DataFrame:
    return spark.createDataFrame([(value, has_data)], f"{column} string, has_data boolean").withColumn(
        "committed_at", F.current_timestamp()
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _batches_with_data(spark: SparkSession, root: str, batch_ids: list[str]) -> list[str]:
    """The given committed batches that wrote rows (an empty batch writes no folder)."""
    if not batch_ids:
        return []
    markers = spark.read.schema(f"has_data boolean, {BATCH_COLUMN} string").parquet(join_path(root, "commits"))
    with_rows = {r[0] for r in markers.where(F.col("has_data")).select(BATCH_COLUMN).collect()}
    return [b for b in batch_ids if b in with_rows]


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Ids of the batches whose records are complete (sorted)."""
    return _partition_values(spark, join_path(root, "commits"), BATCH_COLUMN)


def _write_partition(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def append_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str | int) -> bool:
    """Append ``batch`` to the log at ``root`` once. Returns False when it was already there.

    The log keeps every row of every committed batch (no reduction); ``read_log`` reads it.
    """
    batch_id = str(batch_id)
    if _exists(spark, join_path(root, "commits", f"{BATCH_COLUMN}={batch_id}")):
        return False  # only this batch's marker is looked up, however many came before
    base = join_path(root, "batches")
    _write_partition(batch.withColumn(BATCH_COLUMN, F.lit(batch_id)), base, BATCH_COLUMN)
    has_data = _exists(spark, join_path(base, f"{BATCH_COLUMN}={batch_id}"))
    _write_partition(_marker(spark, BATCH_COLUMN, batch_id, has_data), join_path(root, "commits"), BATCH_COLUMN)
    return True


def read_log(
    spark: SparkSession, root: str, schema: str | None = None, keep_batch: bool = False
) -> DataFrame:
    """Every row of the committed batches of the log at ``root``.

    With no committed batch the result is empty and needs ``schema`` (a DDL string).
    """
    done = _batches_with_data(spark, root, committed_batches(spark, root))
    if not done:
        if schema is None:
            raise ValueError(f"no committed rows under {root}")
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("string")) if keep_batch else empty
    base = join_path(root, "batches")
    folders = [join_path(base, f"{BATCH_COLUMN}={b}") for b in done]
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} string")
    data = reader.parquet(*folders)
    return data if keep_batch else data.drop(BATCH_COLUMN)


def apply_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    batch_id: str | int,
    key: str | Sequence[str],
    version: str,
) -> bool:
    """Merge one batch into the table at ``root``. Returns False when it was already applied.

    Within the batch only the newest record per key is kept, so repeats and superseded
    re-sends never reach storage.
    """
    return append_batch(spark, root, latest_per_key(batch, key, version), batch_id)


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[str | None, set[str]]:
    done = _partition_values(spark, join_path(root, "snapshot_commits"), SNAPSHOT_COLUMN)
    if not done:
        return None, set()
    last = max(done, key=int)
    covered = spark.read.schema(f"{BATCH_COLUMN} string").parquet(
        join_path(root, "snapshot_commits", f"{SNAPSHOT_COLUMN}={last}")
    )
    return last, {r[0] for r in covered.collect()}


def read_current(
    spark: SparkSession, root: str, key: str | Sequence[str], version: str, schema: str | T.StructType | None = None
) -> DataFrame:
    """The current table: per key, its newest record over all committed batches.

    Without any committed row the result is empty and needs ``schema``.

    Reads the latest complete snapshot (if any) and only the committed batches it does not
    cover; the batch filter is a partition filter, so other batch folders are never opened.
    """
    done = committed_batches(spark, root)
    snap_id, covered = _latest_snapshot(spark, root)
    pending = _batches_with_data(spark, root, [b for b in done if b not in covered])
    parts = []
    if snap_id is not None:
        parts.append(spark.read.parquet(join_path(root, "snapshots", f"{SNAPSHOT_COLUMN}={snap_id}")))
    if pending:
        base = join_path(root, "batches")
        folders = [join_path(base, f"{BATCH_COLUMN}={b}") for b in pending]
        parts.append(spark.read.option("basePath", base).parquet(*folders).drop(BATCH_COLUMN))
    if not parts:
        if schema is None:
            raise ValueError(f"no committed rows under {root}")
        return spark.createDataFrame([], schema)
    current = parts[0]
    for p in parts[1:]:
        current = current.unionByName(p)
    if snap_id is not None and not pending:
        return current
    return latest_per_key(current, key, version)


def compact_every(
    spark: SparkSession, root: str, epoch: int, key: str | Sequence[str], version: str, batches: int
) -> None:
    """Compact after every ``batches``-th micro-batch, so that a reader never merges more than those."""
    if (epoch + 1) % batches == 0 and committed_batches(spark, root):
        compact(spark, root, key, version)


def compact(spark: SparkSession, root: str, key: str | Sequence[str], version: str) -> str | None:
    """Fold every committed batch into a new snapshot; returns its number, or None if no batch has rows.

    The snapshot is written to a new folder and its list of covered batches last, so a
    reader never sees a half-written snapshot and an interrupted compaction is harmless.
    """
    done = committed_batches(spark, root)
    if not _batches_with_data(spark, root, done):
        return None
    current = read_current(spark, root, key, version)
    last, covered_before = _latest_snapshot(spark, root)
    if last is not None and covered_before >= set(done):
        return last
    n = str(0 if last is None else int(last) + 1)
    current.write.mode("overwrite").parquet(join_path(root, "snapshots", f"{SNAPSHOT_COLUMN}={n}"))
    covered = spark.createDataFrame([(b, n) for b in done], f"{BATCH_COLUMN} string, {SNAPSHOT_COLUMN} string")
    _write_partition(covered.coalesce(1), join_path(root, "snapshot_commits"), SNAPSHOT_COLUMN)
    return n
