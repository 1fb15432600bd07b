"""Structured Streaming jobs over the arriving transaction feed.

Every job takes a streaming DataFrame (see ``streaming.sources``), an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``. With ``available_now`` the
query takes everything that has arrived and stops, which is how a scheduled job catches
up; without it the query keeps running. Restarting with the same checkpoint resumes after
the last committed micro-batch: nothing is lost and nothing is counted twice.

Each job has a reader (``read_*``) that returns its current result from the output folder.

- Appending jobs (prepare, drop repeats, score, hourly windows) use Spark's Parquet file
  sink, whose commit log makes each micro-batch's files visible exactly once.
- Aggregating jobs (class balance, fraud amount, top customers) keep their running totals
  in Spark's state store and, after every micro-batch, merge the groups that changed into
  a versioned table (``sources.versioned``) keyed by the group, the micro-batch id being
  the version. A micro-batch replayed after a failure carries the same id and is skipped.
- The upsert and CSV feed jobs merge or append each micro-batch through the same
  batch-committed tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudscope import schema as S
from fraudscope.functions import columns as C
from fraudscope.operators import feed as FD
from fraudscope.operators import reports as R
from fraudscope.operators.prepare import fraud_only, prepare
from fraudscope.plans import jobs as J
from fraudscope.plans import upsert as U
from fraudscope.session import join_path
from fraudscope.sources import versioned

BATCH_VERSION = "_batch"
COMPACT_EVERY = 50  # micro-batches between two compactions of a keyed table


def start_stream(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query; with ``available_now`` it takes what has arrived and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append_parquet(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", out)
    return start_stream(writer, checkpoint, available_now)


def _batch_id(epoch: int) -> str:
    return f"{epoch:012d}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# Appending jobs -------------------------------------------------------------------------


def prepare_stream(raw: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every arriving raw row, prepared, with its ``txn_id`` and ``ingested_at``."""
    return _append_parquet(prepare(raw, keep=["txn_id", "ingested_at"]), out, checkpoint, available_now)


def drop_repeats_stream(
    raw: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = "8 days",
    available_now: bool = False,
) -> StreamingQuery:
    """Pass each distinct ``(txn_id, ingested_at)`` record on once, dropping later copies.

    Copies share ``ingested_at``, so the record key includes the event-time column and the
    state of a key is dropped once the watermark (greatest ``ingested_at`` seen minus
    ``lateness``) passes it: state stays bounded by the lateness window, not the feed. The
    watermark only moves between micro-batches, so records of one delivery never make each
    other late; a delivery that comes more than ``lateness`` after newer ones is left out.
    """
    cols = [c for c in S.FULL_RAW_COLUMNS if c != "velocity_1h"]
    deduped = (
        raw.select(*cols, C.wall_clock_instant("ingested_at").alias("_ingest_instant"))
        .withWatermark("_ingest_instant", lateness)
        .dropDuplicates(["txn_id", "_ingest_instant"])
        .drop("_ingest_instant")
    )
    return _append_parquet(deduped, out, checkpoint, available_now)


def read_appended(spark: SparkSession, out: str) -> DataFrame:
    """Rows committed by an appending job (the sink's log hides files of failed batches)."""
    return spark.read.parquet(out)


def score_stream(
    pending: DataFrame, model_path: str, out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Score arriving unlabelled rows with the saved fraud model, appending one row each.

    The model (preparation, encoders and forest) is loaded once, when the job starts.
    """
    model = J.load_scoring_model(pending.sparkSession, model_path)
    return _append_parquet(J.score_with(model, pending), out, checkpoint, available_now)


def hourly_windows_stream(
    raw: DataFrame, out: str, checkpoint: str, lateness: str = "8 days", available_now: bool = False
) -> StreamingQuery:
    """Rows and fraud rows per event-time clock hour, each window written once it is final.

    A window is final when the watermark (greatest event time seen minus ``lateness``)
    passes its end; rows older than the watermark are left out. Rows without a timestamp
    are ignored. Open windows live in the checkpoint's state store until then.
    """
    windows = (
        raw.where(F.col("timestamp").isNotNull())
        .select(C.wall_clock_instant("timestamp").alias("_event"), "is_fraud")
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(C.is_true("is_fraud")).alias("fraud_count"),
        )
        .select(
            C.instant_wall_clock("window.start").alias("window_start"),
            C.instant_wall_clock("window.end").alias("window_end"),
            "txn_count",
            "fraud_count",
        )
    )
    return _append_parquet(windows, out, checkpoint, available_now)


def read_hourly_windows(spark: SparkSession, out: str, checkpoint: str, final_only: bool = False) -> DataFrame:
    """Hourly windows: the final ones from the sink, plus (unless ``final_only``) the open ones.

    When the feed has ended, every window is complete: the open ones are read from the
    state store of the last committed micro-batch (Spark's state data source), so the
    result covers every window with a counted row. A window is either written or open,
    never both.
    """
    final = spark.read.parquet(out).select("window_start", "window_end", "txn_count", "fraud_count")
    if final_only:
        return final
    # The store keeps the two counts as aggregation buffers (both named ``count``), in
    # the order of the job's ``agg``; a struct cast renames them by position.
    state = spark.read.format("statestore").load(checkpoint)
    counts = F.col("value").cast("struct<txn_count:bigint,fraud_count:bigint>")
    open_windows = state.select(
        C.instant_wall_clock("key.window.start").alias("window_start"),
        C.instant_wall_clock("key.window.end").alias("window_end"),
        counts["txn_count"].alias("txn_count"),
        counts["fraud_count"].alias("fraud_count"),
    )
    return final.unionByName(open_windows)


def match_late_labels_stream(
    pending: DataFrame,
    labels: DataFrame,
    out: str,
    checkpoint: str,
    within: str = "60 days",
    lateness: str = "8 days",
    available_now: bool = False,
) -> StreamingQuery:
    """Append each fraud label with the transaction it judges, as soon as both have arrived.

    Either feed may run ahead. A repeated label is passed on once and a corrected one again.
    Labels given more than ``within`` before or after the transaction's ``ingested_at`` are not
    matched, so both feeds' state is released once the slower feed's watermark is past that.
    """
    judged = (
        labels.select("txn_id", "labelled_at", "is_fraud", C.wall_clock_instant("labelled_at").alias("_judged"))
        .withWatermark("_judged", lateness)
        .dropDuplicates(["txn_id", "_judged"])
    )
    carried = ["customer_id", "timestamp", "amount", "currency", "ingested_at"]
    arrived = pending.select(
        F.col("txn_id").alias("_txn_id"), *carried, C.wall_clock_instant("ingested_at").alias("_arrived")
    ).withWatermark("_arrived", lateness)
    near = F.expr(f"_judged BETWEEN _arrived - INTERVAL {within} AND _arrived + INTERVAL {within}")
    matched = judged.join(arrived, (F.col("txn_id") == F.col("_txn_id")) & near)
    return _append_parquet(matched.select("txn_id", "labelled_at", "is_fraud", *carried), out, checkpoint, available_now)


# Aggregating jobs -----------------------------------------------------------------------


def merge_groups(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch's groups into the table at ``root``; the latest micro-batch wins."""

    def merge(batch: DataFrame, epoch: int) -> None:
        versioned.apply_batch(
            batch.sparkSession,
            root,
            batch.withColumn(BATCH_VERSION, F.lit(epoch).cast("bigint")),
            _batch_id(epoch),
            list(keys),
            BATCH_VERSION,
        )
        versioned.compact_every(batch.sparkSession, root, epoch, list(keys), BATCH_VERSION, COMPACT_EVERY)

    return merge


def _grouped_stream(
    grouped: DataFrame, keys: Sequence[str], root: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = grouped.writeStream.outputMode("update").foreachBatch(merge_groups(root, keys))
    return start_stream(writer, checkpoint, available_now)


def _read_groups(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> DataFrame:
    return versioned.read_current(spark, root, list(keys), BATCH_VERSION, f"{schema}, {BATCH_VERSION} long").drop(BATCH_VERSION)


def class_balance_stream(raw: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running row count per label value (true, false, null)."""
    return _grouped_stream(R.class_balance(raw), ["is_fraud"], root, checkpoint, available_now)


def read_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return _read_groups(spark, root, ["is_fraud"], "is_fraud boolean, count long").select("is_fraud", "count")


def fraud_amount_stream(raw: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running exact fraud total per country and currency."""
    keys = ["country", "currency"]
    return _grouped_stream(R.fraud_amount_totals(raw), keys, root, checkpoint, available_now)


def read_fraud_amount(spark: SparkSession, root: str) -> DataFrame:
    """The fraud amount report from the running totals: money text, largest first."""
    return R.fraud_amount_report(_read_groups(spark, root, ["country", "currency"], "country string, currency string, _total decimal(38,6)"))


def fraud_customers_stream(raw: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running fraud row count per customer."""
    return _grouped_stream(R.fraud_customer_counts(raw), ["customer_id"], root, checkpoint, available_now)


def read_top_fraud_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most fraud so far, ties by customer id (null first)."""
    return R.top_customers_report(_read_groups(spark, root, ["customer_id"], "customer_id string, count long"), k)


# Merging jobs ---------------------------------------------------------------------------


def upsert_prepared_stream(raw: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge each micro-batch into the current prepared table keyed by ``txn_id``.

    The newest ``ingested_at`` wins, so a record older than the stored one never replaces
    it even when it arrives later; a replayed micro-batch is skipped by its id.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        U.apply_prepared_batch(batch.sparkSession, root, batch, _batch_id(epoch))
        versioned.compact_every(batch.sparkSession, root, epoch, U.KEY, U.VERSION, COMPACT_EVERY)

    return start_stream(raw.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    return U.read_prepared_current(spark, root)


FEED_ROW_SCHEMA = "file_name string, line_no int, " + ", ".join(
    f"{n} {t.simpleString()}" for n, t in S.FEED_FIELDS
)
FEED_REJECT_SCHEMA = "file_name string, line_no int, line string, reason string, bad_column string"


def csv_feed_stream(files: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Parse delivered CSV files as they arrive: valid rows, quarantine and a file log.

    ``files`` has one ``(file_name, text)`` row per whole file. Each micro-batch drops the
    files already logged by an earlier micro-batch (a file delivered twice is processed
    once), parses the rest on their own headers, and appends valid rows to ``rows``,
    rejected lines to ``rejects`` and the file names to ``files`` under ``root``, each
    committed by micro-batch id so a replay after failure writes nothing twice.
    """
    rows_root, rejects_root, files_root = (join_path(root, p) for p in ("rows", "rejects", "files"))

    def ingest(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        bid = _batch_id(epoch)
        seen = versioned.read_log(spark, files_root, "file_name string", keep_batch=True)
        earlier = seen.where(F.col(versioned.BATCH_COLUMN) != bid).select("file_name")
        new = batch.join(earlier, "file_name", "left_anti")
        classified = FD.classify(FD.split_files(new)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            versioned.append_batch(spark, rows_root, FD.valid_rows(classified), bid)
            versioned.append_batch(spark, rejects_root, FD.rejected_lines(classified), bid)
        finally:
            classified.unpersist()
        versioned.append_batch(spark, files_root, new.select("file_name").distinct(), bid)

    return start_stream(files.writeStream.foreachBatch(ingest), checkpoint, available_now)


def read_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_log(spark, join_path(root, "rows"), FEED_ROW_SCHEMA)


def read_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_log(spark, join_path(root, "rejects"), FEED_REJECT_SCHEMA)
