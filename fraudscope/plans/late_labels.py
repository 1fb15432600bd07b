"""Fraud labels that arrive after scoring: how well the scores held up, and what retraining gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope import schema as S
from fraudscope.operators import features as FT
from fraudscope.operators import metrics as M
from fraudscope.operators.versions import latest_versions
from fraudscope.plans import jobs as J
from fraudscope.session import join_path, run_folder
from fraudscope.sources.report_sink import write_table
from fraudscope.sources.tables import card_txns, pending_txns, table_path, txn_late_labels


def with_late_labels(pending: DataFrame, labels: DataFrame) -> DataFrame:
    """``pending`` with ``is_fraud`` from each transaction's latest label; null without one.

    Repeated labels and labels of other transactions change nothing.
    """
    latest = latest_versions(labels.select("txn_id", "labelled_at", "is_fraud"), version="labelled_at")
    return pending.join(latest.select("txn_id", "is_fraud"), "txn_id", "left")


def monthly_metrics(judged: DataFrame) -> DataFrame:
    """One row per calendar month of ``timestamp``: counts and the six hold-out metrics.

    ``judged`` holds ``timestamp``, ``predicted_is_fraud`` and ``is_fraud`` (null if unlabelled).
    Metrics are null in a month without labels; rows without a time form a month of their own.
    """
    labelled, fraud = F.col("is_fraud").isNotNull(), F.col("is_fraud")
    flagged = F.col("predicted_is_fraud") == 1
    counts = judged.groupBy(F.trunc("timestamp", "month").alias("month")).agg(
        F.count("*").alias("pending_count"),
        F.count("is_fraud").alias("labelled_count"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(labelled & flagged).alias("predicted_fraud_count"),
        F.count_if(fraud & flagged).alias("tp"),
        F.count_if(~fraud & flagged).alias("fp"),
        F.count_if(fraud & ~flagged).alias("fn"),
        F.count_if(~fraud & ~flagged).alias("tn"),
    )
    kept = ["month", "pending_count", "labelled_count", "fraud_count", "predicted_fraud_count"]
    wide = M.metrics_from_counts(counts, kept).groupBy(*kept).pivot("metric", M.METRIC_NAMES).agg(F.first("value"))
    return wide.select(*kept, *[F.when(F.col("labelled_count") > 0, F.col(m)).alias(m) for m in M.METRIC_NAMES]).orderBy("month")


def label_waits(pending: DataFrame, labels: DataFrame) -> DataFrame:
    """``(day, open_count, labelled_count, labelled_share)``: how long labels take to arrive.

    ``pending`` transactions wait from ``ingested_at`` to their first label in ``labels``, and are observed
    until the last label of all. Of those still open at the start of a 24-hour ``day`` that was observed to
    its end, ``labelled_count`` got their label on it; days without any are left out. ``labelled_share``
    estimates how many have one by the end of the day, counting also those still waiting
    (the Kaplan-Meier estimate).
    """
    first = labels.where("is_fraud IS NOT NULL").groupBy("txn_id").agg(F.min("labelled_at").alias("labelled_at"))
    days = lambda until: F.floor(F.timestamp_diff("MICROSECOND", "ingested_at", until) / F.lit(86_400_000_000))
    waits = pending.select("txn_id", "ingested_at").join(first, "txn_id", "left").select(
        F.when(F.col("labelled_at").isNotNull(), F.greatest(days(F.col("labelled_at")), F.lit(0))).alias("wait"),
        days(labels.agg(F.max("labelled_at")).scalar()).alias("observed"),
    )
    # One row per last day on which transactions were open: few rows, however many transactions.
    ends = waits.groupBy(F.least("wait", F.col("observed") - 1).cast("int").alias("day")).agg(
        F.count("*").alias("ended"), F.count_if(F.col("wait") < F.col("observed")).alias("labelled_count")
    )
    curve = ends.where("day >= 0").withColumn("open_count", F.sum("ended").over(Window.orderBy(F.desc("day"))))
    waiting = F.product(1 - F.col("labelled_count") / F.col("open_count")).over(Window.orderBy("day"))
    curve = curve.withColumn("labelled_share", 1 - waiting).where("labelled_count > 0")
    return curve.select("day", "open_count", "labelled_count", "labelled_share").orderBy("day")


def label_arrival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the labels of pending transactions take to arrive."""
    return label_waits(pending_txns(spark, tables_dir), txn_late_labels(spark, tables_dir))


def late_label_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the pending transactions, then judge the scores by the labels that came later.

    Writes ``judged/`` (each pending transaction with score and label) and ``monthly/``, the
    metrics per month, which it returns.
    """
    out = run_folder(spark, "late_label_evaluation_job")
    scores = J.score_pending_job(spark, table_path(tables_dir, "card_txns"), table_path(tables_dir, "pending_txns"), out)
    judged = with_late_labels(pending_txns(spark, tables_dir).select("txn_id", "timestamp"), txn_late_labels(spark, tables_dir))
    write_table(judged.join(scores, "txn_id"), join_path(out, "judged"))
    write_table(monthly_metrics(spark.read.parquet(join_path(out, "judged"))), join_path(out, "monthly"))
    return spark.read.parquet(join_path(out, "monthly"))


def model_retraining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the fraud model with one that also learned from late labels.

    Late-labelled transactions are split by id as everywhere: the retrained model learns from
    those in training, and both models are tested on the rest. Saves the retrained model with
    its encoders (``model/``) and the comparison (``comparison/``), which it returns as
    ``(model, metric, value, train_count, test_count)``.
    """
    out = run_folder(spark, "model_retraining_job")
    history = card_txns(spark, tables_dir).select(*S.RAW_COLUMNS).where("is_fraud IS NOT NULL")
    late = with_late_labels(pending_txns(spark, tables_dir), txn_late_labels(spark, tables_dir))
    write_table(FT.train_test_split(late.select(*S.RAW_COLUMNS).where("is_fraud IS NOT NULL")), join_path(out, "late"))
    late = spark.read.parquet(join_path(out, "late"))
    added, test = (late.where(F.col("split") == s).drop("split") for s in ("train", "test"))

    training = {"current": history, "retrained": history.unionByName(added)}
    models = {name: J.fit_scoring_model(rows) for name, rows in training.items()}
    models["retrained"].save(join_path(out, "model"))
    parts = []
    for name, model in models.items():
        judged = J.score_with(model, test).join(test.select("txn_id", "is_fraud"), "txn_id")
        values = M.classification_metrics(judged)
        counts = [F.lit(rows.count()).cast("bigint").alias(c) for c, rows in (("train_count", training[name]), ("test_count", test))]
        parts.append(values.select(F.lit(name).alias("model"), "metric", "value", *counts))
    write_table(parts[0].unionByName(parts[1]), join_path(out, "comparison"))
    return spark.read.parquet(join_path(out, "comparison"))


LABEL_ARRIVAL_CURVE_SQL = """
WITH w AS (
  SELECT epoch_us(ingested_at) AS start, (SELECT epoch_us(max(labelled_at)) FROM txn_late_labels) AS observed,
         (SELECT epoch_us(min(labelled_at)) FROM txn_late_labels l WHERE l.txn_id = p.txn_id AND is_fraud IS NOT NULL) AS labelled
  FROM pending_txns p
), days AS (
  SELECT CAST(d AS INTEGER) AS day,
         count(*) FILTER (WHERE start + (d + 1) * 86400000000 <= observed
           AND (labelled IS NULL OR d = 0 OR labelled >= start + d * 86400000000)) AS open_count,
         count(*) FILTER (WHERE start + (d + 1) * 86400000000 <= observed AND labelled < start + (d + 1) * 86400000000
           AND (d = 0 OR labelled >= start + d * 86400000000)) AS labelled_count
  FROM w, range(1000) r(d) GROUP BY d
)
SELECT day, open_count, labelled_count,
       1 - product(1 - labelled_count / open_count) OVER (ORDER BY day) AS labelled_share
FROM days WHERE labelled_count > 0 ORDER BY day
"""
