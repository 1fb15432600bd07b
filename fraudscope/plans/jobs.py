"""The end-to-end batch jobs.

Each job takes its input path and an output folder, overwrites its outputs on re-run, and
returns its run manifest ``(seq, title, record_count)`` (the modelling job returns its
metrics table). Outputs are written by many tasks in parallel; nothing but the small
manifests and model metadata passes through the Spark driver.

Output layout under the job folder:

- ``reports/<title>/``: one Parquet table per report, ``reports/manifest/`` the manifest
- ``prepared/``: the full prepared table as headered CSV files (transaction id first)
- ``prepared_sample/``: 1,000 prepared rows as one headered CSV file
- ``charts/<title>/``: the chart tables; ``metrics/``: model metrics
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope import schema as S
from fraudscope.operators import charts as CH
from fraudscope.operators import features as FT
from fraudscope.operators import keyed as K
from fraudscope.operators import models as MD
from fraudscope.operators import reports as R
from fraudscope.operators.prepare import prepare
from fraudscope.plans.modeling import compare_classifiers, model_table
from fraudscope.session import join_path
from fraudscope.sources import csv_files
from fraudscope.sources.raw import read_raw
from fraudscope.sources.report_sink import write_manifest, write_reports, write_table

ID_FIELD = [("txn_id", T.LongType())]
# Columns a transaction needs to be scored: the id and every raw column but the label.
PENDING_REQUIRED = ["txn_id"] + [c for c in S.REQUIRED_RAW_COLUMNS if c != "is_fraud"]


def write_prepared(prep: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a prepared table as headered CSV files (parallel unless ``single_file``)."""
    csv_files.write_csv(prep, path, single_file=single_file)


def load_prepared(spark: SparkSession, path: str, mode: int = 1, keep_id: bool = False, fmt: str = "parquet") -> DataFrame:
    """The prepared table for the modelling and chart jobs.

    Mode 1 reads prepared CSV files written by the reporting job, with declared types.
    Mode 2 reads raw transactions at ``path`` (``fmt`` Parquet or CSV) and prepares them.
    Loading writes nothing. ``keep_id`` carries the transaction id in front.
    """
    if mode == 1:
        return csv_files.read_prepared(spark, path, keep=ID_FIELD if keep_id else ()).select(
            *(["txn_id"] if keep_id else []), *S.PREPARED_COLUMNS
        )
    if mode == 2:
        raw = read_raw(spark, path, fmt)
        return prepare(raw, keep=["txn_id"] if keep_id else [])
    raise ValueError("mode must be 1 (prepared files) or 2 (prepare raw input)")


def data_quality_report_job(
    spark: SparkSession, input_path: str, out_dir: str, fmt: str = "parquet", sample_rows: int = 1000
) -> DataFrame:
    """Preview and six fraud reports over raw transactions, then the prepared table.

    Writes each report as its own table, the full prepared table (parallel CSV files), a
    ``sample_rows`` prepared sample with header, and the run manifest.
    """
    raw = read_raw(spark, input_path, fmt)
    reports = [
        ("preview", R.preview(raw.select(*S.RAW_COLUMNS) if "txn_id" in raw.columns else raw, n=10)),
        ("class_balance", R.class_balance(raw)),
        ("merchant_risk", R.merchant_risk(raw)),
        ("fraud_by_location", R.fraud_by_location(raw)),
        ("fraud_amount", R.fraud_amount_by_country(raw)),
        ("fraud_by_channel_device", R.fraud_by_channel_device(raw)),
        ("top_fraud_customers", R.top_fraud_customers(raw)),
    ]
    manifest = write_reports(spark, reports, join_path(out_dir, "reports"))
    write_prepared(prepare(raw), join_path(out_dir, "prepared"))
    csv_files.write_sample(
        csv_files.read_prepared(spark, join_path(out_dir, "prepared")),
        join_path(out_dir, "prepared_sample"),
        n=sample_rows,
    )
    return manifest


def single_file_export_job(spark: SparkSession, input_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Prepare raw transactions afresh and deliver them as one headered CSV file.

    Replaces what ``out_dir`` held. Returns ``(data_files, header, record_count)`` as read back.
    One task writes the file, as a single file demands, and many read it back; consumers who take
    several files should get ``write_prepared``'s parallel ones.
    """
    write_prepared(load_prepared(spark, input_path, mode=2, fmt=fmt), out_dir, single_file=True)
    written = spark.read.text(out_dir)
    row = (len(written.inputFiles()), written.first()[0], csv_files.count_records(spark, out_dir))
    return spark.createDataFrame([row], "data_files int, header string, record_count bigint")


def keyed_report_job(
    spark: SparkSession, input_path: str, out_dir: str, fmt: str = "parquet", sample_rows: int = 1000
) -> DataFrame:
    """Six keyed reports over raw transactions, a null-as-zero prepared sample and a manifest."""
    raw = read_raw(spark, input_path, fmt)
    reports = [(title, fn(raw)) for title, fn in K.KEYED_REPORTS.items()]
    manifest = write_reports(spark, reports, join_path(out_dir, "reports"))
    csv_files.write_sample(
        prepare(raw, null_as_zero=True), join_path(out_dir, "prepared_sample"), n=sample_rows
    )
    return manifest


def classifier_comparison_job(
    spark: SparkSession,
    prepared_path: str,
    out_dir: str,
    features: Sequence[str] = S.FEATURE_COLUMNS,
) -> DataFrame:
    """Load prepared files (with transaction id), encode, assemble, split 80/20 by id, fit
    the three classifiers and write their six hold-out metrics each, plus a manifest."""
    prep = load_prepared(spark, prepared_path, mode=1, keep_id=True)
    table, bins = model_table(prep, features)
    metrics = compare_classifiers(table, bins)
    metrics_path = join_path(out_dir, "metrics")
    count = write_table(metrics, metrics_path)
    write_manifest(spark, [("classifier_metrics", count)], join_path(out_dir, "manifest"))
    return spark.read.parquet(metrics_path)


def chart_tables_job(spark: SparkSession, prepared_path: str, out_dir: str) -> DataFrame:
    """Write the ten chart tables from prepared files, plus a manifest. No input row is
    collected; each table is an aggregate written by the executors."""
    columns = join_path(out_dir, "chart_input")  # the text files are parsed once, not once per chart
    write_table(load_prepared(spark, prepared_path, mode=1), columns)
    prep = spark.read.parquet(columns)
    tables = [(title, fn(prep)) for title, fn in CH.CHART_TABLES.items()]
    return write_reports(spark, tables, join_path(out_dir, "charts"))


# Scoring-time preparation as a pipeline stage: time parts and flags as integers, with a null
# numeric feature counted as 0 (categorical nulls get their own index from the encoder).
_SCORING_FEATURES = {
    "date": "CAST(year(`timestamp`) * 10000 + month(`timestamp`) * 100 + dayofmonth(`timestamp`) AS INT)",
    "time_hour": "hour(`timestamp`)",
    "time_minute": "minute(`timestamp`)",
    "time_second": "CAST(second(`timestamp`) AS INT)",
    "amount": "amount",
    "card_present": "CAST(card_present AS INT)",
    "distance_from_home": "distance_from_home",
    "high_risk_merchant": "CAST(high_risk_merchant AS INT)",
    "transaction_hour": "transaction_hour",
    "weekend_transaction": "CAST(weekend_transaction AS INT)",
}


def _scoring_rows(raw: DataFrame) -> DataFrame:
    numbers = [F.expr(f"CAST(coalesce({e}, 0) AS DOUBLE)").alias(f"f_{name}") for name, e in _SCORING_FEATURES.items()]
    return raw.select("*", *numbers)


def _scoring_slots() -> list[str]:
    return [f if f.endswith("_index") else f"f_{f}" for f in S.FEATURE_COLUMNS]


@dataclass(frozen=True)
class ScoringModel:
    """A fitted fraud forest with the encoder of its categorical columns; scores raw rows."""

    encoder: FT.CategoryEncoder
    forest: PipelineModel

    def transform(self, raw: DataFrame) -> DataFrame:
        return self.forest.transform(self.encoder.transform(_scoring_rows(raw)))

    def save(self, path: str) -> None:
        self.encoder.save(join_path(path, "encoder"))
        self.forest.write().overwrite().save(join_path(path, "forest"))


def load_scoring_model(spark: SparkSession, path: str) -> ScoringModel:
    encoder = FT.load_encoder(spark, join_path(path, "encoder"))
    return ScoringModel(encoder, PipelineModel.load(join_path(path, "forest")))


def fit_scoring_model(labelled_raw: DataFrame) -> ScoringModel:
    """Fit the fraud model on raw rows with a label: preparation, encoder and a random forest.

    At scoring time unseen categorical values and nulls get one extra index per column and
    null numeric features count as 0, so no row is dropped or fails.
    """
    labelled = labelled_raw.where(F.col("is_fraud").isNotNull()).withColumn(
        "label", F.col("is_fraud").cast("double")
    )
    rows = _scoring_rows(labelled)
    encoder = FT.fit_encoder(rows)
    assembler = VectorAssembler(inputCols=_scoring_slots(), outputCol="features", handleInvalid="error")
    train = assembler.transform(encoder.transform(rows)).select("features", "label")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = MD.fit(train, "random_forest", encoder.largest_category_count(), label="label")
    finally:
        train.unpersist()
    return ScoringModel(encoder, PipelineModel(stages=[assembler, forest]))


def score_with(model: ScoringModel, raw: DataFrame) -> DataFrame:
    """``(txn_id, fraud_probability, predicted_is_fraud)`` for every row of ``raw``."""
    scored = model.transform(raw)
    p = vector_to_array("probability")[1]
    return scored.select(
        "txn_id",
        p.alias("fraud_probability"),
        F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted_is_fraud"),
    )


def score_pending_job(
    spark: SparkSession, labelled_path: str, pending_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Train on labelled transactions, save the model, and score every pending transaction.

    Writes ``model/`` (the fitted pipeline with its encoders) and ``scores/`` keyed by
    ``txn_id``; returns the scores read back.
    """
    model = fit_scoring_model(read_raw(spark, labelled_path, fmt))
    model.save(join_path(out_dir, "model"))
    scores_path = join_path(out_dir, "scores")
    pending = read_raw(spark, pending_path, fmt, required=PENDING_REQUIRED)
    write_table(score_with(model, pending), scores_path)
    return spark.read.parquet(scores_path)
