"""Table-level runs of the jobs and sinks over a tables folder.

These take ``(spark, tables_dir)`` like every query, run the job against
``card_txns.parquet`` (and ``pending_txns.parquet``), and write into a fresh folder under
the session's checkpoint root (shared storage on a cluster). Each returns what the job
returns, read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope import schema as S
from fraudscope.operators import reports as R
from fraudscope.operators.prepare import prepare
from fraudscope.plans import jobs as J
from fraudscope.session import join_path, run_folder
from fraudscope.sources import csv_files
from fraudscope.sources.report_sink import write_reports
from fraudscope.sources.tables import card_txns, table_path


def data_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reporting job over ``card_txns``; returns its manifest."""
    out = run_folder(spark, "data_quality_report_job")
    return J.data_quality_report_job(spark, table_path(tables_dir, "card_txns"), out)


def keyed_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the keyed-report job over ``card_txns``; returns its manifest."""
    out = run_folder(spark, "keyed_report_job")
    return J.keyed_report_job(spark, table_path(tables_dir, "card_txns"), out)


def single_file_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the full prepared table as one CSV file; returns what the file holds."""
    out = run_folder(spark, "single_file_export_job")
    return J.single_file_export_job(spark, table_path(tables_dir, "card_txns"), out)


def _prepared_files(spark: SparkSession, tables_dir: str, out: str) -> str:
    """The upstream stage of the modelling and chart jobs: prepared CSV files, id first."""
    path = join_path(out, "prepared")
    J.write_prepared(prepare(card_txns(spark, tables_dir), keep=["txn_id"]), path)
    return path


def classifier_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare and write ``card_txns``, then run the modelling job on the written files."""
    out = run_folder(spark, "classifier_comparison_job")
    return J.classifier_comparison_job(spark, _prepared_files(spark, tables_dir, out), out)


def chart_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare and write ``card_txns``, then write the ten chart tables from those files."""
    out = run_folder(spark, "chart_tables_job")
    return J.chart_tables_job(spark, _prepared_files(spark, tables_dir, out), out)


def load_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode 1 of the loader: the prepared table that the reporting job wrote."""
    out = run_folder(spark, "load_prepared")
    J.data_quality_report_job(spark, table_path(tables_dir, "card_txns"), out)
    return J.load_prepared(spark, join_path(out, "prepared"), mode=1)


def write_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full prepared table as parallel CSV files; returns the rows read back."""
    path = join_path(run_folder(spark, "write_prepared"), "prepared")
    J.write_prepared(prepare(card_txns(spark, tables_dir)), path)
    return csv_files.read_prepared(spark, path)


def write_prepared_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a 1,000-row headered prepared sample; returns the rows read back."""
    path = join_path(run_folder(spark, "write_prepared_sample"), "prepared_sample")
    csv_files.write_sample(prepare(card_txns(spark, tables_dir)), path, n=1000)
    return csv_files.read_prepared(spark, path)


def write_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six fraud reports as one table each; returns the manifest."""
    raw = card_txns(spark, tables_dir)
    reports = [(name, fn(raw)) for name, fn in R.FRAUD_REPORTS.items()]
    return write_reports(spark, reports, run_folder(spark, "write_reports"))


def score_pending_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest on ``card_txns``, save it, and score every ``pending_txns`` row."""
    out = run_folder(spark, "score_pending_transactions")
    return J.score_pending_job(
        spark, table_path(tables_dir, "card_txns"), table_path(tables_dir, "pending_txns"), out
    )


def _manifest_sql(entries: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT CAST({i + 1} AS INTEGER) AS seq, '{title}' AS title, "
        f"CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS record_count"
        for i, (title, sql) in enumerate(entries)
    ]
    return "\nUNION ALL\n".join(parts) + "\nORDER BY seq"


def _reference_sql():
    from fraudscope.plans import chart_tables as CT
    from fraudscope.plans import fraud_reports as FR
    from fraudscope.plans import keyed_reports as KR

    fraud = [
        ("class_balance", FR.CLASS_BALANCE_SQL),
        ("merchant_risk", FR.MERCHANT_RISK_SQL),
        ("fraud_by_location", FR.FRAUD_BY_LOCATION_SQL),
        ("fraud_amount_by_country", FR.FRAUD_AMOUNT_BY_COUNTRY_SQL),
        ("fraud_by_channel_device", FR.FRAUD_BY_CHANNEL_DEVICE_SQL),
        ("top_fraud_customers", FR.TOP_FRAUD_CUSTOMERS_SQL),
    ]
    quality = [("preview", "SELECT * FROM card_txns LIMIT 10")] + [
        ("fraud_amount" if t == "fraud_amount_by_country" else t, s) for t, s in fraud
    ]
    keyed = [
        ("keyed_class_balance", KR.KEYED_CLASS_BALANCE_SQL),
        ("keyed_merchant_risk", KR.KEYED_MERCHANT_RISK_SQL),
        ("keyed_fraud_by_location", KR.KEYED_FRAUD_BY_LOCATION_SQL),
        ("keyed_fraud_amount", KR.KEYED_FRAUD_AMOUNT_SQL),
        ("keyed_fraud_by_channel_device", KR.KEYED_FRAUD_BY_CHANNEL_DEVICE_SQL),
        ("first_customers_with_fraud", KR.FIRST_CUSTOMERS_WITH_FRAUD_SQL),
    ]
    charts = [
        ("counts_by_day", CT.COUNTS_BY_DAY_SQL),
        ("counts_by_hour", CT.COUNTS_BY_HOUR_SQL),
        ("counts_by_merchant_type", CT.COUNTS_BY_MERCHANT_TYPE_SQL),
        ("counts_by_country", CT.COUNTS_BY_COUNTRY_SQL),
        ("counts_by_channel", CT.COUNTS_BY_CHANNEL_SQL),
        ("amounts_by_country", CT.AMOUNTS_BY_COUNTRY_SQL),
        ("amounts_by_category_type", CT.AMOUNTS_BY_CATEGORY_TYPE_SQL),
        ("amounts_by_currency_channel", CT.AMOUNTS_BY_CURRENCY_CHANNEL_SQL),
        ("amounts_by_city_size_card_type", CT.AMOUNTS_BY_CITY_SIZE_CARD_TYPE_SQL),
        ("correlation_matrix", CT.CORRELATION_MATRIX_SQL),
    ]
    return (
        _manifest_sql(quality),
        _manifest_sql(keyed),
        _manifest_sql(charts),
        _manifest_sql(fraud),
    )


# Manifests of the jobs: one row per written report with its row count, in run order.
(
    DATA_QUALITY_MANIFEST_SQL,
    KEYED_REPORT_MANIFEST_SQL,
    CHART_TABLES_MANIFEST_SQL,
    WRITE_REPORTS_MANIFEST_SQL,
) = _reference_sql()

SINGLE_FILE_EXPORT_SQL = f"""
SELECT CAST(1 AS INTEGER) AS data_files, '{",".join(S.PREPARED_COLUMNS)}' AS header, count(*) AS record_count FROM card_txns
"""
