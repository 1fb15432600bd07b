"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.session import join_path


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; later projections and filters are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled transaction feed."""
    return read_table(spark, tables_dir, "card_txns")


def pending_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled transactions awaiting a score."""
    return read_table(spark, tables_dir, "pending_txns")


def txn_late_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of pending transactions that arrived after they were scored."""
    return read_table(spark, tables_dir, "txn_late_labels")


def txn_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered CSV files."""
    return read_table(spark, tables_dir, "txn_feed_lines")
