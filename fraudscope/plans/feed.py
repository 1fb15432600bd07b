"""Delivered-CSV feed queries over ``txn_feed_lines`` in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators import feed as FD
from fraudscope.session import run_folder
from fraudscope.sources.report_sink import write_table
from fraudscope.sources.tables import txn_feed_lines


def _written(rows: DataFrame, name: str) -> DataFrame:
    table = run_folder(rows.sparkSession, name)
    write_table(rows, table)
    return rows.sparkSession.read.parquet(table)


def csv_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed rows of every valid delivered line, bound by each file's header, to a table."""
    return _written(FD.ingest(txn_feed_lines(spark, tables_dir)), "csv_feed_rows")


def csv_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write delivered lines that fail validation, with reason and first bad column, to quarantine."""
    return _written(FD.rejects(txn_feed_lines(spark, tables_dir)), "csv_feed_quarantine")
