"""Saving a run's reports: one table per report plus a numbered manifest.

Each report is computed once, by its write; the manifest's row counts come from the written
tables, so they always match what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudscope.session import join_path

MANIFEST_SCHEMA = "seq int, title string, record_count bigint"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written.

    The count is taken from the written files (Parquet answers it from file footers), so it
    always matches what a reader of the table sees.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).count()


def write_manifest(spark: SparkSession, entries: Sequence[tuple[str, int]], path: str) -> DataFrame:
    """Write ``(seq, title, record_count)`` rows, seq from 1 in run order; return them read back."""
    rows = [(i + 1, title, count) for i, (title, count) in enumerate(entries)]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("seq")


def write_reports(
    spark: SparkSession, reports: Sequence[tuple[str, DataFrame]], out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Write each ``(title, report)`` to ``out_dir/<title>`` and the manifest to
    ``out_dir/manifest``, overwriting an earlier run. Returns the manifest."""
    entries = [(title, write_table(df, join_path(out_dir, title), fmt)) for title, df in reports]
    return write_manifest(spark, entries, join_path(out_dir, "manifest"))
