"""Raw transaction input in Parquet or headered CSV, bound by column name with declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope import schema as S
from fraudscope.sources import csv_files


def read_raw(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    required: Sequence[str] = S.REQUIRED_RAW_COLUMNS,
) -> DataFrame:
    """Raw transactions with the declared raw types; extra columns pass through unchanged.

    Columns are matched by name, so their order in the source does not matter. A source
    lacking one of the ``required`` columns (by default the 20 raw columns) fails the read.
    """
    if fmt == "csv":
        return csv_files.read_transactions(spark, path, required=required, keep_extra=True)
    if fmt != "parquet":
        raise ValueError(f"unsupported raw format {fmt!r}")
    df = spark.read.parquet(path)
    S.require_columns(df, required, "raw transactions")
    declared = dict(S.RAW_FIELDS + S.FEED_EXTRA_FIELDS + [S.INGESTED_FIELD])
    cols = []
    for c in df.columns:
        t = declared.get(c)
        if t is not None and df.schema[c].dataType != t:
            cols.append(F.col(c).cast(t).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
