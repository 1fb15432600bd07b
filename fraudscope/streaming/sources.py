"""Streaming sources: folders that receive Parquet or CSV files as the feed delivers them.

Spark's file source records every file it has taken in its checkpoint, so after a stop and
restart each file is read exactly once. All files that have arrived make up one micro-batch: a
delivery's files are written in parallel, in no order of time, and read apart the later rows of one
file would make those of the next look late. ``files_per_batch`` may limit a micro-batch, for jobs
whose results don't depend on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def _limited(reader: DataStreamReader, files: int | None) -> DataStreamReader:
    return reader if files is None else reader.option("maxFilesPerTrigger", str(files))


def arriving_parquet(
    spark: SparkSession, folder: str, schema: T.StructType | str, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``, as a stream with a declared schema."""
    return _limited(spark.readStream.schema(schema), files_per_batch).parquet(folder)


def arriving_text_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Whole text files arriving in ``folder``: one ``(file_name, text)`` row per file.

    Each file is read as one value, so a file is never split between micro-batches.
    """
    return (
        _limited(spark.readStream.format("text"), files_per_batch)
        .option("wholetext", "true")
        .load(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    )
