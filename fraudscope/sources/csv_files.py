"""Headered CSV files: raw transactions in, prepared tables and samples out.

Readers bind columns by header name (never by position) and then apply declared types, so
column order in the files does not matter and extra columns are tolerated. Writers keep
text byte for byte (edge spaces, commas, doubled quotes, non-ASCII) and timestamps to the
microsecond, so a written table reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope import schema as S

# Options shared by reader and writer: RFC 4180 quoting with doubled quotes, and no trimming of
# edge spaces. An empty field is null, and an empty text is a pair of quotes.
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_WRITE = {"nullValue": "", "emptyValue": '""'}
# What the parser reports for an empty field must differ from every text.
_READ = {"nullValue": "\u0001", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _files_by_header(spark: SparkSession, path: str | Sequence[str]) -> list[list[str]]:
    """The files at ``path``, those with the same first line together; files of no bytes are left out.

    Tasks look for the first lines, so that the driver opens no file.
    """
    name = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))  # spaces and such are encoded
    lines = spark.read.text(path).select("value", name.alias("file"), "_metadata.file_block_start")
    lines = lines.where("file_block_start = 0").withColumn("place", F.monotonically_increasing_id())
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return [r.files for r in headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()]


def _typed(c: str, dtype: T.DataType) -> Column:
    src = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        return src.alias(c)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(src)
        return (
            F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .when(src.isNull(), F.lit(None).cast("boolean"))
            .otherwise(src.cast("boolean"))
            .alias(c)
        )
    return src.cast(dtype).alias(c)


def read_csv_by_header(
    spark: SparkSession,
    path: str | Sequence[str],
    fields: Iterable[tuple[str, T.DataType]],
    required: Iterable[str] | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Read headered CSV files, binding each declared column by its header name.

    Files may order their columns differently; those with the same header are read together.
    Fields may hold line breaks. A broken line fails the read.

    Every field is read as text and then cast to its declared type, so a mismatch fails
    loudly instead of silently shifting columns. Declared columns absent from the header
    fail the read when listed in ``required`` and come back null otherwise.
    """
    fields = list(fields)
    parts = [
        _bound(spark.read.options(**_COMMON, **_READ).csv(files), fields, required, keep_extra)
        for files in _files_by_header(spark, path)
    ]
    if not parts:
        raise ValueError(f"no CSV files at {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=keep_extra), parts)


def _bound(
    raw: DataFrame, fields: list[tuple[str, T.DataType]], required: Iterable[str] | None, keep_extra: bool
) -> DataFrame:
    """The declared columns of files that share a header, with their types."""
    header = set(raw.columns)
    required = [n for n, _ in fields] if required is None else list(required)
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"CSV header lacks required column(s): {', '.join(missing)}")
    cols = [
        _typed(n, t) if n in header else F.lit(None).cast(t).alias(n) for n, t in fields
    ]
    if keep_extra:
        declared = {n for n, _ in fields}
        cols += [F.col(f"`{c}`") for c in raw.columns if c not in declared]
    return raw.select(*cols)


def read_transactions(
    spark: SparkSession,
    path: str | Sequence[str],
    fields: Iterable[tuple[str, T.DataType]] | None = None,
    required: Iterable[str] | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Raw transactions from headered CSV files with declared types (extra columns allowed)."""
    fields = list(fields) if fields is not None else S.RAW_FIELDS + S.FEED_EXTRA_FIELDS + [S.INGESTED_FIELD]
    required = S.REQUIRED_RAW_COLUMNS if required is None else required
    return read_csv_by_header(spark, path, fields, required=required, keep_extra=keep_extra)


def read_prepared(
    spark: SparkSession, path: str | Sequence[str], keep: Iterable[tuple[str, T.DataType]] = ()
) -> DataFrame:
    """A prepared table from headered CSV files, with the 23 prepared types in prepared order.

    ``keep`` names extra typed columns (for example the transaction id) to carry along.
    A header lacking a prepared column fails the read.
    """
    keep = list(keep)
    fields = S.PREPARED_FIELDS + keep
    return read_csv_by_header(spark, path, fields, required=[n for n, _ in fields])


def _record_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of a file: its number of quotes, and of records that end in it if it starts outside or inside of quotes."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        starts, quotes, filled = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        for start in np.unique(starts):
            own = starts == start
            found = blocks.setdefault(int(start), np.zeros(3, "int64"))
            before = found[0] + np.cumsum(quotes[own])  # a line break is text after an odd number of quotes
            found += [quotes[own].sum(), *np.bincount(before[filled[own]] % 2, minlength=2)]
    rows = [{"start": start, "quotes": q, "outside": o, "inside": i} for start, (q, o, i) in blocks.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, pa.int64()) for n in ("start", "quotes", "outside", "inside")]))


def count_records(spark: SparkSession, path: str) -> int:
    """Records below the header of the one CSV file at ``path``, a file or its folder.

    Fields may hold line breaks. The blocks of the file are read in parallel, and only their counts
    are brought together in order.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.select("_metadata.file_block_start", quotes.cast("long").alias("quotes"), (F.col("value") != "").alias("filled"))
    blocks = lines.mapInArrow(_record_ends, "start long, quotes long, outside long, inside long").collect()
    records = quoted = 0
    for block in sorted(blocks, key=lambda b: b.start):
        records += block.inside if quoted else block.outside
        quoted = (quoted + block.quotes) % 2
    return max(records - 1, 0)


def csv_writer(df: DataFrame, single_file: bool = False):
    out = df.repartition(1) if single_file else df  # only the writing is left to one task
    return (
        out.write.mode("overwrite")
        .options(**_COMMON, **_WRITE)
        .option("timestampFormat", _TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", _TIMESTAMP_FORMAT)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with headered CSV files, one per partition unless ``single_file``."""
    csv_writer(df, single_file).csv(path)


def write_sample(
    df: DataFrame, path: str, n: int = 1000, order_by: Sequence[str | Column] | None = None
) -> None:
    """Overwrite ``path`` with a headered sample of ``n`` rows.

    Without ``order_by`` any ``n`` rows are taken; with it, the first ``n`` in that order.
    The sample is small, so it is written as one file for people to open. Read it back
    (for example with ``read_prepared``) to see exactly the rows written.
    """
    sample = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    write_csv(sample.coalesce(1), path)
