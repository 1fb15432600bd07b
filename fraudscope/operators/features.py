"""Feature encoding for the fraud classifiers.

Categorical text columns become frequency-ranked indices (most frequent value 0, ties by
value in binary text order, null after every real value), fitted once over all rows in a
single aggregation. The 20 features are assembled into one vector without scaling or
one-hot coding.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope import schema as S
from fraudscope.functions import columns as C
from fraudscope.session import checkpoint_root

BROADCAST_BYTES = 32 << 20
ENTRY_BYTES = 64  # what a code takes in an executor's table beside its text
CODES_SCHEMA = "column_name string, value string, index double"


def index_suffix(c: str) -> str:
    return f"{c}_index"


def categorical_index_map(df: DataFrame, cols: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """``(column_name, value, index, row_count)`` for every column and distinct value.

    Values are ranked by row count descending, ties by value ascending; null, when present,
    takes the index after the last real value so no row is lost. Each row is expanded into
    one (column, value) record per column and counted in one grouped aggregate with partial
    aggregation, so a hot value costs nothing extra. The values are sorted over all tasks, and
    each task's are numbered on from those of the tasks before it.
    """
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        )
    )
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # The checkpoint fixes the order, so that places and the starts below come from the same partitions.
    checkpoint_root(df.sparkSession)
    ordered = counts.orderBy("column_name", F.col("value").isNull(), F.desc("row_count"), "value").checkpoint()
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("column_name", "_part")
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_values"))
        .withColumn("_before", F.coalesce(F.sum("_values").over(earlier), F.lit(0)))
    )
    return placed.join(F.broadcast(starts), ["column_name", "_part"]).select(
        "column_name",
        "value",
        (F.col("_place") - F.col("_first") + F.col("_before")).cast("double").alias("index"),
        "row_count",
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Codes of categorical columns, kept as a table ``(column_name, value, index)``.

    Rows get their codes by joins. ``sizes`` holds each column's number of values and the
    bytes of their text; columns of up to ``BROADCAST_BYTES`` are sent to all executors, larger ones joined
    by a shuffle. Nulls and unseen values get the code after the column's last value, so no row is
    dropped or fails.
    """

    codes: DataFrame
    sizes: dict[str, tuple[int, int]]

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with a column ``<name>_index`` for every encoded column."""
        for c, (values, size) in self.sizes.items():
            codes = self.codes.where(F.col("column_name") == c).select(
                F.col("value").alias("_value"), F.col("index").alias("_index")
            )
            if size + values * ENTRY_BYTES <= BROADCAST_BYTES:
                codes = F.broadcast(codes)
            # Models treat the codes as categories, not as amounts.
            nominal = {"ml_attr": {"type": "nominal", "name": index_suffix(c), "num_vals": values + 1}}
            code = F.coalesce("_index", F.lit(float(values))).alias(index_suffix(c), metadata=nominal)
            df = df.join(codes, F.col(c).cast("string") == F.col("_value"), "left").select(*df.columns, code)
        return df

    def largest_category_count(self) -> int:
        """Distinct codes of the widest encoded column, including the extra null/unseen code."""
        return max((values + 1 for values, _ in self.sizes.values()), default=1)

    def save(self, path: str) -> None:
        self.codes.write.mode("overwrite").parquet(path)


def _encoder(codes: DataFrame, cols: Sequence[str]) -> CategoryEncoder:
    size = F.sum(F.octet_length("value"))
    found = {r[0]: (r[1], r[2]) for r in codes.groupBy("column_name").agg(F.count("*"), size).collect()}
    return CategoryEncoder(codes, {c: found.get(c, (0, 0)) for c in cols})


def fit_encoder(df: DataFrame, cols: Sequence[str] = S.CATEGORICAL_COLUMNS) -> CategoryEncoder:
    """An encoder whose codes equal ``categorical_index_map``, fitted over all rows of ``df``."""
    ranked = categorical_index_map(df, cols) if cols else df.sparkSession.createDataFrame([], CODES_SCHEMA)
    return _encoder(ranked.where(F.col("value").isNotNull()).select("column_name", "value", "index"), cols)


def load_encoder(spark: SparkSession, path: str, cols: Sequence[str] = S.CATEGORICAL_COLUMNS) -> CategoryEncoder:
    """An encoder for ``cols`` from the table that ``save`` wrote."""
    return _encoder(spark.read.parquet(path), cols)


def numeric_features(features: Sequence[str]) -> list[str]:
    return [f for f in features if not f.endswith("_index")]


def assemble(
    encoded: DataFrame,
    features: Sequence[str] = S.FEATURE_COLUMNS,
    label: str = "is_fraud",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(*keep, features, is_fraud)`` for rows whose numeric features and label are non-null.

    A null categorical value is not dropped: it has its own index.
    """
    required = numeric_features(features) + [label]
    complete = encoded.where(reduce(operator.and_, [F.col(c).isNotNull() for c in required]))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return assembler.transform(complete).select(
        *keep, "features", F.col(label).cast("int").alias(label)
    )


def features_as_array(assembled: DataFrame) -> DataFrame:
    """Replace the vector column with an array of doubles (for storage and inspection)."""
    return assembled.withColumn("features", vector_to_array("features"))


def train_test_split(df: DataFrame, key: str = "txn_id", seed: int = 42, test_from: int = 80) -> DataFrame:
    """Add ``split``: 'test' when the id's md5 bucket is ``test_from`` or more, else 'train'.

    The bucket depends only on the id, so the split is the same for every layout and run,
    and all records of one transaction share it.
    """
    bucket = C.split_bucket(key, seed)
    return df.withColumn("split", F.when(bucket >= test_from, F.lit("test")).otherwise(F.lit("train")))
