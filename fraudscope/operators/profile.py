"""What the raw columns hold: a profile per column and the spellings of each merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



def leaf_columns(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Every column by name, with the fields of a struct as ``struct.field``."""
    leaves: list[tuple[str, T.DataType]] = []
    for field in schema:
        name = prefix + field.name
        leaves += leaf_columns(field.dataType, f"{name}.") if isinstance(field.dataType, T.StructType) else [(name, field.dataType)]
    return leaves


def column_profile(df: DataFrame) -> DataFrame:
    """``(column_name, null_count, distinct_count, min_value, max_value, mean_value)`` per column.

    Distinct counts are exact. Numbers and flags (true as 1) have a minimum, maximum and mean;
    other types have null there, as does a column without values. An empty table gives every
    column with counts of 0.

    One pass counts each column's values, combined in each task before the shuffle; a value
    that fills a third of the rows is then one row per task.
    """
    cells, names = [], []
    for name, dtype in leaf_columns(df.schema):
        value, number = F.col(name), F.lit(None).cast("double")
        if isinstance(dtype, (T.NumericType, T.BooleanType)):
            number = value.cast("double")
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # -0.0 and 0.0 are one value
        cells.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"), number.alias("number")))
        names.append(F.lit(name))
    counts = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "number").agg(F.count("*").alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean_value"),
    )
    columns = df.sparkSession.range(1).select(F.explode(F.array(*names)).alias("column_name"))
    return columns.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("nulls", F.lit(0)).alias("null_count"),
        F.coalesce("values", F.lit(0)).alias("distinct_count"),
        "min_value",
        "max_value",
        "mean_value",
    )


def merchant_spelling_map(raw: DataFrame) -> DataFrame:
    """``(merchant, common_merchant, row_count)`` for every merchant text as stored.

    Spellings belong together when only upper case and outer spaces tell them apart. The most
    frequent one stands for all, ties going to the smallest text. Rows are counted per spelling
    first, so the window sees a merchant's few spellings, not its rows.
    """
    spellings = raw.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(F.count("*").alias("row_count"))
    alike = Window.partitionBy(F.lower(F.trim("merchant"))).orderBy(F.col("row_count").desc(), "merchant")
    return spellings.select("merchant", F.first("merchant").over(alike).alias("common_merchant"), "row_count")
