"""A training corpus from raw documents: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.decontaminate import find_benchmark_leaks
from fraudscope.llm.language_id import UNKNOWN_LANGUAGE, identify_languages, language_samples
from fraudscope.llm.line_dedup import drop_shared_lines
from fraudscope.llm.near_duplicates import near_duplicate_groups
from fraudscope.llm.packing import pack_documents
from fraudscope.llm.storage import free_name, stored
from fraudscope.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key per row, and the key's column, which tells rows apart whose ids are missing or repeated.

    The rows are stored, so that every later read sees the same keys.
    """
    row = free_name(docs, "_row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-rows"), row


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language: null, empty or without a letter."""
    found = identify_languages(docs, language_samples(docs))
    return found.filter(F.col("lang_pred") != UNKNOWN_LANGUAGE).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that ten documents share out of the texts, and correct their lengths.

    Rows that share an id are one document; a row without an id is a document of its own.
    """
    document = free_name(docs, "_document")
    rows = docs.withColumn(document, F.xxhash64("doc_id"))
    if not docs.filter("doc_id IS NULL").isEmpty():
        keyed, row = with_row_keys(docs)
        # Hashed, so that keys of rows and ids can't be taken for each other.
        rows = keyed.withColumn(document, F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("row"), row)).otherwise(F.xxhash64("doc_id")))
    kept = drop_shared_lines(rows, min_documents=10, id_column=document)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    Rows that repeat an id and its text are one document, also if it has no words. A row without an
    id is a document of its own, which gives way to those with one.
    """
    rows, row = with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    unnamed = F.when(F.col("doc_id").isNull(), F.col(row))
    once = rows.groupBy("doc_id", F.xxhash64("text"), unnamed).agg(F.min(row).alias(row)).select("doc_id", row)
    members = groups.select(F.col("doc_id").alias(row), "class_id").join(once, row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = members.groupBy("class_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows, row = with_row_keys(docs)
    leaks = find_benchmark_leaks(rows.select(F.col(row).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    return pack_documents(docs, capacity=4096)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
