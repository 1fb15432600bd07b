"""The text operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.decontaminate import find_benchmark_leaks
from fraudscope.llm.language_id import identify_languages, language_samples
from fraudscope.llm.line_dedup import drop_shared_lines
from fraudscope.llm.near_duplicates import near_duplicate_groups
from fraudscope.llm.packing import pack_documents
from fraudscope.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from fraudscope.llm.token_files import read_token_files, write_token_files
from fraudscope.llm.toxicity import learn_examples, score_toxicity
from fraudscope.llm.vector_search import nearest_vectors
from fraudscope.llm.web_archive import look_up, write_archives
from fraudscope.session import run_folder
from fraudscope.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, as pieces with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), capacity=4096, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to token files and read back, with a checksum of its ids."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, end_id=1)
    return read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a checksum of every document after lines found in 10 documents are dropped."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    return find_benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


#: Share of documents, by a checksum of their id, that no model learns from: its remainder by 4 is 2.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.filter(f"NOT ({HELD_OUT})"))
    found = identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, out of all embeddings."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", count=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back by its address."""
    pages = read_table(spark, tables_dir, "pages")
    folder = run_folder(spark, "web-archives")
    write_archives(pages, folder, min_bytes=100)
    return look_up(spark, folder, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    index = learn_examples(docs, labels.filter(f"NOT ({HELD_OUT})"))
    scored = score_toxicity(docs, index)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and the number of documents it is linked to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), similarity=0.8, size=5)


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language depart from each other, and the words that set each apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"), min_documents=30, top_terms=50)
