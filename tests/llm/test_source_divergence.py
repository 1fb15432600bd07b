"""Word use by source, against the same table in SQL."""

import os

import duckdb
import pytest

from fraudscope.llm import source_divergence as D

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def from_sql(documents: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}')")
    return sorted(con.execute(D.SOURCE_DIVERGENCE_SQL).fetchall())


def found(docs, **limits) -> list[tuple]:
    return sorted(map(tuple, D.source_divergence(docs, **limits).select(COLUMNS).collect()))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_equals_the_sql(spark, data_dir, which):
    path = os.path.join(data_dir, which, "documents.parquet")
    assert found(spark.read.parquet(path)) == from_sql(path)


def test_small_shards_and_texts_of_many_chunks_change_nothing(spark, scratch, monkeypatch):
    # Made-up documents of half a megabyte each, so that a batch is counted in several chunks.
    texts = [f"Été word{'abcdefgh'[k % 8]} THE {'xyz'[k % 3] * 2} " * 20_000 for k in range(45)]
    rows = [(k, text, ["en", None][k % 2], f"s{k % 3}", "clash") for k, text in enumerate(texts)]
    rows += [(98, None, "en", None, None), (99, "1 2 3", "xx", "s0", None), (99, "1 2 3", "xx", "s1", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").coalesce(1).write.parquet(scratch + "/docs")
    expected = from_sql(f"{scratch}/docs/*.parquet")
    assert {r[2] for r in expected} == {"pair"}  # no term stands in 30 documents of one language
    assert found(spark.read.parquet(scratch + "/docs")) == expected
    monkeypatch.setattr(D, "SHARD_CELLS", 3)
    monkeypatch.setattr(D, "SOURCE_DIVERGENCE_SQL", D.SOURCE_DIVERGENCE_SQL.replace(">= 30", ">= 5").replace("<= 50", "<= 2"))
    assert found(spark.read.parquet(scratch + "/docs"), min_documents=5, top_terms=2) == from_sql(f"{scratch}/docs/*.parquet")


def test_no_documents_give_no_rows(spark):
    assert found(spark.createDataFrame([], "text string, lang string, source string")) == []
