"""How far each source of a language departs from the others in the words it uses.

Tasks count terms with Arrow alone: lower-case, split, dictionary-encode, then group by document and
by source. Spark merges the partial counts. For the distances between sources, the terms of a language
are dealt into shards that hold a column per term, and the shards' sums are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.storage import stored
from fraudscope.llm.text_batches import text_chunks

#: Terms are runs of ASCII letters and of all characters beyond ASCII; this stands between them.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Occurrences that each term has in advance, so that no share is zero, and the parts that shares are counted in.
PRIOR, WHOLE = 5, 1_000_000_000
#: Cells (sources times terms) that a task compares at a time.
SHARD_CELLS = 2_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)``: occurrences, and documents that hold the term. No nulls in ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            terms = pc.split_pattern_regex(pc.ascii_lower(chunk.column("text")), BETWEEN_TERMS)
            coded = terms.flatten().dictionary_encode()
            found = pa.table({"row": pc.list_parent_indices(terms), "term": coded.indices})
            per_document = found.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
            rows = per_document["row"]
            keys = {name: chunk.column(name).dictionary_encode() for name in ("lang", "source")}
            table = pa.table({n: k.indices.take(rows) for n, k in keys.items()} | {"term": per_document["term"], "n": per_document["count_all"]})
            merged = table.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            texts = [d.take(merged[n].combine_chunks()) for n, d in (("lang", keys["lang"].dictionary), ("source", keys["source"].dictionary), ("term", coded.dictionary))]
            out = pa.table([*(t.cast(pa.string()) for t in texts), merged["n_sum"], merged["n_count"]], ["lang", "source", "term", "count", "documents"])
            yield from out.filter(pc.not_equal(out["term"], "")).to_batches()

    partial = docs.mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in parts of ``WHOLE``, cut to whole parts and never zero; decimals keep it exact."""
    parts = F.lit(WHOLE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    return F.call_function("div", parts, (total + PRIOR * terms).cast("decimal(20,0)")) + 1


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed differences of all shares, per two sources of a language."""
    shards = F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / SHARD_CELLS)
    groups = groups.withColumn("shards", F.greatest(shards, F.lit(1)))
    every_shard = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    of_lang = groups.groupBy("lang").agg(F.max("shards").alias("shards"))
    dealt = cells.join(of_lang, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))

    def compare(shares: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        terms = shares["term"].combine_chunks().dictionary_encode()
        parts = np.repeat(sources["unseen"].to_numpy()[:, None], len(terms.dictionary), axis=1)
        parts[pc.index_in(shares["source"], names).to_numpy(), terms.indices.to_numpy()] = shares["share"].to_numpy()
        value = np.concatenate([np.abs(parts - own).sum(axis=1) for own in parts])
        own, other = (a.ravel() for a in np.indices((len(names), len(names))))
        apart = own != other
        columns = [pa.repeat(sources["lang"][0], int(apart.sum())), names.take(pa.array(own[apart])), names.take(pa.array(other[apart])), pa.array(value[apart])]
        return pa.table(columns, ["lang", "source", "item", "value"])

    both = dealt.select("lang", "shard", "source", "term", "share").groupBy("lang", "shard").cogroup(every_shard.select("lang", "shard", "source", "unseen").groupBy("lang", "shard"))
    sums = both.applyInArrow(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by distance: the sum, over all terms found in at
    least ``min_documents`` documents of the language, of the difference between both sources' shares
    (in billionths). Part ``term`` has the ``top_terms`` terms that a source uses more than its language
    does, with that surplus. Ranks start at 1; ties go by the item's bytes.

    A null text, language or source counts as empty. A source without terms takes part in ``pair``. Each
    row is a document, repeated ones too. Other columns are not read; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    of_term = Window.partitionBy("lang", "term")
    counted = term_counts(docs).withColumns({"known": F.sum("documents").over(of_term), "lang_count": F.sum("count").over(of_term)})
    kept = stored(counted.where(F.col("known") >= min_documents).drop("documents", "known"), "term-counts")

    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["terms", "total", "lang_total"])
    size = F.greatest("terms", F.lit(1))  # without terms there are no shares, only sources
    groups = stored(groups.withColumn("unseen", _share(F.lit(0), F.col("total"), size)), "sources")

    cells = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    surplus = F.col("share") - _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more_used = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), surplus.alias("value"))
    more_used = more_used.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _distances(cells.select("lang", "source", "term", "share"), groups.drop("shards"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
    return pairs.unionByName(more_used)


#: The same table in DuckDB's SQL, with the default limits.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS lang_count FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sizes AS (
  SELECT lang, count(*) AS v, sum(lang_count) AS lang_total FROM kept GROUP BY lang
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), cells AS (
  SELECT g.lang, g.source, k.term, k.lang_count, coalesce(n, 0) AS n
  FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) w USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n,
         1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p,
         1 + (1000000000::HUGEINT * (lang_count + 5)) // (lang_total + 5 * v)::HUGEINT AS q
  FROM cells JOIN sizes USING (lang)
), ranked AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 50
"""
