"""Near-duplicate documents: a Jaccard join of their word shingles by chosen paths.

1. Each text becomes a set of shingles (runs of five words) and a signature of the set. A place of
   two signatures agrees as often as the sets overlap. Equal texts are joined first, as one class.
2. Runs split the classes by the values at sampled places of the signature. Every two classes of a
   bucket are compared, in parts if it is large. Pairs that look alike form candidate groups. Runs are repeated until a pair at the threshold is met by chance of
   the target recall at least.
3. The texts of each candidate group are compared exactly, in blocks, so that a large group neither
   fills a task nor writes out all its pairs: tasks return links per document and a spanning tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.components import connected_components
from fraudscope.llm.storage import stored
from fraudscope.llm.text_batches import hash_strings, keep_words, split_words, text_chunks, texts_of, window_hashes

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…–—"
#: Places in a signature, and how many of them a bucket's classes share.
PLACES, SHARED = 128, 3
#: Classes in a part of a large bucket, and documents in a block of the exact comparison.
PART, BLOCK = 2000, 200
#: How far below the threshold a signature's estimate may lie: more than four standard errors.
MARGIN = 0.16


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with the texts' bounds, and all shingles with the texts' bounds.

    Words are compared in lower case and without outer punctuation. A text of fewer than ``size``
    words has one shingle, all of it.
    """
    codes, bounds, vocabulary = split_words(texts)
    bare = pc.utf8_lower(pc.utf8_trim(vocabulary, PUNCTUATION))
    codes, bounds = keep_words(codes, bounds, pc.not_equal(bare, "").to_numpy(zero_copy_only=False)[codes])
    words = hash_strings(bare)[codes]
    hashes, owner, _ = window_hashes(words, bounds, size)
    lengths = np.diff(bounds)
    for short in range(1, size):
        if (lengths == short).any():
            own = window_hashes(*keep_words(words, bounds, np.repeat(lengths == short, lengths)), short)
            hashes, owner = np.concatenate((hashes, own[0])), np.concatenate((owner, own[1]))
    if len(owner) and (np.diff(owner) < 0).any():
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return words, bounds, hashes, np.searchsorted(owner, np.arange(len(lengths) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each text's shingles under 128 hash functions; no text may be empty."""
    odd = np.random.default_rng(7).integers(1, 1 << 63, PLACES, dtype=np.uint64) | np.uint64(1)
    return np.stack([np.minimum.reduceat(hashes * factor, bounds[:-1]) >> np.uint64(32) for factor in odd], axis=1).astype("<u4")


def _signed(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=1 << 20):
            words, word_bounds, hashes, bounds = shingles(texts_of(chunk), size)
            full = np.flatnonzero(np.diff(bounds))
            empty = np.diff(bounds) == 0
            keys = b"".join(xxhash.xxh3_128_digest(words[a:b]) for a, b in zip(word_bounds[:-1], word_bounds[1:]))
            high, low = np.frombuffer(keys, "<i8").reshape(-1, 2).T
            rows: list[bytes | None] = [None] * chunk.num_rows
            for k, signature in zip(full, signatures(hashes, np.append(bounds[full], bounds[-1])) if len(full) else []):
                rows[k] = signature.tobytes()
            columns = [chunk.column("doc_id"), pa.array(high.copy(), mask=empty), pa.array(low.copy(), mask=empty), pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "high", "low", "signature"])

    return docs.mapInArrow(sign, "doc_id long, high long, low long, signature binary")


def _paths(classes: DataFrame, runs: int) -> DataFrame:
    """For each run, the bucket (``path``) a class falls into."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        places = [random.choice(PLACES, SHARED, replace=False) for _ in range(runs)]
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u4").reshape(-1, PLACES).astype(np.uint64)
            for run, own in enumerate(places):
                path = np.full(len(table), run + 1, np.uint64)
                for place in own:
                    path = (path ^ table[:, place]) * np.uint64(0x9E3779B97F4A7C15)
                    path ^= path >> np.uint64(32)
                yield pa.RecordBatch.from_arrays([batch.column("first"), pa.array(path.view(np.int64))], ["first", "path"])

    return classes.select("first", "signature").mapInArrow(split, "first long, path long")


def _bounded_buckets(paths: DataFrame) -> DataFrame:
    """``bucket`` and ``first``: every two classes with the same path meet in a bucket of about two parts at most.

    A large path is dealt into parts, and each two of its parts make a bucket.
    """
    sizes = stored(paths.groupBy("path").agg(F.ceil(F.count("*") / PART).alias("parts"), F.count("*").alias("members")).filter("members > 1"), "bucket-sizes")
    rows = paths.join(sizes, "path").withColumn("part", F.pmod(F.xxhash64("first", "path"), "parts"))
    # A bucket of two parts compares each of them too, so a part needs none of its own.
    other = F.when(F.col("parts") == 1, F.array(F.col("part"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part")))
    rows = rows.withColumn("other", F.explode(other))
    return rows.select(F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"), "first")


def _alike_in_buckets(buckets: DataFrame, classes: DataFrame, alike: float) -> DataFrame:
    """Links (a, b) that join the members of each bucket whose signatures agree in ``alike`` places."""

    def links(first: np.ndarray, bucket: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
        root = np.arange(len(first))
        step, left = 1, np.flatnonzero(bucket[:-1] == bucket[1:])
        while len(left):
            apart = left[root[left] != root[left + step]]
            for k in range(0, len(apart), 20_000):
                part = apart[k : k + 20_000]
                near = part[(table[part] == table[part + step]).mean(axis=1) >= alike]
                for i in near.tolist():
                    a, b = i, i + step
                    while root[a] != a:
                        a = root[a]
                    while root[b] != b:
                        b = root[b]
                    if a != b:
                        root[max(a, b)] = min(a, b)
                        yield int(first[i]), int(first[i + step])
            while (root[root] != root).any():
                root = root[root]
            step += 1
            left = left[left + step < len(first)]
            left = left[bucket[left] == bucket[left + step]]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            if batch is not None:
                waiting.append(batch)
            rows = pa.Table.from_batches(waiting) if waiting else None
            if rows is None:
                continue
            bucket = rows["bucket"].to_numpy()
            end = len(bucket) if batch is None else int(np.searchsorted(bucket, bucket[-1]))  # the last one may go on
            if end:
                table = np.frombuffer(b"".join(rows["signature"].slice(0, end).to_pylist()), "<u4").reshape(-1, PLACES)
                pairs = np.array(list(links(rows["first"].to_numpy()[:end], bucket[:end], table)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])
                waiting = rows.slice(end).to_batches()

    members = buckets.join(classes.select("first", "signature"), "first")
    return members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of every two of the sets of hashes."""
    sizes = np.array([len(s) for s in sets], float)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = np.bincount(column) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def _exact_links(docs: DataFrame, groups: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per class and pair of blocks: ``links`` (linked documents) and ``tied`` (a class in its tree)."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            _, _, hashes, bounds = shingles(texts_of(chunk), size)
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in ("first", "component", "copies", "blocks")), pa.array(own, pa.binary())], ["first", "component", "copies", "blocks", "shingles"])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.unique(rows["first"].to_numpy(), return_index=True)[1]))
        first, block, copies = (rows[c].to_numpy() for c in ("first", "block", "copies"))
        near = overlaps([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]) >= similarity
        np.fill_diagonal(near, False)
        if rows["block_a"][0] != rows["block_b"][0]:
            near &= block[:, None] != block[None, :]  # the others are compared in their own block
        tied = np.arange(len(first))
        while True:
            lower = np.minimum(tied, np.where(near, tied[None, :], len(first)).min(axis=1))
            if (lower == tied).all():
                break
            tied = lower
        return pa.table({"first": first, "links": near @ copies, "tied": first[tied]})

    texts = docs.join(groups, docs["doc_id"] == groups["first"]).select("text", "first", "component", "copies", "blocks")
    found = texts.mapInArrow(sets, "first long, component long, copies long, blocks int, shingles binary")
    found = found.withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    found = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = found.withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
    return found.groupBy("component", "block_a", "block_b").applyInArrow(compare, "first long, links long, tied long")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``similarity``. ``class_id`` is the smallest id among the documents that links connect,
    ``n_links`` the number of other documents linked to this one, equal texts included. Documents
    without words, null texts among them, are linked to none. Rows without an id are left out; rows
    that repeat an id and its text count as copies of each other. Ids are otherwise expected to be
    unique: of several texts with one id, one is compared. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    signed = stored(_signed(docs, size), "signatures")
    copies = signed.filter("high IS NOT NULL").groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(copies, "equal-texts")
    firsts = signed.join(classes.select(F.col("first").alias("doc_id"), "high", "low"), ["doc_id", "high", "low"])
    distinct = stored(firsts.select(F.col("doc_id").alias("first"), "signature").dropDuplicates(["first"]), "distinct-signatures")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity**SHARED))
    likely = connected_components(_alike_in_buckets(_bounded_buckets(_paths(distinct, runs)), distinct, similarity - MARGIN))
    likely = likely.withColumnRenamed("node", "first")
    blocks = likely.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    groups = likely.join(blocks, "component").join(classes.select("first", "copies"), "first").dropDuplicates(["first"])
    exact = stored(_exact_links(docs, groups, size, similarity), "exact-links")
    links = exact.groupBy("first").agg(F.sum("links").alias("links"))
    joined = connected_components(exact.select(F.col("first").alias("a"), F.col("tied").alias("b")))
    joined = joined.withColumnRenamed("node", "first")
    described = classes.join(links, "first", "left").join(joined, "first", "left")
    described = described.select(
        "high", "low", F.coalesce("component", "first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    documents = signed.select("doc_id", "high", "low").join(stored(described, "classes"), ["high", "low"], "left")
    return documents.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
