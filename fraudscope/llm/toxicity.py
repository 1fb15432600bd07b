"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over the words that tell toxic from other examples apart.
The examples' weights lie in an inverted index, in blocks; the largest weight of each word in each
block bounds the similarity that the block can hold, so blocks that can't reach a document's nearest
examples so far are skipped and the result stays exact. Neighbours vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.storage import stored
from fraudscope.llm.text_batches import hash_strings, split_words, text_chunks, texts_of

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…–—"
BLOCK = 64
#: Standard errors by which a word's frequency must differ between the classes, and words kept anyway.
CLEAR_DIFFERENCE, FEWEST_WORDS = 5.0, 10


@dataclass
class ExampleIndex:
    """Labelled examples: ``weights`` has a row per word of ``words`` and a column per example."""

    words: np.ndarray  # sorted hashes
    rarity: np.ndarray
    weights: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    prior: float  # share of toxic rows among all labelled ones
    blank: float  # the same among those that have none of the words

    def __post_init__(self):
        starts = np.arange(0, self.weights.shape[1], BLOCK)
        self.largest = np.maximum.reduceat(self.weights, starts, axis=1) if len(starts) else self.weights


def word_counts(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """How often each text has each of the sorted word hashes, as a dense table."""
    codes, bounds, vocabulary = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(pc.utf8_trim(vocabulary, PUNCTUATION)))
    place = np.searchsorted(words, hashes)
    place = np.where(words[np.minimum(place, len(words) - 1)] == hashes, place, -1)[codes]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cells = text[place >= 0] * len(words) + place[place >= 0]
    return np.bincount(cells, minlength=(len(bounds) - 1) * len(words)).reshape(-1, len(words))


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; texts without any of the words stay zero."""
    weights = np.log1p(counts) * rarity
    length = np.linalg.norm(weights, axis=1, keepdims=True)
    return weights / np.where(length > 0, length, 1)


def nearest_examples(index: ExampleIndex, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Similarities and numbers of each query's most similar examples (number -1: none is similar)."""
    near = np.zeros((len(queries), count))
    example = np.full((len(queries), count), -1)
    bounds = queries @ index.largest
    for block in np.argsort(-bounds.sum(axis=0), kind="stable"):
        open_ = np.flatnonzero(bounds[:, block] > near[:, -1])
        if not len(open_):
            continue
        first = block * BLOCK
        scores = queries[open_] @ index.weights[:, first : first + BLOCK]
        both = np.concatenate((near[open_], scores), axis=1)
        numbers = np.concatenate((example[open_], np.broadcast_to(first + np.arange(scores.shape[1]), scores.shape)), axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :count]
        near[open_] = np.take_along_axis(both, order, axis=1)
        example[open_] = np.take_along_axis(numbers, order, axis=1)
    example[near <= 0] = -1
    return near, example


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = 4000, words: int = 400) -> ExampleIndex:
    """Index a bounded sample of the labelled documents: about ``examples``, half of them toxic.

    ``labels`` has doc_id and toxic (0 or 1; null labels are left out). The sample follows the
    hashes of the ids. The ``words`` whose document frequencies differ most between the classes,
    measured in standard errors, make up the vectors.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    total = sum(sizes.values())
    if not total:
        empty = np.zeros(0)
        return ExampleIndex(np.zeros(1, np.uint64), np.zeros(1), np.zeros((1, 0)), empty, empty.astype(np.int64), 0.0, 0.0)
    share = F.when(F.col("toxic") == 1, examples / 2 / sizes.get(1, 1)).otherwise(examples / 2 / sizes.get(0, 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-sample")

    def distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            codes, bounds, vocabulary = split_words(texts_of(chunk))
            hashes = hash_strings(pc.utf8_lower(pc.utf8_trim(vocabulary, PUNCTUATION)))[codes]
            own = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            toxic = np.repeat(chunk.column("toxic").to_numpy(), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64)), pa.array(toxic)], ["word", "toxic"])

    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = classes.get(1, 0), classes.get(0, 0)
    found = sample.mapInArrow(distinct_words, "word long, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    bad, good = max(bad, 1), max(good, 1)
    rate = (F.col("all") + 1) / (bad + good + 2)
    errors = (F.col("bad") / bad - (F.col("all") - F.col("bad")) / good) / F.sqrt(rate * (1 - rate) * (1 / bad + 1 / good))
    best = found.select("word", "all", F.abs(errors).alias("errors")).orderBy(F.desc("errors"), "word").limit(words).toPandas()
    best = best[(best["errors"] >= CLEAR_DIFFERENCE) | (best.index < FEWEST_WORDS)]
    hashes = best["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, rarity = hashes[order], np.log((bad + good + 1) / (best["all"].to_numpy(float)[order] + 0.5))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            rows = [x.tobytes() for x in weigh(word_counts(texts_of(chunk), hashes), rarity).astype("<f4")]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("toxic"), pa.array(rows, pa.binary())], ["doc_id", "toxic", "vector"])

    rows = sample.mapInArrow(vectors, "doc_id long, toxic int, vector binary").toPandas()
    table = np.frombuffer(b"".join(rows["vector"]), "<f4").reshape(-1, len(hashes)).astype(float)
    alike = np.lexsort((rows["doc_id"].to_numpy(), table.argmax(axis=1)))  # similar examples share blocks
    rows, table = rows.iloc[alike], table[alike]
    toxic, prior = rows["toxic"].to_numpy(float), sizes.get(1, 0) / total
    none = table.sum(axis=1) == 0
    blank_bad, blank_good = prior * (none & (toxic == 1)).sum() / bad, (1 - prior) * ((none & (toxic == 0)).sum() + 1) / good
    return ExampleIndex(hashes, rarity, table.T.copy(), toxic, rows["doc_id"].to_numpy(np.int64), prior, blank_bad / (blank_bad + blank_good))


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 15) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, toxic likelier the higher) and ``evidence`` of every document.

    ``evidence`` lists the ids of its nearest examples, nearest first. Votes weigh as the square of
    the similarity, corrected for the share of toxic rows among all labelled ones. Documents that
    resemble no example, among them null and empty texts, score the toxic share of the labelled ones
    without any telling word. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the sample's size

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        prior = min(max(known.prior, 1e-3), 1 - 1e-3)
        sampled = min(max(float(known.toxic.mean()) if len(known.toxic) else prior, 1e-3), 1 - 1e-3)
        for chunk in text_chunks(batches, size=4 << 20):
            if not len(known.ids):
                scores, evidence = np.full(chunk.num_rows, known.prior), [[]] * chunk.num_rows
            else:
                near, example = nearest_examples(known, weigh(word_counts(texts_of(chunk), known.words), known.rarity), neighbours)
                toxic = known.toxic[example]
                votes = near**2 * np.where(toxic == 1, prior / sampled, (1 - prior) / (1 - sampled))
                scores = ((votes * toxic).sum(axis=1) + 0.1 * known.blank) / (votes.sum(axis=1) + 0.1)
                evidence = [known.ids[x[x >= 0]].tolist() for x in example]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")
