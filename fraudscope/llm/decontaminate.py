"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, units and capitalised words turn into typed placeholders. Runs
of template words are hashed and joined with those of the benchmark. Hits count only if the words
behind the placeholders correspond one to one over the whole item, as they do when someone has put new
values into a question. Runs of little but placeholders would fit any list of numbers or names, so they
don't count. Plain lower-case runs are joined as well, for such lists and copies whose case was changed.
An item of a few words says little in the middle of a sentence, so it must fill sentences or lines.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.text_batches import hash_strings, keep_words, split_words, text_chunks, texts_of, window_hashes

#: Units of measure, as written after a number.
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles",
    "g", "kg", "mg", "lb", "lbs", "ounces", "pounds", "tons",
    "ml", "l", "litres", "liters", "gallons", "cups",
    "s", "ms", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "dollars", "euros", "cents", "percent", "degrees", "km/h", "mph", "m/s", "kwh", "watts", "volts",
]
#: Words that open a question: in capitals they are no names.
QUESTION_WORDS = ["what", "which", "who", "whom", "whose", "when", "where", "why", "how"]
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…–—"
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Words other than placeholders that a template run needs.
ORDINARY_WORDS = 3
#: Items with fewer words must begin and end where sentences or lines do.
EMBEDDED_WORDS = 5
#: The end of a sentence or line, and the word put there while texts are split.
SENTENCE_END, BREAK = r"([.!?:][^\pL\pN\s]*)\s|\n", "\x1e"
#: Bits of the filter that lets through the documents' runs which may occur in the benchmark.
FILTER_BITS = 24
#: Bytes of text whose runs are hashed at a time; every run takes many times the bytes of its first word.
HASHED_BYTES = 2 << 20


def _templates(words: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each distinct word without outer punctuation, in lower case, and as a template word."""
    bare = pc.utf8_trim(words, PUNCTUATION)
    lower = pc.utf8_lower(bare)
    number = pc.match_substring_regex(bare, r"^[0-9][0-9.,:/]*$")
    unit = pc.is_in(lower, pa.array(UNITS, lower.type))
    name = pc.and_not(pc.match_substring_regex(bare, r"^\p{Lu}"), pc.is_in(lower, pa.array(QUESTION_WORDS, lower.type)))
    cases = pc.make_struct(number, unit, name)
    return bare, lower, pc.case_when(cases, *(pa.scalar(x, lower.type) for x in (NUMBER, UNIT, NAME)), lower)


def _windows(rows: DataFrame, lengths: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """Hashed runs of words of ``rows`` (id, text), with the words behind placeholders.

    ``wanted`` is a filter over the hashes' low bits. Without it the rows are benchmark items: they
    have all runs of the greatest length, or if they are shorter, one run of all their words.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=HASHED_BYTES):
            texts = texts_of(chunk)
            if min(lengths) < EMBEDDED_WORDS:
                texts = pc.replace_substring_regex(texts, SENTENCE_END, rf"\1 {BREAK} ")
            codes, bounds, vocabulary = split_words(texts)
            bare, lower, template = _templates(vocabulary)
            ends = pc.equal(vocabulary, BREAK).to_numpy(zero_copy_only=False)
            full = pc.not_equal(bare, "").to_numpy(zero_copy_only=False) & ~ends
            kept_before = np.concatenate(([0], np.cumsum(full[codes])))
            edges = np.zeros(kept_before[-1] + 1, bool)
            edges[kept_before[np.flatnonzero(ends[codes])]] = edges[kept_before[bounds]] = True
            codes, bounds = keep_words(codes, bounds, full[codes])
            slot = pc.not_equal(lower, template).to_numpy(zero_copy_only=False)[codes]
            ordinary = np.concatenate(([0], np.cumsum(~slot)))
            forms = ((hash_strings(template)[codes], False), (hash_strings(lower)[codes], True))
            for length, (words, exact) in itertools.product(lengths, forms):
                hashes, texts, positions = window_hashes(words, bounds, length)
                if exact:
                    hashes = ~hashes
                if wanted is None:
                    found = np.flatnonzero((length == max(lengths)) | (np.diff(bounds)[texts] == length))
                else:
                    low = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                    found = np.flatnonzero(wanted[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                if length < EMBEDDED_WORDS:
                    starts = (bounds[texts] + positions)[found]
                    found = found[edges[starts] & edges[starts + length]]
                hashes, texts, positions = hashes[found], texts[found], positions[found]
                if not exact:
                    starts = bounds[texts] + positions
                    found = np.flatnonzero(ordinary[starts + length] - ordinary[starts] >= ORDINARY_WORDS)
                    hashes, texts, positions = hashes[found], texts[found], positions[found]
                slots = [[]] * len(hashes)
                if not exact:
                    starts = (bounds[texts] + positions).tolist()
                    slots = [bare.take(pa.array(codes[a : a + length][slot[a : a + length]])).to_pylist() for a in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.column("id").take(pa.array(texts)),
                        pa.array(positions, pa.int64()),
                        pa.array(np.full(len(hashes), length)),
                        pa.array(hashes.view(np.int64)),
                        pa.array(slots, pa.list_(pa.string())),
                        pa.array(np.full(len(hashes), exact)),
                    ],
                    ["id", "position", "length", "run", "slots", "exact"],
                )

    return rows.mapInArrow(hashed, "id long, position long, length long, run long, slots array<string>, exact boolean")


def _filter_of(runs: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit per low part of the benchmark's hashes, 2 MB however many there are, and the runs' lengths."""
    low = f"(run & {(1 << FILTER_BITS) - 1})"
    bits = runs.groupBy("length", F.expr(f"{low} >> 3").alias("byte")).agg(F.expr(f"bit_or(1 << CAST({low} & 7 AS INT))").alias("bits"))
    found = bits.toPandas()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    np.bitwise_or.at(out, found["byte"].to_numpy(np.int64), found["bits"].to_numpy(np.uint8))
    return out, sorted(found["length"].unique().tolist())


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10, min_coverage: float = 0.2) -> DataFrame:
    """A row per document and benchmark item it holds: ``doc_id``, ``item_id``, ``matched_runs``,
    ``coverage`` (share of the item's runs found) and ``verbatim`` (false if values were changed).

    A run is ``size`` words; a hit needs ``min_coverage`` of the item's runs. An item with fewer words
    is one run, found wherever all its words stand in a row, or if they are fewer than ``EMBEDDED_WORDS``,
    where they fill whole sentences or lines. Null and empty texts match nothing.
    Rows that share an id count as one document or item. Other columns are not read.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").filter("text IS NOT NULL").distinct()
    runs = _windows(items, list(range(1, size + 1)))
    wanted, lengths = _filter_of(runs)
    runs = runs.select(F.col("id").alias("item_id"), F.col("position").alias("at"), "run", F.col("slots").alias("own"), "exact")
    totals = runs.filter("exact").groupBy("item_id").agg(F.count_distinct("at").alias("runs"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    hits = _windows(rows, lengths, wanted).drop("exact", "length").join(runs, "run")
    # Runs that keep the item's order lie at one distance from it: these are one copy, and must agree.
    copies = hits.groupBy("id", "item_id", (F.col("position") - F.col("at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("own", "slots")))).alias("pairs"),
        F.collect_set(F.struct("at", "exact")).alias("runs"),
    )
    one_to_one = F.size("pairs") == F.least(*[F.size(F.array_distinct(f"pairs.{side}")) for side in ("own", "slots")])
    found = (
        copies.select(F.col("id").alias("doc_id"), "item_id", one_to_one.alias("agree"), F.explode("runs").alias("run"))
        .where("agree OR run.exact")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("run.at").alias("matched_runs"), F.count_distinct(F.when(F.col("run.exact"), F.col("run.at"))).alias("plain"))
    )
    scored = found.join(totals, "item_id").withColumn("coverage", F.col("matched_runs") / F.col("runs"))
    return scored.filter(F.col("coverage") >= min_coverage).select(
        "doc_id", "item_id", "matched_runs", "coverage", (F.col("plain") == F.col("matched_runs")).alias("verbatim")
    )
