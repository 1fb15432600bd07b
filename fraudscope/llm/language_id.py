"""Language identification by cross-parsing: how few phrases of a language's own text spell a text.

For each language a suffix automaton of labelled sample text recognises every string that occurs in
the sample. A text is read greedily: a phrase runs as long as the automaton knows it, then the next
one starts. Text of the same language needs fewer, longer phrases. The automata are tables, so a
task steps through thousands of text segments at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.text_batches import kept_by_worker, text_chunks, texts_of

#: Texts are read in segments of so many bytes, each starting a phrase of its own.
SEGMENT = 512
UNKNOWN_LANGUAGE = "und"
_NEW_PHRASE = 1 << 30


def _folded_bytes() -> np.ndarray:
    """ASCII letters in lower case, other ASCII characters as a space, further bytes unchanged."""
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = ord(" ")
    for letter in range(ord("a"), ord("z") + 1):
        fold[letter] = fold[letter - 32] = letter
    return fold


FOLD = _folded_bytes()


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows every substring of ``text``; state 0 starts."""
    steps, link, length = [{}], [-1], [0]
    last = 0
    for byte in text:
        state = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and byte not in steps[p]:
            steps[p][byte] = state
            p = link[p]
        if p != -1:
            q = steps[p][byte]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p != -1 and steps[p].get(byte) == q:
                    steps[p][byte] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return steps


class PhraseCounter:
    """Counts the phrases of segments of text against one language's sample."""

    def __init__(self, sample: bytes):
        folded = FOLD[np.frombuffer(sample, np.uint8)]
        known = np.unique(folded)
        self.column = np.zeros(256, np.int32)  # 0: a byte the sample lacks, 1: no text
        self.column[known] = np.arange(len(known)) + 2
        self.column = self.column[FOLD]
        steps = suffix_automaton(folded.tobytes())
        width = len(known) + 2
        table = np.full((len(steps), width), -1, np.int32)
        for state, own in enumerate(steps):
            for byte, target in own.items():
                table[state, self.column[byte]] = target * width
        restart = np.where(table[0] < 0, 0, table[0]) + _NEW_PHRASE
        table = np.where(table < 0, restart, table)
        table[:, 1] = 0
        self.table = table.ravel()

    def count(self, segments: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Phrases per segment: ``segments`` has a column each, ``text`` says where bytes are text."""
        state = np.zeros(segments.shape[1], np.int32)
        phrases = np.ones(segments.shape[1], np.int32)
        for row in np.where(text, self.column[segments], 1):
            state += row
            state = self.table[state]
            phrases += state >> 30
            state &= _NEW_PHRASE - 1
        return phrases


def _phrase_counters(samples: tuple[bytes, ...]) -> list[PhraseCounter]:
    return [PhraseCounter(s) for s in samples]


def language_samples(labelled: DataFrame, size: int = 24_000, texts: int = 100) -> dict[str, bytes]:
    """About ``size`` bytes of text for each value of ``lang``: the bounded sample that is learned.

    Of each language, ``texts`` different texts are taken in the order of their hashes and share
    the bytes evenly. Rows without text or language are left out.
    """
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    order = F.xxhash64("text")
    found = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.count_distinct(order).alias("texts")).collect()}
    if not found:
        return {}
    scale = 1_000_000
    share = F.create_map(*(F.lit(x) for lang, n in found.items() for x in (lang, min(scale, 4 * texts * scale // n + 1))))
    part = F.substring("text", 1, size // 20)
    few = labelled.filter(F.pmod(order, F.lit(scale)) < share[F.col("lang")]).groupBy("lang", order.alias("hash")).agg(F.min(part).alias("part"))
    samples: dict[str, bytes] = {lang: b"" for lang in sorted(found)}
    rows = few.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct("hash", "part"))), 1, texts).alias("parts"))
    for lang, parts in rows.collect():
        own = size // min(len(parts), texts)
        samples[lang] = b"\n".join(p["part"].encode()[: max(own, 200)] for p in parts)[:size]
    return {lang: sample for lang, sample in samples.items() if sample}


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any of that name.

    ``lang_pred`` is the language whose sample spells the whole text with the fewest phrases, each
    weighed by the sample's size; ties go to the name that sorts first. ``score`` (0 to 1) says how
    many fewer than the next language. Texts that are null or have no letter are ``und`` with score
    0, as are all texts when nothing was learned.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    languages = list(samples)
    texts_learned = tuple(samples.values())

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = kept_by_worker(_phrase_counters, texts_learned)
        weights = np.log2([[len(s) + 2] for s in texts_learned])
        for chunk in text_chunks(batches, size=4 << 20):
            texts = texts_of(chunk)
            lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
            parts = np.maximum(1, -(-lengths // SEGMENT))
            first = np.cumsum(parts) - parts
            place = np.arange(len(data)) + np.repeat(first * SEGMENT - (np.cumsum(lengths) - lengths), lengths)
            segments, is_text = np.zeros(parts.sum() * SEGMENT, np.uint8), np.zeros(parts.sum() * SEGMENT, bool)
            segments[place], is_text[place] = data, True
            segments, is_text = (np.ascontiguousarray(x.reshape(-1, SEGMENT).T) for x in (segments, is_text))
            best = [UNKNOWN_LANGUAGE] * chunk.num_rows
            score = np.zeros(chunk.num_rows)
            if counters:
                phrases = np.array([np.add.reduceat(c.count(segments, is_text), first) for c in counters]) * weights
                order = np.argsort(phrases, axis=0, kind="stable")
                letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                best = [languages[k] if known else UNKNOWN_LANGUAGE for k, known in zip(order[0], letters)]
                ranked = np.take_along_axis(phrases, order, axis=0)
                margin = 1 - ranked[0] / ranked[1] if len(counters) > 1 else np.ones(chunk.num_rows)
                score = np.where(letters, margin, 0.0)
            columns = [chunk.column(c) for c in kept] + [pa.array(best, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    source = docs.select(*kept)
    schema = source.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return source.mapInArrow(identify, schema)
