"""Token counts of documents kept up to date while the documents are edited.

A document is cut at white space into leaves of a few hundred characters. A segment tree keeps the
characters and tokens below each node. An edit finds its place by the characters, encodes only the
leaves that it touches (and the one before, if a word now runs across their border), and corrects
the sums on the way to the root. The leaves' sizes are columns, so later edits start from them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.text_batches import text_chunks, texts_of
from fraudscope.llm.token_ids import default_tokenizer, word_encoder

LEAF_CHARS = 400
#: Bytes of text handled at a time; leaves and edits are Python objects and take several times that.
CHUNK = 2 << 20
#: White space at which every tokenizer of this kind splits.
SPACE = re.compile(r"[ \t-\r]")


def leaf_texts(text: str) -> list[str]:
    """Cut before white space, at the first chance after ``LEAF_CHARS`` characters each."""
    leaves, start = [], 0
    while found := SPACE.search(text, start + LEAF_CHARS):
        leaves.append(text[start : found.start()])
        start = found.start()
    return [*leaves, text[start:]]


class TokenTree:
    """Characters and tokens of a document's leaves, summed up to the root (node 1)."""

    def __init__(self, leaves: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count, self.encoded_chars = count, 0
        self._build(leaves, tokens)

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = leaves
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        empty = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(x) for x in leaves] + empty
        self.tokens = [0] * self.width + list(tokens) + empty
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position in it."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.width, position

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, start: int, stop: int, new: str) -> None:
        """Replace the characters from ``start`` to ``stop`` (clipped to the text) with ``new``."""
        start = min(max(start, 0), self.chars[1])
        stop = min(max(stop, start), self.chars[1])
        first, before = self._find(start)
        last, after = self._find(stop)
        text = self.leaves[first][:before] + new + self.leaves[last][after:]
        while first and not SPACE.match(text):
            first -= 1
            text = self.leaves[first] + text
        self.encoded_chars += len(text)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, text, self.count(text))
        if len(text) > 8 * LEAF_CHARS:
            fresh = leaf_texts(text)
            tokens = self.tokens[self.width : self.width + len(self.leaves)]
            tokens[first : first + 1] = [self.count(x) for x in fresh]
            self._build(self.leaves[:first] + fresh + self.leaves[first + 1 :], tokens)


def with_token_leaves(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``leaf_chars`` and ``leaf_tokens``: the sizes of each text's leaves, in order.

    A null text counts as an empty one: a single leaf of no characters and tokens. Columns of these
    names are replaced, all others kept.
    """
    path = tokenizer or default_tokenizer()
    kept = [c for c in docs.columns if c not in ("leaf_chars", "leaf_tokens")]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for chunk in text_chunks(batches, size=CHUNK):
            leaves = [leaf_texts(t) for t in texts_of(chunk).to_pylist()]
            flat = pa.array([x for own in leaves for x in own], pa.large_string())
            words, bounds = encoder.word_counts(flat)
            sums = pa.array([0, *words.cumsum()], pa.int64()).take(pa.array(bounds))
            tokens = pc.subtract(sums.slice(1), sums.slice(0, len(sums) - 1)).cast(pa.int32())
            ends = [0]
            for own in leaves:
                ends.append(ends[-1] + len(own))
            sizes = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x) for x in (pc.utf8_length(flat).cast(pa.int32()), tokens)]
            yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in kept), *sizes], [*kept, "leaf_chars", "leaf_tokens"])

    source = docs.select(*kept)
    schema = source.withColumns({c: F.array().cast("array<int>") for c in ("leaf_chars", "leaf_tokens")}).schema
    return source.mapInArrow(count, schema)


def apply_edits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to documents that carry their leaves; return the new state.

    ``edits`` is an array of (start, stop, text) in the order they were made; positions count the
    characters of the text as it is then, and are clipped to it. Null edits, null fields of an edit
    (no text, position 0) and an empty array change nothing or only what they say. The result has
    ``doc_id``, the new ``text`` and leaves, ``tokens_before``, ``tokens_after`` and
    ``encoded_chars``, the characters that were encoded again. Other columns are not read.
    """
    path = tokenizer or default_tokenizer()

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for chunk in text_chunks(batches, size=CHUNK):
            rows = []
            for row in chunk.to_pylist():
                text, leaves, start = row["text"] or "", [], 0
                for chars in row["leaf_chars"]:
                    leaves.append(text[start : start + chars])
                    start += chars
                tree = TokenTree(leaves, row["leaf_tokens"], encoder.count)
                before = tree.tokens[1]
                for edit in row["edits"] or []:
                    if edit is not None:
                        start = edit["start"] or 0
                        tree.edit(start, start if edit["stop"] is None else edit["stop"], edit["text"] or "")
                rows.append(
                    {
                        "doc_id": row["doc_id"],
                        "text": "".join(tree.leaves),
                        "leaf_chars": [len(x) for x in tree.leaves],
                        "leaf_tokens": tree.tokens[tree.width : tree.width + len(tree.leaves)],
                        "tokens_before": before,
                        "tokens_after": tree.tokens[1],
                        "encoded_chars": tree.encoded_chars,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    return docs.select("doc_id", "text", "leaf_chars", "leaf_tokens", "edits").mapInArrow(
        edited,
        "doc_id long, text string, leaf_chars array<int>, leaf_tokens array<int>, tokens_before long, tokens_after long, encoded_chars long",
    )


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("leaf_chars", pa.list_(pa.int32())),
        ("leaf_tokens", pa.list_(pa.int32())),
        ("tokens_before", pa.int64()),
        ("tokens_after", pa.int64()),
        ("encoded_chars", pa.int64()),
    ]
)
