"""Arrow helpers that the text operators share inside their tasks.

Texts are handled a few megabytes at a time as flat word arrays, so that the work per word is
done by Arrow and NumPy and a task's memory does not grow with its partition.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20


@functools.lru_cache(maxsize=1)
def kept_by_worker(make: Callable, *args) -> Any:
    """``make(*args)``, kept for the next tasks of this Python worker until another operator keeps something.

    Workers serve one stage after the other, so what each operator keeps would otherwise add up.
    """
    return make(*args)


def give_back_memory() -> None:
    """Return freed memory to the system, so that it counts no longer as the worker's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    give_back_memory()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with nulls as empty texts."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: a code per word, each text's bounds, and the distinct words.

    Text ``i`` holds the codes from ``bounds[i]`` to ``bounds[i + 1]``. An empty word may occur at
    the start or end of a text.
    """
    words = pc.ascii_split_whitespace(texts)
    bounds = words.offsets.to_numpy().astype(np.int64)
    coded = words.flatten().dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), bounds - bounds[0], coded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, the same on every machine."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def keep_words(words: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words marked in ``kept``, with the texts' new bounds."""
    return words[kept], np.concatenate(([0], np.cumsum(kept)))[bounds]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and position of each run of ``size`` words inside one text."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    for j in range(size):
        hashes *= np.uint64(0x100000001B3)
        hashes += words[j : j + count]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    position = np.arange(count)
    inside = position + size <= bounds[text + 1]
    return mix(hashes[inside]), text[inside], (position - bounds[text])[inside]
