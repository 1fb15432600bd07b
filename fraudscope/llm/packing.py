"""Pack documents into token sequences of a fixed length with almost no padding.

Documents longer than a sequence are cut into full sequences; what remains of each document
waits in a pool. A bitset subset-sum over the pool's lengths finds the pieces that fill the next
sequence closest to its capacity (the minimum bin slack), and counts per length are traced back
from the bitsets. If no choice fills it, one more piece is cut to close the gap. Each partition
packs its own documents, so nothing is shuffled, and the pool holds a bounded number of tokens.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.text_batches import text_chunks, texts_of
from fraudscope.llm.token_ids import ENCODE_BYTES, default_tokenizer, word_encoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

#: Sequences' worth of tokens that the pool gathers before sequences are filled from it.
POOL_SEQUENCES = 256


def fullest_choice(lengths: list[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near to capacity as can be.

    ``lengths`` ascend and none exceeds capacity. Bit ``s`` of ``reachable`` says that some choice
    sums to ``s``. Long pieces are offered first and preferred, so short ones stay for later gaps.
    """
    mask, reachable, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in reversed(lengths):
        left, take = min(counts[length], capacity // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (take * length)) & mask
            left, take = left - take, take * 2
        if reachable >> capacity & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


class _Packer:
    """Sequences of one partition; a piece is (doc_id, start, document's ids, ids of the piece)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = {}
        self.lengths: list[int] = []
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self._write([(doc_id, start, len(ids), ids[start : start + self.capacity])])
        if full < len(ids):
            self._wait((doc_id, full, len(ids), ids[full:].copy()))

    def _wait(self, piece: tuple) -> None:
        n = len(piece[3])
        if n not in self.pool:
            self.pool[n] = []
            insort(self.lengths, n)
        self.pool[n].append(piece)
        self.waiting += n

    def _take(self, n: int) -> tuple:
        piece = self.pool[n].pop()
        if not self.pool[n]:
            del self.pool[n], self.lengths[bisect_left(self.lengths, n)]
        self.waiting -= n
        return piece

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def fill(self, keep: int) -> None:
        """Write full sequences until no more than ``keep`` tokens, or less than one sequence, wait."""
        while self.waiting > keep and self.waiting >= self.capacity:
            chosen = fullest_choice(self.lengths, {n: len(self.pool[n]) for n in self.lengths}, self.capacity)
            pieces = [self._take(n) for n, count in chosen.items() for _ in range(count)]
            gap = self.capacity - sum(len(p[3]) for p in pieces)
            if gap:
                doc_id, start, total, ids = self._take(self.lengths[-1])
                pieces.append((doc_id, start, total, ids[:gap]))
                self._wait((doc_id, start + gap, total, ids[gap:]))
            self._write(pieces)

    def finish(self) -> None:
        """Cut the last tokens, fewer than a sequence, into sequences as long as powers of two."""
        self.fill(0)
        rest = [self._take(n) for n in list(self.lengths) for _ in range(len(self.pool[n]))]
        left = sum(len(p[3]) for p in rest)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, total, ids = rest.pop()
                pieces.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    rest.append((doc_id, start + room, total, ids[room:]))
                room -= len(pieces[-1][3])
            self._write(pieces)

    def written(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 2,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers. Each id of a
    document, its closing ``end_id`` included, lies in exactly one piece. A null or empty text is
    its ``end_id`` alone; repeated rows and null ids are packed like any other; an empty table
    gives no rows. At most the last tokens of a partition lie in sequences shorter than
    ``capacity``, each as long as a power of two, so that none needs padding. Other columns
    of ``docs`` are not read.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for chunk in text_chunks(batches, size=ENCODE_BYTES):
            ids, bounds = encoder.encode(texts_of(chunk), end_id)
            for k, doc_id in enumerate(chunk.column("doc_id").to_pylist()):
                packer.add(doc_id, ids[bounds[k] : bounds[k + 1]])
            if packer.waiting > POOL_SEQUENCES * capacity:
                packer.fill(POOL_SEQUENCES * capacity // 2)
            yield packer.written()
        packer.finish()
        yield packer.written()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, SCHEMA)
