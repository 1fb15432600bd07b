"""Documents as flat files of token ids, for training jobs that map them into memory.

A shard is three files: ``.tokens`` (all ids, unsigned 16-bit if the vocabulary fits, else 32-bit),
``.offsets`` (64-bit start of each document in the shard, and the end of the last) and ``.docs``
(64-bit document ids; the smallest integer stands for null). Shards follow the documents' order.
A manifest names the shards that belong to the data; a shard's first token in the whole corpus is
the sum of the tokens of the shards before it. A task that runs again writes files of its own and
only the successful run's row reaches the manifest, so lost executors leave no wrong data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.text_batches import text_chunks, texts_of
from fraudscope.llm.token_ids import ENCODE_BYTES, default_tokenizer, word_encoder
from fraudscope.session import join_path

NULL_ID = np.iinfo(np.int64).min
MANIFEST = "shard int, stem string, id_bytes int, documents long, tokens long"
#: Tokens that a reading task hands on at a time.
READ_TOKENS = 1 << 20


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; paths without a scheme are local ones."""
    if folder.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int = 1,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write ``docs`` to ``folder`` in ascending id order, each text closed by ``end_id``.

    A null or empty text is its ``end_id`` alone. Null ids come first; rows that share an id are
    ordered by text. An empty table gives a manifest without shards. Other columns are not read.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        width = "<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4"
        shard, tokens, documents = TaskContext.get().partitionId(), 0, 0
        store, root = _filesystem(folder)
        stem = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        files = None
        for chunk in text_chunks(batches, size=ENCODE_BYTES):
            if files is None:
                files = [store.open_output_stream(f"{root}/{stem}.{kind}", compression=None) for kind in ("tokens", "offsets", "docs")]
            ids, bounds = encoder.encode(texts_of(chunk), end_id)
            files[0].write(ids.astype(width).tobytes())
            files[1].write((bounds[:-1] + tokens).astype("<i8").tobytes())
            files[2].write(chunk.column("doc_id").fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
            tokens, documents = tokens + len(ids), documents + chunk.num_rows
        if files is not None:
            files[1].write(np.array([tokens], "<i8").tobytes())
            for f in files:
                f.close()
            row = {"shard": shard, "stem": stem, "id_bytes": int(width[-1]), "documents": documents, "tokens": tokens}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("stem", pa.string()), ("id_bytes", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(join_path(folder, "manifest"))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its id, its first token's place in the corpus, and its ids.

    ``token_ids`` are little-endian unsigned 32-bit integers. Each shard is read by one task, which
    maps the files into memory and hands on about a million ids at a time.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            stem = f"{root}/{shard['stem']}"
            offsets = _mapped(store, f"{stem}.offsets", "<i8")
            docs = _mapped(store, f"{stem}.docs", "<i8")
            if not shard["tokens"]:
                ids = np.empty(0, "<u4")
            else:
                ids = _mapped(store, f"{stem}.tokens", f"<u{shard['id_bytes']}")
            first = 0
            while first < len(docs):
                stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_TOKENS, side="right")) - 1)
                part = np.ascontiguousarray(ids[offsets[first] : offsets[stop]], "<u4")
                bounds = (offsets[first : stop + 1] - offsets[first]) * 4
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - first, [None, pa.py_buffer(bounds.astype("<i8").tobytes()), pa.py_buffer(part)])
                own = np.array(docs[first:stop])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, mask=own == NULL_ID),
                        pa.array(shard["first_token"] + np.array(offsets[first:stop])),
                        pa.array(np.diff(offsets[first : stop + 1])),
                        column.cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )
                first = stop

    manifest = spark.read.schema(MANIFEST).parquet(join_path(folder, "manifest"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
