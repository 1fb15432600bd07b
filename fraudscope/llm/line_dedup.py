"""Drop lines that many documents share, such as menus, licences and footers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudscope.llm.storage import free_name
from fraudscope.llm.text_batches import text_chunks

#: What is stripped from both ends of a line before it is compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: A line's documents are joined in so many slices, as one line may stand in a third of them.
SLICES = 16


def _key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the line without outer white space and with A-Z in lower case."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_keys(docs: DataFrame, min_chars: int, id_column: str) -> DataFrame:
    """Each document's distinct line keys, as two 64-bit halves."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = chunk.column("text").cast(pa.binary()).to_pylist()
            keys = [{_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None} for text in texts]
            halves = np.frombuffer(b"".join(k for own in keys for k in own), "<i8").reshape(-1, 2)
            rows = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
            ids = chunk.column("doc_id").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["doc_id", "high", "low"])

    return docs.select(F.col(id_column).alias("doc_id"), "text").mapInArrow(explode, "doc_id long, high long, low long")


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and columns ``n_lines`` and ``n_dropped``.

    Texts are split at line feeds. A line whose key (outer white space stripped, A-Z lower-cased)
    has at least ``min_chars`` characters and occurs in at least ``min_documents`` documents is
    dropped wherever it occurs; the others stay as they are, in their order. A null or empty text is
    one empty line and comes back empty. Rows that share an id, null included, count as one
    document. Other columns are kept, except that ``n_lines`` and ``n_dropped`` are replaced.
    """
    keys = _line_keys(docs, min_chars, id_column)
    counted = keys.groupBy("high", "low").agg(F.count_distinct(F.struct("doc_id")).alias("documents"))
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
    shared = counted.filter(F.col("documents") >= min_documents).select("high", "low", every_slice)
    drops = (
        keys.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
        .join(shared, ["high", "low", "slice"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("high", "low")).alias("keys"))
    )
    docs = docs.drop("n_lines", "n_dropped")
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    names = schema.names
    drop_from, drop_high, drop_low = (free_name(docs, name) for name in ("drop_from", "drop_high", "drop_low"))
    drops = drops.select(F.col("doc_id").alias(drop_from), F.col("keys.high").alias(drop_high), F.col("keys.low").alias(drop_low))
    joined = docs.join(drops, F.col(id_column).eqNullSafe(F.col(drop_from)), "left").drop(drop_from)

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts, n_lines, n_dropped = [], [], []
            columns = (chunk.column(c).to_pylist() for c in ("text", drop_high, drop_low))
            for text, high, low in zip(*columns):
                text = text or ""
                total = kept = text.count("\n") + 1
                if high:
                    drop = {key.tobytes() for key in np.array([high, low], "<i8").T}
                    lines = [x for x in text.encode().split(b"\n") if _key(x, min_chars) not in drop]
                    text, kept = b"\n".join(lines).decode(), len(lines)
                texts.append(text)
                n_lines.append(total)
                n_dropped.append(total - kept)
            done = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([done[n] if n in done else chunk.column(n) for n in names], names)

    return joined.mapInArrow(reassemble, schema)
