"""Approximate nearest neighbours by cross-polytope hashing, ranked by the exact inner product.

A pseudo-random rotation (three rounds of sign flips and a Hadamard transform) moves each vector;
the signed axis nearest to it is its bucket. Several rotations give several tables. A query looks
into the buckets of its own nearest axes in each table, and every vector found there is compared
exactly. Vectors of different length are hashed apart by size classes, so the search finds large
inner products and not only small angles.

Large buckets are compared in blocks, so neither a popular vector nor a popular query fills a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.storage import stored

#: Most vectors, and most queries, of a bucket that are compared at once.
BLOCK = 2000
CELL = ["dims", "table", "axis"]


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-random rotation of row vectors, padded with zeros to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        out *= flip
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(out), width)
            step *= 2
        out /= np.sqrt(width)
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Each vector's ``count`` nearest signed axes, nearest first; axis ``width + i`` is minus ``i``."""
    turned = rotated(vectors, table)
    signed = np.concatenate((turned, -turned), axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row per vector, table and probed axis."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                for table in range(tables):
                    axes = nearest_axes(values, table, probes)
                    rows = part.take(pa.array(np.repeat(np.arange(len(axes)), axes.shape[1])))
                    columns = [*rows.columns, pa.array(np.full(axes.size, table, np.int32)), pa.array(axes.ravel().astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "table", "axis"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, dims int, band int, table int, axis int")


def _best(points: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Each query's ``count`` nearest points of one block, by inner product and then by id.

    ``distance`` is the inner product with its sign turned, so that smaller is nearer.
    """
    names = ["query_id", "found"]
    item = pa.struct([("distance", pa.float64()), ("vec_id", pa.int64())])
    if not points.num_rows or not queries.num_rows:
        return pa.Table.from_arrays([pa.array([], pa.int64()), pa.array([], pa.list_(item))], names)
    ids, asking = points["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    p, q = (np.stack(t["vector"].to_numpy()) for t in (points, queries))
    near = q @ p.T
    near[asking[:, None] == ids[None, :]] = -np.inf
    last = max(0, len(ids) - count)
    bound = np.partition(near, last, axis=1)[:, last]
    slack = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(p, axis=1).max()
    row, column = np.nonzero((near >= (bound - slack)[:, None]) & (near > -np.inf))
    exact = np.concatenate([np.empty(0), *((q[row[k : k + 65536]] * p[column[k : k + 65536]]).sum(axis=1) for k in range(0, len(row), 65536))])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < count
    row, column, exact = row[kept], column[kept], exact[kept]
    bounds = np.searchsorted(row, np.arange(len(asking) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(-exact), pa.array(ids[column])], fields=list(item))
    return pa.Table.from_arrays([pa.array(asking), pa.ListArray.from_arrays(pa.array(bounds), found)], names)


def _blocks(rows: DataFrame, name: str, by: list[str]) -> DataFrame:
    return rows.groupBy(by).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")


def _every_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _search(points: DataFrame, queries: DataFrame, count: int, tables: int, probes: int) -> DataFrame:
    hashed = _hashed(points, tables, 1)
    asked = _hashed(queries, tables, probes)
    # At most two rows per table, dimension and size class: small enough to send to every task.
    cells = F.broadcast(_blocks(hashed, "blocks", [*CELL, "band"]).join(_blocks(asked, "asked_blocks", CELL), CELL))
    key = [*CELL, "band", "block", "asked_block"]
    left = hashed.join(cells, [*CELL, "band"]).withColumn("block", _own_block("blocks")).withColumn("asked_block", _every_block("asked_blocks"))
    right = asked.drop("band").join(cells, CELL).withColumn("asked_block", _own_block("asked_blocks")).withColumn("block", _every_block("blocks"))
    columns = [F.col(c).alias(c) for c in ("vec_id", "vector", *key)]  # new columns, as both sides stem from one table
    pairs = left.select(columns).groupBy(key).cogroup(right.select(columns).groupBy(key))
    found = pairs.applyInArrow(lambda p, q: _best(p, q, count), "query_id long, found array<struct<distance: double, vec_id: long>>")
    # A vector comes up once in each table at most, so the first ones hold ``count`` different vectors.
    ranked = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, count * tables)
    return found.groupBy("query_id").agg(F.slice(F.array_distinct(ranked), 1, count).alias("found"))


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    count: int = 20,
    tables: int = 4,
    probes: int = 36,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``count`` nearest vectors found for each row that fulfils ``is_query`` (a SQL condition).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id. A row is not its own neighbour,
    nor are rows that share its id. Vectors that are null, empty, zero or hold nulls or numbers that
    aren't finite take no part, and only vectors with equally many dimensions are compared. A query
    that finds fewer than ``count`` vectors is asked again of every bucket, so it gets all there are.
    Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = (
        rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .filter(finite)
        .withColumn("norm", norm)
        .filter("norm > 0")
        .select("vec_id", "vector", "asks", F.size("vector").alias("dims"), F.round(F.log2("norm") * 4).cast("int").alias("band"))
    )
    points, queries = usable.drop("asks"), usable.filter("asks").drop("asks")
    found = stored(_search(points, queries, count, tables, probes), "nearest")
    enough = found.filter(F.size("found") == count)
    rest = queries.join(enough.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if not rest.isEmpty():
        most_axes = 2 * rest.agg(F.max("dims")).first()[0] * 2
        found = enough.unionByName(_search(points, rest, count, 1, most_axes))
    return found.select("query_id", F.posexplode("found").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.distance")).alias("score")
    )
