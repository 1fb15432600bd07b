"""Tables behind the exploration charts, computed on the cluster.

Each chart table is an aggregate over the prepared table, so only a few hundred grouped
rows ever leave the executors; input rows are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import columns as C
from fraudscope.operators.prepare import date_parts, numeric_columns


def counts_by(prep: DataFrame, dim: str) -> DataFrame:
    """Rows per observed (dim, is_fraud); null values form their own groups.

    ``dim`` may be any prepared column, or ``day``/``month``/``year`` cut from the date key.
    """
    src = date_parts(prep) if dim in ("day", "month", "year") else prep
    return src.groupBy(dim, "is_fraud").agg(F.count(F.lit(1)).alias("count"))


def amounts_by(prep: DataFrame, *dims: str) -> DataFrame:
    """Exact amount total per observed (dims..., is_fraud), returned as a double.

    Currencies are added without conversion; a group whose amounts are all null is null.
    """
    return prep.groupBy(*dims, "is_fraud").agg(
        F.sum(C.exact_amount("amount")).cast("double").alias("total_amount")
    )


_MOMENT_FIELDS = ["n", "mx", "my", "m2x", "m2y", "cxy", "xmin", "xmax", "ymin", "ymax"]


def _batch_moments(vals: np.ndarray, valid: np.ndarray, pi: np.ndarray, pj: np.ndarray) -> dict:
    """Co-moments of every pair (pi[k], pj[k]) over the rows where both values are present.

    Means are kept as offsets from the pair's own minimum (``mx`` is mean - xmin), and the
    values are shifted by that minimum before they are centred, so a column as large as a
    card number or a date key keeps full precision in its spread.
    """
    pairs = len(pi)
    out = {f: np.zeros(pairs) for f in _MOMENT_FIELDS}
    for f in ("xmin", "xmax", "ymin", "ymax"):
        out[f][:] = np.nan
    if valid.all():
        lo, hi = vals.min(axis=0), vals.max(axis=0)
        shifted = vals - lo
        off = shifted.mean(axis=0)
        dev = shifted - off
        co = dev.T @ dev
        out["n"][:] = len(vals)
        out["mx"], out["my"] = off[pi], off[pj]
        out["m2x"], out["m2y"], out["cxy"] = co[pi, pi], co[pj, pj], co[pi, pj]
        out["xmin"], out["xmax"], out["ymin"], out["ymax"] = lo[pi], hi[pi], lo[pj], hi[pj]
        return out
    for k, (i, j) in enumerate(zip(pi, pj)):
        both = valid[:, i] & valid[:, j]
        if not both.any():
            continue
        x, y = vals[both, i], vals[both, j]
        sx, sy = x - x.min(), y - y.min()
        ox, oy = sx.mean(), sy.mean()
        dx, dy = sx - ox, sy - oy
        out["n"][k] = len(x)
        out["mx"][k], out["my"][k] = ox, oy
        out["m2x"][k], out["m2y"][k], out["cxy"][k] = dx @ dx, dy @ dy, dx @ dy
        out["xmin"][k], out["xmax"][k] = x.min(), x.max()
        out["ymin"][k], out["ymax"][k] = y.min(), y.max()
    return out


def _merge_moments(a: dict, b: dict) -> dict:
    """Combine the co-moments of two disjoint row sets (Chan, Golub and LeVeque).

    Both sides' mean offsets are first re-based on the merged minimum; the difference of two
    minima is exact for values of like magnitude, so the re-based offsets stay small.
    """
    n = a["n"] + b["n"]
    safe = np.where(n > 0, n, 1.0)
    xmin, ymin = np.fmin(a["xmin"], b["xmin"]), np.fmin(a["ymin"], b["ymin"])
    ax = np.where(a["n"] > 0, a["xmin"] - xmin + a["mx"], 0.0)
    bx = np.where(b["n"] > 0, b["xmin"] - xmin + b["mx"], 0.0)
    ay = np.where(a["n"] > 0, a["ymin"] - ymin + a["my"], 0.0)
    by = np.where(b["n"] > 0, b["ymin"] - ymin + b["my"], 0.0)
    dx, dy = bx - ax, by - ay
    w = a["n"] * b["n"] / safe
    return {
        "n": n,
        "mx": ax + dx * b["n"] / safe,
        "my": ay + dy * b["n"] / safe,
        "m2x": a["m2x"] + b["m2x"] + dx * dx * w,
        "m2y": a["m2y"] + b["m2y"] + dy * dy * w,
        "cxy": a["cxy"] + b["cxy"] + dx * dy * w,
        "xmin": xmin,
        "xmax": np.fmax(a["xmax"], b["xmax"]),
        "ymin": ymin,
        "ymax": np.fmax(a["ymax"], b["ymax"]),
    }


def _partition_moments(ncols: int):
    """Arrow function: one row of co-moments per upper-triangle pair for the whole task."""
    pi, pj = np.triu_indices(ncols)

    def run(batches):
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = batch.columns
            vals = np.column_stack(
                [c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in cols]
            ).astype(np.float64)
            valid = np.column_stack(
                [pc.is_valid(c).to_numpy(zero_copy_only=False) for c in cols]
            )
            part = _batch_moments(vals, valid, pi, pj)
            acc = part if acc is None else _merge_moments(acc, part)
        if acc is None:
            return
        arrays = [pa.array(pi, pa.int32()), pa.array(pj, pa.int32())]
        arrays.append(pa.array(acc["n"].astype(np.int64)))
        arrays += [pa.array(acc[f], pa.float64()) for f in _MOMENT_FIELDS[1:]]
        yield pa.RecordBatch.from_arrays(arrays, names=["i", "j"] + _MOMENT_FIELDS)

    return run


_MOMENTS_SCHEMA = (
    "i int, j int, n long, mx double, my double, m2x double, m2y double, cxy double, "
    "xmin double, xmax double, ymin double, ymax double"
)


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, nulls dropped per pair.

    Returns ``(col_a, col_b, corr)`` for all n*n pairs. A pair is null when fewer than two
    rows have both values or either column is constant over them; the diagonal is exactly 1
    otherwise, and the matrix is exactly symmetric.

    Plan: every task reads its rows once as Arrow batches and keeps, per upper-triangle
    pair, the count, centred second moments, the exact min/max of both sides and the means
    as offsets from those minima (batches are folded together with the pairwise-merge
    formulas). Only those ~n*n/2 partial rows per task are shuffled. Spark then merges the
    partials of each pair around the pair's overall mean, measured from the overall minimum,
    which keeps the result exact to rounding even for columns whose mean dwarfs their
    spread, like card numbers and date keys. Constancy is decided by min == max, never by a rounded zero.
    Expanding each row into one record per pair for a built-in aggregate would multiply the
    rows by n*(n+1)/2 (78 for the twelve prepared columns) before the first reduction.
    """
    if cols is None:
        cols = numeric_columns(df).columns
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    partials = values.mapInArrow(_partition_moments(len(cols)), _MOMENTS_SCHEMA)

    # Every partial mean is re-based on the pair's overall minimum (an exact data value),
    # then each partial is centred on the pair's overall mean before the sums are taken.
    pair = Window.partitionBy("i", "j")
    total = F.sum("n").over(pair)
    rx = F.col("xmin") - F.min("xmin").over(pair) + F.col("mx")
    ry = F.col("ymin") - F.min("ymin").over(pair) + F.col("my")
    gx = F.try_divide(F.sum(F.col("n") * F.col("rx")).over(pair), total)
    gy = F.try_divide(F.sum(F.col("n") * F.col("ry")).over(pair), total)
    ddx = F.col("rx") - F.col("gx")
    ddy = F.col("ry") - F.col("gy")
    stats = (
        partials.where(F.col("n") > 0)
        .withColumn("rx", rx)
        .withColumn("ry", ry)
        .withColumn("gx", gx)
        .withColumn("gy", gy)
        .groupBy("i", "j")
        .agg(
            F.sum(F.col("m2x") + F.col("n") * ddx * ddx).alias("sxx"),
            F.sum(F.col("m2y") + F.col("n") * ddy * ddy).alias("syy"),
            F.sum(F.col("cxy") + F.col("n") * ddx * ddy).alias("sxy"),
            F.min("xmin").alias("xmin"),
            F.max("xmax").alias("xmax"),
            F.min("ymin").alias("ymin"),
            F.max("ymax").alias("ymax"),
        )
    )
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    corr = (
        F.when(F.col("xmin").isNull(), F.lit(None).cast("double")).when(
            (F.col("xmin") == F.col("xmax")) | (F.col("ymin") == F.col("ymax")),
            F.lit(None).cast("double"),
        )
        .when(F.col("i") == F.col("j"), F.lit(1.0))
        .when(F.isnan(r), r)
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    )
    # Each aggregated pair row yields its cell and, off the diagonal, the mirrored cell, so
    # the scan and the aggregate run once for the whole matrix.
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    every_pair = df.sparkSession.createDataFrame(pairs, "i int, j int")  # also those without a common row
    both = every_pair.join(stats, ["i", "j"], "left").select(
        F.inline(
            F.when(F.col("i") == F.col("j"), F.array(_cell("i", "j", corr))).otherwise(
                F.array(_cell("i", "j", corr), _cell("j", "i", corr))
            )
        )
    )
    names = F.array(*[F.lit(c) for c in cols])
    return both.orderBy("a", "b").select(
        F.element_at(names, F.col("a") + 1).alias("col_a"),
        F.element_at(names, F.col("b") + 1).alias("col_b"),
        "corr",
    )


def _cell(a: str, b: str, corr: Column) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"), corr.alias("corr"))


# The ten chart tables, in the order the exploration job writes them.
CHART_TABLES = {
    "counts_by_day": lambda p: counts_by(p, "day"),
    "counts_by_hour": lambda p: counts_by(p, "time_hour"),
    "counts_by_merchant_type": lambda p: counts_by(p, "merchant_type"),
    "counts_by_country": lambda p: counts_by(p, "country"),
    "counts_by_channel": lambda p: counts_by(p, "channel"),
    "amounts_by_country": lambda p: amounts_by(p, "country"),
    "amounts_by_category_type": lambda p: amounts_by(p, "merchant_category", "merchant_type"),
    "amounts_by_currency_channel": lambda p: amounts_by(p, "currency", "channel"),
    "amounts_by_city_size_card_type": lambda p: amounts_by(p, "city_size", "card_type"),
    "correlation_matrix": lambda p: correlation_matrix(p),
}
