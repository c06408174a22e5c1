"""Truncated SVD, randomized SVD and PCA of a sparse matrix held as rows.

A matrix is a DataFrame of sparse rows ``(row long, indices array<int>, values
array<double>)`` with a known number of columns.  Only square matrices with a side of up
to `DIRECT_SIDE` (triangular factors, Gram matrices), and a bounded number of vectors as long
as a row (loadings, bases), reach the driver.  A product is a sum of per-partition partial
products: every task densifies bounded chunks of its rows with NumPy, and the partials are
summed in a tree before they are collected.

The SVD of a matrix with a short side factors the rows (or the transposed rows, if there are
fewer rows than columns) by QR in every partition, combines the triangular factors in a tree,
and decomposes the last one on the driver.  With both sides long, that factor would take
gigabytes; the leading components then come from repeated products with a block of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators.eigen import BLOCK, leading_eigenpairs
from palate.session import reliable_checkpoint

CHUNK_CELLS = 4_000_000  # dense cells per NumPy chunk inside a task
FAN_IN = 64        # partial products summed by one task
QR_FAN_IN = 8      # triangular factors combined by one task
DIRECT_SIDE = 2048  # longest side of a square matrix that the driver decomposes (32 MiB)


def _dense_chunks(batch: pa.RecordBatch, dim: int, ind_col: str, val_col: str):
    """Yields ``(row_ids, X)`` dense chunks of a batch of sparse rows."""
    n = batch.num_rows
    if n == 0:
        return
    rows_col = batch.column("row").to_numpy(zero_copy_only=False)
    ind = batch.column(ind_col)
    val = batch.column(val_col)
    step = max(1, CHUNK_CELLS // max(dim, 1))
    for s in range(0, n, step):
        e = min(n, s + step)
        ind_s, val_s = ind.slice(s, e - s), val.slice(s, e - s)
        offsets = ind_s.offsets.to_numpy()
        flat_i = ind_s.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
        flat_v = val_s.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
        x = np.zeros((e - s, dim))
        r = np.repeat(np.arange(e - s), np.diff(offsets))
        x[r, flat_i] = flat_v
        yield rows_col[s:e], x


CELLS_PER_VALUE = 4  # cells of the input for each value that a partition emits


def merged(rows: DataFrame, dim: int, n_emitted: int) -> DataFrame:
    """`rows` in few enough partitions for each to emit a matrix of `n_emitted` values.

    What all partitions emit then stays under the size of the (dense) input, however finely
    the rows were split before."""
    most = max(1, rows.count() * dim // (CELLS_PER_VALUE * max(n_emitted, 1)))
    return rows.coalesce(most) if most < rows.rdd.getNumPartitions() else rows


CHUNK_VALUES = 1 << 17  # doubles per summed chunk (1 MiB)


def _matrix_chunks(m: np.ndarray) -> pa.RecordBatch:
    """A matrix as rows ``(c, v)``: chunk index and its values, about 1 MiB each."""
    flat = m.ravel()
    starts = np.arange(0, flat.size, CHUNK_VALUES)
    offsets = np.append(starts, flat.size).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(starts.size, dtype=np.int64)),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float64()))],
        names=["c", "v"])


def _sum_chunks(partials: DataFrame, n_parts: int, n_rows: int, width: int) -> np.ndarray:
    """Sums the partial matrices that `n_parts` partitions emit as chunks, `FAN_IN` at a
    time, and collects the total."""
    def add(key, pdf):
        return pd.DataFrame({"c": [int(key[0])], "part": [int(key[1])], "v": [pdf["v"].sum()]})
    summed = partials.withColumn("part", F.spark_partition_id())
    while True:
        group = F.floor(F.col("part") / FAN_IN).alias("part")
        summed = summed.groupBy("c", group).applyInPandas(add, "c long, part long, v array<double>")
        n_parts = -(-n_parts // FAN_IN)
        if n_parts <= 1:
            break
    total = summed.select("c", "v").toArrow()
    flat = np.zeros(n_rows * width)
    for c, v in zip(total["c"].to_pylist(), (v for chunk in total["v"].chunks for v in chunk)):
        flat[c * CHUNK_VALUES:c * CHUNK_VALUES + len(v)] = v.values.to_numpy()
    return flat.reshape(n_rows, width)


def _partial_products(rows: DataFrame, dim: int, fn, n_out: int, width: int) -> np.ndarray:
    """Sum over row chunks of ``fn(row_ids, X)`` (an ``n_out x width`` matrix)."""
    src = merged(rows.select("row", "indices", "values"), dim, n_out * width)
    return _summed_products(src, src.rdd.getNumPartitions(), dim, fn, n_out, width)


def _summed_products(src: DataFrame, n_parts: int, dim: int, fn, n_out: int, width: int) -> np.ndarray:
    """`_partial_products` of rows that already lie in few enough partitions."""
    def part(batches):
        acc = None
        for b in batches:
            for ids, x in _dense_chunks(b, dim, "indices", "values"):
                p = fn(ids, x)
                acc = p if acc is None else acc + p
        if acc is not None:
            yield _matrix_chunks(acc)

    return _sum_chunks(src.mapInArrow(part, "c long, v array<double>"), n_parts, n_out, width)


def _triangular_rows(r: np.ndarray):
    """An upper triangular matrix as sparse rows, about 1 MiB at a time."""
    step = max(1, CHUNK_VALUES // r.shape[1])
    for s in range(0, len(r), step):
        ids = np.arange(s, min(s + step, len(r)))
        at = [np.arange(i, r.shape[1], dtype=np.int32) for i in ids]
        offsets = pa.array(np.cumsum([0] + [len(a) for a in at]).astype(np.int32))
        values = np.concatenate([r[i, i:] for i in ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(at))),
             pa.ListArray.from_arrays(offsets, pa.array(values))], names=["row", "indices", "values"])


def triangular_factor(rows: DataFrame, dim: int) -> np.ndarray:
    """``R`` with ``R'R = X'X`` for the sparse rows X with `dim` columns, without forming X'X.

    The factor of some rows can stand for them, so each round factors what the round
    before left, in `QR_FAN_IN` times fewer partitions.  A task holds its factor and half
    as many rows again, whatever the number of rows."""
    def factor(batches):
        r, waiting, n = np.zeros((0, dim)), [], 0
        for batch in batches:
            for _, x in _dense_chunks(batch, dim, "indices", "values"):
                waiting.append(x)
                n += len(x)
                if 2 * n >= dim:
                    r, waiting, n = np.linalg.qr(np.vstack([r, *waiting]), mode="r"), [], 0
        if n:
            r = np.linalg.qr(np.vstack([r, *waiting]), mode="r")
        yield from _triangular_rows(r)

    schema = "row long, indices array<int>, values array<double>"
    left = merged(rows.select("row", "indices", "values"), dim, dim * dim)
    n_parts = left.rdd.getNumPartitions()
    left = left.mapInArrow(factor, schema)
    while n_parts > 1:
        n_parts = -(-n_parts // QR_FAN_IN)
        left = left.repartition(n_parts, "row").mapInArrow(factor, schema)
    r = np.zeros((dim, dim))
    for row in left.toLocalIterator():
        r[row["row"], row["indices"]] = row["values"]
    return r


def gram(rows: DataFrame, dim: int) -> np.ndarray:
    """``X'X`` for the sparse rows X with `dim` columns."""
    return _partial_products(rows, dim, lambda ids, x: x.T @ x, dim, dim)


def left_product(rows: DataFrame, dim: int, right: np.ndarray, n_rows: int) -> np.ndarray:
    """``X' R`` where R gives one row per matrix row (``R[row]``): a dim x k matrix."""
    r = right

    def fn(ids, x):
        return x.T @ r[ids]
    return _partial_products(rows, dim, fn, dim, r.shape[1])


def column_sums(rows: DataFrame, dim: int) -> np.ndarray:
    return _partial_products(rows, dim, lambda ids, x: x.sum(axis=0, keepdims=True), 1, dim)[0]


def transpose_rows(rows: DataFrame) -> DataFrame:
    """Sparse rows of the transpose: ``(row = column index, indices = row ids, values)``."""
    cells = rows.select(F.col("row").alias("_r"), F.explode(F.arrays_zip("indices", "values")).alias("_c"))
    by_col = cells.groupBy(F.col("_c.indices").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("_c.values").alias("_v")))).alias("_e"))
    return by_col.select(F.col("row").cast("long").alias("row"),
                         F.transform("_e", lambda e: e["_r"].cast("int")).alias("indices"),
                         F.transform("_e", lambda e: e["_v"]).alias("values"))


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Each column signed so its entry of largest magnitude (first on ties) is positive."""
    if vectors.size == 0:
        return vectors
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1
    return vectors * signs


def _eigh_desc(m: np.ndarray):
    vals, vecs = np.linalg.eigh((m + m.T) / 2)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def _leading(rows: DataFrame, n_cols: int, k: int, mean: np.ndarray | None = None, n_rows: int = 0):
    """The `k` leading eigenpairs of ``X'X``, or of the scatter around `mean`, by products alone."""
    src = merged(rows.select("row", "indices", "values"), n_cols, n_cols * BLOCK)
    n_parts = src.rdd.getNumPartitions()

    def product(w):
        sent = rows.sparkSession.sparkContext.broadcast(w)
        image = _summed_products(src, n_parts, n_cols, lambda ids, x: x.T @ (x @ sent.value), n_cols, w.shape[1])
        sent.destroy()
        return image if mean is None else image - n_rows * np.outer(mean, mean @ w)
    return leading_eigenpairs(product, n_cols, k)


@dataclass
class Spectrum:
    sigma: np.ndarray      # k singular values, descending
    loadings: np.ndarray   # n_cols x k right singular vectors, sign-fixed


def truncated_svd(rows: DataFrame, n_rows: int, n_cols: int, k: int,
                  r_cond: float = 1e-9, direct_side: int = DIRECT_SIDE) -> Spectrum:
    """Top `k` singular values and right singular vectors of the rows, uncentred.

    Components with a singular value below `r_cond` times the largest are dropped.
    """
    k = max(0, min(k, n_rows, n_cols))
    if k == 0:
        return Spectrum(np.zeros(0), np.zeros((n_cols, 0)))
    if min(n_rows, n_cols) > direct_side:
        squares, loadings = _leading(rows, n_cols, k)
        sigma = np.sqrt(squares)
        keep = sigma >= r_cond * sigma.max(initial=0.0)
        return Spectrum(sigma[keep], fix_signs(loadings[:, keep]))
    tall = n_rows >= n_cols
    factor = triangular_factor(rows if tall else reliable_checkpoint(transpose_rows(rows)), min(n_rows, n_cols))
    _, sigma, vectors = np.linalg.svd(factor)
    keep = (sigma[:k] > 0) & (sigma[:k] >= r_cond * sigma[0])
    sigma, loadings = sigma[:k][keep], vectors[:k][keep].T
    if not tall and sigma.size:
        loadings = left_product(rows, n_cols, loadings, n_rows) / sigma
        loadings /= np.linalg.norm(loadings, axis=0, keepdims=True)
    return Spectrum(sigma, fix_signs(loadings))


def _row_lists(m: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as a list."""
    offsets = np.arange(len(m) + 1, dtype=np.int32) * m.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(m.ravel(), type=pa.float64()))


def matrix_table(spark: SparkSession, matrix: np.ndarray, id_name: str, name: str) -> DataFrame:
    """The rows of `matrix` with their numbers: ``(id_name int, name array<double>)``.

    Tasks make them from a broadcast copy, so the values never become rows on the driver."""
    sent = spark.sparkContext.broadcast(matrix)

    def fn(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids, type=pa.int32()), _row_lists(sent.value[ids])], names=[id_name, name])

    return spark.range(len(matrix)).mapInArrow(fn, f"{id_name} int, {name} array<double>")


def project_rows(rows: DataFrame, n_cols: int, basis: np.ndarray, scale: np.ndarray | None,
                 id_name: str = "id") -> DataFrame:
    """``X B / scale`` row by row (B broadcast to the tasks): ``(id, vector array<double>)``."""
    spark = rows.sparkSession
    b = spark.sparkContext.broadcast(basis)
    s = None if scale is None else spark.sparkContext.broadcast(scale)

    def fn(batches):
        basis_ = b.value
        for batch in batches:
            for ids, x in _dense_chunks(batch, n_cols, "indices", "values"):
                p = x @ basis_
                if s is not None:
                    p = p / s.value
                yield pa.RecordBatch.from_arrays([pa.array(ids, type=pa.int64()), _row_lists(p)], names=[id_name, "vector"])

    return rows.select("row", "indices", "values").mapInArrow(fn, f"{id_name} long, vector array<double>")


def randomized_svd(rows: DataFrame, n_rows: int, n_cols: int, k: int, n_iter: int = 5,
                   seed: int = 1234, oversample: int = 10) -> Spectrum:
    """Seeded randomized SVD (subspace iteration on ``A'A``, then Rayleigh-Ritz).

    Each pass is one distributed product ``A'(A W)`` with W of size ``n_cols x l`` on
    the driver, ``l = k + oversample``; nothing of size ``n_rows`` leaves the tasks.
    """
    k = max(0, min(k, n_rows, n_cols))
    if k == 0:
        return Spectrum(np.zeros(0), np.zeros((n_cols, 0)))
    width = min(n_cols, k + oversample)
    w = np.random.default_rng(seed).standard_normal((n_cols, width))
    w, _ = np.linalg.qr(w)
    for _ in range(n_iter):
        w, _ = np.linalg.qr(_partial_products(rows, n_cols, lambda ids, x: x.T @ (x @ w),
                                              n_cols, width))
    small = _partial_products(rows, n_cols, lambda ids, x: (x @ w).T @ (x @ w), width, width)
    vals, vecs = _eigh_desc(small)
    vals = np.maximum(vals[:k], 0.0)
    return Spectrum(np.sqrt(vals), fix_signs(w @ vecs[:, :k]))


@dataclass
class Pca:
    components: np.ndarray  # n_cols x c principal axes
    variance_share: np.ndarray
    projected_sigma: np.ndarray


def pca_project(rows: DataFrame, n_rows: int, n_cols: int, c: int, direct_side: int = DIRECT_SIDE) -> Pca:
    """Principal axes of the centred rows, their variance shares, and the singular
    values of the uncentred rows projected on the axes."""
    c = max(0, min(c, n_rows - 1, n_cols))
    mu = column_sums(rows, n_cols) / max(n_rows, 1)
    if min(n_rows, n_cols) > direct_side:
        vals, axes = _leading(rows, n_cols, c, mu, n_rows)
        squares = _partial_products(rows, n_cols, lambda ids, x: np.array([[np.vdot(x, x)]]), 1, 1)[0, 0]
        total = float(squares - n_rows * (mu @ mu))
        missing = c - vals.size  # axes without variance
        vals, axes = np.pad(vals, (0, missing)), np.pad(axes, ((0, 0), (0, missing)))
    elif n_rows >= n_cols:
        scatter = gram(rows, n_cols) - n_rows * np.outer(mu, mu)
        vals, vecs = _eigh_desc(scatter)
        total = float(np.trace(scatter))
        axes = vecs[:, :c]
    else:
        k = gram(reliable_checkpoint(transpose_rows(rows)), n_rows)
        h = np.eye(n_rows) - 1.0 / n_rows
        vals, vecs = _eigh_desc(h @ k @ h)
        total = float(np.trace(h @ k @ h))
        u = vecs[:, :c]
        axes = left_product(rows, n_cols, u, n_rows) - np.outer(mu, u.sum(axis=0))
        norms = np.linalg.norm(axes, axis=0, keepdims=True)
        norms[norms == 0] = 1.0
        axes = axes / norms
    shares = np.maximum(vals[:c], 0.0) / total if total > 0 else np.zeros(c)
    pg = _partial_products(rows, n_cols, lambda ids, x: (x @ axes).T @ (x @ axes), c, c)
    sig = np.sqrt(np.maximum(np.sort(np.linalg.eigvalsh((pg + pg.T) / 2))[::-1], 0.0))
    return Pca(axes, shares, sig)
