"""Cosine similarity between vectors: all pairs, top k per vector, and ranking.

Vectors are packed into blocks of bounded size, one row each.  Every two blocks meet in
one row of a join, where NumPy multiplies them and only each vector's best `k` partners
leave the task; a ranking window per vector merges them.  Scores are ordered by cosine
rounded to 6 places, descending, then by the smaller id, in the blocks and in the merge.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
TOP_K = 5
_NEVER = np.iinfo(np.int64).max
_SIDE = ["ids", "lengths", "values"]


def prepare_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``(_id long, _vec array<double>)``: a vector that is null, holds a null or NaN
    entry, or is all zeros becomes null (it scores 0 with everything)."""
    v = F.col(vec_col).cast("array<double>")
    ok = (v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x))
          & F.exists(v, lambda x: x != 0))
    return df.select(F.col(id_col).cast("long").alias("_id"), F.when(ok, v).alias("_vec"))


def _n_blocks(vectors: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(vectors.count() / block_rows))


def _pack_batches(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            vectors = batch["vecs"][i].values
            lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
            flat = vectors.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch["blk"].slice(i, 1), batch["ids"].slice(i, 1), pa.array([lengths], pa.list_(pa.int32())),
                 pa.array([flat.astype(np.float64).tobytes()], pa.binary())], ["blk", *_SIDE])


def pack(vectors: DataFrame, block: Column) -> DataFrame:
    """One row per value of `block`: ``blk, ids, lengths, values``; an unusable vector has length 0."""
    rows = vectors.groupBy(block.cast("int").alias("blk")).agg(F.collect_list(F.struct("_id", "_vec")).alias("rows"))
    return rows.select("blk", F.col("rows._id").alias("ids"), F.col("rows._vec").alias("vecs")).mapInArrow(
        _pack_batches, "blk int, ids array<long>, lengths array<int>, values binary")


def _blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    return pack(vectors, F.pmod(F.xxhash64("_id"), F.lit(n_blocks)))


def side(blocks: DataFrame, name: str, *more) -> DataFrame:
    """Packed blocks as one side of a join, which is never broadcast: a few small vectors repeated
    for each block of a large table would all pass through the driver."""
    return blocks.select(F.col("blk").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in _SIDE], *more).hint("merge")


def _block_pairs(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Every two blocks once, and each with itself.  Block a meets the blocks up to half
    the ring ahead of it, so all blocks have the same number of partners."""
    left = side(blocks, "a", F.explode(F.sequence(F.lit(0), F.lit(n_blocks // 2))).alias("step"))
    left = left.where((2 * F.col("step") != n_blocks) | (F.col("a") < F.col("step")))
    left = left.withColumn("b", F.pmod(F.col("a") + F.col("step"), F.lit(n_blocks))).drop("step")
    return left.join(side(blocks, "b"), "b")


def _unit_vectors(lengths: np.ndarray, values: bytes) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of a block, by vector length."""
    flat, starts, out = np.frombuffer(values), np.cumsum(lengths) - lengths, {}
    for n in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == n)
        m = flat[starts[at][:, None] + np.arange(n)]
        m /= np.abs(m).max(axis=1, keepdims=True)
        out[n] = at, m / np.linalg.norm(m, axis=1, keepdims=True)
    return out


def _cosine_slices(lefts: dict, n_left: int, rights: dict, n_right: int):
    """The cosines of two blocks' unit vectors, a bounded number at a time, with their first row."""
    step = max(1, BLOCK_ROWS * BLOCK_ROWS // max(n_right, 1))
    for start in range(0, n_left, step):
        cosines = np.zeros((min(step, n_left - start), n_right))
        for n in lefts.keys() & rights.keys():
            (rows, left), (columns, right) = lefts[n], rights[n]
            some = slice(*np.searchsorted(rows, (start, start + step)))
            cosines[np.ix_(rows[some] - start, columns)] = np.clip(left[some] @ right.T, -1.0, 1.0)
        yield start, cosines


def compared(pairs: DataFrame, emit, schema: str, both_ways: bool = False) -> DataFrame:
    """`emit(same block, left ids, right ids, cosines)` for some left vectors after others and all
    right ones, for every row of two blocks; it gives the columns of `schema`.  Unusable vectors, and
    two of different lengths, score 0.  With `both_ways`, the right block also takes the left place."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids, units = [], []
                for side in "ab":
                    ids.append(batch[f"ids_{side}"][i].values.to_numpy())
                    lengths = batch[f"lengths_{side}"][i].values.to_numpy()
                    units.append(_unit_vectors(lengths, batch[f"values_{side}"][i].as_py()))
                same = batch["a"][i].as_py() == batch["b"][i].as_py()
                for x, y in ((0, 1), (1, 0))[:2 if both_ways and not same else 1]:
                    for start, cosines in _cosine_slices(units[x], len(ids[x]), units[y], len(ids[y])):
                        found = emit(same, ids[x][start:start + len(cosines)], ids[y], cosines)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)
    return pairs.mapInArrow(run, schema)


def best(ids: np.ndarray, others: np.ndarray, cosines: np.ndarray, k: int, skip_own: bool = True):
    """Per row, the `k` best columns by (rounded cosine desc, column id asc), as three
    arrays; a column with the row's own id is left out if `skip_own`."""
    by_id = np.argsort(np.argsort(others, kind="stable"))
    key = by_id - np.rint(cosines * 1e6).astype(np.int64) * len(others)
    if skip_own:
        key[ids[:, None] == others] = _NEVER
    top = np.argpartition(key, min(k, len(others)) - 1, axis=1)[:, :k]
    row, at = np.nonzero(np.take_along_axis(key, top, axis=1) != _NEVER)
    column = top[row, at]
    return ids[row], others[column], cosines[row, column]


def _candidates(vectors: DataFrame, k: int, block_rows: int) -> DataFrame:
    """``id, neighbor_id, cosine``: each vector's `k` best partners in every block."""
    n_blocks = _n_blocks(vectors, block_rows)

    pairs = _block_pairs(_blocks(vectors, n_blocks), n_blocks)
    return compared(pairs, lambda same, left, right, cosines: best(left, right, cosines, k),
                    "id long, neighbor_id long, cosine double", both_ways=True)


def rank_candidates(cands: DataFrame, k: int, id_col: str, nbr_col: str) -> DataFrame:
    w = Window.partitionBy(id_col).orderBy(F.desc(F.round("cosine", 6)), F.asc(nbr_col))
    return (cands.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_neighbors(df: DataFrame, id_col: str, vec_col: str, k: int = TOP_K,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each vector, its `k` most similar other vectors: ``id, rank, neighbor_id, cosine``."""
    cands = _candidates(prepare_vectors(df, id_col, vec_col), k, block_rows)
    return rank_candidates(cands, k, "id", "neighbor_id").select("id", "rank", "neighbor_id", "cosine")


def cosine_pairs(df: DataFrame, id_col: str, vec_col: str,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The cosine of every pair ``a < b``: the full N^2 / 2 table, block by block."""
    vectors = prepare_vectors(df, id_col, vec_col)
    n_blocks = _n_blocks(vectors, block_rows)

    def emit(same, left, right, cosines):
        row, column = np.nonzero(left[:, None] < right if same else left[:, None] != right)
        a, b = left[row], right[column]
        return np.minimum(a, b), np.maximum(a, b), cosines[row, column]

    return compared(_block_pairs(_blocks(vectors, n_blocks), n_blocks), emit,
                     "vec_id_a long, vec_id_b long, cosine double")


def cosine_to(vec, target: list[float]):
    """Column cosine of `vec` (array<double>, null when unusable) with a fixed vector."""
    t = np.asarray(target, dtype=float)
    tn = float(np.linalg.norm(t)) if len(t) else 0.0
    if tn == 0.0 or not np.all(np.isfinite(t)):
        return F.lit(0.0)
    lit = F.array(*[F.lit(float(x)) for x in t])
    dot = F.aggregate(F.zip_with(vec, lit, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    ok = vec.isNotNull() & (F.size(vec) == len(t))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot / (norm * tn)))).otherwise(0.0)


def _pair_batches(batches):
    for batch in batches:
        sizes = [pc.fill_null(pc.list_value_length(batch[side]), 0) for side in ("left", "right")]
        usable = pc.and_(pc.greater(sizes[0], 0), pc.equal(*sizes))
        left, right = (batch[side].filter(usable).flatten().to_numpy(zero_copy_only=False) for side in ("left", "right"))
        cosines = np.zeros(batch.num_rows)
        if len(left):
            n = sizes[0].filter(usable).to_numpy()
            dot, a, b = (np.add.reduceat(x, np.cumsum(n) - n) for x in (left * right, left * left, right * right))
            cosines[usable.to_numpy(zero_copy_only=False)] = np.clip(dot / np.sqrt(a) / np.sqrt(b), -1.0, 1.0)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["neighbor_id"], pa.array(cosines)],
                                         ["id", "neighbor_id", "cosine"])


def pair_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The exact cosine of given pairs ``(id, neighbor_id)`` of `prepare_vectors` rows."""
    return (pairs.join(vectors.toDF("id", "left"), "id").join(vectors.toDF("neighbor_id", "right"), "neighbor_id")
            .select("id", "neighbor_id", "left", "right")
            .mapInArrow(_pair_batches, "id long, neighbor_id long, cosine double"))


def top_matches(probes: DataFrame, targets: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each probe vector, its `k` most similar target vectors (two different sets).

    Inputs are ``(_id, _vec)`` as from `prepare_vectors`; ids of the two sets are
    independent.  Returns ``id, rank, match_id, cosine``.
    """
    n_probes, n_targets = _n_blocks(probes, block_rows), _n_blocks(targets, block_rows)
    every = F.explode(F.sequence(F.lit(0), F.lit(n_targets - 1))).alias("b")
    pairs = side(_blocks(probes, n_probes), "a", every).join(side(_blocks(targets, n_targets), "b"), "b")
    cands = compared(pairs, lambda same, left, right, cosines: best(left, right, cosines, k, skip_own=False),
                      "id long, match_id long, cosine double")
    return rank_candidates(cands, k, "id", "match_id").select("id", "rank", "match_id", "cosine")
