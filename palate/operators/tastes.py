"""What reviewers like: items liked together, and the items that fit a reviewer's taste.

Both compare blocks of bounded size in NumPy, so neither a reviewer of very many items nor an
item that nearly everybody likes is expanded into pairs of rows or sits in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palate.operators.similarity import BLOCK_ROWS, best, pack, prepare_vectors, rank_candidates, side

LIKED_FROM = 3.0
LIKER_BLOCK, LIKED_BLOCK = 4096, 1024  # reviewers and items in one block of likes
_HIDDEN = -1e6


def is_liked(score: Column) -> Column:
    return ~F.isnan(score) & (score >= LIKED_FROM)


def _count_batches(batches):
    """How many reviewers like both of two items, for the items of two blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            likers, items = ([batch[f"{name}_{x}"][i].values.to_numpy() for x in "ab"] for name in ("likers", "items"))
            both = np.intersect1d(*likers)
            ids, tables = [], []
            for liker, item in zip(likers, items):
                kept = np.isin(liker, both)
                names, at = np.unique(item[kept], return_inverse=True)
                table = np.zeros((len(both), len(names)), np.float32)
                table[np.searchsorted(both, liker[kept]), at] = 1
                ids.append(names), tables.append(table)
            shared = tables[0].T @ tables[1]
            row, column = np.nonzero(shared * (ids[0][:, None] != ids[1]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[0][row]), pa.array(ids[1][column]), pa.array(shared[row, column].astype(np.int64))],
                                             ["id", "neighbor_id", "shared"])


def liked_together(likes: DataFrame, k: int) -> DataFrame:
    """For each item of the distinct `likes(liker, id)`, both numbers from 0, the `k` items that share most of its likers.

    Similarity is the number of common likers over the geometric mean of both items' likers.
    Returns ``id, rank, neighbor_id, shared_reviewers, similarity``."""
    block = lambda c, size: F.floor(F.col(c) / size)
    blocks = likes.groupBy(block("liker", LIKER_BLOCK).alias("group"), block("id", LIKED_BLOCK).alias("block")).agg(
        F.collect_list(F.struct("liker", "id")).alias("likes")).select("group", "block", F.col("likes.liker").alias("likers"), F.col("likes.id").alias("items"))
    left, right = (blocks.withColumnsRenamed({c: f"{c}_{x}" for c in ("block", "likers", "items")}) for x in "ab")
    counts = left.join(right, "group").select("likers_a", "items_a", "likers_b", "items_b").mapInArrow(
        _count_batches, "id long, neighbor_id long, shared long")
    shared = counts.groupBy("id", "neighbor_id").agg(F.sum("shared").alias("shared_reviewers"))
    likers = likes.groupBy("id").agg(F.count(F.lit(1)).alias("likers"))
    rated = shared.join(likers, "id").join(likers.toDF("neighbor_id", "likers_too"), "neighbor_id").withColumn(
        "cosine", F.col("shared_reviewers") / F.sqrt(F.col("likers").cast("double") * F.col("likers_too")))
    return rank_candidates(rated, k, "id", "neighbor_id").select(
        "id", "rank", "neighbor_id", "shared_reviewers", F.col("cosine").alias("similarity"))


def _fit_batches(k: int):
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids = [batch[f"ids_{x}"][i].values.to_numpy() for x in "ab"]
                tastes, items = (np.frombuffer(batch[f"values_{x}"][i].as_py()).reshape(len(own), -1) for x, own in zip("ab", ids))
                scores = tastes @ items.T
                if batch["known"][i].is_valid:
                    known = batch["known"][i].values
                    order = [np.argsort(own) for own in ids]
                    at = [o[np.searchsorted(own, known.field(x).to_numpy(), sorter=o)] for x, own, o in zip(("liker", "id"), ids, order)]
                    scores[at[0], at[1]] = _HIDDEN
                liker, item, score = best(*ids, scores, k, skip_own=False)
                new = score > _HIDDEN
                yield pa.RecordBatch.from_arrays([pa.array(x[new]) for x in (liker, item, score)], ["liker", "id", "cosine"])
    return run


def fitting_items(opinions: DataFrame, vectors: DataFrame, n_items: int, width: int, k: int) -> DataFrame:
    """For each liker of `opinions(liker, id, liked)`, the `k` items without an opinion of theirs that fit best.

    The score of an item is its mean cosine with the items they like.  That is its product
    with the mean of their unit vectors, so a reviewer is one vector however much they like.
    Every liker likes something.  `vectors(id, vector)` holds the items 0 to `n_items` - 1, with
    `width` numbers each.  Returns ``liker, rank, id, score``."""
    width = max(width, 1)
    norm = F.sqrt(F.aggregate("_vec", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.coalesce(F.transform("_vec", lambda x: x / norm), F.array_repeat(F.lit(0.0), width))
    units = prepare_vectors(vectors, "id", "vector").select("_id", unit.alias("_vec"))
    liked = opinions.where("liked").select("liker", F.col("id").alias("_id")).join(units, "_id")
    tastes = liked.groupBy("liker").agg(Summarizer.mean(array_to_vector("_vec")).alias("mean")).select(
        F.col("liker").alias("_id"), vector_to_array("mean").alias("_vec"))
    block = lambda c: F.floor(F.col(c) / BLOCK_ROWS).cast("int")
    known = opinions.groupBy(block("liker").alias("a"), block("id").alias("b")).agg(F.collect_list(F.struct("liker", "id")).alias("known"))
    every = F.explode(F.sequence(F.lit(0), F.lit(max(n_items - 1, 0) // BLOCK_ROWS))).alias("b")
    pairs = side(pack(tastes, block("_id")), "a", every).join(side(pack(units, block("_id")), "b"), "b").join(known, ["a", "b"], "left")
    found = pairs.select("ids_a", "values_a", "ids_b", "values_b", "known").mapInArrow(_fit_batches(k), "liker long, id long, cosine double")
    return rank_candidates(found, k, "liker", "id").select("liker", "rank", "id", F.col("cosine").alias("score"))
