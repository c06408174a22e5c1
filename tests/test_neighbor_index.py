"""Recall of the neighbour index on uneven vectors, copies and vectors that score 0."""

import numpy as np
import pytest

from palate.operators import similarity


def _recall(rows, vectors, k=5):
    """Checks every row's cosine, and returns the share that is as good as the exact k-th best."""
    usable = np.array([v is not None and np.any(v) for v in vectors])
    m = np.zeros((len(vectors), max(len(v) for v in vectors if v is not None)))
    for i in np.flatnonzero(usable):
        m[i, :len(vectors[i])] = vectors[i] / np.linalg.norm(vectors[i])
    sizes = np.array([len(v) if v is not None else -1 for v in vectors])
    found = {}
    for r in rows:
        found.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"], r["cosine"]))
    hits = 0
    assert len(found) == len(vectors)
    for i, answers in found.items():
        cosines = np.where(sizes == sizes[i], m @ m[i], 0.0)
        best = np.sort(np.delete(cosines, i))[-k]
        ranks, others, given = zip(*sorted(answers))
        assert ranks == tuple(range(1, k + 1)) and len({*others, i}) == k + 1
        assert np.allclose(given, cosines[list(others)], atol=1e-6)
        hits += (cosines[list(others)] >= best - 1e-6).sum()
    return hits / (k * len(vectors))


def test_blocks_do_not_pass_through_the_driver(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(40)], "_id long, _vec array<double>")
    found = similarity.top_matches(vectors.where("_id < 3"), vectors, 2, block_rows=4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 3 * 2
