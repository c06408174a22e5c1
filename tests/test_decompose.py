"""SVD, randomized SVD and PCA on small matrices with known spectra."""

import numpy as np
import pytest

from palate.operators import decompose as dec
from palate.operators.eigen import leading_eigenpairs

A_3X11 = [[1, 0, 1, 0, 1, 1, 1, 1, 1, 0, 0],
          [1, 1, 0, 1, 0, 0, 1, 1, 0, 2, 1],
          [1, 1, 0, 0, 0, 1, 1, 1, 1, 0, 1]]
TERMS_5X6 = ["101000", "010000", "110000", "100110", "000101"]
PCA_ROWS = [[0, 1, 0, 7, 0], [2, 0, 3, 4, 5], [4, 0, 0, 6, 7]]


def rows_df(spark, dense):
    data = []
    for i, r in enumerate(dense):
        idx = [j for j, v in enumerate(r) if v != 0]
        data.append((i, idx, [float(r[j]) for j in idx]))
    return spark.createDataFrame(data, "row long, indices array<int>, values array<double>")


def unit_rows(m):
    n = np.linalg.norm(m, axis=1, keepdims=True)
    n[n == 0] = 1
    return m / n


def test_singular_values_wide(spark):
    s = dec.truncated_svd(rows_df(spark, A_3X11), 3, 11, 3)
    assert np.allclose(s.sigma, [4.0989, 2.3616, 1.2737], atol=1e-3)
    assert np.allclose(np.linalg.norm(s.loadings, axis=0), 1)


def test_singular_values_tall(spark):
    a = np.array([[int(c) for c in t] for t in TERMS_5X6]).T  # 6 documents x 5 terms
    s = dec.truncated_svd(rows_df(spark, a.tolist()), 6, 5, 5)
    assert np.allclose(s.sigma, [2.1625, 1.5944, 1.2753, 1.0, 0.3939], atol=1e-3)


def test_unscaled_cosines_and_full_rank_zero(spark):
    rows = rows_df(spark, A_3X11)
    s = dec.truncated_svd(rows, 3, 11, 2)
    emb = dec.project_rows(rows, 11, s.loadings, s.sigma).toPandas().sort_values("id")
    u = unit_rows(np.stack(emb.vector.to_numpy()))
    cos = u @ u.T
    assert np.allclose([cos[0, 1], cos[0, 2]], [-0.1872, 0.8686], atol=1e-3)
    s3 = dec.truncated_svd(rows, 3, 11, 3)
    emb3 = dec.project_rows(rows, 11, s3.loadings, s3.sigma).toPandas().sort_values("id")
    u3 = unit_rows(np.stack(emb3.vector.to_numpy()))
    assert np.allclose([(u3 @ u3.T)[0, 1], (u3 @ u3.T)[0, 2]], [0, 0], atol=1e-9)


def test_rank_deficient_components_are_dropped(spark):
    dense = A_3X11 + [[0] * 11, [0] * 11]
    s = dec.truncated_svd(rows_df(spark, dense), 5, 11, 4)
    assert s.sigma.size == 3


@pytest.mark.parametrize("n_rows, n_cols", [(60, 4), (4, 60)])
def test_small_singular_values_are_kept(spark, n_rows, n_cols):
    draw = np.random.default_rng(3)
    left, right = (np.linalg.qr(draw.standard_normal((n, 4)))[0] for n in (n_rows, n_cols))
    want = np.array([1, 1e-3, 1e-8, 1e-10])
    rows = rows_df(spark, (left * want @ right.T).tolist()).repartition(20)
    s = dec.truncated_svd(rows, n_rows, n_cols, 4)
    assert np.allclose(s.sigma, want[:3], rtol=1e-5)
    assert np.allclose(np.abs(np.sum(s.loadings * right[:, :3], axis=0)), 1)


def test_products_sum_more_partitions_than_one_task_takes(spark):
    dense = np.random.default_rng(4).standard_normal((300, 3))
    assert np.allclose(dec.gram(rows_df(spark, dense.tolist()).repartition(150), 3), dense.T @ dense)


def test_signs_follow_largest_loading(spark):
    s = dec.truncated_svd(rows_df(spark, A_3X11), 3, 11, 3)
    for j in range(s.sigma.size):
        v = s.loadings[:, j]
        assert v[np.argmax(np.abs(v))] > 0


def test_randomized_matches_exact_on_small_matrix(spark):
    a = np.array([[int(c) for c in t] for t in TERMS_5X6]).T
    rows = rows_df(spark, a.tolist())
    r = dec.randomized_svd(rows, 6, 5, 3, n_iter=5, seed=1234)
    exact = np.linalg.svd(a.astype(float), compute_uv=False)[:3]
    assert np.all(np.abs(r.sigma - exact) / exact < 0.05)
    assert np.all(r.sigma <= exact * (1 + 1e-9))
    again = dec.randomized_svd(rows, 6, 5, 3, n_iter=5, seed=1234)
    assert np.allclose(r.sigma, again.sigma)


@pytest.mark.parametrize("dense", [PCA_ROWS, [r + [0] * 4 for r in PCA_ROWS]])
def test_pca_shares_and_projected_sigma(spark, dense):
    p = dec.pca_project(rows_df(spark, dense), 3, len(dense[0]), 2)
    assert np.allclose(p.variance_share, [0.7944, 0.2056], atol=1e-3)
    assert np.allclose(p.projected_sigma, [9.491, 4.6253], atol=1e-3)


def test_transpose_round_trip(spark):
    rows = rows_df(spark, A_3X11)
    back = dec.transpose_rows(dec.transpose_rows(rows)).toPandas().sort_values("row")
    want = rows.toPandas().sort_values("row")
    assert [list(x) for x in back.indices] == [list(x) for x in want.indices]
    assert [list(x) for x in back["values"]] == [list(x) for x in want["values"]]


def test_partitions_do_not_add_to_what_is_summed(spark):
    dense = np.random.default_rng(3).standard_normal((400, 6))
    rows = rows_df(spark, dense.tolist()).repartition(40)
    assert dec.merged(rows, 6, 6 * 6).rdd.getNumPartitions() == 400 * 6 // (4 * 36)
    assert dec.merged(rows, 6, 10 ** 6).rdd.getNumPartitions() == 1
    assert np.allclose(dec.gram(rows, 6), dense.T @ dense)
    assert np.allclose(dec.truncated_svd(rows, 400, 6, 6).sigma, np.linalg.svd(dense, compute_uv=False))


@pytest.mark.parametrize("n_rows, n_cols", [(90, 70), (70, 90)])
def test_long_sides_are_decomposed_by_products(spark, monkeypatch, n_rows, n_cols):
    monkeypatch.setattr(dec, "triangular_factor", None)  # would hold the shorter side squared
    monkeypatch.setattr(dec, "gram", None)
    dense = np.random.default_rng(5).standard_normal((n_rows, n_cols)) + 1
    rows = rows_df(spark, dense.tolist())
    s = dec.truncated_svd(rows, n_rows, n_cols, 8, direct_side=64)
    _, sigma, right = np.linalg.svd(dense)
    assert np.allclose(s.sigma, sigma[:8], rtol=1e-10)
    assert np.allclose(np.abs(np.sum(s.loadings * right[:8].T, axis=0)), 1, atol=1e-9)
    p = dec.pca_project(rows, n_rows, n_cols, 3, direct_side=64)
    _, spread, axes = np.linalg.svd(dense - dense.mean(axis=0))
    assert np.allclose(p.variance_share, spread[:3] ** 2 / np.sum(spread ** 2))
    assert np.allclose(p.projected_sigma, np.linalg.svd(dense @ axes[:3].T, compute_uv=False))


def test_products_find_copies_and_weak_components():
    draw = np.random.default_rng(6)
    left, right = (np.linalg.qr(draw.standard_normal((n, 40)))[0] for n in (500, 300))
    want = np.concatenate([np.ones(5), np.geomspace(0.9, 0.1, 32), [1e-3, 1e-5, 1e-8]])
    dense = left * want @ right.T
    values, vectors = leading_eigenpairs(lambda w: dense.T @ (dense @ w), 300, 60)
    assert np.allclose(np.sqrt(values[:40]), want, rtol=1e-5)
    assert np.all(np.sqrt(values[40:]) < 1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)))


def test_slowly_falling_spectra_take_fewer_products_than_columns():
    side = np.linalg.qr(np.random.default_rng(7).standard_normal((1200, 1200)))[0]
    want, widths = np.geomspace(1, 1e-4, 1200), []

    def product(w):
        widths.append(w.shape[1])
        return side @ (want[:, None] * (side.T @ w))
    values, vectors = leading_eigenpairs(product, 1200, 60)
    assert np.allclose(values, want[:60], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(60))
    assert sum(widths) < 900
