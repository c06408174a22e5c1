"""What reviewers like, against the same figures computed row by row."""

import os

import numpy as np
import pytest

from conftest import data_root
from oracle import assert_same, duck
from palate.operators import tastes as operators
from palate.plans import items, lsa, tastes

KEY = ["brewery_name", "beer_name", "state", "beer_style"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_also_liked_items(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same(tastes.also_liked_items(spark, folder), duck(folder, tastes.ALSO_LIKED_ITEMS_SQL))


def test_items_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(operators, "LIKER_BLOCK", 7), monkeypatch.setattr(operators, "LIKED_BLOCK", 5)
    draw = np.random.default_rng(1)
    likes = draw.random((60, 23)) < np.linspace(0.05, 0.9, 23)
    table = spark.createDataFrame([(int(a), int(b)) for a, b in np.argwhere(likes)], "liker long, id long")
    got = {(r["id"], r["rank"]): (r["neighbor_id"], r["shared_reviewers"]) for r in operators.liked_together(table, 5).collect()}
    shared = likes.T.astype(int) @ likes
    alike = shared / np.sqrt(np.outer(np.diag(shared), np.diag(shared)))
    want = {}
    for i in range(23):
        others = sorted((-round(alike[i, j], 6), j) for j in range(23) if j != i and shared[i, j])
        want |= {(i, rank): (j, shared[i, j]) for rank, (_, j) in enumerate(others[:5], 1)}
    assert got == want


def _fitting(opinions, vectors):
    """`(reviewer, rank) -> (id, score)` from a pandas table of opinions and unit vectors by id."""
    want = {}
    for reviewer, own in opinions.groupby("reviewer"):
        liked = own[own.liked].id.tolist()
        if liked:
            scores = (vectors[liked] @ vectors.T).mean(axis=0)
            order = sorted((-round(scores[i], 6), i) for i in set(range(len(vectors))) - set(own.id))
            want |= {(reviewer, rank): (i, -score) for rank, (score, i) in enumerate(order[:5], 1)}
    return want


def _opinions(spark, folder):
    reviews = items.Tables(spark, folder).reviews.drop("text").toPandas().merge(items.review_authors(spark, folder).toPandas(), on="review_id")
    reviews = reviews[reviews.reviewer.notna()].merge(items.assign_dense_ids(spark, folder).toPandas(), on=KEY)
    return reviews.assign(liked=reviews.ba_score >= 3).groupby(["reviewer", "id"], as_index=False).liked.max()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_recommendations_fit_reviewers(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    vectors = np.array([r["vector"] for r in lsa.item_embeddings(spark, folder).orderBy("id").collect()])
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    want = _fitting(_opinions(spark, folder), np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0))
    rows = tastes.recommend_for_reviewers(spark, folder).collect()
    got = {(r["reviewer"], r["rank"]): (r["id"], r["score"]) for r in rows}
    assert got.keys() == want.keys()
    assert np.allclose([got[k][1] for k in want], [want[k][1] for k in want], atol=2e-6)
    assert sum(got[k][0] != want[k][0] for k in want) <= len(want) // 500  # scores that differ by rounding


def test_last_liked_reviews_are_predicted(spark, sf01):
    rows = {(r["method"], r["k"]): r for r in tastes.evaluate_recommendations(spark, sf01).collect()}
    reviews = items.dedupe_reviews(spark, sf01).drop("text").toPandas().merge(items.review_authors(spark, sf01).toPandas(), on="review_id")
    reviews = reviews[reviews.reviewer.notna()].assign(item=lambda t: list(t[KEY].itertuples(index=False, name=None)))
    tests = {}
    for reviewer, own in reviews.groupby("reviewer"):
        last = own.sort_values(["written_on", "review_id"]).iloc[-1]
        if last.ba_score >= 3 and len(own) > 1 and list(own["item"]).count(last["item"]) == 1:
            tests[reviewer] = last
    assert {r["tests"] for r in rows.values()} == {len(tests)} and len(rows) == 10

    training = items.dedupe_reviews(spark, sf01).where(~items.F.col("review_id").isin([int(t.review_id) for t in tests.values()]))
    qualified = items.it.qualified_items(items.it.item_stats(training)).toPandas().sort_values(KEY, na_position="first")
    order = [tuple(r) for r in qualified.assign(id=range(len(qualified))).sort_values(["review_count", "id"], ascending=[False, True])[KEY].values]
    known = reviews[~reviews.review_id.isin([t.review_id for t in tests.values()])].groupby("reviewer")["item"].agg(set)
    for k in range(1, 6):
        hits = sum(t["item"] in [i for i in order if i not in known[reviewer]][:k] for reviewer, t in tests.items())
        assert rows["popular", k]["hits"] == hits
        assert rows["model", k]["hit_rate"] == rows["model", k]["hits"] / len(tests)
