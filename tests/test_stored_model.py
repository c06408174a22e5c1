"""Answers from a stored model against NumPy on the tables it was fitted on."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from palate.operators.decompose import Spectrum
from palate.operators.tokens import model_terms
from palate.plans import items, lsa
from palate.schemas import ITEM_KEY
from palate.sources import model_store
from palate.sources.tables import Tables


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def store(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    lsa.fit_lsa(spark, folder).save(path)
    return path


@pytest.fixture(scope="module")
def model(spark, store):
    stored = model_store.latest(spark, store)
    vectors = stored.items.toPandas().sort_values("id")
    return stored, stored.factors(), np.stack(vectors.vector), vectors


def ranking(vector, vectors, n=5):
    norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(vector)
    cosines = np.divide(vectors @ vector, norms, out=np.zeros(len(vectors)), where=norms > 0)
    return sorted(((round(c, 6), -i) for i, c in enumerate(cosines)), reverse=True)[:n]


def test_searches_need_no_reviews(spark, folder, store, tmp_path):
    for name in ("name_queries", "stop_terms", "lemma_lexicon"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), tmp_path)
    found = lsa.search_by_text(spark, str(tmp_path), store=store).toPandas()
    assert found.groupby("query_id")["rank"].max().le(10).all() and len(found) > 100


def test_a_save_that_stops_halfway_leaves_the_earlier_model(spark, store, monkeypatch):
    before = model_store.latest(spark, store)
    broken = before.items.withColumn("id", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        model_store.save(spark, store, before.terms.limit(1), broken, before.spectrum, 1, before.rank)
    after = model_store.latest(spark, store)
    assert after.vocab_size == before.vocab_size and after.terms.count() == before.terms.count()


def test_items_outside_the_model_get_their_nearest(spark, folder, store, model):
    stored, factors, vectors, _ = model
    t = Tables(spark, folder)
    got = lsa.recommend_unqualified_items(spark, folder, store).toPandas()
    outside = items.item_stats(spark, folder).toPandas()
    inside = set(map(tuple, items.qualified_items(spark, folder).select(*ITEM_KEY).toPandas().values.tolist()))
    terms = model_terms(t.reviews, ITEM_KEY, t.stop_terms, t.lemma_lexicon).groupBy(*ITEM_KEY, "token").count().toPandas()
    known = stored.terms.toPandas().set_index("term")
    terms = terms[terms.token.isin(known.index)]
    counts = {tuple(k): g for k, g in terms.groupby(ITEM_KEY, dropna=False)}
    clean = lambda key: tuple(None if x != x else x for x in key)
    counts, answers = {clean(k): g for k, g in counts.items()}, {clean(k): g for k, g in got.groupby(ITEM_KEY, dropna=False)}
    expected = 0
    for key in map(clean, outside[ITEM_KEY].values.tolist()):
        if key in inside or key not in counts:
            assert key not in answers
            continue
        group = counts[key]
        of = known.loc[group.token]
        weight = group["count"].to_numpy() / np.sqrt((group["count"] ** 2).sum()) * of.idf.to_numpy()
        if not (weight > 0).any():
            continue
        expected += 1
        rows = answers[key].sort_values("rank")
        want = ranking(weight @ factors[of.term_id], vectors)
        assert np.allclose(rows.cosine, [c for c, _ in want], atol=2e-6) and rows.neighbor_id.tolist() == [-i for _, i in want]
    assert expected == len(answers) > 10


def test_factors_are_made_in_tasks(spark):
    loadings = np.arange(15.0).reshape(5, 3)
    model = lsa.LsaModel(None, spark.range(0), Spectrum(np.array([4.0, 2.0, 1.0]), loadings))
    table = model.factors_table()
    assert not table.isLocal()  # no rows held by the driver
    found = table.toPandas().sort_values("term_id")
    assert list(found.term_id) == list(range(5)) and np.array_equal(np.stack(found.factors), loadings / [4, 2, 1])
    empty = lsa.LsaModel(None, spark.range(0), Spectrum(np.zeros(0), np.zeros((2, 0)))).factors_table()
    assert [len(row.factors) for row in empty.collect()] == [0, 0]
