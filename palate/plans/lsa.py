"""Latent semantic analysis over the qualified items' TF-IDF matrix.

A fitted model is a vocabulary with IDF, a spectrum, term loadings (right singular
vectors) and item coordinates.  Items stay distributed; all else is bounded by the
vocabulary size and k.  Stored once, it answers searches and places new items without
reading the reviews it was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palate.operators import decompose as dec
from palate.operators import neighbor_index
from palate.operators import similarity as sim
from palate.operators import weighting as w
from palate.operators.items import assign_dense_ids, is_qualified, item_stats
from palate.operators.tokens import model_terms
from palate.plans.modeling import fit_model, item_columns, item_terms, project_reviews
from palate.schemas import CATALOG_COLUMNS, ITEM_KEY, NEIGHBOR_COLUMNS
from palate.session import reliable_checkpoint, run_folder
from palate.sources import model_store
from palate.sources.tables import Tables

SVD_RANK = 500
R_COND = 1e-9
NEIGHBORS = 5
SEARCH_HITS = 10
TOPIC_TERMS = 10


def sparse_rows(ids: DataFrame, weights: DataFrame) -> DataFrame:
    """One sparse row per `id` of `ids`, from `weights(id, term_id, weight)`; empty without any."""
    nz = weights.where(F.col("weight") != 0).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_e"))
    return ids.select("id").join(nz, "id", "left").select(
        F.col("id").cast("long").alias("row"),
        F.coalesce(F.transform("_e", lambda e: e["term_id"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("_e", lambda e: e["weight"]), F.array().cast("array<double>")).alias("values"))


def matrix_rows(model: w.TfidfModel) -> DataFrame:
    """Sparse rows of A, one per qualified item (empty when it has no weighted term)."""
    return reliable_checkpoint(sparse_rows(model.items, model.weights))


@dataclass
class LsaModel:
    tfidf: w.TfidfModel
    rows: DataFrame
    spectrum: dec.Spectrum

    @property
    def k(self) -> int:
        return int(self.spectrum.sigma.size)

    def item_vectors(self, scaled: bool = False) -> DataFrame:
        s = self.spectrum
        if self.k == 0:
            return self.rows.select(F.col("row").alias("id"), F.array().cast("array<double>").alias("vector"))
        if scaled:
            return dec.project_rows(self.rows, self.tfidf.vocab_size, s.loadings, None)
        return dec.project_rows(self.rows, self.tfidf.vocab_size, s.loadings, s.sigma)

    def factors_table(self) -> DataFrame:
        """`term_id, factors`: each term's loadings over the singular values."""
        return dec.matrix_table(self.rows.sparkSession, self.spectrum.loadings / self.spectrum.sigma, "term_id", "factors")

    def save(self, store: str) -> str:
        """Stores the model; see `palate.sources.model_store`."""
        spark = self.rows.sparkSession
        terms = F.broadcast(self.tfidf.vocabulary.select("term_id", "term", "idf")).join(self.factors_table(), "term_id")
        items = item_columns(self.tfidf.items).join(self.item_vectors(), "id")
        spectrum = spark.createDataFrame([(j + 1, float(x)) for j, x in enumerate(self.spectrum.sigma)], "component int, sigma double")
        return model_store.save(spark, store, terms, items, spectrum, self.tfidf.vocab_size, self.k)


def fit_lsa(spark: SparkSession, folder: str, rank: int = SVD_RANK) -> LsaModel:
    return decompose(fit_model(spark, folder), rank)


def stored_model(spark: SparkSession, folder: str, store: str | None = None) -> model_store.StoredModel:
    """The latest model of `store`, read without its reviews.  Where there is none, or no
    store is given, the reviews of `folder` are fitted and stored first."""
    store = store or run_folder(spark, "models")
    found = model_store.latest(spark, store)
    if found is None:
        fit_lsa(spark, folder).save(store)
        found = model_store.latest(spark, store)
    return found


def decompose(model: w.TfidfModel, rank: int = SVD_RANK) -> LsaModel:
    rows = matrix_rows(model)
    k = min(rank, model.n_items - 1, model.vocab_size)
    spectrum = dec.truncated_svd(rows, model.n_items, model.vocab_size, k, R_COND)
    return LsaModel(model, rows, spectrum)


def _spectrum_df(spark, spectrum: dec.Spectrum) -> DataFrame:
    n_terms, k = spectrum.loadings.shape
    loadings = pa.ListArray.from_arrays(pa.array(np.arange(k + 1, dtype=np.int32) * n_terms), pa.array(spectrum.loadings.T.ravel()))
    return spark.createDataFrame(
        pa.table({"component": pa.array(np.arange(1, k + 1, dtype=np.int32)), "sigma": pa.array(spectrum.sigma), "loadings": loadings}),
        "component int, sigma double, loadings array<double>")


def assemble_matrix(spark: SparkSession, folder: str) -> DataFrame:
    model = fit_model(spark, folder)
    return matrix_rows(model).select(F.col("row").alias("id"), F.lit(model.vocab_size).cast("int").alias("size"),
                                     "indices", "values")


def transpose_matrix(spark: SparkSession, folder: str) -> DataFrame:
    model = fit_model(spark, folder)
    t = dec.transpose_rows(matrix_rows(model))
    terms = model.vocabulary.select("term_id")
    return terms.join(t.withColumnRenamed("row", "term_id").withColumn("term_id", F.col("term_id").cast("int")),
                      "term_id", "left").select(
        "term_id", F.lit(model.n_items).cast("long").alias("size"),
        F.coalesce(F.transform("indices", lambda x: x.cast("long")), F.array().cast("array<bigint>")).alias("ids"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"))


def truncated_svd(spark: SparkSession, folder: str) -> DataFrame:
    return _spectrum_df(spark, fit_lsa(spark, folder).spectrum)


def item_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return fit_lsa(spark, folder).item_vectors()


def item_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    vectors = fit_lsa(spark, folder).item_vectors()
    return sim.top_neighbors(vectors, "id", "vector", NEIGHBORS)


def item_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The approximate nearest items in the latent space, for very large catalogs."""
    vectors = fit_lsa(spark, folder).item_vectors()
    return neighbor_index.approx_top_neighbors(vectors, "id", "vector", NEIGHBORS)


def _energy(spark, sigma: np.ndarray) -> DataFrame:
    rows = [(j + 1, float(s)) for j, s in enumerate(sigma)]
    df = spark.createDataFrame(rows, "component int, sigma double")
    run = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    e = F.col("sigma") * F.col("sigma")
    return df.select("component", "sigma", e.alias("energy"),
                     F.sum(e).over(run).alias("cumulative"), F.sum(e).over(whole).alias("total")) \
        .withColumn("share", F.col("cumulative") / F.col("total"))


def spectrum_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Running energy of the kept singular values (a window over at most k rows)."""
    return _energy(spark, fit_lsa(spark, folder).spectrum.sigma)


def choose_rank(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    energy = _energy(spark, fit_lsa(spark, folder).spectrum.sigma)
    hit = energy.where(F.col("share") >= threshold - 1e-12)
    return hit.agg(F.min_by(F.struct("component", "share"), "component").alias("m")) \
        .where(F.col("m").isNotNull()).select(F.col("m.component").cast("int").alias("rank"),
                                              F.col("m.share").alias("share"))


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    lsa = fit_lsa(spark, folder)
    n = lsa.tfidf.n_items
    sq = lsa.tfidf.weights.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0
    col = lsa.tfidf.weights.groupBy("term_id").agg(F.sum("weight").alias("s"))
    mean_sq = col.agg(F.sum((F.col("s") / n) * (F.col("s") / n))).first()[0] or 0.0
    total = sq / n - mean_sq
    sigma = [float(x) for x in lsa.spectrum.sigma]
    coords = lsa.item_vectors().select(F.posexplode("vector").alias("j", "x"))
    sig = F.array(*[F.lit(s) for s in sigma]) if sigma else F.array().cast("array<double>")
    per = coords.groupBy("j").agg(F.var_pop(F.col("x") * F.get(sig, F.col("j"))).alias("v"))
    return per.select((F.col("j") + 1).cast("int").alias("component"),
                      (F.col("v") / F.lit(total)).alias("ratio"))


def topic_terms(spark: SparkSession, folder: str, n: int = TOPIC_TERMS) -> DataFrame:
    lsa = fit_lsa(spark, folder)
    spec = _spectrum_df(spark, lsa.spectrum)
    cells = spec.select("component", F.posexplode("loadings").alias("term_id", "loading"))
    named = cells.join(F.broadcast(lsa.tfidf.vocabulary.select("term_id", "term")), "term_id")
    win = Window.partitionBy("component").orderBy(F.desc("loading"), F.asc("term"))
    return named.withColumn("rank", F.row_number().over(win).cast("int")).where(F.col("rank") <= n) \
        .select("component", "rank", "term", "loading")


def place(ids: DataFrame, weights: DataFrame, model: model_store.StoredModel) -> DataFrame:
    """`id, vector`: documents in the model's latent space, given by `weights(id, term_id, weight)`."""
    return dec.project_rows(sparse_rows(ids, weights), model.vocab_size, model.factors(), None)


def fold_in(model: model_store.StoredModel, queries: DataFrame, stop_terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each query as a new document in the latent space: its term counts times the factors."""
    queries = queries.select(F.col("query_id").alias("id"), F.col("query").alias("text"))
    terms = model_terms(queries, ["id"], stop_terms, lexicon, drop_last=0)
    known = F.broadcast(model.terms.select(F.col("term").alias("token"), "term_id"))  # one vocabulary
    counts = terms.join(known, "token").groupBy("id", "term_id").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return place(queries, counts, model).withColumnRenamed("id", "query_id")


def fold_in_query(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return fold_in(stored_model(spark, folder, store), t.name_queries, t.stop_terms, t.lemma_lexicon)


def search_by_text(spark: SparkSession, folder: str, hits: int = SEARCH_HITS, store: str | None = None) -> DataFrame:
    """Items whose reviews best match each free-text query, by latent cosine."""
    t = Tables(spark, folder)
    model = stored_model(spark, folder, store)
    folded = fold_in(model, t.name_queries, t.stop_terms, t.lemma_lexicon)
    probes = sim.prepare_vectors(folded, "query_id", "vector").where(F.col("_vec").isNotNull())
    targets = sim.prepare_vectors(model.items, "id", "vector")
    out = sim.top_matches(probes, targets, hits)
    return out.select(F.col("id").alias("query_id"), "rank", F.col("match_id").alias("id"), "cosine")


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits and stores the model, and reads its terms back."""
    return stored_model(spark, folder).terms


def recommend_unqualified_items(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """For each item left out of the model, the most similar items in it.

    The items' own reviews are weighted and placed with the stored model.  An item whose
    words are all unknown or without weight gives no rows."""
    t = Tables(spark, folder)
    model = stored_model(spark, folder, store)
    reviews = project_reviews(t.reviews)
    left_out = assign_dense_ids(item_stats(reviews).where(~F.coalesce(is_qualified(), F.lit(False))).select(*ITEM_KEY))
    weights = reliable_checkpoint(w.weigh(w.term_counts(item_terms(reviews, left_out, t.stop_terms, t.lemma_lexicon)), model.terms))
    placed = place(weights.where("weight > 0").select("id").distinct(), weights, model)
    found = sim.top_matches(sim.prepare_vectors(placed, "id", "vector"), sim.prepare_vectors(model.items, "id", "vector"), NEIGHBORS)
    return left_out.select("id", *ITEM_KEY).join(found, "id").select(*ITEM_KEY, "rank", F.col("match_id").alias("neighbor_id"), "cosine")


def randomized_svd(spark: SparkSession, folder: str, components: int = 14, n_iter: int = 5,
                   seed: int = 1234) -> DataFrame:
    model = fit_model(spark, folder)
    rows = matrix_rows(model)
    c = min(components, model.n_items, model.vocab_size)
    return _spectrum_df(spark, dec.randomized_svd(rows, model.n_items, model.vocab_size, c, n_iter, seed))


def pca_project(spark: SparkSession, folder: str, components: int = 15) -> DataFrame:
    model = fit_model(spark, folder)
    p = dec.pca_project(matrix_rows(model), model.n_items, model.vocab_size, components)
    data = [(j + 1, float(p.variance_share[j]), float(p.projected_sigma[j]))
            for j in range(p.variance_share.size)]
    return spark.createDataFrame(data, "component int, variance_share double, sigma double")


def recommendations(lsa: LsaModel) -> DataFrame:
    """One catalog record per qualified item: its top terms and five nearest items."""
    items = item_columns(lsa.tfidf.items)
    described = w.wide_top_terms(items, w.top_terms(lsa.tfidf.weights))
    nbrs = sim.top_neighbors(lsa.item_vectors(), "id", "vector", NEIGHBORS)
    wide = nbrs.groupBy("id").agg(*[F.max(F.when(F.col("rank") == r + 1, F.col("neighbor_id"))).alias(c)
                                    for r, c in enumerate(NEIGHBOR_COLUMNS)])
    return described.join(wide, "id", "left").select(*CATALOG_COLUMNS)


def write_recommendations(lsa: LsaModel) -> DataFrame:
    """The catalog records of a model, written as a table and read back."""
    spark = lsa.rows.sparkSession
    path = f"{run_folder(spark, 'recommendations')}/beer_catalog"
    recommendations(lsa).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: reviews to one published record per well-reviewed item."""
    return write_recommendations(fit_lsa(spark, folder))
