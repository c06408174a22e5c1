"""Shared steps of the model build: qualified items with ids, their terms, TF-IDF.

Item statistics and the quality filter come first, so only reviews of qualified items
are tokenized.  Item ids are attached to reviews by a join on the item key: the item
table is broadcast when its size allows, otherwise the join shuffles and adaptive
execution splits the partition of a hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators import items as items_ops
from palate.operators.joins import join_on_key
from palate.operators.partitioning import spread
from palate.operators.tokens import model_terms
from palate.operators.weighting import VOCAB_SIZE, TfidfModel, fit_tfidf
from palate.schemas import ITEM_KEY
from palate.sources.tables import Tables

MODEL_COLUMNS = ["review_id"] + ITEM_KEY + ["avg_rating", "text"]


def project_reviews(reviews: DataFrame) -> DataFrame:
    """The columns the model reads: item key, site rating, text (and the review id)."""
    return reviews.select(*MODEL_COLUMNS)


def qualified_with_ids(reviews: DataFrame) -> tuple[DataFrame, int]:
    """Qualified items numbered 0..N-1 in key order, checkpointed, and N."""
    stats = items_ops.item_stats(reviews)
    qualified = items_ops.qualified_items(stats)
    with_ids = items_ops.assign_dense_ids(qualified)  # built on a checkpoint, deterministic
    return with_ids, with_ids.count()


def attach_item_ids(reviews: DataFrame, items: DataFrame, n_items: int | None = None) -> DataFrame:
    """Reviews of qualified items with the item id (non-qualified reviews drop out)."""
    joined = join_on_key(reviews, items.select("id", *ITEM_KEY), ITEM_KEY, right_rows=n_items)
    return joined.select("id", "review_id", "text")


def item_terms(reviews: DataFrame, items: DataFrame, stop_terms: DataFrame,
               lexicon: DataFrame, n_items: int | None = None) -> DataFrame:
    """The model's token stream ``(id, pos, token)`` of qualified items' reviews."""
    return model_terms(attach_item_ids(reviews, items, n_items), ["id"], stop_terms, lexicon)


def fit_reviews(reviews: DataFrame, stop_terms: DataFrame, lexicon: DataFrame, vocab_size: int = VOCAB_SIZE) -> TfidfModel:
    """The TF-IDF model of the qualified items of `reviews`."""
    items, n = qualified_with_ids(reviews)
    return fit_tfidf(items, n, item_terms(reviews, items, stop_terms, lexicon, n), vocab_size)


def fit_model(spark: SparkSession, folder: str, vocab_size: int = VOCAB_SIZE) -> TfidfModel:
    t = Tables(spark, folder)
    return fit_reviews(spread(project_reviews(t.reviews)), t.stop_terms, t.lemma_lexicon, vocab_size)


def item_columns(items: DataFrame) -> DataFrame:
    return items.select(F.col("id").cast("long").alias("id"), *ITEM_KEY)
