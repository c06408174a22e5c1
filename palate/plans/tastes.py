"""Recommendations from what reviewers like, and how well they predict what is liked next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators import tastes
from palate.operators.joins import join_on_key
from palate.operators.partitioning import spread
from palate.operators.positions import with_positions
from palate.plans import items, modeling
from palate.plans.lsa import NEIGHBORS, decompose
from palate.schemas import ITEM_KEY
from palate.session import reliable_checkpoint
from palate.sources.tables import Tables


def opinions(reviews: DataFrame, qualified: DataFrame) -> DataFrame:
    """`reviewer, id, liked`: who reviewed which of the `qualified` items, and whether they like it."""
    signed = items.with_trailer(reviews).where("reviewer is not null").select("reviewer", "ba_score", *ITEM_KEY)
    return join_on_key(signed, qualified.select("id", *ITEM_KEY), ITEM_KEY).groupBy("reviewer", "id").agg(
        F.max(F.coalesce(tastes.is_liked(F.col("ba_score")), F.lit(False))).alias("liked"))


def _numbered(likes: DataFrame) -> DataFrame:
    """`reviewer, liker`: a number for each reviewer who likes something."""
    return reliable_checkpoint(with_positions(likes.where("liked").select("reviewer").distinct(), ["reviewer"], "liker"))


def also_liked_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every item in the model, the five items that share most of its admirers."""
    reviews = Tables(spark, folder).reviews
    qualified, _ = modeling.qualified_with_ids(reviews)
    found = reliable_checkpoint(opinions(reviews, qualified))
    likes = found.where("liked").join(_numbered(found), "reviewer").select("liker", F.col("id").cast("long").alias("id"))
    return tastes.liked_together(likes, NEIGHBORS)


def recommend(reviews: DataFrame, stop_terms: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The five items of a model fitted on `reviews` that fit each reviewer best, as
    `reviewer, rank, id, score`, with the model's items and everybody's `opinions` of them."""
    model = decompose(modeling.fit_reviews(spread(modeling.project_reviews(reviews)), stop_terms, lexicon))
    found = reliable_checkpoint(opinions(reviews, model.tfidf.items))
    likers = _numbered(found)
    known = found.join(likers, "reviewer").select("liker", F.col("id").cast("long").alias("id"), "liked")
    fitting = tastes.fitting_items(known, model.item_vectors(), model.tfidf.n_items, model.k, NEIGHBORS)
    return fitting.join(likers, "liker").select("reviewer", "rank", "id", "score"), model.tfidf.items, found


def recommend_for_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """For every reviewer who likes an item, the five they have not reviewed that fit best."""
    t = Tables(spark, folder)
    found, known, _ = recommend(t.reviews, t.stop_terms, t.lemma_lexicon)
    return found.join(modeling.item_columns(known), "id").select("reviewer", "rank", "id", "brewery_name", "beer_name", "score")


def held_out(reviews: DataFrame) -> DataFrame:
    """`reviewer, review_id` and item of each reviewer's last review, if they liked the item,
    reviewed it only once and have reviewed others."""
    latest = F.struct("written_on", "review_id", "ba_score")
    per_item = items.with_trailer(reviews).where("reviewer is not null").groupBy("reviewer", *ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max(latest).alias("latest"))
    last = per_item.groupBy("reviewer").agg(F.max(F.struct("latest", "n", *ITEM_KEY)).alias("last"), F.count(F.lit(1)).alias("n_items"))
    return last.where((F.col("last.n") == 1) & (F.col("n_items") > 1) & tastes.is_liked(F.col("last.latest.ba_score"))).select(
        "reviewer", "last.latest.review_id", *[f"last.{c}" for c in ITEM_KEY])


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """How often the item that reviewers liked last is among the first one to five recommended
    to them without that review, by the model and by popularity."""
    t = Tables(spark, folder)
    reviews = items.distinct_reviews(t.reviews)
    tests = reliable_checkpoint(held_out(reviews))
    training = reliable_checkpoint(reviews.join(tests.select("review_id"), "review_id", "left_anti")
                                   .select(*modeling.MODEL_COLUMNS, "ba_score"))
    recommended, known, found = recommend(training, t.stop_terms, t.lemma_lexicon)
    by_count = with_positions(known.select("id", "review_count", *ITEM_KEY), [F.desc("review_count"), "id"], "place")
    asked = join_on_key(tests, by_count.select("id", "place", *ITEM_KEY), ITEM_KEY, "left").select("reviewer", "id", "place")
    # An item's rank among those new to a reviewer is its place less the better placed ones they know.
    better = (asked.join(found.select("reviewer", F.col("id").alias("known")), "reviewer")
              .join(by_count.select(F.col("id").alias("known"), F.col("place").alias("before")), "known")
              .where("before < place").groupBy("reviewer").agg(F.count(F.lit(1)).alias("better")))
    ranked = asked.join(better, "reviewer", "left").join(recommended.select("reviewer", "id", "rank"), ["reviewer", "id"], "left").select(
        F.col("rank").alias("model"), (F.col("place") - F.coalesce("better", F.lit(0)) + 1).alias("popular"))
    cells = [(method, k) for method in ("model", "popular") for k in range(1, NEIGHBORS + 1)]
    counts = ranked.agg(F.count(F.lit(1)).alias("tests"), *[F.count_if(F.col(m) <= k).alias(f"{m}{k}") for m, k in cells])
    return counts.select("tests", F.inline(F.array(*[F.struct(
        F.lit(m).alias("method"), F.lit(k).alias("k"), F.col(f"{m}{k}").alias("hits")) for m, k in cells]))).select(
        "method", "k", "tests", "hits", F.try_divide("hits", "tests").alias("hit_rate"))


_SAME_ITEM = " AND ".join(f"r.{c} IS NOT DISTINCT FROM q.{c}" for c in ITEM_KEY)
ALSO_LIKED_ITEMS_SQL = f"""
WITH likes AS (
  SELECT DISTINCT a.reviewer, q.id
  FROM reviews r JOIN ({items.REVIEW_AUTHORS_SQL}) a ON a.review_id = r.review_id
       JOIN ({items.ASSIGN_DENSE_IDS_SQL}) q ON {_SAME_ITEM}
  WHERE a.reviewer IS NOT NULL AND r.ba_score >= 3 AND NOT isnan(r.ba_score)),
likers AS (SELECT id, count(*) AS n FROM likes GROUP BY id),
shared AS (SELECT a.id, b.id AS neighbor_id, count(*) AS shared_reviewers
           FROM likes a JOIN likes b ON a.reviewer = b.reviewer AND a.id <> b.id GROUP BY ALL),
rated AS (SELECT s.*, shared_reviewers / sqrt(a.n * b.n) AS similarity
          FROM shared s JOIN likers a ON a.id = s.id JOIN likers b ON b.id = s.neighbor_id)
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, shared_reviewers, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 6) DESC, neighbor_id) AS rank FROM rated)
WHERE rank <= 5"""
