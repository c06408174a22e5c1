"""Items: the four-column key, review counts, site ratings, ids and documents.

An item is ``(brewery_name, beer_name, state, beer_style)`` compared exactly, nulls as
values.  Counts and means are partial aggregates, so a hot item is combined inside each
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.functions.text import WHITE_SPACE
from palate.functions.values import decimal_or_null
from palate.operators.joins import join_on_key
from palate.operators.positions import with_positions
from palate.schemas import BEER_KEY, ITEM_KEY

MIN_REVIEWS = 20      # an item needs strictly more review rows than this
MIN_MEAN_RATING = 3.0  # and at least this mean site rating


def item_stats(reviews: DataFrame, rating_col: str = "avg_rating",
               key: list[str] = ITEM_KEY) -> DataFrame:
    """Review rows (repeats included) and the mean of ratings that read as numbers."""
    return reviews.groupBy(*key).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(decimal_or_null(F.col(rating_col))).alias("mean_rating"))


def is_qualified(min_reviews: int = MIN_REVIEWS, min_mean: float = MIN_MEAN_RATING) -> Column:
    """True for an item statistics row that passes the quality filter."""
    return (F.col("review_count") > min_reviews) & (F.col("mean_rating") >= min_mean)


def qualified_items(stats: DataFrame, min_reviews: int = MIN_REVIEWS,
                    min_mean: float = MIN_MEAN_RATING) -> DataFrame:
    return stats.where(is_qualified(min_reviews, min_mean))


def assign_dense_ids(items: DataFrame, order: list[str] = ITEM_KEY,
                     id_col: str = "id") -> DataFrame:
    """Ids 0..N-1 by ascending key (code point order, nulls first), independent of how
    the input is split or ordered."""
    cols = [F.col(c).asc_nulls_first() for c in order]
    return with_positions(items, cols, id_col)


def assign_ordered_ids(items: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids from 0 in beer style order, then the rest of the key."""
    return assign_dense_ids(items, ["beer_style", "brewery_name", "beer_name", "state"], id_col)


def assign_unique_ids(df: DataFrame, id_col: str = "uid") -> DataFrame:
    """Unique 64-bit ids at no cost: partition index in the high bits, row in the low."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def unify_item_keys(reviews: DataFrame, key: list[str] = ITEM_KEY) -> DataFrame:
    """Per spelling of an item's key, the spelling to use (``item_<column>``) and the reviews of all.

    Spellings that differ only in case and outer white space name one item.  It takes the one
    with most reviews, the first in code point order (nulls first) if several have as many."""
    counts = reviews.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    plain = [F.btrim(F.lower(F.col(c)), F.lit(WHITE_SPACE)) for c in key]
    item = Window.partitionBy(*plain)
    chosen = F.first(F.struct(*key)).over(item.orderBy(F.desc("n"), *[F.col(c).asc_nulls_first() for c in key]))
    return counts.select(*key, chosen.alias("_item"), F.sum("n").over(item).alias("review_count")).select(
        *key, *[F.col(f"_item.{c}").alias(f"item_{c}") for c in key], "review_count")


def item_documents(reviews: DataFrame, terms: DataFrame, key: list[str] = ITEM_KEY) -> DataFrame:
    """All tokens of each item's review rows concatenated in review id order.

    `terms` is the model's token stream of `reviews` with a ``_row`` column that tells
    exact repeats apart.  This returns one array per item, so an item's whole document
    sits in one row: it is a report, and the model itself never builds it.
    """
    per_review = terms.groupBy(*key, "review_id", "_row").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    per_review = per_review.select(*key, "review_id", "_row",
                                   F.transform("_t", lambda s: s["token"]).alias("_tokens"))
    counts = reviews.groupBy(*key).agg(F.count(F.lit(1)).alias("review_count"))
    docs = per_review.groupBy(*key).agg(F.array_sort(F.collect_list(
        F.struct("review_id", "_row", "_tokens"))).alias("_d"))
    joined = join_on_key(counts, docs, key, "left", broadcast_right=False)
    return joined.select(*key, F.coalesce(F.flatten(F.transform("_d", lambda s: s["_tokens"])),
                                          F.array().cast("array<string>")).alias("tokens"),
                         "review_count")


def collect_review_texts(reviews: DataFrame, key: list[str] = BEER_KEY) -> DataFrame:
    """The non-null texts of each beer, repeats kept, sorted by code point."""
    return reviews.groupBy(*key).agg(F.sort_array(F.collect_list("text")).alias("texts"))
