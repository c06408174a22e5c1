"""A guide to the beer styles of the model's items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palate.operators.weighting import TOP_TERMS, TfidfModel, wide_top_terms
from palate.plans.modeling import fit_model

BEST_ITEMS = 5


def telling_terms(model: TfidfModel, n_terms: int = TOP_TERMS) -> DataFrame:
    """`beer_style, rank, term`: the terms that weigh more in a style's items than in all items.

    Means are over items, so a term that an item lacks counts as 0 there."""
    items = model.items.select("id", "beer_style")
    sizes = items.groupBy("beer_style").agg(F.count(F.lit(1)).alias("n"))
    everywhere = model.weights.groupBy("term").agg((F.sum("weight") / model.n_items).alias("usual"))
    by_style = (model.weights.join(items, "id").where("beer_style is not null").groupBy("beer_style", "term")
                .agg(F.sum("weight").alias("weight")).join(sizes, "beer_style").join(everywhere, "term"))
    leads = by_style.withColumn("lead", F.round(F.col("weight") / F.col("n") - F.col("usual"), 6)).where("lead > 0")
    best_first = Window.partitionBy("beer_style").orderBy(F.desc("lead"), F.asc("term"))
    return leads.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n_terms).select("beer_style", "rank", "term")


def style_guide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per style: its items and reviews, the terms that set it apart, and its best items."""
    model = fit_model(spark, folder)
    items = model.items.where("beer_style is not null")
    best_first = Window.partitionBy("beer_style").orderBy(F.desc(F.round("mean_rating", 6)), F.asc("id"))
    ranked = items.withColumn("place", F.row_number().over(best_first))
    best = F.array_sort(F.collect_list(F.when(F.col("place") <= BEST_ITEMS, F.struct("place", F.col("id").cast("long").alias("id")))))
    styles = ranked.groupBy("beer_style").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("review_count").alias("review_count"),
        F.avg("mean_rating").alias("mean_rating"), best["id"].alias("best_items"))
    return wide_top_terms(styles, telling_terms(model), id_col="beer_style").select(
        "beer_style", "item_count", "review_count", "mean_rating", *[f"top{i}" for i in range(1, TOP_TERMS + 1)], "best_items")
