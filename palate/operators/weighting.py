"""Vocabulary, term counts and TF-IDF weights in long form.

The matrix is kept as rows ``(id, term_id, ...)``: counts come from a partial
aggregate over the token stream, the vocabulary is a global top-k over per-term
totals (at most `vocab_size` rows, so it is broadcast), and the per-item length is a
window over the item's own rows.  No per-item arrays or dense vectors are built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palate.session import reliable_checkpoint

VOCAB_SIZE = 7500
TOP_TERMS = 7


def term_counts(terms: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, term, tf)`` from the token stream; combined map-side before the shuffle."""
    return terms.groupBy(id_col, F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("tf"))


def build_vocabulary(counts: DataFrame, n_items: int, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The `vocab_size` terms with the highest total count, ties by term.

    Returns ``term_id int, term, cf, df, idf`` with ``idf = ln((N + 1) / (df + 1))``.
    """
    totals = counts.groupBy("term").agg(F.sum("tf").alias("cf"), F.count(F.lit(1)).alias("df"))
    top = totals.orderBy(F.desc("cf"), F.asc("term")).limit(vocab_size)
    w = Window.orderBy(F.desc("cf"), F.asc("term"))  # over at most vocab_size rows
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_id"), "term",
        F.col("cf").cast("long").alias("cf"), F.col("df").cast("long").alias("df"),
        F.log((F.lit(n_items) + 1) / (F.col("df") + 1)).alias("idf"))


def weigh(counts: DataFrame, vocabulary: DataFrame, id_col: str = "id") -> DataFrame:
    """Per item and vocabulary term: ``tf``, unit-length ``value`` and TF-IDF ``weight``.

    Counts are cut to the vocabulary before scaling; weights are not normalized again.
    """
    vocab = F.broadcast(vocabulary.select("term_id", "term", "idf"))  # at most vocab_size rows
    cut = counts.join(vocab, "term")
    length = F.sqrt(F.sum(F.col("tf") * F.col("tf")).over(Window.partitionBy(id_col)))
    return cut.select(
        F.col(id_col).cast("long").alias(id_col), "term_id", "term",
        F.col("tf").cast("long").alias("tf"),
        (F.col("tf") / length).alias("value"),
        (F.col("tf") / length * F.col("idf")).alias("weight"))


def top_terms(weights: DataFrame, k: int = TOP_TERMS, id_col: str = "id") -> DataFrame:
    """The `k` heaviest positive-weight terms per item: weight rounded to 6 places,
    descending, ties by term.  Returns only existing candidates (no padding)."""
    w = Window.partitionBy(id_col).orderBy(F.desc(F.round("weight", 6)), F.asc("term"))
    return (weights.where(F.col("weight") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(id_col, "rank", "term", "weight"))


def padded_top_terms(items: DataFrame, tops: DataFrame, k: int = TOP_TERMS,
                     id_col: str = "id") -> DataFrame:
    """`k` rows per item id, rank 1..k; missing ranks get term "" and a null weight."""
    ranks = items.select(id_col, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    return (ranks.join(tops, [id_col, "rank"], "left")
            .select(F.col(id_col).cast("long").alias(id_col), F.col("rank").cast("int").alias("rank"),
                    F.coalesce("term", F.lit("")).alias("term"), "weight"))


def wide_top_terms(items: DataFrame, tops: DataFrame, k: int = TOP_TERMS,
                   id_col: str = "id") -> DataFrame:
    """``top1..topk`` columns per item id, "" where an item has fewer terms."""
    pivot = tops.groupBy(id_col).agg(*[
        F.max(F.when(F.col("rank") == r, F.col("term"))).alias(f"top{r}") for r in range(1, k + 1)])
    joined = items.join(pivot, id_col, "left")
    return joined.select(*[c for c in items.columns],
                         *[F.coalesce(F.col(f"top{r}"), F.lit("")).alias(f"top{r}")
                           for r in range(1, k + 1)])


@dataclass
class TfidfModel:
    """A fitted weighting: item ids, vocabulary with IDF and the long-form weights."""
    items: DataFrame        # id, item key, review_count, mean_rating
    n_items: int
    vocabulary: DataFrame   # term_id, term, cf, df, idf
    vocab_size: int
    weights: DataFrame      # id, term_id, term, tf, value, weight


def fit_tfidf(items: DataFrame, n_items: int, terms: DataFrame,
              vocab_size: int = VOCAB_SIZE) -> TfidfModel:
    """Counts, vocabulary and weights; the counts and weights are checkpointed."""
    counts = reliable_checkpoint(term_counts(terms))
    vocabulary = reliable_checkpoint(build_vocabulary(counts, n_items, vocab_size))
    v = vocabulary.count()
    weights = reliable_checkpoint(weigh(counts, vocabulary))
    return TfidfModel(items, n_items, vocabulary, v, weights)
