"""What each quality filter removes, under every order in which the filters could run.

Filters overlap: a document that fails several is removed by whichever of them runs first.
The rows are first counted by the set of filters they fail.  For every such set and every
order, the step at which its rows go is a min-plus product: a matrix with 0 where the set
holds a filter and infinity elsewhere, combined by sum and minimum with a matrix of the
place that each filter has in each order.  All other figures are sums over these steps.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.store import stored
from palate.sources.tables import read_table

MOST_FILTERS = 8  # 40,320 orders
_BLANKS = r"[\x20\x09-\x0D]+"


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first step that removes each failure set (row of `failed`) in each order (row of
    `places`, the step of every filter); the number of filters if none does."""
    n = places.shape[1]
    cost = np.where(failed, 0, n)
    return np.minimum((cost[:, None, :] + places[None, :, :]).min(axis=2), n)


def _audit_part(names: list[str], losses: list[str]):
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    places = np.argsort(orders, axis=1)
    each = np.arange(len(orders))[:, None]

    def run(sets: pd.DataFrame) -> pd.DataFrame:
        failed = (sets["failed"].to_numpy()[:, None] >> np.arange(n)) & 1 == 1
        steps = removal_steps(failed, places)

        def removed(weights: np.ndarray) -> np.ndarray:
            total = np.zeros((len(orders), n + 1), np.int64)
            np.add.at(total, (np.arange(len(orders)), steps), weights[:, None])
            return total[:, :n]

        rows = sets["rows"].to_numpy()
        gone = removed(rows)
        failing = rows @ failed
        alone = rows @ (failed & (failed.sum(axis=1, keepdims=True) == 1))
        columns = {
            "part": sets["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (rows.sum() - gone.cumsum(axis=1)).ravel(),
            "removed": gone.ravel(),
            "redundant": (failing[orders] - gone).ravel(),
            "unique_fails": alone[orders].ravel(),
            **{loss: removed(sets[loss].to_numpy()).ravel() for loss in losses},
            "shapley": gone[each, places].sum(axis=0)[orders].ravel(),
        }
        return pd.DataFrame(columns)
    return run


def audit_filter_orders(docs: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step.

    `filters` gives the condition under which a row fails each filter, `losses` conditions
    whose removed rows are counted too.  A null condition is false; a null part is "".
    `kept` rows are left after the step and `removed` go in it; `redundant` rows fail its
    filter but went earlier; `unique_fails` fail no other filter.  `shapley` is the sum over
    all orders of what the step's filter removes: divided by the number of orders it is the
    filter's fair share.  A table without rows has no parts and gives no rows.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders; at most {MOST_FILTERS} can be audited")
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    sets = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), reduce(Column.bitwiseOR, bits).alias("failed")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(lost).alias(name) for name, lost in losses.items()])
    counts = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return sets.groupBy("part").applyInPandas(
        _audit_part(list(filters), list(losses)),
        "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """`id, part, digest` and the figures that the filters judge, for every whole text; a
    null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    return docs.select(
        F.col(id_col).alias("id"), F.col(part_col).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), F.char_length(text).alias("n_chars"),
        text.rlike(r"[#$%&*|]").alias("has_symbol"))


def with_copies(rows: DataFrame) -> DataFrame:
    """Adds `is_copy` to `rows(id, digest, ...)`: a row with a smaller id has the same digest.

    The smallest id of each digest is found first, then looked up by digest and id, so that
    a text held by a large part of all rows is not gathered in one task.  A row without an id
    is never a copy."""
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    return (rows.join(firsts, ["digest", "id"], "left")
            .withColumn("is_copy", F.col("id").isNotNull() & F.col("is_first").isNull()).drop("is_first"))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """How five common filters share the work on the stored documents, by language: under
    100 words (A), under 80% different words (B), over 10% capitals (C), symbols (D) and
    copies of an earlier text (E), with the good and the toxic documents that each removes."""
    measured = with_copies(stored(text_measures(read_table(spark, folder, "documents")), "filter-measures"))
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    filters = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct").cast("long") < 80 * F.col("n_words").cast("long"),
        "C": 100 * F.col("n_capitals").cast("long") > 10 * F.col("n_chars").cast("long"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }
    return audit_filter_orders(measured.join(labels, "id", "left"), filters, F.col("part"),
                               {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


AUDIT_DOCUMENT_FILTERS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w,
                 min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
fails AS (
  SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         map(['A', 'B', 'C', 'D', 'E'],
             [len(w) < 100, 100 * len(list_distinct(w)) < 80 * len(w),
              100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text),
              regexp_matches(text, '[#$%&*|]'), t.doc_id > first_id]) AS f
  FROM words t LEFT JOIN labels l ON l.doc_id = t.doc_id),
sets AS (SELECT part, f, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM fails GROUP BY part, f),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS o FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
cells AS (
  SELECT s.*, o, step, substr(o, step, 1) AS x,
         list_bool_or(list_transform(range(1, step), lambda i: f[substr(o, i::INT, 1)])) IS TRUE AS before
  FROM sets s, orders, range(1, 6) r(step)),
steps AS (
  SELECT part, o AS filter_order, step, x,
         coalesce(sum(n) FILTER (NOT before AND NOT f[x]), 0) AS kept,
         coalesce(sum(n) FILTER (NOT before AND f[x]), 0) AS removed,
         coalesce(sum(n) FILTER (before AND f[x]), 0) AS redundant,
         coalesce(sum(n) FILTER (f[x] AND len(list_filter(map_values(f), lambda v: v)) = 1), 0) AS unique_fails,
         coalesce(sum(good) FILTER (NOT before AND f[x]), 0) AS good_lost,
         coalesce(sum(toxic) FILTER (NOT before AND f[x]), 0) AS toxic_lost
  FROM cells GROUP BY ALL)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, x))::BIGINT AS shapley
FROM steps"""
