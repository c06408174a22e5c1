"""Search-box queries over the catalog for a whole table of typed queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.labels import highlight_match as highlight
from palate.operators import search as s
from palate.sources.tables import Tables


def _inputs(spark, folder):
    t = Tables(spark, folder)
    return t.name_queries.select("query_id", "query"), t.beer_catalog


def name_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    return s.name_range_scan(*_inputs(spark, folder))


def search_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return s.search_candidates(*_inputs(spark, folder))


def search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten suggestion labels per typed query, as the search box shows them."""
    return s.search_suggestions(*_inputs(spark, folder)).drop("query")


def highlight_match(spark: SparkSession, folder: str) -> DataFrame:
    sugg = s.search_suggestions(*_inputs(spark, folder))
    return sugg.select("query_id", "rank", highlight(F.col("label"), F.col("query")).alias("html"))


def name_contains(spark: SparkSession, folder: str) -> DataFrame:
    return s.name_contains(*_inputs(spark, folder))


def rank_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return s.rank_suggestions(*_inputs(spark, folder))


def name_token_search(spark: SparkSession, folder: str) -> DataFrame:
    return s.name_token_search(*_inputs(spark, folder))


def unanswered_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed searches that get no suggestion, with how often they are asked."""
    t = Tables(spark, folder)
    return s.unanswered_searches(t.name_queries, t.beer_catalog)


def correct_searches(spark: SparkSession, folder: str) -> DataFrame:
    """For searches without any suggestion, up to ten catalog names that they almost match."""
    t = Tables(spark, folder)
    return s.almost_matching(s.unanswered_searches(t.name_queries, t.beer_catalog), t.beer_catalog)


_LABEL = "CASE WHEN c.beer_name IS NULL OR c.brewery_name IS NULL THEN 'error' " \
         "ELSE c.beer_name || ' - ' || c.brewery_name END"

NAME_RANGE_SCAN_SQL = """
WITH q AS (SELECT query_id, query FROM name_queries WHERE length(query) >= 3),
hits AS (
  SELECT q.query_id, f.field, c.id, CASE f.field WHEN 'beer_name' THEN c.beer_name ELSE c.brewery_name END AS value
  FROM q, (VALUES ('beer_name'), ('brewery_name')) f(field), beer_catalog c
  WHERE (CASE f.field WHEN 'beer_name' THEN c.beer_name ELSE c.brewery_name END) >= q.query)
SELECT query_id, field, pos, id, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id, field ORDER BY value, id) AS INTEGER) AS pos FROM hits)
WHERE pos <= 10"""
SEARCH_CANDIDATES_SQL = f"""
WITH scan AS ({NAME_RANGE_SCAN_SQL}),
n AS (SELECT query_id, count(*) FILTER (WHERE field = 'beer_name') AS nb FROM scan GROUP BY query_id)
SELECT s.query_id,
       CAST(CASE WHEN s.field = 'beer_name' THEN s.pos ELSE n.nb + s.pos END AS INTEGER) AS position,
       s.field AS source, s.id, {_LABEL} AS label
FROM scan s JOIN n ON n.query_id = s.query_id JOIN beer_catalog c ON c.id = s.id"""
SEARCH_SUGGESTIONS_SQL = f"""
WITH cand AS ({SEARCH_CANDIDATES_SQL}),
kept AS (
  SELECT c.*, q.query,
         CASE WHEN starts_with(lower(c.label), lower(q.query)) THEN 1
              WHEN contains(c.label, q.query) THEN 2 ELSE 3 END AS tier
  FROM cand c JOIN name_queries q ON q.query_id = c.query_id
  WHERE contains(lower(c.label), lower(q.query))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY tier, position) AS rank FROM kept)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, label FROM ranked WHERE rank <= 10"""
NAME_CONTAINS_SQL = f"""
SELECT q.query_id, c.id, {_LABEL} AS label
FROM name_queries q, beer_catalog c
WHERE q.query IS NOT NULL AND length(q.query) > 0 AND contains(lower({_LABEL}), lower(q.query))"""
RANK_SUGGESTIONS_SQL = f"""
WITH m AS ({NAME_CONTAINS_SQL}),
t AS (SELECT m.*, CASE WHEN starts_with(lower(m.label), lower(q.query)) THEN 1
                       WHEN contains(m.label, q.query) THEN 2 ELSE 3 END AS tier
      FROM m JOIN name_queries q ON q.query_id = m.query_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY tier, id) AS rank FROM t)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, label, CAST(tier AS INTEGER) AS tier FROM r WHERE rank <= 10"""
_WS = r"[\s\x{0B}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_WORDS = "list_filter(regexp_split_to_array(lower(coalesce({x}, '')), '" + _WS.replace("{", "{{").replace("}", "}}") + "'), lambda w: length(w) > 0)"
NAME_TOKEN_SEARCH_SQL = f"""
WITH q AS (SELECT query_id, {_WORDS.format(x='query')} AS qw FROM name_queries),
r AS (SELECT id, list_concat({_WORDS.format(x='beer_name')}, {_WORDS.format(x='brewery_name')}) AS rw FROM beer_catalog)
SELECT DISTINCT q.query_id, r.id FROM q, r
WHERE len(q.qw) > 0
  AND list_bool_and(list_transform(q.qw, lambda t: len(list_filter(r.rw, lambda w: starts_with(w, t))) > 0))"""
HIGHLIGHT_MATCH_SQL = f"""
WITH s AS ({SEARCH_SUGGESTIONS_SQL})
SELECT s.query_id, s.rank,
       regexp_replace(s.label, '(?i)\\Q' || replace(q.query, '\\E', '\\E\\\\E\\Q') || '\\E', '<strong>\\0</strong>', 'g') AS html
FROM s JOIN name_queries q ON q.query_id = s.query_id"""
UNANSWERED_SEARCHES_SQL = f"""
SELECT query, count(*) AS times_asked, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM name_queries
WHERE length(query) >= 3
  AND query NOT IN (SELECT q.query FROM name_queries q JOIN ({SEARCH_SUGGESTIONS_SQL}) s ON s.query_id = q.query_id)
GROUP BY query"""
