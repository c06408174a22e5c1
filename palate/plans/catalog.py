"""Queries over the published catalog and the recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators import catalog as cat
from palate.operators import positions
from palate.schemas import CATALOG_COLUMNS
from palate.session import run_folder
from palate.sources.tables import Tables


def display_label(spark: SparkSession, folder: str) -> DataFrame:
    return cat.labels(Tables(spark, folder).beer_catalog)


def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_catalog(Tables(spark, folder).beer_catalog)


def preview_rows(spark: SparkSession, folder: str, n: int = 10, offset: int = 0) -> DataFrame:
    return cat.preview_rows(Tables(spark, folder).beer_catalog, n, offset)


def lookup_item(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.lookup_items(t.rec_requests, t.beer_catalog)


def recommend_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's chosen card, then its stored neighbours' cards in rank order."""
    t = Tables(spark, folder)
    return cat.recommend_for_requests(t.rec_requests, t.beer_catalog)


def zip_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The n-th search beside the n-th recommendation request, by id."""
    t = Tables(spark, folder)
    return positions.zip_by_position(t.name_queries.select("query_id"), ["query_id"], t.rec_requests.select("request_id"), ["request_id"])


def resolve_label(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.resolve_labels(t.rec_requests, t.beer_catalog)


def catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Checks every record and writes the failing ones to a catalog report table."""
    t = Tables(spark, folder)
    checks = cat.catalog_integrity(t.beer_catalog)
    out = run_folder(spark, "catalog-report")
    checks.where(~F.col("ok")).write.mode("errorifexists").parquet(f"{out}/catalog_report")
    return checks


_LABEL = "CASE WHEN beer_name IS NULL OR brewery_name IS NULL THEN 'error' " \
         "ELSE beer_name || ' - ' || brewery_name END"
_COLS = ", ".join(CATALOG_COLUMNS)
_CARD = "beer_name, brewery_name, beer_style, top1, top2, top3, top4, top5, top6, top7"

DISPLAY_LABEL_SQL = f"SELECT id, {_LABEL} AS label FROM beer_catalog"
SCAN_CATALOG_SQL = "SELECT id, beer_name AS name FROM beer_catalog"
PREVIEW_ROWS_SQL = f"SELECT {_COLS} FROM beer_catalog ORDER BY id LIMIT 10 OFFSET 0"
LOOKUP_ITEM_SQL = "SELECT r.request_id, " + ", ".join(f"c.{c}" for c in CATALOG_COLUMNS) + \
    " FROM rec_requests r JOIN beer_catalog c ON c.id = r.beer_id"
RECOMMEND_FOR_REQUESTS_SQL = f"""
WITH links AS (
  SELECT c.id AS item_id, p.position,
         [c.id, c.first, c.second, c.third, c.fourth, c.fifth][p.position + 1] AS id
  FROM beer_catalog c, range(0, 6) p(position))
SELECT r.request_id, CAST(l.position AS INTEGER) AS position, c.id, {", ".join("c." + x for x in _CARD.split(", "))}
FROM rec_requests r JOIN links l ON l.item_id = r.beer_id JOIN beer_catalog c ON c.id = l.id"""
ZIP_BY_POSITION_SQL = """
SELECT pos, query_id, request_id
FROM (SELECT row_number() OVER (ORDER BY query_id) - 1 AS pos, query_id FROM name_queries)
JOIN (SELECT row_number() OVER (ORDER BY request_id) - 1 AS pos, request_id FROM rec_requests) USING (pos)"""
RESOLVE_LABEL_SQL = f"""
SELECT r.request_id, m.id FROM rec_requests r
LEFT JOIN (SELECT {_LABEL} AS label, min(id) AS id FROM beer_catalog GROUP BY 1) m ON m.label = r.label
WHERE r.label IS NOT NULL"""
CATALOG_INTEGRITY_SQL = """
WITH links AS (
  SELECT c.id, l.nid FROM beer_catalog c, unnest([c.first, c.second, c.third, c.fourth, c.fifth]) l(nid)),
per AS (
  SELECT l.id, count(*) FILTER (WHERE l.nid IS NULL) AS missing_links,
         count(*) FILTER (WHERE l.nid IS NOT NULL AND l.nid NOT IN (SELECT id FROM beer_catalog)) AS dangling_links,
         count(*) FILTER (WHERE l.nid = l.id) AS self_links,
         count(l.nid) - count(DISTINCT l.nid) AS repeated_links
  FROM links l GROUP BY l.id),
base AS (
  SELECT id, beer_name IS NULL OR brewery_name IS NULL AS missing_name,
         (top1 = '')::INT + (top2 = '')::INT + (top3 = '')::INT + (top4 = '')::INT
         + (top5 = '')::INT + (top6 = '')::INT + (top7 = '')::INT AS blank_terms
  FROM beer_catalog)
SELECT b.id, CAST(p.missing_links AS INT) AS missing_links, CAST(p.dangling_links AS INT) AS dangling_links,
       CAST(p.self_links AS INT) AS self_links, CAST(p.repeated_links AS INT) AS repeated_links,
       b.missing_name, CAST(b.blank_terms AS INT) AS blank_terms,
       (p.missing_links + p.dangling_links + p.self_links + p.repeated_links + b.blank_terms = 0
        AND NOT b.missing_name) AS ok
FROM base b JOIN per p ON p.id = b.id"""
