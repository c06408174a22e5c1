"""The published catalog: lookups, cards for recommendation requests, integrity checks.

Requests are skewed toward a few items.  Cards are therefore built once per catalog
record (its own card and its neighbours' cards) and requests are joined to them by id;
adaptive execution splits the partition of a hot id on the request side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions.labels import display_label, sanitize_utf8
from palate.schemas import CATALOG_COLUMNS, NEIGHBOR_COLUMNS, TERM_COLUMNS

CARD_COLUMNS = ["beer_name", "brewery_name", "beer_style"] + TERM_COLUMNS


def labels(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", display_label(F.col("beer_name"), F.col("brewery_name")).alias("label"))


def scan_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", F.col("beer_name").alias("name"))


def preview_rows(catalog: DataFrame, n: int = 10, offset: int = 0) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS).orderBy("id").offset(offset).limit(n)


def lookup_items(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stored record of each request's item; unknown or null ids give no row."""
    return requests.select("request_id", F.col("beer_id").alias("id")).where(
        F.col("id").isNotNull()).join(catalog.select(*CATALOG_COLUMNS), "id").select(
        "request_id", *CATALOG_COLUMNS)


def catalog_cards(catalog: DataFrame) -> DataFrame:
    """Per record: position 0 its own card, 1..5 the cards of its stored neighbours.

    A neighbour id that is null or not in the catalog gives no card.
    """
    links = catalog.select(F.col("id").alias("item_id"), F.posexplode(
        F.array(F.col("id"), *[F.col(c) for c in NEIGHBOR_COLUMNS])).alias("position", "id"))
    cards = catalog.select("id", *[sanitize_utf8(F.col(c)).alias(c) for c in CARD_COLUMNS])
    return links.where(F.col("id").isNotNull()).join(cards, "id").select(
        "item_id", F.col("position").cast("int").alias("position"), "id", *CARD_COLUMNS)


def recommend_for_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    req = requests.select("request_id", F.col("beer_id").alias("item_id")).where(
        F.col("item_id").isNotNull())
    return req.join(catalog_cards(catalog), "item_id").select(
        "request_id", "position", "id", *CARD_COLUMNS)


def resolve_labels(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request with a label: the smallest id whose label equals it, else null."""
    by_label = labels(catalog).groupBy("label").agg(F.min("id").alias("id"))
    return requests.where(F.col("label").isNotNull()).select("request_id", "label") \
        .join(by_label, "label", "left").select("request_id", "id")


def catalog_integrity(catalog: DataFrame) -> DataFrame:
    """Per record: missing, dangling, self and repeated neighbour links, a missing name,
    blank terms, and whether the record is fit to serve."""
    links = catalog.select("id", F.posexplode(F.array(*[F.col(c) for c in NEIGHBOR_COLUMNS]))
                           .alias("_slot", "_nid"))
    known = catalog.select(F.col("id").alias("_nid"), F.lit(True).alias("_known")).distinct()
    checked = links.join(known, "_nid", "left")
    per_id = checked.groupBy("id").agg(
        F.count(F.when(F.col("_nid").isNull(), 1)).alias("missing_links"),
        F.count(F.when(F.col("_nid").isNotNull() & F.col("_known").isNull(), 1)).alias("dangling_links"),
        F.count(F.when(F.col("_nid") == F.col("id"), 1)).alias("self_links"),
        (F.count("_nid") - F.count_distinct("_nid")).alias("repeated_links"))
    base = catalog.select(
        "id", (F.col("beer_name").isNull() | F.col("brewery_name").isNull()).alias("missing_name"),
        sum((F.col(c) == "").cast("int") for c in TERM_COLUMNS).alias("blank_terms"))
    out = base.join(per_id, "id")
    counts = ["missing_links", "dangling_links", "self_links", "repeated_links"]
    ok = (sum(F.col(c) for c in counts) + F.col("blank_terms") == 0) & ~F.col("missing_name")
    return out.select("id", *[F.col(c).cast("int").alias(c) for c in counts], "missing_name",
                      F.coalesce(F.col("blank_terms"), F.lit(0)).cast("int").alias("blank_terms"),
                      F.coalesce(ok, F.lit(False)).alias("ok"))
