"""Crawl queries over the stored pages: element and link extraction, page chains,
review pages, review assembly and the review store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators import crawl as C
from palate.operators import pages as P
from palate.session import reliable_checkpoint, run_folder
from palate.sources.review_store import write_reviews as store_reviews
from palate.sources.tables import Tables


def _facts(spark: SparkSession, folder: str, keep: bool = False, parts: list[str] | None = None,
           where: Column | None = None) -> DataFrame:
    """Parsed pages: only those that `where` lets through are parsed, and only `parts` extracted."""
    pages = Tables(spark, folder).fetched_pages
    facts = P.with_facts(pages if where is None else pages.where(where), parts=parts)
    return reliable_checkpoint(facts) if keep else facts


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_reviews(_facts(spark, folder, parts=["reviews"], where=P.shows_reviews(F.col("url"), F.col("http_status"))))


def extract_elements(spark: SparkSession, folder: str, tag: str = "div",
                     cls: str = "user-comment") -> DataFrame:
    return P.extract_elements(Tables(spark, folder).fetched_pages, tag, cls)


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_links(_facts(spark, folder, parts=["links"]))


def first_category_link(spark: SparkSession, folder: str) -> DataFrame:
    return P.first_category_link(_facts(spark, folder, parts=["category"]))


def extract_listing(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_listing(_facts(spark, folder, parts=["listing"], where=P.is_list(F.col("url"))))


def next_page_link(spark: SparkSession, folder: str) -> DataFrame:
    return P.next_page_link(_facts(spark, folder, parts=["next_url"], where=P.is_list(F.col("url"))))


def follow_page_chain(spark: SparkSession, folder: str) -> DataFrame:
    return C.follow_page_chain(_facts(spark, folder, keep=True, parts=["category", "next_url"]))


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that the crawler still has to fetch, with the number of failed attempts."""
    facts = _facts(spark, folder, keep=True, where=F.col("http_status") == 200,
                   parts=["links", "category", "listing", "next_url", "records", "n_comments"])
    return C.crawl_frontier(facts, Tables(spark, folder).fetched_pages.select("url", "http_status"))


def extract_table_records(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_table_records(_facts(spark, folder, parts=["records"], where=P.is_maker(F.col("url"))))


def dedupe_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedupe_last_wins(extract_table_records(spark, folder))


def item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's figures on its maker's page, as periods in which they stayed the same."""
    times = Tables(spark, folder).fetched_pages.select("page_id", "fetched_at")
    return C.item_history(dedupe_last_wins(spark, folder).join(times, "page_id"))


def extract_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_numeric_stats(_facts(spark, folder, parts=["stats"], where=P.is_maker(F.col("url"))))


def extract_headline_score(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_headline_score(_facts(spark, folder, parts=["headline"], where=P.is_item(F.col("url"))))


def review_page_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return C.review_page_sequence(
        _facts(spark, folder, keep=True, parts=["n_comments"], where=F.col("url").rlike(C.OFFSET_URL)))


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _reviews(spark, folder)


def parse_aspect_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _reviews(spark, folder).select("page_id", "pos", "aspects")


def drop_malformed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return P.drop_malformed_reviews(_reviews(spark, folder))


def assemble_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return C.assemble_reviews(_facts(spark, folder, keep=True))


def write_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Assembles review records from the pages and stores them: the store is cleared at
    the start of the run, then each batch is appended once."""
    records = C.assemble_reviews(_facts(spark, folder, keep=True))
    store = f"{run_folder(spark, 'review-store')}/reviews"
    return store_reviews(spark, [records], store, ["page_id", "pos"])


def crawl_reviews_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole crawl over stored pages, from the place directory to the review store."""
    return write_reviews(spark, folder)
