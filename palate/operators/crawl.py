"""The crawl's link structure over stored pages, re-run as joins.

location pages -> maker-list chains -> maker pages -> item review pages -> reviews.
Every step is an equi-join on URL; the "latest successful fetch" of a URL is a partial
aggregate.  Next-page links are followed by joins whose links span twice as many pages
each time, so all chains advance together and long ones take few rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palate.functions.html import RECORD_FIELDS
from palate.operators import pages as P
from palate.schemas import ASPECTS
from palate.session import reliable_checkpoint

PAGE_STEP = 25
PAGE_QUERY = "?view=beer&sort=&start="
OFFSET_URL = ("^(https?://[^/?#]+/beer/profile/[0-9]+/[0-9]+/)"
              "(\\?view=beer&sort=&start=(0|[1-9][0-9]*))?$")


def chain_starts(facts: DataFrame) -> DataFrame:
    located = facts.where((F.col("http_status") == 200) & F.contains("url", F.lit(P.DIRECTORY_MARK)))
    return P.first_category_link(located).select(F.col("url").alias("start_url")).distinct()


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """`start_url, url, depth`: all that each start leads to by `links(url, next_url)`, itself
    included; urls that are passed again keep their first depth.

    Each round doubles the distance that links span, so a chain of n pages takes about
    log2(n) rounds, and a cycle ends when a round finds nothing new."""
    reached = reliable_checkpoint(starts.select("start_url", F.col("start_url").alias("url"), F.lit(0).alias("depth")))
    jumps, span, n = links, 1, reached.count()
    while True:
        further = reached.join(jumps, "url").select("start_url", F.col("next_url").alias("url"), (F.col("depth") + span).alias("depth"))
        reached = reliable_checkpoint(reached.unionByName(further).groupBy("start_url", "url").agg(F.min("depth").alias("depth")))
        before, n = n, reached.count()
        if n == before:
            return reached
        onward = jumps.toDF("next_url", "after")
        jumps, span = reliable_checkpoint(jumps.join(onward, "next_url").select("url", F.col("after").alias("next_url"))), 2 * span


def follow_page_chain(facts: DataFrame) -> DataFrame:
    """All list pages reachable from each start by next links, stopping at a repeat, a
    missing link or a page without a successful fetch: ``start_url, url, depth, page_id``."""
    pages = reliable_checkpoint(P.latest_successful(facts).select("url", "page_id", F.col("facts.next_url").alias("next_url")))
    fetched = pages.select("url", "page_id")
    links = pages.join(fetched.select(F.col("url").alias("next_url")), "next_url", "left_semi").select("url", "next_url")
    starts = chain_starts(facts).join(fetched.select(F.col("url").alias("start_url")), "start_url", "left_semi")
    return follow_links(starts, links).join(fetched, "url").select("start_url", "url", F.col("depth").cast("int").alias("depth"), "page_id")


def crawl_frontier(facts: DataFrame, fetches: DataFrame) -> DataFrame:
    """`url, failed_fetches`: what the pages in `facts` lead to and no one of `fetches` got.

    `facts` are the successfully fetched pages; the page after an item's last one with
    reviews is wanted too."""
    after_last = review_page_sequence(facts).groupBy("item_url").agg(F.max("offset").alias("last")).select(
        F.concat("item_url", F.lit(PAGE_QUERY), F.col("last") + PAGE_STEP).alias("url"))
    located = facts.where(F.contains("url", F.lit(P.DIRECTORY_MARK)))
    wanted = [P.extract_links(facts), P.first_category_link(located), P.extract_listing(facts),
              P.next_page_link(facts).drop("url").withColumnRenamed("next_url", "url"), P.extract_table_records(facts), after_last]
    urls = reduce(DataFrame.union, [links.select("url") for links in wanted]).where("url is not null").distinct()
    tried = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.bool_or(F.col("http_status") == 200), F.lit(False)).alias("got"))
    return urls.join(tried, "url", "left").where(~F.coalesce("got", F.lit(False))).select(
        "url", F.coalesce("n", F.lit(0)).alias("failed_fetches"))


def review_page_sequence(facts: DataFrame) -> DataFrame:
    """Per item, review pages at offsets 0, 25, 50... before the first missing or empty one.

    The first gap of an item is the smallest offset that is 0 or follows a present page
    and is itself absent: an anti-join and a partial minimum, so a hot item never has
    to be gathered into one task.
    """
    parsed = facts.select("url", "page_id", "http_status", "fetched_at", "facts.n_comments",
                          F.regexp_extract("url", OFFSET_URL, 1).alias("item_url"),
                          F.regexp_extract("url", OFFSET_URL, 3).alias("_n"))
    parsed = parsed.where(F.col("item_url") != "").withColumn(
        "offset", F.when(F.col("_n") == "", F.lit(0)).otherwise(F.col("_n").try_cast("int")))
    paged = parsed.where((F.col("_n") == "") | ((F.col("offset") >= PAGE_STEP) & (F.col("offset") % PAGE_STEP == 0)))
    latest = P.latest_successful(paged.select("url", "page_id", "http_status", "fetched_at",
                                              "n_comments", "item_url", "offset"))
    present = latest.where(F.col("n_comments") > 0).select(
        "item_url", "offset", "page_id", F.col("n_comments").cast("int").alias("n_reviews"))
    after = present.select("item_url", (F.col("offset") + PAGE_STEP).alias("offset"))
    items = present.select("item_url").distinct().withColumn("offset", F.lit(0))
    gaps = after.unionByName(items).join(present.select("item_url", "offset"), ["item_url", "offset"], "left_anti")
    first_gap = gaps.groupBy("item_url").agg(F.min("offset").alias("_gap"))
    kept = present.join(first_gap, "item_url").where(F.col("offset") < F.col("_gap"))
    return kept.select("item_url", F.col("offset").cast("int").alias("offset"), "page_id", "n_reviews")


def item_history(records: DataFrame) -> DataFrame:
    """Periods of equal figures per item url, from dated `records` of maker pages.

    Records with a missing figure come from pages that were cut off, and are left out."""
    whole = records.dropna(subset=RECORD_FIELDS)
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    figures = F.struct(*RECORD_FIELDS)
    new = F.when(F.lag(figures).over(in_time).eqNullSafe(figures), 0).otherwise(1)
    numbered = whole.withColumn("_new", new).withColumn("period", F.sum("_new").over(in_time).cast("int"))
    periods = numbered.groupBy("url", "period", *RECORD_FIELDS).agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("period"))
    return periods.select("url", "period", "valid_from", following.alias("valid_to"), *RECORD_FIELDS, "fetches")


def _min_by_order(df: DataFrame, key: str, value_cols: list[str], order_cols: list[str]) -> DataFrame:
    best = df.groupBy(key).agg(F.min_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def assemble_reviews(facts: DataFrame) -> DataFrame:
    """Stored review blocks with location, maker and beer attributes carried down.

    A review without a maker row, listing or location is dropped.
    """
    seq = review_page_sequence(facts).select("page_id", "item_url")
    blocks = P.drop_malformed_reviews(P.extract_reviews(facts)).join(seq, "page_id")
    blocks = blocks.withColumn("maker_url", F.regexp_extract("item_url", "^(.*/beer/profile/[0-9]+/)", 1))

    latest = P.latest_successful(facts)
    maker_pages = latest.where(F.col("url").rlike(P.MAKER_URL)).select(F.col("url").alias("maker_url"), "page_id")
    records = P.dedupe_last_wins(P.extract_table_records(facts))
    beer = maker_pages.join(records, "page_id").select(
        "maker_url", F.col("url").alias("item_url"), "beer_name", "beer_style", "abv", "avg_rating",
        "num_ratings", "bros")
    headline = latest.where(P.is_item(F.col("url"))).select(
        F.col("url").alias("item_url"), F.col("facts.headline").alias("weighted_ba_score"))

    chains = follow_page_chain(facts).select("start_url", F.col("page_id").alias("list_page_id"))
    listing = P.extract_listing(facts).select(F.col("page_id").alias("list_page_id"), "pos", "name",
                                              F.col("url").alias("maker_url"))
    located = facts.where((F.col("http_status") == 200) & F.contains("url", F.lit(P.DIRECTORY_MARK)))
    start_of = P.first_category_link(located).select(F.col("url").alias("start_url"),
                                                      F.col("page_id").alias("loc_page_id"))
    loc_urls = start_of.join(facts.select(F.col("page_id").alias("loc_page_id"), F.col("url").alias("loc_url")),
                             "loc_page_id")
    links = P.extract_links(facts).select(F.col("page_id").alias("dir_page_id"), "location",
                                          F.col("url").alias("loc_url"))
    state_of = loc_urls.join(links, "loc_url").select("start_url", "dir_page_id", "location")
    makers = listing.join(chains, "list_page_id").join(state_of, "start_url")
    maker_info = _min_by_order(makers, "maker_url", ["name", "location"],
                               ["list_page_id", "pos", "dir_page_id", "location"])

    out = (blocks.join(beer, ["maker_url", "item_url"]).join(headline, "item_url", "left")
           .join(maker_info, "maker_url"))
    return out.select(
        "page_id", F.col("pos").cast("int").alias("pos"), F.col("name").alias("brewery_name"), "beer_name",
        F.col("location").alias("state"), "beer_style", "avg_rating", "text", "abv", "num_ratings", "bros",
        "weighted_ba_score", "ba_score", *[F.try_element_at("aspects", F.lit(a)).alias(a) for a in ASPECTS])

