"""Record extraction from stored pages ``(page_id, url, html, http_status, fetched_at)``.

Each page is parsed once, inside an Arrow-batched task, into a struct of everything the
crawl needs (``facts``); URL filters, joins, "latest fetch" choices and exploding the
extracted lists are then ordinary DataFrame operations.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.functions import html as H
from palate.functions.aspects import parse_aspect_scores
from palate.functions.values import reads_as_decimal, strip_ws
from palate.operators.partitioning import spread

ITEM_URL = "^https?://[^/?#]+/beer/profile/[0-9]+/[0-9]+/$"
ITEM_ANY_QUERY = "^https?://[^/?#]+/beer/profile/[0-9]+/[0-9]+/(\\?.*)?$"
MAKER_URL = "^https?://[^/?#]+/beer/profile/[0-9]+/$"
LIST_MARK = "/place/list/"
DIRECTORY_MARK = "/place/directory/"

_STR = pa.string()
FACTS_TYPE = pa.struct([
    ("n_comments", pa.int32()),
    ("links", pa.list_(pa.struct([("location", _STR), ("url", _STR)]))),
    ("category", pa.struct([("url", _STR), ("category", _STR)])),
    ("listing", pa.list_(pa.struct([("pos", pa.int32()), ("name", _STR), ("url", _STR),
                                    ("address", _STR)]))),
    ("next_url", _STR),
    ("records", pa.list_(pa.struct([("pos", pa.int32()), ("url", _STR)]
                                   + [(f, _STR) for f in H.RECORD_FIELDS]))),
    ("stats", pa.struct([(n, pa.float64()) for n in H.STAT_NAMES])),
    ("headline", _STR),
    ("reviews", pa.list_(pa.struct([("pos", pa.int32()), ("score_text", _STR),
                                    ("aspect_line", _STR), ("body", _STR)]))),
])
PAGE_COLUMNS = ["page_id", "url", "http_status", "fetched_at"]
PAGES_AT_ONCE = 64  # pages whose text and records a task holds as Python objects


def few_at_once(batches):
    """The rows of Arrow batches, at most `PAGES_AT_ONCE` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def with_facts(pages: DataFrame, root: str = H.SITE_ROOT, parts: list[str] | None = None) -> DataFrame:
    """Pages with a ``facts`` struct from one parse of each page; html is dropped.

    Only the wanted `parts` of the struct are extracted; the others are null."""
    def run(batches):
        for b in few_at_once(batches):
            html = b.column("html").to_pylist()
            facts = [H.page_facts(h, root, parts) for h in html]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), b.column("http_status"), b.column("fetched_at"),
                 pa.array(facts, type=FACTS_TYPE)],
                names=PAGE_COLUMNS + ["facts"])

    return spread(pages.select(*PAGE_COLUMNS, "html")).mapInArrow(run, _facts_schema())


def _facts_schema() -> T.StructType:
    fields = ("n_comments:int,links:array<struct<location:string,url:string>>,"
              "category:struct<url:string,category:string>,"
              "listing:array<struct<pos:int,name:string,url:string,address:string>>,next_url:string,"
              "records:array<struct<pos:int,url:string,"
              + ",".join(f"{f}:string" for f in H.RECORD_FIELDS)
              + ">>,stats:struct<" + ",".join(f"{n}:double" for n in H.STAT_NAMES) + ">,headline:string,"
              "reviews:array<struct<pos:int,score_text:string,aspect_line:string,body:string>>")
    return T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                         T.StructField("http_status", T.IntegerType()),
                         T.StructField("fetched_at", T.TimestampType()),
                         T.StructField("facts", _struct(fields))])


def _struct(fields: str) -> T.DataType:
    return T._parse_datatype_string(f"struct<{fields}>")


def extract_elements(pages: DataFrame, tag: str = "div", cls: str = "user-comment") -> DataFrame:
    """Every element with the tag and class token, with its position and collapsed text."""
    def run(batches):
        for b in few_at_once(batches):
            ids = b.column("page_id").to_pylist()
            pid, pos, txt = [], [], []
            for i, h in zip(ids, b.column("html").to_pylist()):
                for e in H.elements(H.parse(h), tag, cls):
                    pid.append(i)
                    pos.append(e["pos"])
                    txt.append(e["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pid, pa.int64()), pa.array(pos, pa.int32()), pa.array(txt, pa.string())],
                names=["page_id", "pos", "text"])
    return spread(pages.select("page_id", "html")).mapInArrow(run, "page_id long, pos int, text string")


def is_item(url: Column) -> Column:
    return url.rlike(ITEM_URL)


def is_maker(url: Column) -> Column:
    return url.rlike(MAKER_URL)


def is_list(url: Column) -> Column:
    return F.contains(url, F.lit(LIST_MARK))


def shows_reviews(url: Column, http_status: Column) -> Column:
    return (http_status == 200) & url.rlike(ITEM_ANY_QUERY)


def extract_links(facts: DataFrame) -> DataFrame:
    return facts.select("page_id", F.explode("facts.links").alias("l")).select(
        "page_id", "l.location", "l.url")


def first_category_link(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("facts.category").isNotNull()).select(
        "page_id", F.col("facts.category.url").alias("url"), F.col("facts.category.category").alias("category"))


def extract_listing(facts: DataFrame) -> DataFrame:
    return facts.where(is_list(F.col("url"))).select(
        "page_id", F.explode("facts.listing").alias("r")).select(
        "page_id", "r.pos", "r.name", "r.url", "r.address")


def next_page_link(facts: DataFrame) -> DataFrame:
    return facts.where(is_list(F.col("url"))).select(
        "page_id", "url", F.col("facts.next_url").alias("next_url"))


def extract_table_records(facts: DataFrame) -> DataFrame:
    return facts.where(is_maker(F.col("url"))).select(
        "page_id", F.explode("facts.records").alias("r")).select(
        "page_id", "r.pos", "r.url", *[f"r.{f}" for f in H.RECORD_FIELDS])


def dedupe_last_wins(records: DataFrame) -> DataFrame:
    """One record per page and beer URL: the row listed last."""
    cols = ["pos"] + H.RECORD_FIELDS
    best = records.groupBy("page_id", "url").agg(F.max_by(F.struct(*cols), "pos").alias("r"))
    return best.select("page_id", "url", *[F.col(f"r.{c}").alias(c) for c in cols])


def extract_numeric_stats(facts: DataFrame) -> DataFrame:
    return facts.where(is_maker(F.col("url"))).select(
        "page_id", *[F.col(f"facts.stats.{n}").alias(n) for n in H.STAT_NAMES])


def extract_headline_score(facts: DataFrame) -> DataFrame:
    return facts.where(is_item(F.col("url"))).select("page_id", "url", F.col("facts.headline").alias("score"))


def extract_reviews(facts: DataFrame) -> DataFrame:
    rows = facts.where(shows_reviews(F.col("url"), F.col("http_status"))).select(
        "page_id", F.explode("facts.reviews").alias("r"))
    return rows.select("page_id", "r.pos", "r.score_text", "r.aspect_line",
                       parse_aspect_scores(F.col("r.aspect_line")).alias("aspects"), "r.body")


def drop_malformed_reviews(reviews: DataFrame) -> DataFrame:
    """Review blocks the store accepts: numeric score, well-formed aspects, a body."""
    ok = (reads_as_decimal(F.col("score_text")) & F.col("aspects").isNotNull()
          & F.col("body").isNotNull() & (F.length(strip_ws(F.col("body"))) > 0))
    return reviews.where(ok).select("page_id", "pos",
                                    strip_ws(F.col("score_text")).try_cast("double").alias("ba_score"),
                                    "aspects", F.col("body").alias("text"))


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """Per URL, the page id of its latest fetch with status 200 (greatest fetched_at,
    then greatest page_id); a partial aggregate over three narrow columns."""
    ok = pages.where(F.col("http_status") == 200).select("url", "fetched_at", "page_id")
    best = ok.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return best


def latest_successful(facts: DataFrame) -> DataFrame:
    """Per URL, its latest fetch with status 200, all columns."""
    return facts.join(latest_fetch_ids(facts).select("page_id"), "page_id", "left_semi")
