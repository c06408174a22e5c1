"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

ITEM_KEY = ["brewery_name", "beer_name", "state", "beer_style"]
BEER_KEY = ["brewery_name", "beer_name", "state"]

REVIEW_FIELDS = [
    ("review_id", T.LongType()),
    ("brewery_name", T.StringType()),
    ("beer_name", T.StringType()),
    ("state", T.StringType()),
    ("beer_style", T.StringType()),
    ("avg_rating", T.StringType()),
    ("text", T.StringType()),
    ("abv", T.StringType()),
    ("num_ratings", T.StringType()),
    ("bros", T.StringType()),
    ("weighted_ba_score", T.StringType()),
    ("ba_score", T.DoubleType()),
    ("look", T.StringType()),
    ("smell", T.StringType()),
    ("taste", T.StringType()),
    ("feel", T.StringType()),
    ("overall", T.StringType()),
]
REVIEWS = T.StructType([T.StructField(n, t, True) for n, t in REVIEW_FIELDS])
REVIEW_COLUMNS = [n for n, _ in REVIEW_FIELDS]
ASPECTS = ["look", "smell", "taste", "feel", "overall"]

FETCHED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CATALOG_FIELDS = (
    [("id", T.LongType())]
    + [(c, T.StringType()) for c in ITEM_KEY]
    + [(c, T.LongType()) for c in ["first", "second", "third", "fourth", "fifth"]]
    + [(f"top{i}", T.StringType()) for i in range(1, 8)]
)
CATALOG = T.StructType([T.StructField(n, t) for n, t in CATALOG_FIELDS])
CATALOG_COLUMNS = [n for n, _ in CATALOG_FIELDS]
NEIGHBOR_COLUMNS = ["first", "second", "third", "fourth", "fifth"]
TERM_COLUMNS = [f"top{i}" for i in range(1, 8)]

NAME_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("beer_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

STOP_TERMS = T.StructType([T.StructField("term", T.StringType())])
LEMMA_LEXICON = T.StructType([T.StructField("form", T.StringType()),
                              T.StructField("lemma", T.StringType())])
SUFFIX_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("replacement", T.StringType()),
    T.StructField("min_stem", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

DECLARED = {
    "reviews": REVIEWS,
    "fetched_pages": FETCHED_PAGES,
    "beer_catalog": CATALOG,
    "name_queries": NAME_QUERIES,
    "rec_requests": REC_REQUESTS,
    "stop_terms": STOP_TERMS,
    "lemma_lexicon": LEMMA_LEXICON,
    "suffix_rules": SUFFIX_RULES,
    "embeddings": EMBEDDINGS,
}
