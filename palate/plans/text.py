"""Review text queries: punctuation, tokens, trailer, stop words, lemmas, stems.

Array-valued results are per distinct review id.  Column expressions cover the steps
that need no lookup table; stop words and lemmas are broadcast joins on the exploded
tokens, regrouped by review id in the same shuffle that makes ids distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions import text as tx
from palate.operators import tokens as tk
from palate.operators.joins import join_on_key
from palate.operators.partitioning import spread
from palate.schemas import BEER_KEY
from palate.sources.tables import Tables


def _distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    return tk.distinct_reviews(Tables(spark, folder).reviews, ["review_id", "text"])


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_texts(spark, folder).select(
        "review_id", tx.strip_punctuation(F.col("text")).alias("clean"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_texts(spark, folder).select(
        "review_id", tx.tokenize(F.col("text")).alias("tokens"))


def drop_trailer(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_texts(spark, folder).select(
        "review_id", tx.drop_trailer(tx.tokenize(tx.strip_punctuation(F.col("text"))))
        .alias("tokens"))


def change_case(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's tokens lower-cased: punctuation out, split, trailer dropped, lowered."""
    return _distinct_texts(spark, folder).select(
        "review_id", tx.lower_tokens(tx.drop_trailer(tx.tokenize(tx.strip_punctuation(F.col("text")))))
        .alias("tokens"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    reviews = _distinct_texts(spark, folder)
    kept = tk.remove_stop_terms(tk.token_stream(reviews, ["review_id"]), t.stop_terms)
    return tk.regroup_by_review(reviews, kept)


def preprocess_text(spark: SparkSession, folder: str) -> DataFrame:
    """The model's tokens of each review: punctuation out, split, trailer dropped,
    lower-cased, stop words out, lemmas applied."""
    t = Tables(spark, folder)
    reviews = _distinct_texts(spark, folder)
    terms = tk.model_terms(reviews, ["review_id"], t.stop_terms, t.lemma_lexicon)
    return tk.regroup_by_review(reviews, terms)


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-word-free review tokens mapped to their lexicon lemmas."""
    return preprocess_text(spark, folder)


def stem_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per beer, the stemmed text of all its review rows in review id order."""
    t = Tables(spark, folder)
    rows = spread(t.reviews.select("review_id", *BEER_KEY, "text")) \
        .withColumn("_row", F.monotonically_increasing_id())
    word_stops = t.stop_terms.where(F.col("term").rlike("\\p{L}"))
    stream = tk.remove_stop_terms(tk.token_stream(rows, [*BEER_KEY, "review_id", "_row"]),
                                  word_stops)
    stemmed = tk.stem_tokens(stream, t.suffix_rules)
    per_row = stemmed.groupBy(*BEER_KEY, "review_id", "_row").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    per_beer = per_row.groupBy(*BEER_KEY).agg(F.array_sort(F.collect_list(
        F.struct("review_id", "_row", F.array_join(F.transform("_t", lambda s: s["token"]), " ")
                 .alias("_s")))).alias("_d"))
    beers = rows.select(*BEER_KEY).distinct()
    joined = join_on_key(beers, per_beer, BEER_KEY, "left", broadcast_right=False)
    return joined.select(*BEER_KEY, F.coalesce(
        F.array_join(F.transform("_d", lambda s: s["_s"]), " "), F.lit("")).alias("stemmed"))


_CLEAN = r"regexp_replace(text, '[!-/:-@\[-`{-~]', ' ', 'g')"
_SPLIT = r"regexp_extract_all(coalesce({x}, ''), '[^ \t\n\x{{0B}}\f\r\x{{A0}}]+')"
_DROPPED = "list_slice(tk, 1, greatest(len(tk) - 5, 0))"

STRIP_PUNCTUATION_SQL = f"SELECT DISTINCT review_id, {_CLEAN} AS clean FROM reviews"
TOKENIZE_SQL = "SELECT DISTINCT review_id, " + _SPLIT.format(x="text") + " AS tokens FROM reviews"
DROP_TRAILER_SQL = f"""
SELECT review_id, {_DROPPED} AS tokens
FROM (SELECT DISTINCT review_id, {_SPLIT.format(x=_CLEAN)} AS tk FROM reviews)"""
_LOWERED = f"""
low AS (SELECT review_id, list_transform({_DROPPED}, lambda x: lower(x)) AS tk
        FROM (SELECT DISTINCT review_id, {_SPLIT.format(x=_CLEAN)} AS tk FROM reviews)),
stop AS (SELECT list(term) AS s FROM stop_terms)"""
CHANGE_CASE_SQL = f"WITH {_LOWERED} SELECT review_id, tk AS tokens FROM low"
REMOVE_STOPWORDS_SQL = f"""
WITH {_LOWERED}
SELECT review_id, list_filter(tk, lambda x: NOT list_contains(stop.s, x)) AS tokens FROM low, stop"""
PREPROCESS_TEXT_SQL = f"""
WITH {_LOWERED},
kept AS (SELECT review_id, list_filter(tk, lambda x: NOT list_contains(stop.s, x)) AS tk FROM low, stop),
flat AS (SELECT review_id, unnest(tk) AS token, generate_subscripts(tk, 1) AS pos FROM kept)
SELECT k.review_id, coalesce(list(coalesce(l.lemma, f.token) ORDER BY f.pos)
                             FILTER (WHERE f.token IS NOT NULL), []) AS tokens
FROM kept k LEFT JOIN flat f ON f.review_id = k.review_id
LEFT JOIN lemma_lexicon l ON l.form = f.token
GROUP BY k.review_id"""
LEMMATIZE_SQL = PREPROCESS_TEXT_SQL
STEM_REVIEWS_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, review_id, brewery_name, beer_name, state,
         regexp_extract_all(regexp_replace(coalesce(text, ''), '[!-/:-@\[-`{-~]', ' ', 'g'),
                            '[^ \t\n\x{0B}\f\r\x{A0}]+') AS tk
  FROM reviews),
low AS (SELECT *, list_transform(list_slice(tk, 1, greatest(len(tk) - 5, 0)), lambda x: lower(x)) AS lt FROM rows),
stop AS (SELECT list(term) AS s FROM stop_terms WHERE regexp_matches(term, '\pL')),
kept AS (SELECT low.*, list_filter(lt, lambda x: NOT list_contains(stop.s, x)) AS kt FROM low, stop),
flat AS (SELECT rid, unnest(kt) AS token, generate_subscripts(kt, 1) AS pos FROM kept),
cand AS (
  SELECT f.rid, f.pos, f.token, r.suffix, r.replacement,
         row_number() OVER (PARTITION BY f.rid, f.pos ORDER BY length(r.suffix) DESC, r.rule_id) AS rn
  FROM flat f JOIN suffix_rules r
    ON suffix(f.token, r.suffix) AND length(f.token) - length(r.suffix) >= r.min_stem),
stemmed AS (
  SELECT f.rid, f.pos,
         coalesce(substr(c.token, 1, length(c.token) - length(c.suffix)) || c.replacement, f.token) AS s
  FROM flat f LEFT JOIN cand c ON c.rid = f.rid AND c.pos = f.pos AND c.rn = 1),
per AS (SELECT k.rid, k.review_id, k.brewery_name, k.beer_name, k.state,
               (SELECT string_agg(s, ' ' ORDER BY pos) FROM stemmed st WHERE st.rid = k.rid) AS line
        FROM kept k)
SELECT brewery_name, beer_name, state,
       coalesce(string_agg(line, ' ' ORDER BY review_id, rid) FILTER (WHERE line IS NOT NULL AND line <> ''), '') AS stemmed
FROM per GROUP BY brewery_name, beer_name, state"""
