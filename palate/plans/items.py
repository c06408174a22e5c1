"""Item queries over the review store: statistics, quality filter, ids, documents,
plus review-level cleaning (repeats and record validation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.functions.values import reads_as_decimal
from palate.operators import items as it
from palate.operators.partitioning import spread
from palate.operators.tokens import model_terms
from palate.plans import modeling
from palate.schemas import ASPECTS, ITEM_KEY, REVIEW_COLUMNS
from palate.session import run_folder
from palate.sources.csv_export import export_csv, read_csv_export
from palate.sources.tables import Tables


def project_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review columns the model reads: review id, item key, site rating and text.

    Only these columns reach the scan's read schema; the other review fields stay on disk.
    """
    return modeling.project_reviews(Tables(spark, folder).reviews)


def count_items(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the model's input in one row: review rows, distinct items, qualified items.

    One grouping pass by item key (partial counts per task), then a global sum over the
    per-item rows.
    """
    stats = it.item_stats(Tables(spark, folder).reviews)
    return stats.agg(F.coalesce(F.sum("review_count"), F.lit(0)).cast("long").alias("reviews"),
                     F.count(F.lit(1)).alias("items"),
                     F.count(F.when(it.is_qualified(), 1)).alias("qualified_items"))


def item_stats(spark: SparkSession, folder: str) -> DataFrame:
    return it.item_stats(Tables(spark, folder).reviews)


def item_stats_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and mean reviewer score per item and month of writing.

    The date ends a review's text, as in ``, Apr 22, 2016``; reviews without one are
    counted under a null month.
    """
    part = lambda i: F.regexp_extract("text", f", ({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})\\z", i)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1)).cast("string")
    written = F.concat_ws("-", part(3), month, part(2)).try_cast("date")
    score = F.when(~F.isnan("ba_score"), F.col("ba_score"))
    return (Tables(spark, folder).reviews.groupBy(*ITEM_KEY, F.trunc(written, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg(score).alias("mean_score")))


def unify_item_keys(spark: SparkSession, folder: str) -> DataFrame:
    return it.unify_item_keys(Tables(spark, folder).reviews)


def with_trailer(reviews: DataFrame) -> DataFrame:
    """Adds what the site put after each text: `trailer`, the `reviewer` in it and the day,
    `written_on`.  The last two are null without a trailer or if its date is impossible."""
    part = lambda i: F.regexp_extract("text", TRAILER, i)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(2)).cast("string")
    dated = reviews.withColumn("written_on", F.concat_ws("-", part(4), month, part(3)).try_cast("date"))
    return dated.withColumns({"trailer": part(0), "reviewer": F.when(F.col("written_on").isNotNull(), part(1))})


def review_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored review as what was written, who wrote it and on which day.

    The site adds a trailer to each text: its length, the reviewer's name and the date.  A
    text without one, or with an impossible date, is all body."""
    reviews = with_trailer(Tables(spark, folder).reviews.select("review_id", "text").dropDuplicates(["review_id"]))
    body = F.substr("text", F.lit(1), F.char_length("text") - F.char_length("trailer"))
    return reviews.select("review_id", F.when(F.col("written_on").isNotNull(), body).otherwise(F.col("text")).alias("body"),
                          "reviewer", "written_on")


def qualified_items(spark: SparkSession, folder: str) -> DataFrame:
    return it.qualified_items(it.item_stats(Tables(spark, folder).reviews))


def assign_dense_ids(spark: SparkSession, folder: str) -> DataFrame:
    q = it.qualified_items(it.item_stats(Tables(spark, folder).reviews)).select(*ITEM_KEY)
    return it.assign_dense_ids(q).select(F.col("id").cast("long"), *ITEM_KEY)


def assign_ordered_ids(spark: SparkSession, folder: str) -> DataFrame:
    q = it.qualified_items(it.item_stats(Tables(spark, folder).reviews)).select(*ITEM_KEY)
    return it.assign_ordered_ids(q).select(F.col("id").cast("long"), *ITEM_KEY)


def assign_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    return it.assign_unique_ids(Tables(spark, folder).reviews.select("review_id")) \
        .select("uid", "review_id")


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = spread(t.reviews.select("review_id", *ITEM_KEY, "text")) \
        .withColumn("_row", F.monotonically_increasing_id())
    terms = model_terms(rows, [*ITEM_KEY, "review_id", "_row"], t.stop_terms, t.lemma_lexicon)
    return it.item_documents(rows, terms)


def collect_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    return it.collect_review_texts(Tables(spark, folder).reviews)


def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review, however often it was stored: exact copies and re-stored
    copies under a new id collapse to the row with the smallest id."""
    return distinct_reviews(Tables(spark, folder).reviews)


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    others = [c for c in REVIEW_COLUMNS if c != "review_id"]
    return reviews.groupBy(*others).agg(F.min("review_id").alias("review_id")) \
        .select(*REVIEW_COLUMNS)


def review_check(reviews: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a review breaks (null_key, bad_score, bad_aspect)."""
    null_key = None
    for k in ITEM_KEY:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    score = F.col("ba_score")
    bad_score = score.isNull() | F.isnan(score) | (score < 0) | (score > 5)
    bad_aspect = None
    for a in ASPECTS:
        c = F.col(a).isNotNull() & ~reads_as_decimal(F.col(a))
        bad_aspect = c if bad_aspect is None else bad_aspect | c
    reason = (F.when(null_key, "null_key").when(bad_score, "bad_score")
              .when(bad_aspect, "bad_aspect"))
    return reviews.withColumn("reason", reason)


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Splits the review store into a clean table and a quarantine table with reasons,
    writes both, and reports every row's verdict from what was written."""
    checked = review_check(Tables(spark, folder).reviews)
    out = run_folder(spark, "validate-reviews")
    checked.where(F.col("reason").isNull()).drop("reason") \
        .write.mode("errorifexists").parquet(f"{out}/clean_reviews")
    checked.where(F.col("reason").isNotNull()) \
        .write.mode("errorifexists").parquet(f"{out}/quarantined_reviews")
    clean = spark.read.parquet(f"{out}/clean_reviews").select(
        "review_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out}/quarantined_reviews").select(
        "review_id", F.lit(False).alias("valid"), "reason")
    return clean.unionByName(bad)


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# What the site puts after a text, as in "1,287 charactersuser1, Apr 22, 2016".
TRAILER = (r"[ \t\n\x0B\f\r\u00A0][0-9][0-9,]* characters([^ \t\n\x0B\f\r\u00A0]+)"
           rf", ({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})\z")
_KEY = "brewery_name, beer_name, state, beer_style"
_TRIM = r"regexp_replace({x}, '^[\s\x{{0B}}\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}]+|[\s\x{{0B}}\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}]+$', '', 'g')"
_DEC = "regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
ITEM_STATS_SQL = f"""
SELECT {_KEY}, count(*) AS review_count,
       avg(CASE WHEN {_DEC.format(x='avg_rating')} THEN CAST({_TRIM.format(x='avg_rating')} AS DOUBLE) END) AS mean_rating
FROM reviews GROUP BY {_KEY}"""
ITEM_STATS_BY_MONTH_SQL = f"""
SELECT {_KEY}, month, count(*) AS review_count, avg(ba_score) FILTER (WHERE NOT isnan(ba_score)) AS mean_score
FROM (SELECT *, CAST(date_trunc('month', try_strptime(regexp_extract(
        text, ', ((?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}})$', 1), '%b %d, %Y')) AS DATE) AS month FROM reviews)
GROUP BY {_KEY}, month"""
_PLAIN = ", ".join(f"trim(lower({c}), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))" for c in ITEM_KEY)
UNIFY_ITEM_KEYS_SQL = f"""
WITH counts AS (SELECT {_KEY}, count(*) AS n FROM reviews GROUP BY {_KEY}),
chosen AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY {_PLAIN}) AS BIGINT) AS review_count,
         first_value({{{", ".join(f"'{c}': {c}" for c in ITEM_KEY)}}}) OVER (
           PARTITION BY {_PLAIN} ORDER BY n DESC, {", ".join(f"{c} NULLS FIRST" for c in ITEM_KEY)}) AS item
  FROM counts)
SELECT {_KEY}, {", ".join(f"item.{c} AS item_{c}" for c in ITEM_KEY)}, review_count FROM chosen"""
REVIEW_AUTHORS_SQL = rf"""
WITH split AS (
  SELECT DISTINCT review_id, text,
         regexp_extract(text, '[ \t\n\x0B\f\r\x{{A0}}][0-9][0-9,]* characters([^ \t\n\x0B\f\r\x{{A0}}]+), ((?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}})$',
                        ['name', 'day']) AS t,
         regexp_extract(text, '[ \t\n\x0B\f\r\x{{A0}}][0-9][0-9,]* characters[^ \t\n\x0B\f\r\x{{A0}}]+, (?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}}$') AS trailer
  FROM reviews),
dated AS (SELECT *, CAST(try_strptime(t.day, '%b %d, %Y') AS DATE) AS written_on FROM split)
SELECT review_id, CASE WHEN written_on IS NULL THEN text ELSE left(text, length(text) - length(trailer)) END AS body,
       CASE WHEN written_on IS NOT NULL THEN t.name END AS reviewer, written_on
FROM dated"""
QUALIFIED_ITEMS_SQL = f"SELECT * FROM ({ITEM_STATS_SQL}) WHERE review_count > 20 AND mean_rating >= 3.0"
PROJECT_REVIEWS_SQL = "SELECT review_id, brewery_name, beer_name, state, beer_style, avg_rating, text FROM reviews"
COUNT_ITEMS_SQL = f"""
SELECT CAST(coalesce(sum(review_count), 0) AS BIGINT) AS reviews, count(*) AS items,
       count(*) FILTER (WHERE review_count > 20 AND mean_rating >= 3.0) AS qualified_items
FROM ({ITEM_STATS_SQL})"""
ASSIGN_DENSE_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY brewery_name NULLS FIRST, beer_name NULLS FIRST,
       state NULLS FIRST, beer_style NULLS FIRST) - 1 AS BIGINT) AS id, {_KEY}
FROM ({QUALIFIED_ITEMS_SQL})"""
ASSIGN_ORDERED_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY beer_style NULLS FIRST, brewery_name NULLS FIRST,
       beer_name NULLS FIRST, state NULLS FIRST) - 1 AS BIGINT) AS id, {_KEY}
FROM ({QUALIFIED_ITEMS_SQL})"""
COLLECT_REVIEW_TEXTS_SQL = """
SELECT brewery_name, beer_name, state,
       coalesce(list(text ORDER BY text) FILTER (WHERE text IS NOT NULL), []) AS texts
FROM reviews GROUP BY brewery_name, beer_name, state"""
_OTHERS = ", ".join(c for c in REVIEW_COLUMNS if c != "review_id")
DEDUPE_REVIEWS_SQL = f"""
SELECT min(review_id) AS review_id, {_OTHERS} FROM reviews GROUP BY ALL"""
VALIDATE_REVIEWS_SQL = "SELECT review_id, reason IS NULL AS valid, reason FROM (SELECT review_id, CASE " \
    "WHEN brewery_name IS NULL OR beer_name IS NULL OR state IS NULL OR beer_style IS NULL THEN 'null_key' " \
    "WHEN ba_score IS NULL OR isnan(ba_score) OR ba_score < 0 OR ba_score > 5 THEN 'bad_score' " \
    "WHEN " + " OR ".join(f"({a} IS NOT NULL AND NOT {_DEC.format(x=a)})" for a in ASPECTS) + \
    " THEN 'bad_aspect' END AS reason FROM reviews)"


def export_reviews_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Dumps the review store to CSV with a header and a leading row index, then reads
    the files back."""
    path = f"{run_folder(spark, 'reviews-csv')}/reviews"
    export_csv(Tables(spark, folder).reviews, path, REVIEW_COLUMNS)
    return read_csv_export(spark, path).select("idx", *REVIEW_COLUMNS)


ITEM_DOCUMENTS_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, review_id, brewery_name, beer_name, state, beer_style,
         regexp_extract_all(regexp_replace(coalesce(text, ''), '[!-/:-@\[-`{-~]', ' ', 'g'),
                            '[^ \t\n\x{0B}\f\r\x{A0}]+') AS tk
  FROM reviews),
low AS (SELECT *, list_transform(list_slice(tk, 1, greatest(len(tk) - 5, 0)), lambda x: lower(x)) AS lt FROM rows),
stop AS (SELECT list(term) AS s FROM stop_terms),
kept AS (SELECT low.*, list_filter(lt, lambda x: NOT list_contains(stop.s, x)) AS kt FROM low, stop),
flat AS (SELECT rid, unnest(kt) AS token, generate_subscripts(kt, 1) AS pos FROM kept),
lem AS (SELECT f.rid, list(coalesce(l.lemma, f.token) ORDER BY f.pos) AS toks
        FROM flat f LEFT JOIN lemma_lexicon l ON l.form = f.token GROUP BY f.rid),
per AS (SELECT k.*, coalesce(m.toks, []) AS toks FROM kept k LEFT JOIN lem m ON m.rid = k.rid)
SELECT brewery_name, beer_name, state, beer_style,
       flatten(list(toks ORDER BY review_id, rid)) AS tokens, count(*) AS review_count
FROM per GROUP BY brewery_name, beer_name, state, beer_style"""
