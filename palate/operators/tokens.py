"""Stop words, lemmas and stemming over review tokens.

Lookups are equi-joins of exploded tokens against the stop list and the lemma lexicon.
Those tables are bounded (checked before broadcasting), so each token costs one hash
probe in the JVM.  Suffix rules are joined with the distinct tokens.  The model
never rebuilds per-review arrays: it counts ``(item, term)`` pairs straight from the
token stream.  Per-review arrays are
rebuilt only where a query returns them, grouped by review id (the same shuffle that
makes review ids distinct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.functions import text as tx
from palate.functions.text import TRAILER_TOKENS
from palate.operators.joins import broadcast_if_small

LOOKUP_ROW_LIMIT = 5_000_000


def token_stream(df: DataFrame, keep: list[str], text_col: str = "text",
                 drop_last: int = TRAILER_TOKENS) -> DataFrame:
    """One row per token: `keep` columns, ``pos`` (0-based) and ``token`` (lower-cased).

    The text is lower-cased whole before splitting (lower-casing never adds or removes
    white space, so the tokens are those of lower-casing each token), which keeps the
    step out of interpreted lambda functions.  The split is projected once and trimmed
    in a second projection, so the regular expression runs once per text (the planner
    does not merge projections that would evaluate it twice).
    """
    lowered = F.lower(tx.strip_punctuation(F.col(text_col)))
    split = df.select(*keep, tx.tokenize(lowered).alias("_all"))
    kept = tx.drop_trailer(F.col("_all"), drop_last) if drop_last else F.col("_all")
    return split.select(*keep, F.posexplode(kept).alias("pos", "token"))


def remove_stop_terms(tokens: DataFrame, stop_terms: DataFrame,
                      token_col: str = "token") -> DataFrame:
    stop = broadcast_if_small(stop_terms.select(F.col("term").alias("_stop")).distinct(),
                              LOOKUP_ROW_LIMIT)
    return tokens.join(stop, tokens[token_col] == stop["_stop"], "left_anti")


def apply_lemmas(tokens: DataFrame, lexicon: DataFrame, token_col: str = "token") -> DataFrame:
    """Replaces each token equal to a lexicon form by its lemma; others stay."""
    lex = broadcast_if_small(lexicon.select(F.col("form").alias("_form"),
                                            F.col("lemma").alias("_lemma")), LOOKUP_ROW_LIMIT)
    joined = tokens.join(lex, tokens[token_col] == lex["_form"], "left")
    return joined.withColumn(token_col, F.coalesce(F.col("_lemma"), F.col(token_col))) \
        .drop("_form", "_lemma")


def model_terms(df: DataFrame, keep: list[str], stop_terms: DataFrame, lexicon: DataFrame,
                text_col: str = "text", drop_last: int = TRAILER_TOKENS) -> DataFrame:
    """The model's terms of each row: punctuation out, split, trailer dropped,
    lower-cased, stop terms removed, lemmas applied (one row per remaining token)."""
    stream = token_stream(df, keep, text_col, drop_last)
    return apply_lemmas(remove_stop_terms(stream, stop_terms), lexicon)


def regroup_by_review(reviews: DataFrame, tokens: DataFrame, id_col: str = "review_id",
                      token_col: str = "token") -> DataFrame:
    """Per review id, its tokens back in order; reviews without tokens get []."""
    grouped = tokens.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("pos", token_col))).alias("_t"))
    return (reviews.select(id_col).join(grouped, id_col, "left")
            .select(id_col, F.coalesce(F.transform("_t", lambda s: s[token_col]),
                                       F.array().cast("array<string>")).alias("tokens")))


def distinct_reviews(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """One row per review id (rows sharing an id are copies of each other)."""
    return reviews.select(*columns).dropDuplicates(["review_id"])


def stem_tokens(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """`tokens` with the longest matching suffix rule applied once to each ``token``.

    A rule matches when its suffix ends the token and leaves at least ``min_stem``
    characters before it; ties on suffix length go to the smaller rule id.  The ends of
    each distinct token are joined with the suffixes, so any number of rules will do.
    """
    longest = rules.agg(F.max(F.length("suffix"))).first()[0]
    if longest is None:
        return tokens
    token, length = F.col("token"), F.length("token")
    starts = F.sequence(F.greatest(length - longest + 1, F.lit(1)), length + 1)
    ends = tokens.select("token").distinct().select(
        "token", F.explode(F.transform(starts, lambda i: token.substr(i, length))).alias("suffix"))
    fitting = ends.join(rules, "suffix").where(length - F.length("suffix") >= F.col("min_stem"))
    best = fitting.groupBy("token").agg(F.min_by(
        F.struct("suffix", "replacement"), F.struct(-F.length("suffix"), F.col("rule_id"))).alias("_rule"))
    stem = F.concat(token.substr(F.lit(1), length - F.length("_rule.suffix")), F.col("_rule.replacement"))
    stems = best.select("token", stem.alias("_stem"))
    return tokens.join(stems, "token", "left").withColumn("token", F.coalesce("_stem", "token")).drop("_stem")
