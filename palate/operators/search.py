"""Name search over the catalog, for whole tables of typed queries.

* Range scans ("the first n names at or after the query") merge the sorted queries into
  the sorted names: a query's lower bound is the number of names before it, computed
  by a distributed running count, and its hits are the names at the next n positions,
  found by an equi-join on position.
* Substring search probes an n-gram index of the lower-cased labels with each query's
  rarest gram, then checks the candidates exactly.
* Spelling correction looks for pieces of the typed text near their place in the names, since
  few edits leave a piece intact, and measures the edits of those names only.
* Word-prefix search probes an index of word prefixes with one query word and checks
  the remaining words on the candidates.

None of these compares every query with every record.  Each distinct text is answered and
ranked once; only the finished rows are joined to the query ids that typed it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.functions.labels import display_label
from palate.functions.text import WHITE_SPACE
from palate.functions.values import STRIP_CLASS
from palate.operators.positions import with_running_count
from palate.session import reliable_checkpoint

SCAN_LIMIT = 10
MIN_QUERY_CHARS = 3
MENU_SIZE = 10
GRAM = 3
MAX_EDITS = 2
SHARES = 16  # least parts in which all records found for the texts are joined to their query ids
SHARE_ROWS = 2_000_000  # rows made for one part, about; larger results take more parts
PIECE = 4  # most characters by which a piece of a misspelt text is looked up

SEARCH_FIELDS = ["beer_name", "brewery_name"]


def with_labels(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("label", display_label(F.col("beer_name"), F.col("brewery_name")))


def _texts(queries: DataFrame) -> DataFrame:
    return queries.select("query").distinct()


def _per_id(queries: DataFrame, found: DataFrame) -> DataFrame:
    """What was found for each distinct text, for every query id that typed it."""
    return queries.select("query_id", "query").join(found, "query")


def _all_per_id(asked: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """`asked` joined on `text` to all records found for it, an unbounded number.

    A popular text with many records gives their product, far larger than what is read to make
    it.  The work is therefore dealt out by the rows to be made: the records of a text in as many
    shares as its product needs, and all shares to as many tasks as the whole result needs."""
    found = reliable_checkpoint(found)
    made = F.col("_asked") * F.col("_found")
    products = reliable_checkpoint(asked.groupBy(text).agg(F.count(F.lit(1)).alias("_asked")).join(
        found.groupBy(text).agg(F.count(F.lit(1)).alias("_found")), text).select(text, made.alias("_made")))
    total = products.agg(F.sum("_made")).first()[0] or 0
    n_tasks = max(SHARES, math.ceil(total / SHARE_ROWS))
    shares = products.select(text, F.ceil(F.col("_made") * n_tasks / max(total, 1)).cast("int").alias("_shares"))
    left = asked.join(shares, text).withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    right = found.join(shares, text).withColumn("_share", F.pmod(F.xxhash64("id"), F.col("_shares")).cast("int"))
    left, right = (side.drop("_shares").repartition(n_tasks, text, "_share") for side in (left, right))
    return left.join(right.hint("merge"), [text, "_share"]).drop("_share")


def _scan(texts: DataFrame, catalog: DataFrame, field: str, limit: int, min_chars: int) -> DataFrame:
    probes = texts.where(F.length("query") >= min_chars).select(
        F.col("query").alias("_v"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_cid"))
    names = catalog.where(F.col(field).isNotNull()).select(
        F.col(field).alias("_v"), F.lit(1).alias("_kind"), F.col("id").alias("_cid"))
    # a query sorts before names equal to it, so its count is of names strictly below
    order = [F.col("_v").asc(), F.col("_kind").asc(), F.col("_cid").asc()]
    counted = with_running_count(probes.unionByName(names), order, F.col("_kind") == 1, "_before")
    positions = counted.where(F.col("_kind") == 1).select(
        F.col("_before").alias("_cpos"), F.col("_cid").alias("id"), F.col("_v").alias("value"))
    bounds = counted.where(F.col("_kind") == 0).select(
        F.col("_v").alias("query"), F.col("_before").alias("_lb"))
    wanted = bounds.select("query", "_lb", F.explode(
        F.sequence(F.col("_lb"), F.col("_lb") + (limit - 1))).alias("_cpos"))
    return wanted.join(positions, "_cpos").select(
        "query", (F.col("_cpos") - F.col("_lb") + 1).cast("int").alias("pos"),
        F.col("id").cast("long").alias("id"), "value")


def range_scan(queries: DataFrame, catalog: DataFrame, field: str, limit: int = SCAN_LIMIT,
               min_chars: int = MIN_QUERY_CHARS) -> DataFrame:
    """Per query of at least `min_chars` characters: the first `limit` records whose
    `field` is >= the query (code point order, case-sensitive), by value then id.

    Returns ``query_id, pos (1..limit), id, value``.
    """
    hits = _scan(_texts(queries), catalog, field, limit, min_chars)
    return _per_id(queries, hits).select("query_id", "pos", "id", "value")


def _scans(texts: DataFrame, catalog: DataFrame, limit: int) -> DataFrame:
    beers, makers = (_scan(texts, catalog, f, limit, MIN_QUERY_CHARS).withColumn("field", F.lit(f))
                     for f in SEARCH_FIELDS)
    return beers.unionByName(makers)


def name_range_scan(queries: DataFrame, catalog: DataFrame, limit: int = SCAN_LIMIT) -> DataFrame:
    return _per_id(queries, _scans(_texts(queries), catalog, limit)).select("query_id", "field", "pos", "id", "value")


def _candidates(texts: DataFrame, catalog: DataFrame, limit: int = SCAN_LIMIT) -> DataFrame:
    scans = _scans(texts, catalog, limit)
    n_first = F.count(F.when(F.col("field") == SEARCH_FIELDS[0], 1)).over(Window.partitionBy("query"))
    numbered = scans.withColumn("position", F.when(
        F.col("field") == SEARCH_FIELDS[0], F.col("pos")).otherwise(n_first + F.col("pos")))
    labels = with_labels(catalog).select("id", "label")
    return numbered.join(labels, "id").select(
        "query", F.col("position").cast("int").alias("position"), F.col("field").alias("source"), "id", "label")


def search_candidates(queries: DataFrame, catalog: DataFrame, limit: int = SCAN_LIMIT) -> DataFrame:
    """Beer-name hits (positions 1..) then maker-name hits numbered on; repeats kept."""
    return _per_id(queries, _candidates(_texts(queries), catalog, limit)).drop("query")


def tier(label: Column, query: Column) -> Column:
    """1: starts with the query (any case); 2: contains it in exact case; 3: the rest."""
    return (F.when(F.startswith(F.lower(label), F.lower(query)), 1)
            .when(F.contains(label, query), 2).otherwise(3))


def menus(texts: DataFrame, catalog: DataFrame, size: int = MENU_SIZE) -> DataFrame:
    """The suggestion menu of each distinct text: range-scan candidates whose label holds
    it (any case), ranked by tier then candidate position, first `size` kept."""
    kept = _candidates(texts, catalog).where(F.contains(F.lower("label"), F.lower("query")))
    w = Window.partitionBy("query").orderBy(tier(F.col("label"), F.col("query")), "position")
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "id", "label")


def search_suggestions(queries: DataFrame, catalog: DataFrame, size: int = MENU_SIZE) -> DataFrame:
    """The suggestion menu of every query id."""
    return _per_id(queries, menus(_texts(queries), catalog, size)).select("query_id", "rank", "id", "label", "query")


def unanswered_searches(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Texts long enough to be looked up whose menu is empty, with how often and when they
    were typed: ``query, times_asked, first_asked, last_asked``."""
    asked = queries.where(F.length("query") >= MIN_QUERY_CHARS).groupBy("query").agg(
        F.count(F.lit(1)).alias("times_asked"), F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"))
    return asked.join(menus(_texts(queries), catalog).select("query"), "query", "left_anti")


def _plain(text: Column) -> Column:
    return F.btrim(F.lower(text), F.lit(WHITE_SPACE))


def almost_matching(texts: DataFrame, catalog: DataFrame, size: int = MENU_SIZE) -> DataFrame:
    """For each distinct `query`, the catalog names that it almost begins: ``query, rank, name, edits``.

    Fewer than a third of its characters may have to be changed, and two at most.  Case and outer
    white space don't count.  A text split in one more piece than it may have edits keeps a piece
    intact, moved by as many places at most; names are found by the first characters of a piece."""
    typed = texts.select("query", _plain(F.col("query")).alias("_text"))
    most = F.least(F.lit(MAX_EDITS), F.floor((F.length("_text") - 1) / 3)).cast("int")
    asked = typed.select("_text").distinct().where(F.length("_text") > 0).withColumn("_most", most)
    step = F.floor(F.length("_text") / (F.col("_most") + 1)).cast("int")
    probes = asked.select("_text", "_most", F.least(step, F.lit(PIECE)).alias("_n"), F.explode(
        F.transform(F.sequence(F.lit(0), "_most"), lambda i: i * step + 1)).alias("_from"))
    probes = probes.select("_text", "_most", F.substr("_text", F.col("_from"), F.col("_n")).alias("_piece"), F.explode(
        F.sequence(F.greatest(F.col("_from") - F.col("_most"), F.lit(1)), F.col("_from") + F.col("_most"))).alias("_at"))
    names = catalog.select(F.explode(F.array(*SEARCH_FIELDS)).alias("name")).where("name is not null").distinct().withColumn("_name", _plain(F.col("name")))
    length = F.length("_name")
    pieces = names.where(length > 0).select("name", "_name", F.posexplode(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(PIECE), length - i + 1)), lambda n: F.substr("_name", i, n)))).alias("_at", "_pieces"))
    pieces = pieces.select("name", "_name", (F.col("_at") + 1).alias("_at"), F.explode("_pieces").alias("_piece"))
    pairs = probes.join(pieces, ["_piece", "_at"]).select("_text", "_most", "name", "_name").distinct()
    begins = [F.levenshtein(F.col("_text"), F.substr("_name", F.lit(1), F.greatest(F.length("_text") + i, F.lit(0))))
              for i in range(-MAX_EDITS, MAX_EDITS + 1)]
    fits = pairs.withColumn("edits", F.least(*begins)).where("edits <= _most")
    w = Window.partitionBy("_text").orderBy("edits", "name")
    ranked = fits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)
    return typed.join(ranked, "_text").select("query", "rank", "name", "edits")


def _grams(text: Column, n: int) -> Column:
    """Distinct substrings of length `n` (the whole text when shorter than `n`)."""
    length = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(length - n + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, n)))


def _containing(texts: DataFrame, catalog: DataFrame, gram: int) -> DataFrame:
    labelled = with_labels(catalog).select("id", "label", F.lower("label").alias("_low"))
    index = labelled.select("id", F.explode(F.array_union(
        F.flatten(F.array(*[_grams(F.col("_low"), g) for g in range(1, gram)])),
        _grams(F.col("_low"), gram))).alias("_gram")).where(F.length("_gram") > 0)
    gram_df = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_df"))
    asked = texts.where(F.length("query") > 0).select("query", F.lower("query").alias("_q"))
    q_grams = asked.select("_q").distinct().select(
        "_q", F.explode(_grams(F.col("_q"), gram)).alias("_gram"))
    rated = q_grams.join(gram_df, "_gram", "left").withColumn("_df", F.coalesce("_df", F.lit(0)))
    probe = rated.groupBy("_q").agg(F.min_by("_gram", F.struct("_df", "_gram")).alias("_gram"))
    cands = probe.join(index, "_gram").join(labelled, "id")
    found = cands.where(F.contains(F.col("_low"), F.col("_q"))).select("_q", "id", "label")
    return asked.join(found, "_q").select("query", F.col("id").cast("long").alias("id"), "label")


def name_contains(queries: DataFrame, catalog: DataFrame, gram: int = GRAM) -> DataFrame:
    """Per non-empty query, every record whose label contains it, both lower-cased."""
    found = _containing(_texts(queries), catalog, gram)
    return _all_per_id(queries.select("query_id", "query"), found, "query").drop("query")


def rank_suggestions(queries: DataFrame, catalog: DataFrame, size: int = MENU_SIZE) -> DataFrame:
    """Whole-catalog matches ranked into tiers, then by id; first `size` kept."""
    t = tier(F.col("label"), F.col("query"))
    w = Window.partitionBy("query").orderBy(t, "id")
    ranked = (_containing(_texts(queries), catalog, GRAM).withColumn("tier", t)
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size))
    return _per_id(queries, ranked).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "id", "label", F.col("tier").cast("int").alias("tier"))


def _words(text: Column) -> Column:
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), F.lit(f"{STRIP_CLASS}+"), -1)
    return F.filter(pieces, lambda w: F.length(w) > 0)


def name_token_search(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records where every query word starts some word of the beer or maker name.

    Each distinct word list is matched once, then joined back to its query ids.
    """
    recs = catalog.select("id", F.concat(_words(F.col("beer_name")),
                                         _words(F.col("brewery_name"))).alias("_words"))
    prefixes = recs.select("id", F.explode("_words").alias("_w")).select(
        "id", F.explode(F.transform(F.sequence(F.lit(1), F.length("_w")),
                                    lambda n: F.substring("_w", 1, n))).alias("_p")).distinct()
    asked = queries.select("query_id", _words(F.col("query")).alias("_qw")) \
        .where(F.size("_qw") > 0).withColumn("_key", F.array_join("_qw", " "))
    q = asked.select("_key", "_qw").dropDuplicates(["_key"])
    # probe with the longest query word, the most selective prefix
    q = q.withColumn("_p", F.aggregate("_qw", F.lit(""), lambda acc, w: F.when(
        F.length(w) > F.length(acc), w).otherwise(acc)))
    cands = q.join(prefixes, "_p").join(recs, "id")
    ok = F.forall("_qw", lambda t: F.exists("_words", lambda w: F.startswith(w, t)))
    found = cands.where(ok).select("_key", "id").distinct()
    return _all_per_id(asked.select("query_id", "_key"), found, "_key").select(
        "query_id", F.col("id").cast("long").alias("id")).distinct()
