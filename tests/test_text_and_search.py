"""Text preparation, TF-IDF and suggestion ranking on small rows built by the tests.

The review texts, names and queries are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from palate.functions import text as tx
from palate.functions.labels import highlight_match
from palate.operators import search, similarity, tokens, weighting
from palate.operators.items import assign_dense_ids

NBSP = " "
STOP = ["it", "isn", "t", "a", "of", "can", "2"] + [str(i) for i in range(100)]
LEXICON = [("malts", "malt"), ("fingers", "finger")]


@pytest.fixture(scope="module")
def lookups(spark):
    stop = spark.createDataFrame([(s,) for s in sorted(set(STOP))], "term string")
    lex = spark.createDataFrame(LEXICON, "form string, lemma string")
    return stop, lex


def model_tokens(spark, lookups, texts, lemmas=True):
    stop, lex = lookups
    df = spark.createDataFrame(list(enumerate(texts)), "review_id long, text string")
    lexicon = lex if lemmas else lex.limit(0)
    terms = tokens.model_terms(df, ["review_id"], stop, lexicon)
    out = tokens.regroup_by_review(df, terms).orderBy("review_id").collect()
    return [" ".join(r["tokens"]) for r in out]


def test_review_text_to_tokens(spark, lookups):
    texts = [f"Bright malts, 12oz can; 2 fingers of head.{NBSP}575 characterstaster1, Apr 22, 2016",
             f"It isn't sweet.{NBSP}1,287 characterstaster2, Mar 25, 2016",
             "99 100 05 malt malt a b c d e",
             "CAFÉ crème a b c d e",
             "too short to keep",
             "",
             None]
    got = model_tokens(spark, lookups, texts, lemmas=False)
    assert got == ["bright malts 12oz fingers head", "sweet", "100 05 malt malt", "café crème", "", "", ""]
    assert model_tokens(spark, lookups, texts[:1])[0] == "bright malt 12oz finger head"


def test_punctuation_and_split_keep_length(spark):
    df = spark.createDataFrame([("a!b\"c#d★e“f”",), (f"x{NBSP}y\t z\x0bw",)], "t string")
    rows = df.select(tx.strip_punctuation(F.col("t")).alias("c"), tx.tokenize(F.col("t")).alias("k")).collect()
    assert rows[0]["c"] == "a b c d★e“f”"
    assert rows[1]["k"] == ["x", "y", "z", "w"]


def test_tfidf_weights_and_zero_weight_term(spark):
    docs = [(0, "hop hop malt beer"), (1, "malt roast roast roast beer"), (2, "hop citrus beer")]
    terms = spark.createDataFrame([(i, t) for i, d in docs for t in d.split()], "id long, token string")
    counts = weighting.term_counts(terms)
    vocab = weighting.build_vocabulary(counts, 3)
    order = [r["term"] for r in vocab.orderBy("term_id").collect()]
    assert order == ["beer", "hop", "roast", "malt", "citrus"]
    w = {(r["id"], r["term"]): r["weight"] for r in weighting.weigh(counts, vocab).collect()}
    assert abs(w[(0, "hop")] - 0.234891) < 1e-6 and abs(w[(0, "malt")] - 0.117446) < 1e-6
    assert abs(w[(1, "roast")] - 0.626975) < 1e-6 and abs(w[(2, "citrus")] - 0.400189) < 1e-6
    assert w[(0, "beer")] == 0
    tops = weighting.top_terms(weighting.weigh(counts, vocab)).collect()
    assert "beer" not in {r["term"] for r in tops}


def test_suggestion_tiers(spark):
    cat = spark.createDataFrame([(0, "Impaled Stout", "North Works"), (1, "Amber", "Pale Horse Co."),
                                 (2, "pale lager", "South Works"), (3, "Porter", "South Works")],
                                "id long, beer_name string, brewery_name string")
    q = spark.createDataFrame([(7, "Pale")], "query_id long, query string")
    got = [(r["id"], r["tier"]) for r in search.rank_suggestions(q, cat).orderBy("rank").collect()]
    assert got == [(2, 1), (1, 2), (0, 3)]


def test_range_scan_is_case_sensitive_and_unbounded(spark):
    cat = spark.createDataFrame([(i, n, "M") for i, n in enumerate(["Porter", "pale", "Pale Ale", "Zed", "(512) IPA"])],
                                "id long, beer_name string, brewery_name string")
    q = spark.createDataFrame([(1, "Pal"), (2, "pa"), (3, "(51")], "query_id long, query string")
    got = search.range_scan(q, cat, "beer_name").orderBy("query_id", "pos").collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append(r["value"])
    assert by_q[1] == ["Pale Ale", "Porter", "Zed", "pale"]
    assert 2 not in by_q
    assert by_q[3][:2] == ["(512) IPA", "Pale Ale"]


def test_repeated_queries_get_the_same_hits_as_one(spark):
    # a popular query typed under many ids, its lower-cased twin, and odd rows
    cat = spark.createDataFrame([(0, "Pale Ale", "North Works"), (1, "Amber", "Pale Horse Co."),
                                 (2, "Pale Ale", "South Works"), (3, None, "Nameless"),
                                 (4, "Stout", None)],
                                "id long, beer_name string, brewery_name string")
    rows = [(i, "Pale") for i in range(40)] + [(100, "pale"), (101, None), (102, ""), (103, "Pa"),
                                                (104, "  ")]
    q = spark.createDataFrame(rows, "query_id long, query string")
    lone = spark.createDataFrame([(0, "Pale")], "query_id long, query string")

    def per_id(df, cols):
        out = {}
        for r in df.collect():
            out.setdefault(r["query_id"], []).append(tuple(r[c] for c in cols))
        return {k: sorted(v, key=str) for k, v in out.items()}

    cases = [(search.range_scan(q, cat, "beer_name"), search.range_scan(lone, cat, "beer_name"),
              ["pos", "id", "value"]),
             (search.name_contains(q, cat), search.name_contains(lone, cat), ["id", "label"]),
             (search.name_token_search(q, cat), search.name_token_search(lone, cat), ["id"])]
    for many, one, cols in cases:
        got, want = per_id(many, cols), per_id(one, cols)[0]
        assert all(got[i] == want for i in range(40))
        assert not {101, 102, 104} & set(got)
    contains = per_id(search.name_contains(q, cat), ["id"])
    assert contains[100] == [(0,), (1,), (2,)]
    assert contains[103] == [(0,), (1,), (2,)]
    assert 103 not in per_id(search.range_scan(q, cat, "beer_name"), ["id"])


def test_highlight_is_literal_and_case_blind(spark):
    df = spark.createDataFrame([("A|B (512) a|b", "a|b")], "label string, q string")
    assert df.select(highlight_match(F.col("label"), F.col("q"))).first()[0] == \
        "<strong>A|B</strong> (512) <strong>a|b</strong>"


def test_ids_survive_repartitioning(spark):
    rows = [(f"m{i % 7}", f"b{i}", None if i % 5 == 0 else "s", "x") for i in range(200)]
    df = spark.createDataFrame(rows, "brewery_name string, beer_name string, state string, beer_style string")
    a = {tuple(r[1:]): r[0] for r in assign_dense_ids(df).select("id", "brewery_name", "beer_name", "state", "beer_style").collect()}
    b = {tuple(r[1:]): r[0] for r in assign_dense_ids(df.repartition(13).orderBy(F.rand(3))).select(
        "id", "brewery_name", "beer_name", "state", "beer_style").collect()}
    assert a == b and sorted(a.values()) == list(range(200))


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    from palate.operators.joins import broadcast_if_small, measured_bytes

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    small = spark.createDataFrame([(i, "x" * 10) for i in range(3)], "k long, s string")
    assert measured_bytes(small) == 3 * len('{"k":0,"s":"xxxxxxxxxx"}')
    assert hinted(broadcast_if_small(small, known_rows=3))
    # few rows, but each one far too long to copy to every task
    wide = spark.range(3).withColumnRenamed("id", "k").withColumn("s", F.repeat(F.lit("y"), 30_000_000))
    assert not hinted(broadcast_if_small(wide, known_rows=3))
    assert not hinted(broadcast_if_small(small, max_rows=2, known_rows=3))


def test_neighbor_search_shuffles_blocks_not_rows(spark):
    n_blocks = 6
    vectors = similarity.prepare_vectors(spark.range(600).select(
        "id", F.array(F.sin("id"), F.cos("id")).alias("v")), "id", "v")
    pairs = similarity._block_pairs(similarity._blocks(vectors, n_blocks), n_blocks).select("a", "b").collect()
    assert len(pairs) == n_blocks * (n_blocks + 1) // 2
    assert len({frozenset(p) for p in pairs}) == len(pairs)


def test_stemming_takes_any_number_of_rules(spark):
    many = spark.range(12_000).select(
        F.col("id").alias("rule_id"), F.concat(F.lit("q"), "id").alias("suffix"), F.lit("").alias("replacement"),
        F.lit(1).alias("min_stem"))
    rules = many.unionByName(spark.createDataFrame(
        [(20_001, "ing", "", 3), (20_002, "ring", "r", 3), (20_000, "ing", "e", 3)],
        "rule_id long, suffix string, replacement string, min_stem int"))
    words = ["brewing", "sharing", "ring", "aq77", "", "ale"]
    stream = spark.createDataFrame(list(enumerate(words)), "pos int, token string")
    got = tokens.stem_tokens(stream, rules).orderBy("pos").collect()
    assert [r["token"] for r in got] == ["brewe", "shar", "ring", "a", "", "ale"]


def test_hits_of_one_popular_text_are_joined_in_many_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        asked = spark.range(50).selectExpr("id AS query_id", "'ale' AS query")
        found = spark.range(200).selectExpr("'ale' AS query", "id", "'a label' AS label")
        joined = search._all_per_id(asked, found, "query")
        sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == joined.distinct().count() == 50 * 200
        assert max(sizes) < 50 * 200
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_tasks_grow_with_the_hits_they_make(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARE_ROWS", 500)
    asked = spark.createDataFrame([(i, "ale") for i in range(100)], "query_id long, query string")
    catalog = spark.createDataFrame([(i, "Pale Ale", f"Maker {i}") for i in range(100)], "id long, beer_name string, brewery_name string")
    hits = search.name_contains(asked, catalog)
    sizes = [row["count"] for row in hits.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == hits.distinct().count() == 100 * 100
    assert max(sizes) <= 10 * 500
