"""Source distances against a loop over all pairs and terms.  All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from palate.llm import source_divergence as sd

DOCS = "lang string, source string, text string, term string, n long, number int"


def made_docs():
    draw, words = random.Random(4), "Ale,Malt,hop,größe,ÅL,ål,don't,x1y,the,THE,été".split(",")
    rows = [(draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "c", "d", "é", None]),
             " ".join(draw.choice(words) for _ in range(draw.randrange(12)))) for _ in range(150)]
    rows += [("fr", "a", "un deux"), ("fr", "b", None), ("fr", None, "12 \n"), ("it", "a", None), ("en", "f", None),
             ("en", "a", "malt " * 3000), *[("en", "e", "same copy")] * 5]
    return [(*row, "x", 1, 2) for row in rows]


def brute_force(rows, most_terms):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        langs[lang].add(source)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    want = {}
    for lang, sources in langs.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        whole = Counter({t: sum(counts[lang, s][t] for s in sources) for t in kept})

        def shares(c):
            return {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources - {s}]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                for rank, (item, value) in enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1):
                    if part == "pair" or rank <= most_terms:
                        want[lang, s, part, rank] = item, value
    return want


@pytest.mark.parametrize("source_block, term_block", [(32, 4096), (2, 3)])
def test_distances_match_brute_force(spark, source_block, term_block):
    rows = made_docs()
    counts = sd.count_terms(spark.createDataFrame(rows, DOCS).repartition(5), 3).cache()
    sources = sd.number_sources(counts)
    found = sd.compare_pairs(counts, sources, source_block, term_block).withColumn("part", F.lit("pair")).unionByName(
        sd.telling_terms(counts, sources).withColumn("part", F.lit("term"))).collect()
    want = {(lang, s, part, item): value for (lang, s, part, _), (item, value) in brute_force(rows, 10 ** 9).items()}
    assert {(r["lang"], r["source"], r["part"], r["item"]): r["value"] for r in found} == want and len(found) == len(want)


def test_ranks_go_by_distance_then_name(spark):
    rows = made_docs()
    got = {(r["lang"], r["source"], r["part"], r["rank"]): (r["item"], r["value"])
           for r in sd.audit_sources(spark.createDataFrame(rows, DOCS), most_terms=3).collect()}
    assert got == brute_force(rows, 3)


def test_shares_of_very_large_counts_are_exact(spark):
    n, total = 3 * 10 ** 15 + 7, 9 * 10 ** 15 + 1
    row = spark.createDataFrame([(n, total, 10 ** 9)], "n long, total long, v long")
    assert row.select(sd.share(F.col("n"), F.col("total"), F.col("v"))).first()[0] == 1 + 10 ** 9 * (n + 1) // (total + 10 ** 9)


def test_no_documents_give_no_rows(spark):
    assert sd.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_stored_documents_match_sql(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(sd.compare_sources(spark, folder), duck(folder, sd.COMPARE_SOURCES_SQL))
