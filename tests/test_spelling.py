"""Names that misspelt searches almost begin, against the edit distance to every name.
The texts are made up for the tests, or misspelt from stored names."""

import os
import random

import pytest

from conftest import data_root
from palate.operators import search
from palate.sources.tables import Tables

SPACE = " \t\n\x0b\f\r\xa0"


def edits(text, name):
    """The fewest edits from `text` to any beginning of `name`."""
    row = list(range(len(name) + 1))
    for i, c in enumerate(text, 1):
        last, row = row, [i]
        for j, d in enumerate(name, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d)))
    return min(row)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_corrections_match_brute_force(spark, folder_name):
    catalog = Tables(spark, os.path.join(data_root(), folder_name)).beer_catalog.limit(150).cache()
    names = {n for r in catalog.collect() for n in (r["beer_name"], r["brewery_name"]) if n is not None}
    draw, texts = random.Random(2), ["", "  ", "a", "ab", "abc", " IPA ", "zzzzzzzz", "é"]
    for name in draw.choices(sorted(names), k=40):
        text = list(name[:draw.randrange(2, 25)])
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at:at + draw.randrange(2)] = draw.choice(["", "x", "e", "é"])
        texts.append("".join(text).upper() if draw.random() < 0.2 else "".join(text))
    want = {}
    for text in set(texts):
        plain = text.lower().strip(SPACE)
        found = sorted((edits(plain, n.lower().strip(SPACE)), n) for n in names)
        found = [(e, n) for e, n in found if e <= 2 and 3 * e < len(plain)]
        want |= {(text, rank): (n, e) for rank, (e, n) in enumerate(found[:10], 1)}
    queries = spark.createDataFrame([(t,) for t in set(texts)], "query string")
    assert {(r["query"], r["rank"]): (r["name"], r["edits"]) for r in search.almost_matching(queries, catalog).collect()} == want
