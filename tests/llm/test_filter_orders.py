"""The filter audit against a loop over all orders.  All texts are made up for the tests."""

import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from palate.llm import filter_orders

DOCS = "doc_id long, text string, lang string, part string, digest string"


def test_each_order_matches_a_loop_over_the_rows(spark):
    rows = [(i, "xyz"[i % 3] if i % 7 else None, i % 2 == 0, i % 3 == 0 if i % 5 else None, i % 4 == 1, i % 6 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows * 2, "id long, lang string, p boolean, q boolean, r boolean, bad boolean")
    got = filter_orders.audit_filter_orders(docs, {x: F.col(x) for x in "pqr"}, F.col("lang"), {"bad_lost": F.col("bad")}).collect()
    assert len(got) == 4 * 6 * 3
    for r in got:
        mine = [x for x in rows * 2 if (x[1] or "") == r["part"]]
        fails = lambda row, f: bool(row["pqr".index(f) + 2])
        shapley = 0
        for order in map("".join, permutations("pqr")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [x for x in left if fails(x, f)]
                left = [x for x in left if not fails(x, f)]
                shapley += len(gone) if f == r["filter_order"][r["step"] - 1] else 0
                if (order, step) == (r["filter_order"], r["step"]):
                    assert (r["kept"], r["removed"]) == (len(left), len(gone))
                    assert r["redundant"] == sum(fails(x, f) for x in mine) - len(gone)
                    assert r["unique_fails"] == sum(fails(x, f) and sum(fails(x, g) for g in "pqr") == 1 for x in mine)
                    assert r["bad_lost"] == sum(x[5] for x in gone)
        assert r["shapley"] == shapley


def test_copies_are_rows_with_a_smaller_id_of_the_same_text(spark):
    rows = [(5, "a"), (3, "a"), (3, "a"), (9, "b"), (None, "a"), (None, "c"), (7, None), (8, ""), (2, "A")]
    docs = spark.createDataFrame([(i, t, "en", "p", "d") for i, t in rows], DOCS)
    got = filter_orders.with_copies(filter_orders.text_measures(docs)).collect()
    assert sorted(r["id"] for r in got if r["is_copy"]) == [5, 8] and len(got) == len(rows)


def test_measures_read_whole_texts(spark):
    docs = spark.createDataFrame([(1, "A b\tA\n\x0bc " * 50_000 + "Z", None, "p", "d"), (2, None, "en", "p", "d"), (3, " é# ", "en", "p", "d")], DOCS)
    got = {r["id"]: tuple(r)[3:] for r in filter_orders.text_measures(docs).collect()}
    assert got == {1: (200_001, 4, 100_001, 450_001, False), 2: (0, 0, 0, 0, False), 3: (1, 1, 0, 4, True)}


def test_no_rows_give_no_parts_and_too_many_filters_are_refused(spark):
    empty = spark.createDataFrame([], "id long, lang string")
    assert filter_orders.audit_filter_orders(empty, {"x": F.lit(True)}, F.col("lang"), {}).count() == 0
    with pytest.raises(ValueError):
        filter_orders.audit_filter_orders(empty, {str(i): F.lit(True) for i in range(9)}, F.col("lang"), {})


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_stored_documents_match_sql(spark, name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same(filter_orders.audit_document_filters(spark, folder), duck(folder, filter_orders.AUDIT_DOCUMENT_FILTERS_SQL))
