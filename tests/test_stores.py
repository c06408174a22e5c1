"""Stores and round trips: catalog upserts, the review store, CSV export, unique ids,
aspect lines."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from palate.functions.aspects import parse_aspect_scores
from palate.plans import items
from palate.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS, REVIEWS
from palate.sources.review_store import read_latest, runs, write_reviews
from palate.sources.reviews_json import documents_to_table, read_reviews_json


def _record(i, name, first=None):
    return (i, "Maker", name, "OR", "Stout", first, None, None, None, None,
            "a", "b", "c", "d", "e", "", "")


def test_review_store_clears_then_numbers_appends(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="review-store-"), "reviews")
    fields = [c for c in REVIEW_COLUMNS if c != "review_id"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEWS.fields if f.name != "review_id")

    def batch(texts):
        rows = [tuple(t if f == "text" else (4.0 if f == "ba_score" else None) for f in fields) for t in texts]
        return spark.createDataFrame(rows, schema)

    first = write_reviews(spark, [batch(["left over"])], path, ["text"])
    assert [r["text"] for r in first.collect()] == ["left over"]
    stored = write_reviews(spark, [batch(["b", "a"]), batch(["c", None])], path, ["text"])
    got = sorted((r["review_id"], r["text"]) for r in stored.collect())
    assert got == [(0, "a"), (1, "b"), (2, None), (3, "c")]
    assert sorted((r["review_id"], r["text"]) for r in read_latest(spark, path).collect()) == got
    # the earlier run is still on disk, unchanged
    earlier = runs(spark, path)
    assert len(earlier) == 2
    assert [r["text"] for r in spark.read.parquet(earlier[0]).collect()] == ["left over"]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_csv_export_reads_back_as_the_same_records(spark, folder_name):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, folder_name)
    back = items.export_reviews_csv(spark, folder)
    src = spark.read.parquet(os.path.join(folder, "reviews.parquet"))
    # every field is text in the file; an empty string and a null are both an empty field
    as_text = src.select(*[F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c)
                           for c in REVIEW_COLUMNS])
    assert back.count() == src.count()
    assert sorted(r["idx"] for r in back.select("idx").collect()) == list(range(src.count()))
    assert back.select(*REVIEW_COLUMNS).exceptAll(as_text).count() == 0
    assert as_text.exceptAll(back.select(*REVIEW_COLUMNS)).count() == 0


def test_unique_ids_are_unique(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    got = items.assign_unique_ids(spark, os.path.join(root, "odd"))
    assert got.select("uid").distinct().count() == got.count()
    assert got.where(F.col("uid").isNull()).count() == 0


def test_aspect_lines(spark):
    lines = ["look: 4 | smell: 4.25", " look :4|taste: 3.5 ", "look: 4 | look: 5", "look: 4 | smell",
             "", None, "overall: 4.5/5", "look: 4 |"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["m"] for r in df.select("i", parse_aspect_scores(F.col("line")).alias("m")).collect()}
    assert got[0] == {"look": "4", "smell": "4.25"}
    assert got[1] == {"look": "4", "taste": "3.5"}
    assert got[2] == {"look": "5"}
    assert got[3] is None and got[4] is None and got[5] is None and got[7] is None
    assert got[6] == {"overall": "4.5/5"}


def test_json_dump_keeps_raw_strings_and_bad_lines(spark, tmp_path):
    # a made-up dump: numbers as text, an unknown key, a missing field and a broken line
    lines = ['{"review_id": 1, "beer_name": "Ale", "avg_rating": "3.90", "num_ratings": "48,112", "extra": 1}',
             r'{"review_id": 2, "text": "caf\u00e9 \"quoted\"\nline"}',
             '{"review_id": 3, "beer_name": "cut',
             '{"review_id": 4, "abv": "?", "ba_score": 4.25}']
    path = tmp_path / "dump.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {r["review_id"]: r for r in read_reviews_json(spark, str(path)).cache().collect()}
    assert got[1]["avg_rating"] == "3.90" and got[1]["num_ratings"] == "48,112"
    assert got[1]["_corrupt_record"] is None and got[1]["text"] is None
    assert got[2]["text"] == 'caf\u00e9 "quoted"\nline'
    assert got[4]["abv"] == "?" and got[4]["ba_score"] == 4.25
    broken = [r for r in got.values() if r["_corrupt_record"] is not None]
    assert len(broken) == 1 and broken[0]["_corrupt_record"] == lines[2]
    table = documents_to_table(spark, str(path))
    assert {"review_id", "beer_name", "avg_rating", "num_ratings", "extra", "text", "abv", "ba_score"} \
        <= set(table.columns)
