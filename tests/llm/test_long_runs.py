"""Patterns on texts that hold one very long run.  All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from palate.llm import quotes, surrogates

RUNS = ["x@" + "a." * 500_000, "a." * 500_000 + "@b", ">" * 1_000_000, "> " * 500_000, " " * 1_000_000, "Mr " * 300_000, "Mr A" + "b" * 1_000_000,
        "1" * 1_000_000, "12 " * 300_000, "1." * 500_000, "+1 " * 300_000, "é" * 1_000_000, "0f" * 500_000, "-" * 1_000_000]


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(list(enumerate(RUNS)), "i int, text string").repartition(8)


@pytest.mark.parametrize("pattern", [*surrogates.PATTERNS.values(), quotes._MARKS], ids=[*surrogates.PATTERNS, "quote marks"])
def test_patterns_read_long_runs(runs, pattern):
    assert runs.select(F.regexp_count("text", F.lit(pattern)).alias("n")).where("n >= 0").count() == len(RUNS)


def test_long_runs_are_replaced_and_the_rest_is_kept(spark):
    docs = spark.createDataFrame([(1, f"{RUNS[0]} and {RUNS[2]} end", "en")], "doc_id long, text string, lang string")
    text = surrogates.replace_personal_data(docs, "key").first()["text"]
    assert text.endswith(f" and {RUNS[2]} end") and not text.startswith("x@a.a.a")
