"""The corpus pipeline: from raw documents to a training mix.

Each stage takes `(spark, docs, sf_dir)`, works on all that the stage before it kept, and
returns documents with the same columns.  `run` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.common_lines import drop_common_lines
from palate.llm.decontamination import find_test_items
from palate.llm.fertility import judge
from palate.llm.mixing import emit_copies, plan_mix
from palate.llm.near_duplicates import near_duplicates
from palate.llm.store import stored
from palate.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds `row_key`: the `doc_id`, or for a row without one a number above all usual ids
    that depends on its text and language only, so that each such row is judged by itself."""
    digest = F.shiftrightunsigned(F.xxhash64("text", "lang"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("row_key", F.coalesce(F.col("doc_id").cast("long"), digest))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """`keyed` without its key and the rows whose key is in the one column of `dropped`."""
    return keyed.join(dropped.toDF("row_key").distinct(), "row_key", "left_anti").drop("row_key")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the length, repetition and tokenizer rules reject."""
    docs = _keyed(docs)
    return _without(docs, judge(docs, "row_key").where("not kept").select("id"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that ten or more documents share from all but the first of them, and
    documents that are left without words by that."""
    cleaned = drop_common_lines(_keyed(docs), "row_key", keep_first=True).where(r"n_dropped = 0 or text rlike '[^ \\t-\\r]'")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near copies."""
    nameless = docs.where("doc_id is null").dropDuplicates(["text", "lang"])
    docs = _keyed(docs.where("doc_id is not null").unionByName(nameless))
    return _without(docs, near_duplicates(docs, "row_key").where("not kept").select("id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    docs = _keyed(docs)
    return _without(docs, find_test_items(docs, read_table(spark, sf_dir, "benchmark"), "row_key").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins documents so that the sources reach their target shares."""
    return emit_copies(plan_mix(_keyed(docs), [5, 2, 1], 1.5, 2, id_col="row_key")).select(*docs.columns)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
