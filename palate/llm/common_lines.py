"""Removal of lines that many documents share.

Line keys live in sorted runs, as in a log-structured store: each batch of documents adds
a run of its keys with the number of documents that hold them, and once a level has
`fan_in` runs they are merged into one run of the next level.  A batch is first
anti-joined with the keys that a run already shows to be common, so that boilerplate
settled by earlier batches is not counted and stored again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.store import new_folder, stored
from palate.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\r\x0b\x0c"
_KEY = ["key_a", "key_b"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed(line: Column) -> Column:
    """96 bits of hash, so that different lines stay apart in very large corpora."""
    return F.struct(F.xxhash64(line).alias("key_a"), F.hash(line).alias("key_b"))


def _keys(text: Column) -> Column:
    """One normalised line per line of the text: A-Z lower-cased, white space stripped."""
    return F.transform(_lines(F.translate(text, _UPPER, _LOWER)), lambda line: F.btrim(line, F.lit(_BLANKS)))


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """`doc, key_a, key_b`: each document's distinct line keys of `min_chars` or more."""
    long_enough = F.filter(_keys(F.col(text_col)), lambda line: F.char_length(line) >= min_chars)
    keys = docs.select(F.col(id_col).alias("doc"), F.explode(F.array_distinct(F.transform(long_enough, _hashed))).alias("key"))
    return keys.select("doc", "key.*")


class LineRuns:
    """Sorted runs of line keys with document counts, by level."""

    def __init__(self, spark: SparkSession, min_docs: int, fan_in: int = 2):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.levels: list[list[str]] = []

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key_a long, key_b int, n_docs long").parquet(*paths)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = new_folder(self.spark, f"lines-level{level}")
        counts.sortWithinPartitions(*_KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._read(merged).groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs")), level + 1)

    def _runs(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def add(self, keys: DataFrame) -> None:
        """Counts a batch's `line_keys`.  Batches must not share documents."""
        counts = keys.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n_docs"))
        if runs := self._runs():
            settled = self._read(runs).where(F.col("n_docs") >= self.min_docs).select(*_KEY)
            counts = counts.join(settled, _KEY, "left_anti")
        self._write(counts, 0)

    def common(self) -> DataFrame:
        """The keys held by at least `min_docs` documents of all batches, each once."""
        runs = self._runs()
        if len(runs) > 1:
            totals = self._read(runs).groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"))
        else:
            totals = self._read(runs)
        return totals.where(F.col("n_docs") >= self.min_docs).select(*_KEY)


def id_ranges(docs: DataFrame, id_col: str, parts: int) -> list[DataFrame]:
    """All rows of `docs` in up to `parts` batches by id, so that a stored table in id order
    is read once in all.  Null ids are in the first batch."""
    ids = F.col(id_col)
    low, high = docs.agg(F.min(ids), F.max(ids)).first()
    if low is None or high - low < parts:
        return [docs]
    edges = [low + (high - low) * i // parts for i in range(1, parts)]
    batches = [docs.where((ids < edges[0]) | ids.isNull())]
    batches += [docs.where((ids >= a) & (ids < b)) for a, b in zip(edges, edges[1:])]
    return [*batches, docs.where(ids >= edges[-1])]


def without_lines(docs: DataFrame, common: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """`docs` without the lines whose keys are in `common`; see `drop_common_lines`.

    If `common` has a column `first`, the document of that id keeps the line."""
    hits = line_keys(docs, id_col, text_col, min_chars).join(common, _KEY)
    if "first" in common.columns:
        hits = hits.where("doc <> first")
    hits = (hits.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set(F.struct(*_KEY)).alias("__hits")))
    lines = F.arrays_zip(_lines(F.col(text_col)).alias("line"), _keys(F.col(text_col)).alias("key"))
    left = F.filter(lines, lambda x: ~F.array_contains(F.col("__hits"), _hashed(x["key"])))
    kept = F.when(F.col("__hits").isNull(), _lines(F.col(text_col))).otherwise(left["line"])
    joined = docs.drop("n_lines", "n_dropped").join(hits, F.col(id_col).eqNullSafe(F.col("__doc")), "left")
    return (joined.withColumn("__kept", kept)
            .withColumn("n_lines", F.size(_lines(F.col(text_col))).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("__kept"))
            .withColumn(text_col, F.when(F.col("__hits").isNull(), F.col(text_col)).otherwise(F.array_join("__kept", "\n")))
            .drop("__doc", "__hits", "__kept"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_chars: int = 1, batches: int = 4, keep_first: bool = False) -> DataFrame:
    """`docs` without the lines whose keys stand in at least `min_docs` documents.

    A key is a line without white space at its ends and with A-Z lower-cased; keys shorter
    than `min_chars` characters always stay.  Adds `n_lines` (before) and `n_dropped`, in
    place of columns of those names.  A null text counts as one empty line and stays null;
    a text that loses all lines becomes empty.  Each row counts as a document.  With
    `keep_first`, the document with the smallest id of those that hold a line keeps it, so
    that no content is lost altogether; ids must not be null then.
    """
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in id_ranges(docs, id_col, batches):
        runs.add(line_keys(batch, id_col, text_col, min_chars))
    common = runs.common()
    if keep_first:
        holders = line_keys(docs, id_col, text_col, min_chars).join(common, _KEY)
        common = stored(holders.groupBy(*_KEY).agg(F.min("doc").alias("first")), "first-holders")
    return without_lines(docs, common, id_col, text_col, min_chars)


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document's line counts and the digest of what stays of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
