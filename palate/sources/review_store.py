"""The review store: a Parquet table that a crawl run clears and then appends to.

The store is a folder of runs.  Clearing starts a new run: a new, empty table folder
under the store, named so that later runs sort after earlier ones.  Nothing already
stored is deleted or rewritten; readers of the store see its latest complete run.
Each append is one Spark write job into the current run, so a batch that fails leaves
none of its rows behind (task output is committed only when the whole job succeeds).
Review ids are assigned per batch after the largest id already in the run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators.positions import with_positions
from palate.schemas import REVIEW_COLUMNS, REVIEWS

RUN_PREFIX = "run="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def runs(spark: SparkSession, store: str) -> list[str]:
    """Paths of the store's complete runs, oldest first."""
    jvm, root, fs = _fs(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        p = st.getPath()
        if p.getName().startswith(RUN_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append((p.getName(), p.toString()))
    return [path for _, path in sorted(out)]


def read_latest(spark: SparkSession, store: str) -> DataFrame:
    """The store's latest complete run (an empty table when it has none)."""
    found = runs(spark, store)
    if not found:
        return spark.createDataFrame([], REVIEWS)
    return spark.read.schema(REVIEWS).parquet(found[-1])


class ReviewStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.run_path: str | None = None

    def clear(self) -> None:
        """Starts a new, empty run; earlier runs stay on disk untouched."""
        name = f"{RUN_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.run_path = f"{self.path.rstrip('/')}/{name}"
        self.spark.createDataFrame([], REVIEWS).write.mode("errorifexists").parquet(self.run_path)

    def read(self) -> DataFrame:
        if self.run_path is None:
            return read_latest(self.spark, self.path)
        return self.spark.read.schema(REVIEWS).parquet(self.run_path)

    def append(self, batch: DataFrame, order: list[str]) -> None:
        """Appends a batch of review records (without ids), numbered after the stored ones."""
        if self.run_path is None:
            self.clear()
        base = self.read().agg(F.max("review_id")).first()[0]
        start = 0 if base is None else base + 1
        numbered = with_positions(batch, [F.col(c).asc_nulls_first() for c in order], "_n")
        numbered.withColumn("review_id", F.col("_n") + F.lit(start)).select(*REVIEW_COLUMNS) \
            .write.mode("append").parquet(self.run_path)


def write_reviews(spark: SparkSession, batches: Iterable[DataFrame], path: str,
                  order: list[str]) -> DataFrame:
    """Starts a new run of the store, appends every batch once, and returns the run's table."""
    store = ReviewStore(spark, path)
    store.clear()
    for batch in batches:
        store.append(batch, order)
    return store.read()
