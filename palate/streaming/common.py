"""Helpers for streams over the stored tables.

A file stream reads the files of one stored table.  Each micro-batch writes its result
as a version named by the batch id.  An attempt writes into a new folder of its own
under the version; a batch replayed after a restart finds its version already
committed and writes nothing, so no rows are added twice and nothing is overwritten.
Readers take one committed attempt per version.  The stream's own checkpoint keeps
the progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from palate.session import run_folder
from palate.sources.tables import table_path


BATCH_BYTES = 1 << 30  # of stored files that one micro-batch reads, where their number is not given


def stream_table(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """The stored table as a stream of its files.  A table of several part files is a folder
    and is streamed as such; Spark cannot stream from the path of a single file, so that one
    is picked by name from the folder it lies in.

    Without `files_per_batch`, a micro-batch takes files by their size, so that a backlog of
    many small files doesn't cost a micro-batch for each."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return spark.readStream.schema(schema).option(*limit).parquet(table_path(folder, name))
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
            .option(*limit).parquet(folder))


def version_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id:012d}"


def _committed(spark: SparkSession, table: str) -> dict[int, str]:
    """Per batch id, the path of its first committed attempt (marked with _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(table)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return {}
    out = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("batch="):
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(st.getPath())
                          if a.getPath().getName().startswith("attempt=")
                          and fs.exists(Path(a.getPath(), "_SUCCESS")))
        if attempts:
            out[int(name.split("=", 1)[1])] = attempts[0]
    return out


def versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the complete versions written so far."""
    return sorted(_committed(spark, table))


def read_version(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(_committed(spark, table)[batch_id])


def read_all_versions(spark: SparkSession, table: str, schema) -> DataFrame:
    """The union of every committed version (an empty table when there is none)."""
    paths = [p for _, p in sorted(_committed(spark, table).items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Writes `df` as the version of `batch_id` unless that version is already committed."""
    spark = df.sparkSession
    if batch_id in _committed(spark, table):
        return
    attempt = f"{version_path(table, batch_id)}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)


def stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh (checkpoint, table) pair of folders for one streaming job."""
    base = run_folder(spark, purpose)
    return f"{base}/checkpoint", f"{base}/table"


def run_available(query_builder) -> None:
    """Runs a stream over all data available now and waits for it to finish."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
