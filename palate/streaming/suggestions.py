"""Search suggestions for queries arriving as a stream, against a fixed catalog.

Each micro-batch answers its queries with the batch search and writes the answers as
its own version; a replayed batch finds its version committed and writes nothing, so
no query is answered twice, and the stream checkpoint makes sure none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palate.operators.search import search_suggestions
from palate.schemas import NAME_QUERIES
from palate.sources.tables import Tables
from palate.streaming.common import read_all_versions, run_available, stream_folders, stream_table, write_version

ANSWER_COLUMNS = ["query_id", "rank", "id", "label"]


def start_suggestions(spark: SparkSession, folder: str, checkpoint: str, table: str,
                      files_per_batch: int | None = None) -> None:
    catalog = Tables(spark, folder).beer_catalog
    queries = stream_table(spark, folder, "name_queries", NAME_QUERIES, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = search_suggestions(batch.select("query_id", "query"), catalog)
        write_version(answers.select(*ANSWER_COLUMNS), table, batch_id)

    run_available(queries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def stream_search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, table = stream_folders(spark, "suggestions-stream")
    start_suggestions(spark, folder, checkpoint, table)
    schema = "query_id long, rank int, id long, label string"
    return read_all_versions(spark, table, schema).select(*ANSWER_COLUMNS)
