"""Recommendation requests answered as they arrive.

The cards of every catalog record are prepared once and written as a table; the stream of
requests is joined with it and its answers are appended to a table of their own.  Spark
keeps which requests were read in the stream's checkpoint and which files were committed in
the table's log, so after a stop or a crash no request is answered twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators.catalog import CARD_COLUMNS, catalog_cards
from palate.schemas import REC_REQUESTS
from palate.session import run_folder
from palate.sources.tables import Tables
from palate.streaming.common import run_available, stream_folders, stream_table


def prepare_cards(catalog: DataFrame) -> DataFrame:
    """`catalog_cards`, stored by item, so that no batch has to build them again."""
    path = f"{run_folder(catalog.sparkSession, 'catalog-cards')}/cards"
    catalog_cards(catalog).write.parquet(path)
    return catalog.sparkSession.read.parquet(path)


def start_recommendations(spark: SparkSession, folder: str, checkpoint: str, table: str, cards: DataFrame | None = None,
                          files_per_batch: int = 1) -> None:
    """Answers all requests that arrived since the last start, with `cards` or freshly prepared ones."""
    cards = prepare_cards(Tables(spark, folder).beer_catalog) if cards is None else cards
    requests = stream_table(spark, folder, "rec_requests", REC_REQUESTS, files_per_batch)
    answers = requests.select("request_id", F.col("beer_id").alias("item_id")).join(cards, "item_id")
    run_available(answers.select("request_id", "position", "id", *CARD_COLUMNS).writeStream.outputMode("append")
                  .format("parquet").option("path", table).option("checkpointLocation", checkpoint))


def stream_rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen item's card and its neighbours' cards for every request of the stream."""
    checkpoint, table = stream_folders(spark, "recommendations-stream")
    start_recommendations(spark, folder, checkpoint, table)
    return spark.read.parquet(table)
