"""Running review count and mean site rating per item over the review store as a stream.

The aggregation state (count and mean per item) lives in the stream's checkpoint, so a
restart resumes from the last committed batch; every batch writes the complete table
as a new version (a replayed batch finds its version committed and skips it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palate.operators.items import item_stats
from palate.schemas import REVIEWS
from palate.streaming.common import (read_version, run_available, stream_folders, stream_table,
                                     versions, write_version)


def start_item_stats(spark: SparkSession, folder: str, checkpoint: str, table: str,
                     files_per_batch: int | None = None) -> None:
    stats = item_stats(stream_table(spark, folder, "reviews", REVIEWS, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table, batch_id)

    run_available(stats.writeStream.outputMode("complete").foreachBatch(write)
                  .option("checkpointLocation", checkpoint))


def stream_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, table = stream_folders(spark, "item-stats-stream")
    start_item_stats(spark, folder, checkpoint, table)
    done = versions(spark, table)
    return read_version(spark, table, done[-1])
