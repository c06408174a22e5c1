"""Latest successful fetch per URL over crawled pages read as a stream.

A page is late when its fetch time is more than the allowed delay before the latest fetch
time of any page with a smaller page id; late pages are ignored.  Each batch stores its
pages once.  The rule is applied to the narrow columns of all stored pages, so the result
does not depend on how the stream is cut into batches or in which order they come, and
only the winners' html is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators.positions import with_prefix_max
from palate.schemas import FETCHED_PAGES
from palate.streaming.common import read_all_versions, run_available, stream_folders, stream_table, write_version

ALLOWED_DELAY = dt.timedelta(hours=24)
LATEST_COLUMNS = ["url", "page_id", "fetched_at", "html"]


def on_time(pages: DataFrame, delay: dt.timedelta = ALLOWED_DELAY) -> DataFrame:
    """The pages that are not late given the largest fetch time of smaller page ids."""
    flagged = with_prefix_max(pages, [F.col("page_id").asc()], "fetched_at", "_before")
    limit = F.col("_before") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")
    return flagged.where(~F.coalesce(F.col("fetched_at") < limit, F.lit(False))).drop("_before")


def start_latest_pages(spark: SparkSession, folder: str, checkpoint: str, table: str,
                       files_per_batch: int = 1) -> None:
    pages = stream_table(spark, folder, "fetched_pages", FETCHED_PAGES, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table, batch_id)

    run_available(pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def latest_pages(spark: SparkSession, table: str) -> DataFrame:
    """The latest successful fetch per URL among the pages stored so far."""
    pages = read_all_versions(spark, table, FETCHED_PAGES)
    kept = on_time(pages.select("page_id", "url", "fetched_at", "http_status")).where("http_status = 200")
    best = kept.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("best")).select("best.page_id")
    return pages.join(best, "page_id", "left_semi").select(*LATEST_COLUMNS)


def stream_latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, table = stream_folders(spark, "latest-pages-stream")
    start_latest_pages(spark, folder, checkpoint, table)
    return latest_pages(spark, table)


STREAM_LATEST_PAGES_SQL = """
WITH p AS (
  SELECT *, max(fetched_at) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM fetched_pages),
k AS (SELECT * FROM p WHERE http_status = 200
      AND NOT coalesce(fetched_at < before - INTERVAL 24 HOUR, false)),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM k)
SELECT url, page_id, fetched_at, html FROM r WHERE rn = 1"""
