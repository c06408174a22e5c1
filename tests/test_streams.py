"""Streams survive restarts and replays: committed versions are never written twice."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from palate.operators.catalog import recommend_for_requests
from palate.operators.items import item_stats
from palate.sources.tables import Tables
from palate.streaming.common import read_version, versions, write_version
from palate.streaming.item_stats import start_item_stats, stream_item_stats
from palate.streaming.latest_pages import latest_pages, start_latest_pages, stream_latest_pages
from palate.streaming.recommendations import prepare_cards, start_recommendations
from palate.streaming.suggestions import stream_search_suggestions


def test_restart_and_replay_keep_one_version_per_batch(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.001")
    base = tempfile.mkdtemp(prefix="stream-restart-")
    checkpoint, table = f"{base}/checkpoint", f"{base}/table"
    start_item_stats(spark, folder, checkpoint, table)
    first = versions(spark, table)
    assert first
    start_item_stats(spark, folder, checkpoint, table)  # a restart: nothing new to read
    assert versions(spark, table) == first
    last = read_version(spark, table, first[-1])
    write_version(last.limit(1), table, first[-1])  # a replayed batch finds its version committed
    got = read_version(spark, table, first[-1])
    want = item_stats(Tables(spark, folder).reviews)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_requests_are_answered_once_over_restarts(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-requests-")
    folder, checkpoint, table = f"{base}/in", f"{base}/checkpoint", f"{base}/table"
    tables = Tables(spark, sf001)
    tables.beer_catalog.write.parquet(f"{folder}/beer_catalog.parquet")
    cards = prepare_cards(tables.beer_catalog)
    for part in tables.rec_requests.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.write.mode("append").parquet(f"{folder}/rec_requests.parquet")
        start_recommendations(spark, folder, checkpoint, table, cards)
        start_recommendations(spark, folder, checkpoint, table, cards)  # nothing new arrived
    _same(spark.read.parquet(table), recommend_for_requests(tables.rec_requests, tables.beer_catalog))


def _same(left, right):
    # means depend on the order of addition in their last digits
    columns = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in sorted(left.dtypes)]
    assert left.count() == right.count() > 0
    assert left.select(*columns).exceptAll(right.select(*columns)).isEmpty()


def test_tables_of_several_part_files_give_the_same_results(spark, sf001):
    split = tempfile.mkdtemp(prefix="stream-parts-")
    tables = Tables(spark, sf001)
    for name in ("reviews", "fetched_pages", "name_queries", "beer_catalog"):
        getattr(tables, name).repartition(3).write.parquet(f"{split}/{name}.parquet")
    for stream in (stream_item_stats, stream_latest_pages, stream_search_suggestions):
        _same(stream(spark, split), stream(spark, sf001))


def test_latest_pages_after_a_stop_and_a_late_page_in_a_later_batch(spark, sf001):
    schema = Tables(spark, sf001).fetched_pages.schema
    base = tempfile.mkdtemp(prefix="stream-late-")
    folder, checkpoint, table = f"{base}/in", f"{base}/checkpoint", f"{base}/table"
    # made-up fetches: page 3 is a day and more behind page 2, page 1 comes last but is in time
    fetches = [(2, "u/2", "second", 200, "2024-05-03"), (3, "u/1", "late", 200, "2024-05-01"), (1, "u/1", "first", 200, "2024-04-30")]
    for row in fetches:
        part = spark.createDataFrame([row], "page_id long, url string, html string, http_status int, fetched_at string")
        part.select(*[part[c.name].cast(c.dataType).alias(c.name) for c in schema]).write.mode("append").parquet(f"{folder}/fetched_pages.parquet")
        start_latest_pages(spark, folder, checkpoint, table)
    assert {r["url"]: r["html"] for r in latest_pages(spark, table).collect()} == {"u/1": "first", "u/2": "second"}


def test_a_backlog_of_small_files_is_one_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-backlog-")
    reviews = Tables(spark, sf001).reviews
    reviews.repartition(6).write.parquet(f"{base}/in/reviews.parquet")
    start_item_stats(spark, f"{base}/in", f"{base}/checkpoint", f"{base}/table")
    done = versions(spark, f"{base}/table")
    assert len(done) == 1
    assert read_version(spark, f"{base}/table", done[0]).count() == item_stats(reviews).count()
