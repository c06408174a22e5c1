"""Physical plans: column pruning reaches the scan, aggregates combine before the shuffle."""

import os

import pytest

from palate.plans import items


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(df) -> set:
    """Columns the Parquet scans of `df`'s physical plan read."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            out |= set(leaf.requiredSchema().fieldNames())
    return out


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def test_projection_reads_only_its_columns(spark, folder):
    assert _read_columns(items.project_reviews(spark, folder)) == {
        "review_id", "brewery_name", "beer_name", "state", "beer_style", "avg_rating", "text"}


def test_item_aggregates_combine_before_the_shuffle(spark, folder):
    for df in (items.item_stats(spark, folder), items.count_items(spark, folder)):
        assert "partial_count" in _plan(df)
        assert _read_columns(df) == {"brewery_name", "beer_name", "state", "beer_style", "avg_rating"}
