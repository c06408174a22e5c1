"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Returns `(id, component)` for every id in `links(a, b)`; the component is the
    smallest id reachable.  Links with a null end are ignored; none give an empty table.

    Every round each id takes the smallest label among its neighbours, then its label's
    own label, so that long chains shorten by a factor each round.  Aggregates combine
    before the shuffle, and the joins have one row per id on one side, which lets adaptive
    execution split an id with very many links.
    """
    links = links.where("a is not null and b is not null and a <> b").select("a", "b")
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        roots = labels.select(F.col("id").alias("label"), F.col("component").alias("root"))
        step = stored(lower.join(roots, "label").select(
            "id", F.least("label", "root").alias("component"), "before"), "labels")
        labels = step.select("id", "component")
        if step.where("component <> before").isEmpty():
            return labels
