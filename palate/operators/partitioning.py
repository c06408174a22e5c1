"""Spreading small inputs over the cluster's cores before CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """`df` over at least as many partitions as the cluster has cores.

    Meant for a table scan: asking a plan with shuffles for its partition count would
    make adaptive execution run those shuffles first.

    A small table can scan as one or two partitions, which leaves most cores idle in
    CPU-bound steps (tokenizing, HTML parsing).  Such input is repartitioned round-robin;
    a large table already scans as many partitions and is passed through untouched, so
    no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
