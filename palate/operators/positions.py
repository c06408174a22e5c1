"""Global positions in a total order without a one-partition window.

The rows are range-partitioned on the order and sorted inside each partition; the
result is checkpointed so every later step sees the same partitions.  One small job
counts rows per partition (at most one row per partition reaches the driver), prefix
sums of those counts become per-partition offsets, and a row's position is its
partition's offset plus its index inside the partition.  The work is spread over all
partitions and a repeated or hot order value can still be split by the tie-breaking
columns.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.session import reliable_checkpoint, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_columns(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, order: list, num_partitions: int | None) -> DataFrame:
    n = num_partitions or shuffle_partitions(df.sparkSession)
    cols = _as_columns(order)
    return reliable_checkpoint(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))


def _offsets(counts: list, spark) -> DataFrame:
    counts = sorted(counts)
    starts = [0] + list(accumulate(c for _, c in counts))[:-1]
    rows = [(int(pid), int(start)) for (pid, _), start in zip(counts, starts)]
    return F.broadcast(spark.createDataFrame(rows, "_pid int, _offset long"))


def with_positions(df: DataFrame, order: list, out_col: str = "pos",
                   num_partitions: int | None = None) -> DataFrame:
    """Adds `out_col`: the 0-based position of each row in the given order.

    `order` must be a total order (add a unique tie-breaker) for positions to be
    reproducible; rows that tie completely get distinct but interchangeable positions.
    """
    ranged = _ranged(df, order, num_partitions)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    counts = [(r["_pid"], r["n"]) for r in
              tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()]
    if not counts:
        return df.withColumn(out_col, F.lit(None).cast("long")).limit(0)
    offsets = _offsets(counts, df.sparkSession)
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (tagged.join(offsets, "_pid")
            .withColumn(out_col, F.col("_offset") + local)
            .drop("_pid", "_mono", "_offset"))


def zip_by_position(left: DataFrame, left_order: list, right: DataFrame, right_order: list, out_col: str = "pos") -> DataFrame:
    """Row n of `left` beside row n of `right`, each in its own total order, with the position.

    The longer table's remaining rows are left out.  Column names must differ."""
    return with_positions(left, left_order, out_col).join(with_positions(right, right_order, out_col), out_col)


def with_running_count(df: DataFrame, order: list, flag: Column, out_col: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Adds `out_col`: how many rows with `flag` true come strictly before each row.

    Used to merge-join sorted probes against sorted keys (lower bounds).  Inside a range
    partition the count is a window over that partition only, so no window spans the
    whole data set.
    """
    ranged = _ranged(df.withColumn("_flag", F.when(flag, 1).otherwise(0).cast("long")),
                     order, num_partitions)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    counts = [(r["_pid"], r["n"]) for r in
              tagged.groupBy("_pid").agg(F.sum("_flag").alias("n")).collect()]
    if not counts:
        return df.withColumn(out_col, F.lit(None).cast("long")).limit(0)
    offsets = _offsets(counts, df.sparkSession)
    w = (Window.partitionBy("_pid").orderBy(*_as_columns(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.withColumn("_local", F.coalesce(F.sum("_flag").over(w), F.lit(0)))
            .join(offsets, "_pid")
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_flag", "_local", "_offset"))


def with_prefix_max(df: DataFrame, order: list, value: str, out_col: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Adds `out_col`: the largest `value` among rows strictly before each row in the
    order (null for the first row).  Partition maxima are combined on the driver (one
    value per partition), the rest is a window inside each range partition."""
    ranged = _ranged(df, order, num_partitions)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    maxima = sorted((r["_pid"], r["m"]) for r in
                    tagged.groupBy("_pid").agg(F.max(value).alias("m")).collect())
    if not maxima:
        return df.withColumn(out_col, F.lit(None).cast(df.schema[value].dataType)).limit(0)
    carried, best = [], None
    for pid, m in maxima:
        carried.append((int(pid), best))
        if m is not None and (best is None or m > best):
            best = m
    spark = df.sparkSession
    dtype = df.schema[value].dataType.simpleString()
    offsets = F.broadcast(spark.createDataFrame(carried, f"_pid int, _carry {dtype}"))
    w = (Window.partitionBy("_pid").orderBy(*_as_columns(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    local = F.max(value).over(w)
    return (tagged.withColumn("_local", local).join(offsets, "_pid")
            .withColumn(out_col, F.greatest("_carry", "_local"))
            .drop("_pid", "_local", "_carry"))
