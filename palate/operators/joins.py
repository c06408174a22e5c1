"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


# Measured size (bytes) under which a table of few rows is broadcast.
BROADCAST_BYTE_LIMIT = 64 << 20

# Planner size estimate (bytes) under which a table is broadcast without measuring it.
# A scan's estimate is its compressed file size, which can grow several times in memory,
# so this stays well under the measured limit.
ESTIMATE_BYTE_LIMIT = 8 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of `df` (file sizes for a scan), without a job."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size) if isinstance(size, int) else int(size.toString())
    except Exception:
        return 1 << 62


def measured_bytes(df: DataFrame) -> int:
    """The size of `df`'s values, each row counted as its JSON text in UTF-8: one
    aggregate job.  Only called on tables already known to have few rows."""
    size = df.select(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns]))).alias("_b")) \
        .agg(F.sum("_b")).first()[0]
    return int(size or 0)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       known_rows: int | None = None) -> DataFrame:
    """`df` with a broadcast hint when it is known to be small.

    Small means: a planner estimate (file sizes for a scan) under
    `ESTIMATE_BYTE_LIMIT`, or else at most `max_rows` rows (known or counted) whose
    measured size is under `BROADCAST_BYTE_LIMIT`, so long strings cannot make a table
    with few rows too big to copy to every task.  Larger tables are left to
    the planner: a shuffle join, which adaptive execution can still turn into a
    broadcast at run time or split when a key is skewed.
    """
    if known_rows is not None and known_rows > max_rows:
        return df
    if known_rows is None:
        if estimated_bytes(df) <= ESTIMATE_BYTE_LIMIT:
            return F.broadcast(df)
        if df.limit(max_rows + 1).count() > max_rows:
            return df
    return F.broadcast(df) if measured_bytes(df) <= BROADCAST_BYTE_LIMIT else df


def join_on_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                broadcast_right: bool = True, right_rows: int | None = None) -> DataFrame:
    """Joins on `keys` treating null key values as equal (items are keyed with nulls).

    The right side's key columns are renamed first, so tables derived from the same
    source can be joined; the result carries the left side's key columns once.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    if broadcast_right:
        renamed = broadcast_if_small(renamed, known_rows=right_rows)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
