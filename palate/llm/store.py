"""Intermediate tables of multi-step jobs, kept in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from palate.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that does not exist yet, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet and read back: later steps neither recompute it nor
    depend on the executors that made it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
