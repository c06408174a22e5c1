"""JSON-lines review dumps and schemaless document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from palate.schemas import REVIEWS

CORRUPT = "_corrupt_record"


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Reads a JSON-lines dump with the declared review schema: no inference pass,
    raw strings kept, unknown keys ignored, unreadable lines kept in ``_corrupt_record``."""
    schema = T.StructType(REVIEWS.fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))


def documents_to_table(spark: SparkSession, path: str) -> DataFrame:
    """A table from a whole collection of schemaless JSON documents: its columns are the
    union of all keys (one inference pass over the collection), gaps are null."""
    return spark.read.option("mode", "PERMISSIVE").json(path)
