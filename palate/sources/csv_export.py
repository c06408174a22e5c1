"""CSV export of the review store: UTF-8 files with a header row and a leading row
index, written so that they read back as the same records.

Fields are quoted when they hold the separator, a quote or a line break; quotes are
doubled; white space is never trimmed; null and empty strings are both written as an
empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.operators.positions import with_positions

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, order: list[str], index_col: str = "idx") -> None:
    """Writes `df` with a leading 0-based row index in the given order."""
    indexed = with_positions(df, [F.col(c).asc_nulls_first() for c in order], index_col)
    out = indexed.select(index_col, *[F.col(c).cast("string").alias(c) for c in df.columns])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, index_col: str = "idx") -> DataFrame:
    """Reads an export back: every column a string except the index."""
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return df.withColumn(index_col, F.col(index_col).cast("long"))
