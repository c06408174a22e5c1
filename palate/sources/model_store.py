"""Fitted recommendation models, stored so that searches and new items need no new fit.

A model is three tables and a manifest with their sizes.  The manifest is written last:
readers take the latest model that has one.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from palate.sources.versions import complete_versions, new_version

_PREFIX = "model"


@dataclass
class StoredModel:
    """Terms, items and spectrum of a fitted model.

    A document's place in the latent space is the sum of its terms' weights times their
    `factors`.  `factors` and the spectrum are bounded by vocabulary size and rank."""
    terms: DataFrame      # term_id, term, idf, factors
    items: DataFrame      # id, item key, vector
    spectrum: DataFrame   # component, sigma
    vocab_size: int
    rank: int

    def factors(self) -> np.ndarray:
        """One row per term, one column per component."""
        table = self.terms.select("term_id", "factors").toArrow().combine_chunks().sort_by("term_id")
        values = table["factors"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.reshape(self.vocab_size, self.rank)


def save(spark: SparkSession, store: str, terms: DataFrame, items: DataFrame, spectrum: DataFrame,
         vocab_size: int, rank: int) -> str:
    """Stores a model and returns its folder; until all is written, readers keep the one before."""
    path = new_version(store, _PREFIX, int(time.time() * 1000)).path
    for name, table in (("terms", terms), ("items", items), ("spectrum", spectrum)):
        table.write.parquet(f"{path}/{name}")
    spark.createDataFrame([(vocab_size, rank)], "vocab_size int, rank int").write.parquet(f"{path}/manifest")
    return path


def latest(spark: SparkSession, store: str) -> StoredModel | None:
    """The latest complete model of the store, or None."""
    found = complete_versions(spark, store, _PREFIX, "manifest/_SUCCESS")
    if not found:
        return None
    tables = [spark.read.parquet(f"{found[-1].path}/{name}") for name in ("terms", "items", "spectrum")]
    return StoredModel(*tables, *spark.read.parquet(f"{found[-1].path}/manifest").first())
