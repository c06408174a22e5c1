"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["reviews", "fetched_pages", "beer_catalog", "name_queries", "rec_requests",
          "stop_terms", "lemma_lexicon", "suffix_rules", "embeddings", "part", "nation", "documents", "labels"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo is not None else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df[columns].to_dict("records")]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def assert_same(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == list(duck_df.columns) or set(columns) <= set(duck_df.columns)
    a, b = rows(got, columns), rows(duck_df, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"
