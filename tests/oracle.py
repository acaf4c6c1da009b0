"""Comparison of a job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd

TABLES = ["review_feed", "product_vectors", "user_factors", "ncf_user_emb", "ncf_product_emb",
          "ncf_head", "rec_requests"]


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con


def _value(x):
    if x is None:
        return None
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_value(y) for y in x)
    if hasattr(x, "isoformat"):
        # Dates and timestamps: UTC, and a midnight timestamp reads as its date.
        ts = pd.Timestamp(x)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert(None)
        midnight = (ts.hour, ts.minute, ts.second, ts.microsecond, ts.nanosecond) == (0, 0, 0, 0, 0)
        return str(ts.date()) if midnight else str(ts)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, (float, np.floating)):
        return round(float(x), 7)
    if isinstance(x, np.integer):
        return int(x)
    if isinstance(x, np.bool_):
        return bool(x)
    return x


def rows(pdf: pd.DataFrame):
    return Counter(tuple(_value(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, sql: str, data_dir: str):
    cols = spark_df.columns
    got = rows(spark_df.toPandas())
    want_df = duck(data_dir).execute(sql).df()
    want = rows(want_df[cols])
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
