"""Deterministic ranking: scores rounded to 6 decimals, ties broken by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round6(c) -> Column:
    """Round half up to 6 decimals, so near-equal floating sums rank as ties."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c * F.lit(1e6) + F.lit(0.5)).cast("double") / F.lit(1e6)


def rank_within(partition_cols, score_col: str, id_col: str) -> Column:
    """1-based rank within a group: rounded score descending, then id ascending."""
    w = Window.partitionBy(*partition_cols).orderBy(round6(score_col).desc(), F.col(id_col).asc())
    return F.row_number().over(w)


def top_n_within(df: DataFrame, partition_cols, score_col: str, id_col: str,
                 n, rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group.  ``n`` is an int or a column of per-row limits."""
    ranked = df.withColumn(rank_col, rank_within(partition_cols, score_col, id_col))
    limit = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    return ranked.filter(F.col(rank_col) <= limit).withColumn(rank_col, F.col(rank_col).cast("int"))
