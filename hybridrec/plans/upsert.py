"""Merging feed batches into a raw review table keyed by review id.

The feed is merged in a few ranges of arrival batches (``batch_id``).  The
numbers of the batches merged are stored with the table version they produced,
so a restarted job merges exactly those that are missing, also late ones.  The
latest arrival of each review wins whatever order the batches come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.streaming.merge import RAW_COLUMNS, ReviewStore


def batch_groups(feed: DataFrame, n_groups: int):
    """Split the feed into ``n_groups`` contiguous ranges of batch_id (by value).

    Only the smallest and largest number reach the driver.
    """
    bounds = feed.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    span = hi - lo + 1
    group = F.floor((F.col("batch_id") - F.lit(lo)) * F.lit(n_groups) / F.lit(span)).cast("int")
    tagged = feed.withColumn("_group", group)
    return [tagged.filter(F.col("_group") == g).drop("_group") for g in range(n_groups)]


def upsert_batches(spark: SparkSession, feed: DataFrame, table_root: str, n_groups: int = 4,
                   order=None) -> DataFrame:
    """Merge the feed group by group into the table at ``table_root``; returns the table."""
    store = ReviewStore(spark, table_root, derived=False)
    groups = batch_groups(feed, n_groups)
    if order is not None:
        groups = [groups[i] for i in order]
    for batch in groups:
        store.merge(batch)
    return store.table("latest").select(*RAW_COLUMNS)
