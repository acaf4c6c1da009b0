"""A serving table of each user's latest answer, maintained by merge.

The table is keyed by user: a merge replaces a user's whole list when the
incoming request is newer (``requested_at``, then ``request_id``) than the one
stored, and keeps the stored list otherwise.  Merging the same answers again
changes nothing, and merges commute, so batches may arrive in any order.

Each merge writes a new numbered version folder (``markers`` with each
user's latest request, ``rows`` with the answers) and readers take the
highest complete version, so a failed merge never leaves a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.plans.versions import latest_version, next_version_path, mark_complete

ROW_COLUMNS = ["user_id", "rank", "request_id", "product_id", "score"]


def latest_requests(requests: DataFrame) -> DataFrame:
    """Each user's most recent request (largest requested_at, then request_id).

    A per-user maximum with map-side partial aggregation, so a user who sends
    a large share of all requests is not gathered in one task.
    """
    best = requests.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("requested_at", "request_id")).alias("_m"))
    return best.select("user_id", F.col("_m.requested_at").alias("requested_at"),
                       F.col("_m.request_id").alias("request_id"))


def merge_latest_answers(spark: SparkSession, table: str, requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Merge ``answers`` (request_id, rank, user_id, product_id, score, ...) into ``table``."""
    incoming = latest_requests(requests)
    current = latest_version(spark, table)
    if current is None:
        markers = incoming
        winners = incoming
        kept = None
    else:
        old_markers = spark.read.parquet(f"{current}/markers")
        old_rows = spark.read.parquet(f"{current}/rows")
        both = old_markers.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
        best = both.groupBy("user_id").agg(F.max(F.struct("requested_at", "request_id", "_new")).alias("_m"))
        markers = best.select("user_id", F.col("_m.requested_at").alias("requested_at"),
                              F.col("_m.request_id").alias("request_id"))
        # Users whose newest request arrived in this merge get their list replaced.
        winners = best.filter(F.col("_m._new") == 1).select(
            "user_id", F.col("_m.requested_at").alias("requested_at"), F.col("_m.request_id").alias("request_id"))
        kept = old_rows.join(winners.select("user_id"), "user_id", "left_anti")
    fresh = answers.join(winners.select("request_id"), "request_id").select(*ROW_COLUMNS)
    rows = fresh if kept is None else kept.select(*ROW_COLUMNS).unionByName(fresh)
    target = next_version_path(spark, table)
    markers.write.mode("overwrite").parquet(f"{target}/markers")
    rows.select(F.col("user_id"), F.col("rank").cast("int"), F.col("request_id").cast("bigint"),
                "product_id", "score").write.mode("overwrite").parquet(f"{target}/rows")
    mark_complete(spark, target)
    return spark.read.parquet(f"{target}/rows")
