"""Structured Streaming jobs over arriving feed files and request files.

Both jobs use ``foreachBatch`` with a checkpointed query, and each
micro-batch's effect is idempotent under its batch id:

* the review stream merges each micro-batch into a ``ReviewStore`` (latest
  record per review, clean table, product statistics, daily counts,
  quarantine); a replayed micro-batch is recognised and skipped;
* the request stream answers each micro-batch of requests against static
  catalogue and model tables and writes the answers to the micro-batch's own
  folder, so a replay overwrites rather than duplicates.

``trigger(availableNow=True)`` processes what has arrived and stops; run the
same job again with the same checkpoint to continue after a stop.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrec.sources.feed import RAW_FEED_SCHEMA
from hybridrec.streaming.merge import ReviewStore

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("anchor_product_id", T.StringType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])


def _run(stream: DataFrame, apply: Callable, checkpoint_dir: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The raw feed files under ``source_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(RAW_FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def ingest_review_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint_dir: str,
                         files_per_batch: int = 1) -> ReviewStore:
    """Keep the review store current with every feed file that has arrived."""
    store = ReviewStore(spark, store_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # numbers start anew with each checkpoint, whose own id tells them apart
        query = spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0]
        store.merge(batch, f"{query}-{batch_id}")

    _run(review_stream(spark, source_dir, files_per_batch), apply, checkpoint_dir)
    return store


def clean_table(store: ReviewStore) -> DataFrame:
    return store.table("clean")


def product_stats_table(store: ReviewStore) -> DataFrame:
    """(product_id, n_reviews, avg_rating) over the current clean rows."""
    t = store.table("product_stats")
    return t.select("product_id", F.col("n").cast("bigint").alias("n_reviews"),
                    (F.col("s") / F.col("n")).alias("avg_rating"))


def daily_counts_table(store: ReviewStore) -> DataFrame:
    """(product_id, day, n_reviews, avg_rating) over on-time current clean rows."""
    t = store.table("daily_counts")
    return t.select("product_id", "day", F.col("n").cast("bigint").alias("n_reviews"),
                    (F.col("s") / F.col("n")).alias("avg_rating"))


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def score_request_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         answer: Callable[[DataFrame], DataFrame], files_per_batch: int = 1) -> DataFrame:
    """Answer every arrived request exactly once; returns the result table.

    ``answer`` maps a batch of requests to answer rows (e.g. the hybrid
    re-ranker bound to static catalogue and model tables).
    """
    root = out_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        answer(batch).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    _run(request_stream(spark, source_dir, files_per_batch), apply, checkpoint_dir)
    return spark.read.parquet(root).drop("batch")
