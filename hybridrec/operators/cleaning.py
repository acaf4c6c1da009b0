"""Cleaning the raw review feed.

A review can be delivered several times: exact re-deliveries, and later
versions (same ``review_id``, later ``ingested_at``) that may change the
rating or the text.  Only the latest record of each review is current.  The
current record is kept if it has a usable single user and a readable rating.

Every input record ends up either in the clean rows or in the rejects with
the first reason that removed it, so the two outputs account for the feed
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.parsing import (
    clean_text, is_missing, legacy_rating_count, parse_rating, parse_rating_count,
)

CLEAN_COLUMNS = [
    "review_id", "user_id", "product_id", "rating", "rating_count", "review_content",
    "product_name", "category", "review_ts", "ingested_at",
]

REJECT_REASONS = ["superseded", "missing_user", "multi_user", "bad_rating"]


def _version_order() -> Window:
    # Latest arrival first; exact copies tie and are interchangeable.
    return Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc(), F.col("batch_id").desc())


def latest_records(feed: DataFrame) -> DataFrame:
    """The latest record of each review_id (one row per review_id).

    ``row_number() <= 1`` lets Spark insert a partial group limit before the
    shuffle, so re-deliveries are dropped map-side.  The key is the review id,
    which is never hot.
    """
    rn = F.row_number().over(_version_order())
    return feed.withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")


def _reason(rn_col) -> F.Column:
    user = F.col("user_id")
    rating = parse_rating("rating")
    return (
        F.when(rn_col > 1, F.lit("superseded"))
        .when(is_missing(user), F.lit("missing_user"))
        .when(user.contains(","), F.lit("multi_user"))
        .when(rating.isNull(), F.lit("bad_rating"))
    )


def classify_records(feed: DataFrame) -> DataFrame:
    """Every feed record with ``reason`` (null for the kept record) and parsed fields."""
    rn = F.row_number().over(_version_order())
    return feed.withColumn("_rn", rn).withColumn("reason", _reason(F.col("_rn")))


def classify_current(current: DataFrame) -> DataFrame:
    """``current`` (one record of each review) with the ``reason`` that rejects it, or null."""
    return current.withColumn("reason", _reason(F.lit(1)))


def superseded_records(feed: DataFrame) -> DataFrame:
    """``(review_id, ingested_at, batch_id)`` of every record that isn't the latest of its review."""
    keys = feed.select("review_id", "ingested_at", "batch_id")
    return keys.withColumn("_rn", F.row_number().over(_version_order())).filter(F.col("_rn") > 1).drop("_rn")


def _clean_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "review_id", "user_id", "product_id",
        parse_rating("rating").alias("rating"),
        parse_rating_count("rating_count").alias("rating_count"),
        clean_text("review_content").alias("review_content"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        "review_ts", "ingested_at",
    )


def clean_reviews(feed: DataFrame, legacy: bool = False) -> DataFrame:
    """One clean, typed row per current review that passes the cleaning rules.

    ``legacy=True`` reproduces the older text-conversion behaviour: a null id
    or text becomes the text ``nan`` (so a row without a user survives as user
    ``nan``), and rating counts use the text-replacement reading.
    """
    current = latest_records(feed)
    if legacy:
        return _legacy_projection(current)
    keep = ~is_missing("user_id") & ~F.col("user_id").contains(",") & parse_rating("rating").isNotNull()
    return _clean_projection(current.filter(keep))


def _legacy_projection(current: DataFrame) -> DataFrame:
    def as_text(c):
        return F.coalesce(F.col(c), F.lit("nan"))
    rows = current.withColumn("user_id", as_text("user_id")).withColumn("product_id", as_text("product_id"))
    rows = rows.filter(~F.col("user_id").contains(",") & parse_rating("rating").isNotNull())
    return rows.select(
        "review_id", "user_id", "product_id", parse_rating("rating").alias("rating"),
        legacy_rating_count("rating_count").alias("rating_count"),
        as_text("review_content").alias("review_content"), as_text("product_name").alias("product_name"),
        as_text("category").alias("category"), "review_ts", "ingested_at",
    )


def review_rejects(feed: DataFrame) -> DataFrame:
    """Every record that is not the kept record, with the first reason that removed it."""
    classified = classify_records(feed)
    return classified.filter(F.col("reason").isNotNull()).select(
        "review_id", "ingested_at", F.col("batch_id").cast("bigint"), "reason")


def split_clean_and_rejects(feed: DataFrame):
    """Both outputs from one classification pass (shared shuffle by review_id)."""
    classified = classify_records(feed)
    clean = _clean_projection(classified.filter(F.col("reason").isNull()))
    rejects = classified.filter(F.col("reason").isNotNull()).select(
        "review_id", "ingested_at", F.col("batch_id").cast("bigint"), "reason")
    return clean, rejects


def rating_counts(feed: DataFrame) -> DataFrame:
    """The rating-count text of each current review, read both ways."""
    current = latest_records(feed.select("review_id", "rating_count", "ingested_at", "batch_id"))
    return current.select(
        "review_id",
        F.col("rating_count").alias("raw"),
        parse_rating_count("rating_count").alias("value"),
        legacy_rating_count("rating_count").alias("legacy_value"),
    )
