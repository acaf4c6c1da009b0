"""Neighbourhood collaborative filtering over user factor vectors.

A user's neighbours are the other users with the most similar factor vectors
(cosine).  A product's score for the user is the neighbours' mean rating of
it, where a neighbour who never rated it counts as 0.  Recommendations are the
best-scoring catalogue products the user has not rated above 0; when fewer
than ``n`` products have a positive score, zero-score products fill the list
in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.ranking import round6, top_n_within
from hybridrec.operators.similarity import top_k_cosine
from hybridrec.sources.sinks import stage

NEIGHBOURS = 10
FACTOR_WIDTH = 20
CODES_PER_BUCKET = 4096


def collaborative_users(train: DataFrame, factors: DataFrame) -> DataFrame:
    """``(id, vector)`` of training users that have a factor row (verbatim match)."""
    users = train.select("user_id").distinct()
    return users.join(factors, "user_id").select(F.col("user_id").alias("id"),
                                                 F.col("factors").cast("array<double>").alias("vector"))


def similar_users(cf_users: DataFrame, k: int = NEIGHBOURS, width: int = FACTOR_WIDTH,
                  asking: DataFrame | None = None) -> DataFrame:
    """The ``k`` most similar other users of every collaborative user, or of those in ``asking(user_id)``."""
    anchors = cf_users if asking is None else cf_users.join(asking, cf_users["id"] == asking["user_id"], "left_semi")
    top = top_k_cosine(anchors, cf_users, k, width=width)
    return top.select(F.col("anchor_id").alias("user_id"), "rank",
                      F.col("item_id").alias("neighbour_id"), F.col("score").alias("similarity"))


def neighbour_scores(neighbours: DataFrame, interactions: DataFrame) -> DataFrame:
    """cf_score(u, p) = sum of the neighbours' ratings of p / number of neighbours of u."""
    k = neighbours.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    rated = neighbours.select("user_id", "neighbour_id").join(
        interactions.select(F.col("user_id").alias("neighbour_id"), "product_id", "rating"), "neighbour_id")
    sums = rated.groupBy("user_id", "product_id").agg(F.sum("rating").alias("_s"))
    return sums.join(k, "user_id").select(
        "user_id", "product_id", (F.col("_s") / F.col("_k")).alias("cf_score"))


def rank_unrated(requests: DataFrame, scores: DataFrame, interactions: DataFrame,
                 catalog_index: DataFrame, key: str = "request_id") -> DataFrame:
    """Top-``n`` unrated catalogue products per request by cf_score (0 when absent).

    ``requests``: ``(key, user_id, n)``; ``scores``: ``(user_id, product_id, cf_score)``;
    ``catalog_index``: ``(product_id, idx)`` dense codes in id order.

    Scored products compete directly.  Only users with fewer than ``n`` positive scores get
    zero-score products too.  These are not produced
    by crossing users with the catalogue: a user's ``n`` smallest codes that are
    neither rated above 0 nor scored (the set E) all lie in ``[0, n + |E|)``.
    That range is cut into buckets of ``CODES_PER_BUCKET`` codes, and only those
    up to the ``n``-th free code are looked into.  No list of codes is longer
    than a bucket, however much a user has rated.
    """
    users = requests.select("user_id", "n").groupBy("user_id").agg(F.max("n").alias("_n"))
    rated = interactions.filter(F.col("rating") > 0).select("user_id", "product_id").distinct()
    # Scored candidates: unrated products with a non-zero rounded score.
    scored = stage(scores.join(users.select("user_id"), "user_id", "left_semi")
                   .filter(round6("cf_score") != 0)
                   .join(rated, ["user_id", "product_id"], "left_anti")
                   .join(catalog_index.select("product_id"), "product_id", "left_semi")
                   .select("user_id", "product_id", "cf_score"), "unrated-scores")
    positive = scored.filter(round6("cf_score") > 0).groupBy("user_id").agg(F.count(F.lit(1)).alias("_positive"))
    users = stage(users.join(positive, "user_id", "left").filter(F.coalesce("_positive", F.lit(0)) < F.col("_n")).select("user_id", "_n"), "users-to-fill")
    rated, scores = (rows.join(users.select("user_id"), "user_id", "left_semi") for rows in (rated, scores))
    nonzero = scores.filter(round6("cf_score") != 0).select("user_id", "product_id")
    excluded = rated.unionByName(nonzero).distinct().join(catalog_index, "product_id")
    taken = (excluded.groupBy("user_id", F.floor(F.col("idx") / CODES_PER_BUCKET).alias("_bucket"))
             .agg(F.collect_list("idx").alias("_taken")))
    n_products = catalog_index.count()
    upto = F.least(F.lit(n_products), F.col("_n") + F.coalesce("_all", F.lit(0)))
    buckets = (users.join(taken.groupBy("user_id").agg(F.sum(F.size("_taken")).alias("_all")), "user_id", "left")
               .withColumn("_upto", upto).filter(F.col("_upto") > 0)
               .withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_upto") - 1) / CODES_PER_BUCKET)))))
    begin = F.col("_bucket") * CODES_PER_BUCKET
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    free = F.array_except(F.sequence(begin, F.least(begin + CODES_PER_BUCKET, F.lit(n_products)) - 1), F.coalesce("_taken", F.array().cast("array<bigint>")))
    fill = (buckets.join(taken, ["user_id", "_bucket"], "left")
            .withColumn("_left", F.col("_n") - begin + F.coalesce(F.sum(F.coalesce(F.size("_taken"), F.lit(0))).over(earlier), F.lit(0)))
            .filter(F.col("_left") > 0)
            .select("user_id", F.explode(F.slice(free, F.lit(1), F.col("_left").cast("int"))).alias("idx"))
            .join(catalog_index, "idx").select("user_id", "product_id"))
    zero_fill = fill.join(scores, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", F.coalesce("cf_score", F.lit(0.0)).alias("cf_score"))
    pool = scored.unionByName(zero_fill)
    per_request = requests.select(key, "user_id", "n").join(pool, "user_id")
    return top_n_within(per_request, [key], "cf_score", "product_id", "n")


def hit_rate(recs: DataFrame, cf_users: DataFrame, test: DataFrame, n: int = 5) -> DataFrame:
    """Share of evaluated users with a hit and mean precision at ``n``.

    Evaluated users are collaborative users with at least one test row.
    """
    test_pairs = test.select("user_id", "product_id").distinct()
    evaluated = cf_users.select(F.col("id").alias("user_id")).join(
        test_pairs.select("user_id").distinct(), "user_id")
    hits = (recs.select("user_id", "product_id").join(test_pairs, ["user_id", "product_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")))
    per_user = evaluated.join(hits, "user_id", "left").select(
        "user_id", F.coalesce("hits", F.lit(0)).alias("hits"))
    return per_user.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
        F.avg(F.col("hits") / F.lit(float(n))).alias("precision_at_5"),
    )
