"""Scoring recommendations and the neural model against the held-out test rows.

The test split is otherwise unused; these jobs turn it into numbers that can
be tracked from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.ranking import round6
from hybridrec.operators import ncf as ncf_ops

STAGES = ("held_out", "catalogue", "unseen", "popular", "sampled", "recommended")


def holdout_hits(recs: DataFrame, users: DataFrame, test: DataFrame, n: int) -> DataFrame:
    """One row: evaluated users (those with a test row), hit rate and precision at ``n``.

    ``recs``: (user_id, product_id) recommendations; ``users``: (user_id) eligible users.
    """
    test_pairs = test.select("user_id", "product_id").distinct()
    evaluated = users.select("user_id").distinct().join(test_pairs.select("user_id").distinct(), "user_id")
    hits = (recs.select("user_id", "product_id").distinct().join(test_pairs, ["user_id", "product_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")))
    per_user = evaluated.join(hits, "user_id", "left").select("user_id", F.coalesce("hits", F.lit(0)).alias("hits"))
    return per_user.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
        F.avg(F.col("hits") / F.lit(float(n))).alias(f"precision_at_{n}"),
    )


def model_rmse(test: DataFrame, model, bounds) -> DataFrame:
    """One row: test rows the model can score, RMSE and MAE against their scaled labels.

    Labels use the training rating range ``bounds`` (lo, hi), as in training.
    """
    lo, hi = bounds
    label = F.lit(0.5) if lo is None or hi == lo else (F.col("rating") - F.lit(float(lo))) / F.lit(float(hi - lo))
    rows = test.select("user_id", "product_id", label.alias("label"))
    scored = ncf_ops.score_pairs(rows, model)
    err = F.col("ncf_score") - F.col("label")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def weightings(step: int = 10) -> list[tuple[int, int, int]]:
    """All shares of the content, neural and rating signals in steps of ``step`` percent."""
    return [(cb, ncf, 100 - cb - ncf) for cb in range(0, 101, step) for ncf in range(0, 101 - cb, step)]


def compare_weightings(scored: DataFrame, users: DataFrame, test: DataFrame, n: int) -> DataFrame:
    """Hits among each user's best ``n`` candidates for every weighting of the three signals.

    ``scored``: all candidates of ``users`` with their signals.  Only candidates that the user went on to
    review can be hits, so only these are compared with the user's other candidates: one is a hit under
    a weighting if fewer than ``n`` others come before it.
    """
    test_pairs = test.select("user_id", "product_id").distinct()
    evaluated = users.select("user_id").distinct().join(test_pairs.select("user_id").distinct(), "user_id").count()
    signals = F.struct("product_id", "cb_score", "ncf_score", "rating_score")
    wanted = scored.join(test_pairs, ["user_id", "product_id"]).select("user_id", signals.alias("own"))
    shares = F.lit([list(w) for w in weightings()])
    pairs = wanted.join(scored.select("user_id", signals.alias("other")), "user_id").withColumn("w", F.explode(shares))

    def score(row: str):
        return round6((F.col("w")[0] * F.col(f"{row}.cb_score") + F.col("w")[1] * F.col(f"{row}.ncf_score") + F.col("w")[2] * F.col(f"{row}.rating_score")) / 100)

    own, other = score("own"), score("other")
    before = (other > own) | ((other == own) & (F.col("other.product_id") < F.col("own.product_id")))
    hits = (pairs.groupBy("w", "user_id", "own.product_id").agg(F.count_if(before).alias("before")).where(F.col("before") < n)
            .groupBy("w").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("hit_users")))
    every = test.sparkSession.createDataFrame([(list(w),) for w in weightings()], "w array<int>").join(hits, "w", "left").fillna(0)
    order = Window.orderBy(F.desc("hits"), F.col("w")[0], F.col("w")[1])  # one row per weighting
    users_n = F.lit(evaluated).cast("bigint")
    return every.select(*[F.col("w")[k].alias(c) for k, c in enumerate(("cb_pct", "ncf_pct", "rating_pct"))], users_n.alias("n_users"), "hits",
                        F.try_divide("hit_users", users_n).alias("hit_rate"), F.try_divide("hits", n * users_n).alias(f"precision_at_{n}"),
                        F.row_number().over(order).cast("int").alias("rank"))


def funnel(pairs: DataFrame) -> DataFrame:
    """Pairs and users left after each stage, from ``pairs(user_id, product_id, passed)`` with the last stage each one passed."""
    last = pairs.groupBy("passed").agg(F.count(F.lit(1)).alias("pairs"))
    users = pairs.groupBy("user_id").agg(F.max("passed").alias("passed")).groupBy("passed").agg(F.count(F.lit(1)).alias("users"))
    stages = pairs.sparkSession.createDataFrame(list(enumerate(STAGES, 1)), "passed int, name string")
    later = Window.orderBy(F.desc("passed"))  # one row per stage
    left = stages.join(last, "passed", "left").join(users, "passed", "left").select(
        F.col("passed").alias("stage"), "name", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"n_{c}") for c in ("pairs", "users")])
    return left.withColumn("share", F.try_divide("n_pairs", F.max("n_pairs").over(Window.partitionBy())))
