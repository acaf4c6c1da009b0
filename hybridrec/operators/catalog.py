"""Tables derived from the training rows: catalogue, texts, interactions, history.

Hot keys are expected: one product can hold a tenth of all rows and one
account a visible share.  Aggregates here use partial (map-side) aggregation,
and the two ordered concatenations (product texts, user histories) are built
in two levels: first per (key, review-id prefix), then per key from the
ordered partial results.  A hot key's sorting is thereby spread over many
tasks; only the final, already ordered pieces meet in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_PREFIX = 3  # review-id characters used to split a key's rows before ordering


def product_catalog(train: DataFrame) -> DataFrame:
    """One row per training product: first name and category (by smallest
    review_id, empty strings included) and the mean rating over all its rows."""
    return train.groupBy("product_id").agg(
        F.min_by("product_name", "review_id").alias("product_name"),
        F.min_by("category", "review_id").alias("category"),
        F.avg("rating").alias("avg_rating"),
    )


def _ordered_concat(rows: DataFrame, key: str, value: str, sep: str | None):
    """Concatenate ``value`` per ``key`` in ascending review_id order.

    With ``sep`` the result is a string joined by ``sep``; without it, an array.
    Level one orders values inside (key, review-id prefix) groups; level two
    orders the partial results by prefix.  Because prefixes of a fixed length
    order strings consistently, the result is the global review_id order.
    """
    salted = rows.select(key, "review_id", value, F.substring("review_id", 1, SALT_PREFIX).alias("_p"))
    level1 = salted.groupBy(key, "_p").agg(
        F.array_sort(F.collect_list(F.struct("review_id", value))).alias("_items"),
        F.count(F.lit(1)).alias("_n"),
    )
    values = F.transform("_items", lambda x: x[value])
    level1 = level1.select(key, "_p", "_n", (F.array_join(values, sep) if sep is not None else values).alias("_part"))
    level2 = level1.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_p", "_part"))).alias("_parts"),
        F.sum("_n").alias("n_rows"),
    )
    parts = F.transform("_parts", lambda x: x["_part"])
    combined = F.array_join(parts, sep) if sep is not None else F.flatten(parts)
    return level2.select(key, combined.alias(value), F.col("n_rows").cast("bigint"))


def product_text(train: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue product: all training review texts joined by one space (in
    review_id order, empty texts kept), and ``text`` = that + ' ' + category."""
    joined = _ordered_concat(train, "product_id", "review_content", " ").drop("n_rows")
    return joined.join(catalog.select("product_id", "category"), "product_id").select(
        "product_id", "review_content",
        F.concat(F.col("review_content"), F.lit(" "), F.col("category")).alias("text"),
    )


def interaction_matrix(train: DataFrame) -> DataFrame:
    """Long-form user x product ratings: repeated pairs averaged; absent pairs are 0."""
    return train.groupBy("user_id", "product_id").agg(F.avg("rating").alias("rating"))


def interaction_pivot(interactions: DataFrame, product_ids: list) -> DataFrame:
    """Wide users x products view for an explicit, short product list; absent cells are 0.

    Only for display or export of a few columns: the long form is the table
    every job uses, since a wide row per user cannot hold a large catalogue.
    """
    return (interactions.filter(F.col("product_id").isin(product_ids))
            .groupBy("user_id").pivot("product_id", product_ids).agg(F.first("rating")).fillna(0.0))


def user_history(train: DataFrame) -> DataFrame:
    """Each training user's products in review_id order, repeats kept."""
    hist = _ordered_concat(train, "user_id", "product_id", None)
    return hist.select("user_id", F.col("product_id").alias("products"), "n_rows")


def global_positions(df: DataFrame, order, pos_col: str = "pos") -> DataFrame:
    """``df`` plus its 0-based position in the total order ``order`` (a list of columns).

    Distributed rank: the rows are range-sorted and stored, each stored
    partition is counted (a table with one row per partition), running offsets
    are derived from those counts, and each row's position is its partition
    offset plus its place in the partition.  No global window is used.
    """
    stored = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    positioned = stored.select("*", F.shiftright(mid, 33).alias("_part"),
                               mid.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per stored partition: a bounded table, safe to broadcast.
    return positioned.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, (F.col("_off") + F.col("_pos")).cast("bigint")).drop("_part", "_pos", "_off")


def index_ids(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Dense 0-based codes for distinct ids in ascending (code point) order."""
    distinct = ids.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    return global_positions(distinct, [F.col("id").asc()], "idx").select("id", "idx")


def training_index(train: DataFrame) -> DataFrame:
    """Codes for training users (kind 'user') and products (kind 'product')."""
    users = index_ids(train.select(F.col("user_id").alias("id"))).withColumn("kind", F.lit("user"))
    products = index_ids(train.select(F.col("product_id").alias("id"))).withColumn("kind", F.lit("product"))
    return users.unionByName(products).select("kind", "id", "idx")


def rating_bounds(train: DataFrame):
    row = train.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def scale_ratings(train: DataFrame, bounds=None) -> DataFrame:
    """Min-max scaled rating as the neural model's label; 0.5 when all ratings are equal."""
    lo, hi = bounds if bounds is not None else rating_bounds(train)
    if lo is None or hi == lo:
        label = F.lit(0.5)
    else:
        label = (F.col("rating") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return train.select("review_id", "user_id", "product_id", label.cast("double").alias("label"))


def top_rated_products(catalog: DataFrame, top_k: int = 500) -> DataFrame:
    """The popular pool: best mean rating (rounded to 6 decimals) first, ties by id.

    A global top-k: each partition keeps its best ``top_k`` and one task merges
    them, so the work after the scan is bounded by ``top_k`` per partition.
    """
    from hybridrec.functions.ranking import round6
    best = catalog.select("product_id", "avg_rating").orderBy(
        round6("avg_rating").desc(), F.col("product_id").asc()).limit(top_k)
    # ``best`` has at most top_k rows, so this window without a key is bounded.
    w = Window.orderBy(round6("avg_rating").desc(), F.col("product_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "avg_rating")


def dataset_counts(split_rows: DataFrame, stratified: bool) -> DataFrame:
    """One row of counts over clean rows carrying ``is_test``."""
    return split_rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("is_test"), 1).otherwise(0)).cast("bigint").alias("n_test"),
        F.count_distinct(F.when(~F.col("is_test"), F.col("product_id"))).alias("n_train_products"),
    ).withColumn("stratified", F.lit(stratified)).select(
        F.col("n_rows").cast("bigint"), F.col("n_users").cast("bigint"), F.col("n_products").cast("bigint"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.col("n_train_products").cast("bigint"), "stratified")


def dataset_counts_approx(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct users and products.

    With a relative standard deviation of 0.5% the estimates stay well inside
    2% of the exact counts; the sketch is deterministic for the same input.
    """
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_est"),
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("n_products_est"),
    )
