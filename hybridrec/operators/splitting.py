"""Seeded train/test splits that do not depend on partitioning.

A row's place in the split is decided by ``h = md5('42|' + review_id)``:

* random split: the ``ceil(0.2 N)`` rows with the smallest ``h`` are test rows;
* stratified split: per user with ``n`` rows, the ``min(n - 1, floor(0.2 n + 0.5))``
  rows with the smallest ``h`` are test rows, so every user keeps a training row;
* automatic: stratified when there are more than 100 distinct users.

Neither split uses a global window or a window over one user's rows.  The
random split finds the cut-off hash by a radix selection (counts per hash
prefix, a bounded table) and then tests each row against it, a narrow map.
The stratified split counts rows per (user, hash prefix) bucket, finds each
user's boundary bucket from those counts, and ranks rows only within
(user, prefix) groups, so a user holding a large share of all rows is spread
over thousands of tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.hashing import seeded_md5

HASH_COL = "_split_h"
PREFIX_LEN = 4          # hex chars per radix level: at most 65,536 buckets
FINAL_ROWS = 20_000     # a bucket this small is finished by a bounded sort
STRATIFY_MIN_USERS = 100


def test_row_count(n: int, fraction: float = 0.2) -> int:
    """ceil(fraction * n), computed exactly."""
    f = Fraction(str(fraction))
    return -((-f.numerator * n) // f.denominator)


def kth_smallest_hex(df: DataFrame, col: str, k: int):
    """The k-th smallest value (1-based) of a hex-string column, or None if k < 1.

    Radix selection: each level counts rows per next-4-hex-char prefix inside
    the current bucket (at most 65,536 counts reach the driver), picks the
    bucket holding the k-th value, and descends.  A bucket of at most
    ``FINAL_ROWS`` rows is finished with a bounded ordered take.
    """
    if k < 1:
        return None
    prefix, remaining = "", k
    values = df.select(col)
    while True:
        scope = values.filter(F.col(col).startswith(prefix)) if prefix else values
        plen = len(prefix) + PREFIX_LEN
        counts = (scope.groupBy(F.substring(col, 1, plen).alias("b")).count()
                  .orderBy("b").collect())
        chosen = None
        for row in counts:
            if row["count"] >= remaining:
                chosen = row
                break
            remaining -= row["count"]
        if chosen is None:
            raise ValueError(f"asked for value {k} of a column with fewer rows")
        prefix = chosen["b"]
        if chosen["count"] <= FINAL_ROWS or len(prefix) >= 32:
            rows = (values.filter(F.col(col).startswith(prefix)).orderBy(col)
                    .limit(remaining).collect())
            return rows[-1][col]


def split_random(clean: DataFrame, fraction: float = 0.2, n_rows: int | None = None) -> DataFrame:
    """``clean`` plus ``is_test``: the ceil(fraction N) rows with the smallest hash."""
    hashed = clean.withColumn(HASH_COL, seeded_md5("review_id"))
    n = hashed.count() if n_rows is None else n_rows
    cut = kth_smallest_hex(hashed, HASH_COL, test_row_count(n, fraction))
    is_test = F.lit(False) if cut is None else (F.col(HASH_COL) <= F.lit(cut))
    return hashed.withColumn("is_test", is_test).drop(HASH_COL)


def split_stratified(clean: DataFrame, fraction: float = 0.2) -> DataFrame:
    """``clean`` plus ``is_test``: per user, the smallest-hash rows are test rows."""
    hashed = (clean.withColumn(HASH_COL, seeded_md5("review_id"))
              .withColumn("_b", F.substring(HASH_COL, 1, PREFIX_LEN)))
    per_user = Window.partitionBy("user_id")
    running = per_user.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        hashed.groupBy("user_id", "_b").agg(F.count(F.lit(1)).alias("_nb"))
        .withColumn("_n", F.sum("_nb").over(per_user))
        .withColumn("_before", F.sum("_nb").over(running) - F.col("_nb"))
        .withColumn("_t", F.least(F.col("_n") - 1, F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))))
        .select("user_id", "_b", "_before", "_t")
    )
    in_bucket = Window.partitionBy("user_id", "_b").orderBy(HASH_COL)
    return (
        hashed.join(buckets, ["user_id", "_b"])
        .withColumn("is_test", (F.col("_before") + F.row_number().over(in_bucket)) <= F.col("_t"))
        .drop(HASH_COL, "_b", "_before", "_t")
    )


def distinct_users(clean: DataFrame) -> int:
    return clean.agg(F.count_distinct("user_id").alias("n")).collect()[0]["n"]


def split_auto(clean: DataFrame, fraction: float = 0.2, n_users: int | None = None):
    """Stratified split when there are more than 100 distinct users, else random.

    Returns ``(split_rows, stratified_flag)``.
    """
    users = distinct_users(clean) if n_users is None else n_users
    if users > STRATIFY_MIN_USERS:
        return split_stratified(clean, fraction), True
    return split_random(clean, fraction), False
