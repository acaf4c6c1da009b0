"""Writers: result tables and the human-readable recommendation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE = "=" * 50


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it read back.

    Versions are subfolders that count once complete, so a failed write leaves the table as it
    was and results of earlier runs stay readable.  ``read_table`` gives the newest one.
    """
    from hybridrec.plans.versions import mark_complete, next_version_path
    spark = df.sparkSession
    target = next_version_path(spark, path)
    df.write.mode("overwrite").parquet(target)
    mark_complete(spark, target)
    return spark.read.schema(df.schema).parquet(target)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by ``write_table``."""
    from hybridrec.plans.versions import latest_version
    newest = latest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(path)
    return spark.read.parquet(newest)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table in a fresh folder of the shared work area and read it back."""
    from hybridrec.session import work_path
    return write_table(df, work_path(df.sparkSession, name))


def report_lines(recs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Report text as rows ``(user_id, line_no, line)``.

    One block per user: the user id, the anchor product, a header, one line
    per recommendation in rank order, and a rule of 50 ``=``.  Built with
    Spark expressions per user; no user's block is assembled on the driver.
    """
    fmt_row = F.format_string(
        "%-12s %-12s %10.6f %10.6f %10.6f %10.6f %s [%s]", F.col("product_id"),
        F.coalesce(F.col("anchor_id"), F.lit("")), F.col("score"), F.col("cb_score"),
        F.col("rating_score"), F.col("ncf_score"),
        *[F.regexp_replace(F.coalesce(c, F.lit("")), r"\s+", " ") for c in ("product_name", "category")])
    body = recs.select("user_id", (F.col("rank") + F.lit(3)).alias("line_no"), fmt_row.alias("line"))
    head = anchors.select(
        "user_id",
        F.explode(F.array(
            F.struct(F.lit(0).alias("n"), F.concat(F.lit("User: "), F.col("user_id")).alias("t")),
            F.struct(F.lit(1).alias("n"), F.concat(F.lit("Anchor product: "), F.coalesce(F.col("anchor_id"), F.lit(""))).alias("t")),
            F.struct(F.lit(2).alias("n"), F.lit("product_id   anchor_id         score   cb_score rating_score ncf_score name [category]").alias("t")),
            F.struct(F.lit(1000000).alias("n"), F.lit(RULE).alias("t")),
        )).alias("x"),
    ).select("user_id", F.col("x.n").alias("line_no"), F.col("x.t").alias("line"))
    return head.unionByName(body)


def write_report(recs: DataFrame, anchors: DataFrame, path: str) -> DataFrame:
    """Overwrite a UTF-8 text report at ``path``; returns the report rows.

    Users appear in id order and lines in block order; the text is written
    as one ordered text dataset (a distributed sort, not a driver loop).
    """
    lines = report_lines(recs, anchors).withColumn("line_no", F.col("line_no").cast("int"))
    lines.orderBy("user_id", "line_no").select("line").write.mode("overwrite").option(
        "encoding", "UTF-8").text(path)
    return lines
