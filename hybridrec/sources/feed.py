"""Reading the raw review feed.

The feed is read under a declared schema: every scraped field is text, and
only the delivery metadata (timestamps, batch number) is typed.  Parquet feeds
are read with the declared schema directly; CSV feeds (quoted commas and line
breaks, doubled quotes) are read as text and the metadata is cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrec.sources.csv_files import read_csv

REQUIRED_COLUMNS = ["user_id", "product_id", "rating", "review_content", "product_name", "category"]

_TEXT_COLUMNS = [
    "review_id", "user_id", "user_name", "product_id", "product_name", "category", "rating",
    "rating_count", "price", "review_title", "review_content",
]

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in _TEXT_COLUMNS]
    + [
        T.StructField("review_ts", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when a feed lacks columns the recommender needs."""


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has all required columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"review feed is missing required columns: {', '.join(missing)}")
    return df


def read_review_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed from Parquet, with the declared column types."""
    return read_review_files(spark, path, fmt="parquet")


def read_review_files(spark: SparkSession, path: str, fmt: str = "parquet",
                      schema: T.StructType | None = None) -> DataFrame:
    """Read raw review files under a declared schema and validate the columns.

    For CSV every column is read as text (see ``csv_files``) and the delivery metadata is cast with
    ``try_cast`` so one bad value cannot fail the read.  The result always has
    the declared columns present in the files, plus any extra columns.
    """
    if fmt == "parquet":
        declared = schema or RAW_FEED_SCHEMA
        file_cols = spark.read.parquet(path).columns
        present = T.StructType([f for f in declared.fields if f.name in file_cols])
        extra = [c for c in file_cols if c not in present.fieldNames()]
        df = spark.read.schema(present).parquet(path) if not extra else spark.read.parquet(path)
        if extra:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in present.fields], *extra)
    elif fmt == "csv":
        df = read_csv(spark, path)
        # an empty id is an id; in other columns, empty and missing text mean the same
        df = df.select(*[F.coalesce(c, F.lit("")).alias(c) if c in ("review_id", "product_id") else c for c in df.columns])
        casts = {"review_ts": "timestamp", "ingested_at": "timestamp", "batch_id": "bigint"}
        df = df.select(*[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])
    else:
        raise ValueError(f"unsupported feed format: {fmt}")
    require_columns(df)
    # Optional declared columns absent from the files are added as typed nulls.
    declared = schema or RAW_FEED_SCHEMA
    for f in declared.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df
