"""Idempotent, order-independent merges of feed records into stored tables.

The stored state is the latest raw record of every review (largest
``ingested_at``; exact copies are interchangeable).  Merging a batch keeps,
for every review id it touches, whichever record is later, so merging the
same batch twice, or batches in any order, gives the same state.

The stored records are bucketed by review id, so a merge shuffles the incoming records but not the
stored ones.  (A table that another session wrote is shuffled once.)  Tables derived from the state follow
from its new version, so a revised review counts once and one whose new record fails the rules drops out:

* the clean table and the failing part of the quarantine, row by row;
* per-product statistics and per-(product, day) counts, from the clean table.

Every table is written as a new numbered version; a merge counts as done only
when its version is complete, and the ids of merged batches are stored with
it, which is what makes replays and restarts safe.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators.cleaning import classify_current, latest_records, superseded_records, _clean_projection
from hybridrec.plans.versions import latest_version, mark_complete, next_version_path
from hybridrec.sources.feed import RAW_FEED_SCHEMA

RAW_COLUMNS = [f.name for f in RAW_FEED_SCHEMA.fields]
LATE_AFTER_SECONDS = 48 * 3600


def _stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def on_time(clean: DataFrame) -> DataFrame:
    """Clean rows with a known writing time that arrived at most 48 hours after it."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("review_ts")
    return clean.filter(F.col("review_ts").isNotNull() & (lag <= F.lit(LATE_AFTER_SECONDS * 1_000_000)))


def review_day(ts: str = "review_ts"):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def _daily(clean: DataFrame) -> DataFrame:
    return on_time(clean).groupBy("product_id", review_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def _newest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The latest record of each review; a ``stored`` one stays ahead of an incoming copy."""
    nameless = stored.where("review_id is null").unionByName(incoming.where("review_id is null"))
    old, new = (records.where("review_id is not null").select("review_id", F.struct(*RAW_COLUMNS).alias(side))
                for records, side in ((stored, "old"), (latest_records(incoming), "new")))
    arrival = [F.struct(f"{side}.ingested_at", f"{side}.batch_id") for side in ("new", "old")]
    revised = F.isnull("old") | (F.isnotnull("new") & (arrival[0] > arrival[1]))
    named = old.join(new, "review_id", "full").select(F.when(revised, F.col("new")).otherwise(F.col("old")).alias("r")).select("r.*")
    return named.unionByName(latest_records(nameless))


@dataclass
class ReviewStore:
    """The stored review state and its derived tables under ``root``."""

    spark: SparkSession
    root: str
    derived: bool = True   # also keep the clean table, statistics and quarantine

    def current(self):
        return latest_version(self.spark, self.root)

    def table(self, name: str) -> DataFrame | None:
        v = self.current()
        return None if v is None else self.spark.read.parquet(f"{v}/{name}")

    def _unmerged(self, records: DataFrame, batch_key: str | None) -> tuple[DataFrame, DataFrame]:
        """The records of batches not merged before, and the keys of those batches."""
        merged = self.table("batches")
        if batch_key is None:
            records = records.withColumn("_batch", F.col("batch_id").cast("string"))
            if merged is not None:
                records = records.join(merged.withColumnRenamed("batch", "_batch"), "_batch", "left_anti")
            return records, records.select(F.col("_batch").alias("batch")).distinct()
        keys = self.spark.createDataFrame([(str(batch_key),)], "batch string")
        return records, keys if merged is None else keys.join(merged, "batch", "left_anti")

    def merge(self, records: DataFrame, batch_key=None) -> bool:
        """Merge ``records`` (raw feed rows); False if all of it was merged before.

        Without ``batch_key``, each row belongs to the batch of its ``batch_id``, and rows of
        batches that were merged before are left out.  With a key, all rows are that batch.
        """
        records, keys = self._unmerged(records, batch_key)
        if keys.isEmpty():
            return False
        spark, prev = self.spark, self.current()
        target = next_version_path(spark, self.root)
        incoming = records.select(*RAW_COLUMNS)
        stored = None if prev is None else self._stored(prev)
        newest = latest_records(incoming) if stored is None else _newest(stored, incoming)
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (newest.write.mode("overwrite").format("parquet").bucketBy(buckets, "review_id").option("compression", "zstd")
         .option("path", f"{target}/latest").saveAsTable(self._bucketed(target)))
        if self.derived:
            self._derive(target, prev, incoming if stored is None else stored.unionByName(incoming))
        self._write_batches(target, prev, keys)
        if prev is not None:
            spark.sql(f"DROP TABLE IF EXISTS {self._bucketed(prev)}")  # its files stay
        return True

    def _bucketed(self, version: str) -> str:
        """Name of the table that tells the session how a version's records are bucketed."""
        place = f"{self.root.rstrip('/')}/{version.rsplit('/', 1)[-1]}"
        return f"hybridrec_{hashlib.md5(place.encode()).hexdigest()}"

    def _stored(self, version: str) -> DataFrame:
        """The records of a version, by their buckets if this session knows them."""
        known = self.spark.catalog.tableExists(self._bucketed(version))
        return self.spark.table(self._bucketed(version)) if known else self.spark.read.parquet(f"{version}/latest")

    def _derive(self, target: str, prev: str | None, merged: DataFrame) -> None:
        """Write the tables that follow from the new records; ``merged`` are all records they were chosen from."""
        spark = self.spark
        classified = classify_current(spark.read.parquet(f"{target}/latest"))
        accepted = _clean_projection(classified.where("reason is null"))
        accepted.write.mode("overwrite").option("compression", "zstd").parquet(f"{target}/clean")
        clean = spark.read.parquet(f"{target}/clean")
        _stats(clean).write.mode("overwrite").parquet(f"{target}/product_stats")
        _daily(clean).write.mode("overwrite").parquet(f"{target}/daily_counts")
        columns = ["review_id", "ingested_at", F.col("batch_id").cast("bigint").alias("batch_id"), "reason"]
        superseded = superseded_records(merged).withColumn("reason", F.lit("superseded"))
        rejects = classified.where("reason is not null").select(*columns).unionByName(superseded.select(*columns))
        if prev is not None:
            rejects = rejects.unionByName(spark.read.parquet(f"{prev}/rejects").where("reason = 'superseded'"))
        rejects.write.mode("overwrite").parquet(f"{target}/rejects")

    def _write_batches(self, target: str, prev: str | None, keys: DataFrame) -> None:
        """Record the merged batches with the version, then mark it complete."""
        if prev is not None:
            keys = keys.unionByName(self.spark.read.parquet(f"{prev}/batches"))
        keys.write.mode("overwrite").parquet(f"{target}/batches")
        mark_complete(self.spark, target)
