"""Lazy access to a data folder's tables and the prepared training data.

A data folder holds one Parquet file per table: ``review_feed``,
``product_vectors``, ``user_factors``, ``ncf_user_emb``, ``ncf_product_emb``,
``ncf_head`` and ``rec_requests``.  Derived tables (clean rows, split,
catalogue, pool) are built once per ``Inputs`` object and reused by the jobs
that need them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import catalog as cat
from hybridrec.operators import collaborative as cf
from hybridrec.operators.hybrid import POOL_SIZE, popular_pool
from hybridrec.operators.similarity import usable_vectors
from hybridrec.plans.prepare import PreparedData, prepare, store
from hybridrec.session import ensure_checkpoint_dir, table_path
from hybridrec.sources import models as src
from hybridrec.sources.feed import read_review_feed


class Inputs:
    """``texts`` keeps the review texts in the training rows, for jobs that read them."""

    def __init__(self, spark: SparkSession, data_dir: str, texts: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.texts = texts
        ensure_checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return read_review_feed(self.spark, self.path("review_feed"))

    @cached_property
    def prepared(self) -> PreparedData:
        """Clean rows and split."""
        return prepare(self.feed, texts=self.texts)

    @property
    def train(self) -> DataFrame:
        return self.prepared.train

    @property
    def test(self) -> DataFrame:
        return self.prepared.test

    @cached_property
    def catalog(self) -> DataFrame:
        return store(self.prepared.catalog, "catalog")

    @cached_property
    def interactions(self) -> DataFrame:
        return store(self.prepared.interactions, "interactions")

    @cached_property
    def catalog_index(self) -> DataFrame:
        codes = cat.index_ids(self.catalog.select(F.col("product_id").alias("id")))
        return store(codes.withColumnRenamed("id", "product_id"), "catalog-index")

    @cached_property
    def pool(self) -> list:
        return popular_pool(self.catalog, POOL_SIZE)

    @cached_property
    def product_vectors(self) -> DataFrame:
        """(id, vector) for every catalogue product; unusable vectors are null."""
        return store(usable_vectors(self.catalog, self.vectors), "product-vectors")

    @cached_property
    def cf_users(self) -> DataFrame:
        return store(cf.collaborative_users(self.train, self.factors), "cf-users")

    @cached_property
    def neighbours(self) -> DataFrame:
        return store(cf.similar_users(self.cf_users), "neighbours")

    @cached_property
    def cf_scores(self) -> DataFrame:
        return store(cf.neighbour_scores(self.neighbours, self.interactions), "cf-scores")

    @cached_property
    def requests(self) -> DataFrame:
        return src.read_requests(self.spark, self.path("rec_requests"))

    @cached_property
    def vectors(self) -> DataFrame:
        return src.read_product_vectors(self.spark, self.path("product_vectors"))

    @cached_property
    def factors(self) -> DataFrame:
        return src.read_user_factors(self.spark, self.path("user_factors"))

    @cached_property
    def ncf_model(self) -> src.NcfModel:
        return src.read_ncf_model(self.spark, self.path("ncf_user_emb"), self.path("ncf_product_emb"),
                                  self.path("ncf_head"))

    def requesting_users(self) -> DataFrame:
        return self.requests.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
