"""Readers for model tables and recommendation requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """rec_requests: request_id, user_id, anchor_product_id, top_n, requested_at."""
    return spark.read.parquet(path).select(
        F.col("request_id").cast("bigint"), "user_id", "anchor_product_id",
        F.col("top_n").cast("int"), "requested_at",
    )


def read_product_vectors(spark: SparkSession, path: str) -> DataFrame:
    """product_vectors: product_id, vector (array<float>), embedded_at."""
    return spark.read.parquet(path)


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    """user_factors: user_id, factors (array<double>)."""
    return spark.read.parquet(path).select("user_id", F.col("factors").cast("array<double>"))


@dataclass
class NcfModel:
    """Parameters of the additive neural model.

    ``users``/``products`` are DataFrames ``(id, embedding array<double>)``;
    the output layer is a single row held as plain Python values (it does not
    grow with the data).
    """

    users: DataFrame
    products: DataFrame
    w_user: list
    w_product: list
    bias: float

    @property
    def width(self) -> int:
        return len(self.w_user)


def read_ncf_model(spark: SparkSession, user_path: str, product_path: str, head_path: str) -> NcfModel:
    users = spark.read.parquet(user_path).select(
        F.col("user_id").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    products = spark.read.parquet(product_path).select(
        F.col("product_id").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    head_rows = spark.read.parquet(head_path).limit(2).collect()
    if len(head_rows) != 1:
        raise ValueError(f"the model head table must hold exactly one row, found {len(head_rows)}")
    h = head_rows[0]
    return NcfModel(users, products, [float(x) for x in h["w_user"]],
                    [float(x) for x in h["w_product"]], float(h["bias"]))


def model_from_parameters(parameters: DataFrame) -> NcfModel:
    """The model held in a table of ``(kind, id, value)`` rows, as training stores it."""
    def side(kind: str) -> DataFrame:
        return parameters.where(F.col("kind") == kind).select("id", F.col("value").alias("embedding"))
    head = {r["id"]: list(r["value"]) for r in parameters.where("kind = 'head'").limit(4).collect()}
    if set(head) != {"w_user", "w_product", "bias"}:
        raise ValueError(f"the output layer must have w_user, w_product and bias, found {sorted(head)}")
    return NcfModel(side("user"), side("product"), head["w_user"], head["w_product"], head["bias"][0])
