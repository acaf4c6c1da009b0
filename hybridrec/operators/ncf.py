"""The additive neural model: scoring, initialisation and Adam training.

The model concatenates a user embedding ``U[u]`` and a product embedding
``V[i]`` and applies one linear layer and a sigmoid:

    score(u, i) = 1 / (1 + exp(-(w_user . U[u] + w_product . V[i] + bias)))

Because the layer is linear, every user's term and every product's term is a
scalar computed once per id; scoring a pair is two equi-joins and an
addition.  The output layer (``2 * width + 1`` numbers) is the only part that
is held on the driver.
Training is in ``operators.training``.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.hashing import SEED, unit_uniform
from hybridrec.functions.ranking import round6
from hybridrec.functions.vectors import dot
from hybridrec.sources.models import NcfModel


def _sql_vector(values) -> str:
    # Folded into one array literal, so plans that differ only in the weights share generated code.
    return "array(" + ", ".join(f"double('{float(x)!r}')" for x in values) + ")"


def _lit_vector(values) -> F.Column:
    return F.expr(_sql_vector(values))


def user_terms(model: NcfModel) -> DataFrame:
    """``(user_id, user_term)`` = w_user . U[u]."""
    return model.users.select(F.col("id").alias("user_id"),
                              dot("embedding", _lit_vector(model.w_user)).alias("user_term"))


def product_terms(model: NcfModel) -> DataFrame:
    """``(product_id, product_term)`` = w_product . V[i]."""
    return model.products.select(F.col("id").alias("product_id"),
                                 dot("embedding", _lit_vector(model.w_product)).alias("product_term"))


def sigmoid_score(model: NcfModel, product_term: str = "product_term") -> F.Column:
    z = (F.col("user_term") + F.col(product_term)) + F.lit(model.bias)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_pairs(pairs: DataFrame, model: NcfModel) -> DataFrame:
    """``pairs`` plus ``ncf_score``; pairs with an unknown user or product drop out."""
    return (pairs.join(user_terms(model), "user_id").join(product_terms(model), "product_id")
            .withColumn("ncf_score", sigmoid_score(model)).drop("user_term", "product_term"))


def product_order(model: NcfModel) -> DataFrame:
    """Each product's own term and its rank (rounded term desc, id asc).

    Users share the bias and add only their own term, so every user's score
    order follows this rank.  The rank is a distributed global position.
    """
    from hybridrec.operators.catalog import global_positions
    terms = product_terms(model).withColumn("_key", round6("product_term"))
    ranked = global_positions(terms, [F.col("_key").desc(), F.col("product_id").asc()], "_order")
    return ranked.select("product_id", "product_term", (F.col("_order") + 1).cast("int").alias("rank"))


# ---------------------------------------------------------------- initialisation

def normal_vector(id_col: str, side: str, width: int, seed: int = SEED) -> F.Column:
    """``width`` standard normal values from seeded hashes of side, id and place (Box-Muller)."""
    def draw(j):
        a, b = (unit_uniform(F.lit(side), F.col(id_col), j.cast("string"), word=word, seed=seed) for word in (0, 1))
        return F.sqrt(F.lit(-2.0) * F.log(a)) * F.cos(F.lit(2 * math.pi) * b)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), draw)


def head_value(name: str, width: int, seed: int = SEED) -> float:
    """Starting value of one number of the output layer: uniform in ``+-1/sqrt(2 * width)``."""
    x = int(hashlib.md5(f"{seed}|{name}".encode()).hexdigest()[:8], 16)
    return (2 * (x + 0.5) / (1 << 32) - 1) / math.sqrt(2 * width)


def init_model(train: DataFrame, width: int = 64, seed: int = SEED) -> NcfModel:
    """Starting parameters for the users and products of ``train``: normal embeddings, a uniform output layer.

    Every value is a seeded hash of what it stands for, so it does not depend on the other ids.
    """
    sides = [train.select(F.col(f"{side}_id").alias("id")).distinct().select("id", normal_vector("id", side, width, seed).alias("embedding"))
             for side in ("user", "product")]
    heads = [[head_value(f"{name}|{j}", width, seed) for j in range(width)] for name in ("w_user", "w_product")]
    return NcfModel(*sides, *heads, head_value("bias", width, seed))


def parameter_rows(model: NcfModel) -> DataFrame:
    """All parameters as ``(kind, id, value array<double>)`` rows."""
    spark = model.users.sparkSession
    head = spark.createDataFrame(
        [("head", "w_user", [float(x) for x in model.w_user]),
         ("head", "w_product", [float(x) for x in model.w_product]),
         ("head", "bias", [float(model.bias)])],
        "kind string, id string, value array<double>")
    return (model.users.select(F.lit("user").alias("kind"), "id", F.col("embedding").alias("value"))
            .unionByName(model.products.select(F.lit("product").alias("kind"), "id",
                                               F.col("embedding").alias("value")))
            .unionByName(head))


def score_all_products(requests: DataFrame, model: NcfModel, block_rows: int = 4096) -> DataFrame:
    """Every product of the model scored for each request of a known user.

    The result has one row per (request, product) by definition.  Blocks of products meet blocks of
    requests through an equi-join on both block numbers, so neither a long catalogue nor many
    requests share one key.  Rank: rounded score descending, then product id.

    Products are put in order once, by their own term, which is every user's order.  Only where a
    product's rounded score equals that of the product before or after it are rows ordered again.
    """
    from hybridrec.operators.catalog import global_positions
    ordered = global_positions(product_terms(model), [F.col("product_term").desc()], "place")
    beside = [ordered.select((F.col("place") + step).alias("place"), F.col("product_term").alias(name)) for name, step in (("above", 1), ("below", -1))]
    products = ordered.join(beside[0], "place", "left").join(beside[1], "place", "left")
    known = requests.filter(F.col("user_id").isNotNull()).select("request_id", "user_id").join(user_terms(model), "user_id")
    last_block, last_slice = (max(0, (table.count() - 1) // block_rows) for table in (ordered, requests))

    def every(last: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint")))

    products = products.withColumn("block", F.floor(F.col("place") / block_rows)).withColumn("slice", every(last_slice))
    known = known.withColumn("slice", F.pmod(F.xxhash64("request_id"), F.lit(last_slice + 1))).withColumn("block", every(last_block))
    keys = [round6(sigmoid_score(model, term)) for term in ("product_term", "above", "below")]
    pairs = known.join(products, ["block", "slice"]).withColumn("ncf_score", sigmoid_score(model)).withColumn("key", keys[0])
    tied = F.col("key").eqNullSafe(keys[1]) | F.col("key").eqNullSafe(keys[2])
    columns = ["request_id", "user_id", "product_id", "ncf_score"]
    alike = Window.partitionBy("request_id", "key")
    again = F.min("place").over(alike) + F.row_number().over(alike.orderBy("product_id"))
    return (pairs.where(~tied).select(*columns, (F.col("place") + 1).cast("int").alias("rank"))
            .unionByName(pairs.where(tied).select(*columns, again.cast("int").alias("rank"))))
