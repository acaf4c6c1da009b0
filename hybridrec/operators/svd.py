"""Truncated SVD of the sparse user x product rating matrix X, by block Lanczos iteration.

A block of product vectors is multiplied by ``X^T X`` as two joins with the ratings and two
sums, made orthogonal to the blocks before it, and multiplied again.  The space these blocks
span soon holds the leading right singular vectors.  Everything that has a row for each user or
product stays in DataFrames, so catalogues of any size take the same way; only matrices as wide
as the basis (some hundred columns) are on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hybridrec.operators.ncf import normal_vector
from hybridrec.session import work_path
from hybridrec.sources.sinks import stage

DEFAULT_RANK = 20
SPARE = 20         # columns of a block beyond the rank; more make fewer, heavier steps
TOLERANCE = 1e-8   # relative change of a singular value in the last step
NOISE = 1e-13      # share of the largest eigenvalue of X^T X below which others are rounding errors


def svd_rank(n_products: int, requested: int = DEFAULT_RANK) -> int:
    """min(requested, products - 1), or 1 for a single product."""
    return min(requested, n_products - 1) if n_products > 1 else 1


@dataclass
class SvdModel:
    singular_values: list
    right_vectors: DataFrame   # (product_id, vector array<double>), length = rank
    rank: int


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))


def _times(rows: Column, matrix: np.ndarray) -> Column:
    """Each row vector times ``matrix``."""
    @F.arrow_udf("array<double>")
    def product(rows: pa.Array) -> pa.Array:
        out = _matrix(rows) @ matrix if len(rows) else np.zeros((0, matrix.shape[1]))
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1], out.ravel())

    return product(rows)


def _sum_products(table: DataFrame, width: int, last: int) -> np.ndarray:
    """``R^T L`` for the matrix R of all ``rows`` (``width`` columns) and its ``last`` columns L."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, last))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch["rows"])
                total += rows.T @ rows[:, width - last:]
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    cells = table.select("rows").mapInArrow(partial, "total array<double>").select(F.posexplode("total").alias("cell", "x"))
    sums = cells.groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(width * last)
    out[sums["cell"]] = sums["x"]
    return out.reshape(width, last)


def _orthonormal(table: DataFrame, known: int, new: int) -> np.ndarray:
    """Matrix that turns ``rows`` into new orthonormal columns, orthogonal to the ``known`` first ones.

    Directions that the known columns already span are left out.  The second pass removes what
    rounding leaves of them in the first.
    """
    turn = np.eye(known + new)[:, known:]
    for least in (1e-13, 0.25):  # after the first pass, a squared length far from 1 is rounding noise
        rows = table.select(_times(F.col("rows"), np.hstack([np.eye(known + new)[:, :known], turn])).alias("rows"))
        products = _sum_products(rows, known + turn.shape[1], turn.shape[1])
        shared, own = products[:known], products[known:]
        turn[:known] -= shared
        lengths, axes = np.linalg.eigh(own - shared.T @ shared)
        keep = lengths > least * max(own.diagonal().max(initial=0.0) if least < 0.1 else 1.0, 1e-300)
        turn = turn @ (axes[:, keep] / np.sqrt(lengths[keep]))
        if not turn.shape[1]:
            break
    return turn


def _weighted_sum(cells: DataFrame, vectors: DataFrame, on: str, to: str, width: int) -> DataFrame:
    """``(to, vector)``: for each ``to``, the ``vectors`` of its cells times their ratings, summed."""
    sums = F.array(*[F.sum(F.col("rating") * F.col("vector")[j]) for j in range(width)])
    return cells.join(vectors, on).groupBy(to).agg(sums.cast("array<double>").alias("vector"))


def fit_svd(interactions: DataFrame, requested_rank: int = DEFAULT_RANK) -> SvdModel:
    """Fit the uncentred truncated SVD of ``interactions`` (user_id, product_id, rating).

    Without ratings the model has no components; a matrix of a lower rank than asked for gives fewer.
    """
    from hybridrec.plans.versions import discard
    spark = interactions.sparkSession
    folder = work_path(spark, "svd-basis")

    def kept(table: DataFrame, blocks: int) -> DataFrame:
        table.write.parquet(f"{folder}/{blocks}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{blocks}")

    cells = interactions.select("user_id", "product_id", "rating")
    products = cells.select("product_id").distinct()
    new = requested_rank + SPARE
    table = kept(products.select("product_id", normal_vector("product_id", "svd", new).alias("rows")), 0)
    rank = svd_rank(table.count(), requested_rank)
    known, small, before = 0, np.zeros((0, 0)), np.zeros(0)
    while True:
        turn = _orthonormal(table, known, new)
        width = turn.shape[1]
        if width:
            # the basis grows by a block, whose product with X^T X is the next block's raw material
            table = table.select("product_id", _times(F.col("rows"), np.hstack([np.eye(known + new)[:, :known], turn])).alias("rows"))
            block = table.select("product_id", F.slice("rows", known + 1, width).alias("vector"))
            users = _weighted_sum(cells, block, "product_id", "user_id", width)
            raw = _weighted_sum(cells, users, "user_id", "product_id", width)
            known, new = known + width, width
            table = kept(table.join(raw, "product_id").select("product_id", F.concat("rows", "vector").alias("rows")), known)
            column = _sum_products(table, known + new, new)[:known]
            small = np.block([[small, column[:-width]], [column[:-width].T, column[-width:]]])
        values, axes = np.linalg.eigh((small + small.T) / 2)
        values, axes = values[::-1][:rank], axes[:, ::-1][:, :rank]
        keep = values > max(values.max(initial=0.0), 0.0) * NOISE
        found = np.sqrt(values[keep])
        if not width or len(found) == len(before) and np.all(np.abs(found - before) <= TOLERANCE * found):
            break
        before = found
    turn = np.vstack([axes[:, keep], np.zeros((new, len(found)))])
    right = stage(table.select("product_id", _times(F.col("rows"), turn).alias("vector")), "svd-right-vectors")
    discard(spark, folder)
    return SvdModel(found.tolist(), right, len(found))


def user_factors(interactions: DataFrame, model: SvdModel) -> DataFrame:
    """``(user_id, factors)`` = X * V: each user's ratings times the right vectors, summed."""
    return _weighted_sum(interactions, model.right_vectors, "product_id", "user_id", model.rank).withColumnRenamed("vector", "factors")


def spectrum(model: SvdModel, spark) -> DataFrame:
    rows = [(i + 1, v) for i, v in enumerate(model.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")
