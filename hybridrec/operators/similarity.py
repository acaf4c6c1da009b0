"""Cosine similarity search: vector checks, exact blocked top-k, approximate top-k.

Exact search compares every anchor with every item, but never emits all
pairs.  Anchors and items are hashed into blocks of a bounded size in bytes; each
(anchor block, item block) pair meets in one task.  There, NumPy multiplies the
vectors in single precision, and only items that can still be among an
anchor's best are scored in double precision and put in order.  The local
lists are merged per anchor with a window over at most ``k x item blocks``
rows.  Every step orders by (score rounded to 6 decimals desc, id asc), so the
merge of local top-k lists is the exact global top-k.

Approximate search meets in the same blocks, but vectors are first dealt to the
nearest of a few hundred centres, and anchors see only the items of the centres
around their own.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrec.functions.ranking import round6

try:
    # Ship this module's kernels by value so Python workers need not have the
    # package on their path.
    from pyspark import cloudpickle as _cloudpickle
    import sys as _sys
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass

VECTOR_WIDTH = 64
ANCHOR_BYTES, ITEM_BYTES = 32 << 20, 128 << 20  # vectors that one task holds of each side
LEAST_ROWS = 1024   # smaller blocks don't pay, even if cores stay idle
MOST_CENTRES = 1024
_CHUNK, _ITEM_CHUNK = 512, 2048

_PAIR_SCHEMA = T.StructType([
    T.StructField("anchor_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


# ---------------------------------------------------------------- vector checks

def vector_status(catalog: DataFrame, vectors: DataFrame, id_col: str = "product_id",
                  vec_col: str = "vector", width: int = VECTOR_WIDTH) -> DataFrame:
    """Status of each catalogue id's vector: missing, null, zero, bad_length or ok."""
    v = vectors.select(F.col(id_col).alias(id_col), F.col(vec_col).alias("_vec"), F.lit(True).alias("_has"))
    j = catalog.select(F.col(id_col).alias(id_col)).join(v, id_col, "left")
    status = (
        F.when(F.col("_has").isNull(), F.lit("missing"))
        .when(F.col("_vec").isNull(), F.lit("null"))
        .when(F.forall("_vec", lambda x: x == 0), F.lit("zero"))
        .when(F.size("_vec") != width, F.lit("bad_length"))
        .otherwise(F.lit("ok"))
    )
    return j.select(id_col, status.alias("status"), F.col("_vec").cast("array<double>").alias("vector"))


def usable_vectors(catalog: DataFrame, vectors: DataFrame, id_col: str = "product_id",
                   vec_col: str = "vector", width: int = VECTOR_WIDTH) -> DataFrame:
    """``(id, vector)`` for every catalogue id; anything not 'ok' is null (the zero vector)."""
    st = vector_status(catalog, vectors, id_col, vec_col, width)
    return st.select(F.col(id_col).alias("id"),
                     F.when(F.col("status") == "ok", F.col("vector")).alias("vector"))


# ---------------------------------------------------------------- local kernel

def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.float64)
    for i, v in enumerate(vectors):
        if v is not None and len(v) == width:
            out[i] = np.asarray(v, dtype=np.float64)
    return out


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in single precision, and the lengths; one without a finite length counts as zero."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    usable = np.isfinite(lengths) & (lengths > 0)
    unit = np.zeros(vectors.shape, np.float32)
    np.divide(vectors, lengths[:, None], out=unit, where=usable[:, None], casting="same_kind")
    return unit, np.where(usable, lengths, 0.0)


def _first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that have ``most`` equal rows before them."""
    if not vectors.size:
        return np.arange(len(vectors))
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    copy = np.unique(whole, return_inverse=True)[1]
    order = np.argsort(copy, kind="stable")
    place = np.arange(len(copy)) - np.searchsorted(copy[order], copy[order])
    return np.sort(order[place < most])


def _true_places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for flags that are mostly false: eight at once are looked at first."""
    if len(flags) % 8:
        return np.flatnonzero(flags)
    places = (np.flatnonzero(flags.view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return places[flags[places]]


def _best_items(anchors, items, own: np.ndarray, wanted: np.ndarray):
    """``(row, column, cosine)`` of the ``wanted`` best items of each anchor, best first; equal ones by column.

    ``anchors`` and ``items`` are vectors, unit vectors and lengths.  ``own`` is the column an anchor must not get.
    Single precision only rules items out, with room for its error.
    """
    (a, a_unit, a_length), (b, b_unit, b_length) = anchors, items
    most = int(wanted.max(initial=0))
    slack = 1e-6 + (a.shape[1] + 8) * 1.2e-7
    least = np.full(len(a), -np.inf, np.float32)
    row, column, cos = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    waiting, n_waiting = [], 0
    zero = np.flatnonzero(a_length == 0)  # all items are alike to these
    if len(zero):
        first = min(most + 1, len(b))
        waiting.append((np.repeat(zero, first), np.tile(np.arange(first), len(zero))))
        least[zero] = np.inf
    for start in range(0, len(b), _ITEM_CHUNK):
        near = a_unit @ b_unit[start:start + _ITEM_CHUNK].T
        if start == 0 and near.shape[1] > most + 1:
            least = np.maximum(least, np.partition(near, -(most + 1), axis=1)[:, -(most + 1)] - np.float32(slack))
        hits = _true_places((near >= least[:, None]).ravel())
        waiting.append((hits // near.shape[1], hits % near.shape[1] + start))
        n_waiting += len(hits)
        if n_waiting < 4 * most * len(a) and start + _ITEM_CHUNK < len(b):
            continue
        r, c = (np.concatenate(x) for x in zip(*waiting))
        r, c = r[c != own[r]], c[c != own[r]]
        length = a_length[r] * b_length[c]
        new = np.where(length > 0, np.einsum("ij,ij->i", a[r], b[c]) / np.where(length > 0, length, 1.0), 0.0)
        row, column, cos = np.append(row, r), np.append(column, c), np.append(cos, new)
        key = np.floor(cos * 1e6 + 0.5) / 1e6
        order = np.lexsort((column, -key, row))
        row, column, cos, key = row[order], column[order], cos[order], key[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == wanted[row] - 1
        least[row[last]] = np.maximum(least[row[last]], key[last] - slack)
        row, column, cos = (x[place < wanted[row]] for x in (row, column, cos))
        waiting, n_waiting = [], 0
    return row, column, cos


def block_top_k(anchor_ids, anchor_vecs: np.ndarray, item_ids, item_vecs: np.ndarray, k,
                exclude_same_id: bool = True, centres: np.ndarray | None = None, reach: int = 0):
    """Local top-k of one block pair: cosine, rounded-score order, ties by item id.

    ``k`` is a number, or an array with one for each anchor.  With ``centres`` (unit vectors), an
    anchor sees only items that belong to the ``reach`` centres nearest to its own.
    Returns three aligned arrays (anchor ids, item ids, unrounded cosines).
    """
    anchor_ids, item_ids = np.asarray(anchor_ids, dtype=object), np.asarray(item_ids, dtype=object)
    depth = np.broadcast_to(k, len(anchor_ids)).astype(np.int64)
    order = np.argsort(item_ids, kind="stable")
    # of equal vectors, only the first ids can be among the best
    order = order[_first_copies(item_vecs[order], int(depth.max(initial=0)) + 1)]
    item_ids, item_vecs = item_ids[order], item_vecs[order]
    own = np.full(len(anchor_ids), -1)
    if exclude_same_id and len(item_ids):
        at = np.searchsorted(item_ids, anchor_ids, side="right") - 1
        own = np.where((at >= 0) & (item_ids[at] == anchor_ids), at, -1)
    anchors, items = (anchor_vecs, *_unit(anchor_vecs)), (item_vecs, *_unit(item_vecs))
    groups = [(np.arange(len(anchor_ids)), None)]
    if centres is not None:
        home, cell = nearest_centre(anchors[1], centres), nearest_centre(items[1], centres)
        around = centre_order(centres)[:, :reach]
        groups = [(np.flatnonzero(home == h), np.flatnonzero(np.isin(cell, around[h]))) for h in np.unique(home)]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for rows, columns in groups:
        seen = items if columns is None else tuple(x[columns] for x in items)
        for start in range(0, len(rows), _CHUNK):
            of = rows[start:start + _CHUNK]
            mine = own[of]
            if columns is not None:
                at = np.minimum(np.searchsorted(columns, mine), max(len(columns) - 1, 0))
                mine = np.where(columns[at] == mine, at, -1) if len(columns) else mine
            row, column, cos = _best_items(tuple(x[of] for x in anchors), seen, mine, depth[of])
            found.append((of[row], column if columns is None else columns[column], cos))
    row, column, cos = map(np.concatenate, zip(*found))
    return anchor_ids[row], item_ids[column], cos


def _arrow_matrix(col, width: int) -> np.ndarray:
    """Rows of a list<double> Arrow column as a dense matrix; null or short rows are zero."""
    import pyarrow as pa
    col = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    out = np.zeros((len(col), width), dtype=np.float64)
    if len(col) == 0:
        return out
    lengths = col.value_lengths().to_numpy(zero_copy_only=False)
    valid = np.asarray(col.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = np.where(valid, lengths, 0)
    if np.all(lengths == width):
        out[:] = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, width)
        return out
    return _matrix(col.to_pylist(), width)


def _pair_kernel(width: int, exclude_same_id: bool, centres: np.ndarray | None = None, reach: int = 0):
    import pyarrow as pa

    def run(left, right):
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.table({"anchor_id": pa.array([], pa.string()), "item_id": pa.array([], pa.string()),
                             "score": pa.array([], pa.float64())})
        a, i, s = block_top_k(left.column("id").to_numpy(), _arrow_matrix(left.column("vector"), width),
                              right.column("id").to_numpy(), _arrow_matrix(right.column("vector"), width),
                              left.column("k").to_numpy(), exclude_same_id, centres, reach)
        return pa.table({"anchor_id": pa.array(a, pa.string()), "item_id": pa.array(i, pa.string()),
                         "score": pa.array(s, pa.float64())})
    return run


# ---------------------------------------------------------------- exact search

def _sizes(anchors: DataFrame, items: DataFrame):
    """Row counts of both sides in one job."""
    both = (anchors.select(F.lit(0).alias("_side")).unionByName(items.select(F.lit(1).alias("_side")))
            .groupBy("_side").count().collect())
    got = {r["_side"]: r["count"] for r in both}
    return got.get(0, 0), got.get(1, 0)


def _ranked_in_blocks(anchors: DataFrame, items: DataFrame, n_anchor: int, n_item: int, width: int,
                      block_rows: int | None, kernel) -> DataFrame:
    """All anchor blocks meet all item blocks; the local lists, with each anchor's ``rank``.

    An anchor is copied once for each item block and an item once for each anchor block, so
    blocks are as large as a task can hold.  Anchors are cut further only to keep all cores busy.
    """
    spark = anchors.sparkSession
    most_anchors, most_items = (block_rows or max(1, size // (8 * width)) for size in (ANCHOR_BYTES, ITEM_BYTES))
    nb_i = max(1, math.ceil(n_item / most_items))
    busy = min(math.ceil(2 * spark.sparkContext.defaultParallelism / nb_i), math.ceil(n_anchor / LEAST_ROWS))
    nb_a = max(1, math.ceil(n_anchor / most_anchors), busy)
    # Few, heavy groups: with more partitions than groups, they seldom share one.
    parts = min(4 * nb_a * nb_i, 10_000)
    # Fresh column aliases keep the two sides distinct when they share lineage.
    # Block keys must have the same type on both sides for the groups to meet.
    left = (anchors.select(F.col("id").alias("id"), F.col("vector").alias("vector"), F.col("k").alias("k"),
                           F.pmod(F.xxhash64("id"), F.lit(nb_a)).cast("int").alias("_ab"))
            .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(nb_i - 1)))))
    right = (items.select(F.col("id").alias("id"), F.col("vector").alias("vector"),
                          F.pmod(F.xxhash64("id"), F.lit(nb_i)).cast("int").alias("_ib"))
             .withColumn("_ab", F.explode(F.sequence(F.lit(0), F.lit(nb_a - 1)))))
    left, right = (side.repartition(parts, "_ab", "_ib").groupBy("_ab", "_ib") for side in (left, right))
    local = left.cogroup(right).applyInArrow(kernel, _PAIR_SCHEMA)
    # Each anchor has at most k rows per item block: a bounded group.
    w = Window.partitionBy("anchor_id").orderBy(round6("score").desc(), F.col("item_id").asc())
    return local.withColumn("rank", F.row_number().over(w))


def top_k_cosine(anchors: DataFrame, items: DataFrame, k: int | str, width: int = VECTOR_WIDTH,
                 block_rows: int | None = None, exclude_same_id: bool = True) -> DataFrame:
    """Exact top-k items by cosine for every anchor.

    ``anchors`` and ``items`` are ``(id, vector)`` frames (a null vector is the
    zero vector).  Returns ``(anchor_id, rank, item_id, score)`` with ranks
    1..k by rounded cosine descending, then item id ascending.  An item with
    the anchor's own id is excluded when ``exclude_same_id``.  ``k`` is a number, or the name
    of an integer column of ``anchors`` that holds each anchor's own; one below 1 gives no rows.
    Blocks hold ``block_rows`` vectors, or as many as fit a task.
    """
    depth = F.col(k) if isinstance(k, str) else F.lit(k)
    anchors = anchors.select("id", "vector", depth.cast("int").alias("k")).filter("k > 0")
    n_anchor, n_item = _sizes(anchors, items)
    if n_anchor == 0 or n_item == 0:
        return anchors.sparkSession.createDataFrame([], "anchor_id string, rank int, item_id string, score double")
    ranked = _ranked_in_blocks(anchors, items, n_anchor, n_item, width, block_rows, _pair_kernel(width, exclude_same_id))
    if isinstance(k, str):
        ranked = ranked.join(anchors.select(F.col("id").alias("anchor_id"), "k"), "anchor_id").filter(F.col("rank") <= F.col("k"))
    else:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("anchor_id", F.col("rank").cast("int"), "item_id", "score")


# ---------------------------------------------------------------- approximate search

def nearest_centre(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centre nearest to each unit vector."""
    parts = [np.argmax(unit[at:at + 8192] @ centres.T, axis=1) for at in range(0, len(unit), 8192)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def centre_order(centres: np.ndarray) -> np.ndarray:
    """For each centre, all centres by nearness, itself first."""
    near = centres @ centres.T
    np.fill_diagonal(near, np.inf)
    return np.argsort(-near, axis=1, kind="stable")


def _vectors_of(rows: DataFrame, width: int) -> tuple[list, np.ndarray]:
    """Ids and unit vectors of a few rows."""
    got = rows.select("id", "vector").collect()
    return [r["id"] for r in got], _unit(_matrix([r["vector"] for r in got], width))[0]


def approx_top_k_cosine(anchors: DataFrame, items: DataFrame, k: int, width: int = VECTOR_WIDTH,
                        target_recall: float = 0.95, bucket_rows: int = 256,
                        sample_anchors: int = 256, block_rows: int | None = None) -> DataFrame:
    """Approximate top-k by cosine: items around the anchor's nearest centre, with a recall check.

    Centres are a seeded sample of the items, one for ``bucket_rows`` of them but at most
    ``MOST_CENTRES``.  Every vector belongs to its nearest centre, and an anchor is compared exactly
    with the items of the centres nearest to its own.  How many centres that takes is measured
    beforehand: the fewest that hold ``target_recall`` of the true neighbours of a seeded sample of anchors.
    Anchors with zero vectors, and anchors left with fewer than ``k``
    neighbours, are answered by the exact search, so every anchor with at
    least ``k`` other items gets ``k`` rows.  Scores are exact cosines.
    """
    from hybridrec.functions.hashing import seeded_md5
    n_anchor, n_items = _sizes(anchors, items)
    zero = F.coalesce(F.aggregate(F.col("vector"), F.lit(0.0), lambda acc, x: acc + x * x), F.lit(0.0)) == 0

    def sampled(rows: DataFrame, n: int, use: str) -> DataFrame:
        return rows.filter(~zero).withColumn("_h", seeded_md5(F.lit(use), "id")).orderBy("_h", "id").limit(n).drop("_h")

    _, centres = _vectors_of(sampled(items, min(MOST_CENTRES, max(1, n_items // bucket_rows)), "centre"), width)
    if not len(centres):
        return top_k_cosine(anchors, items, k, width, block_rows)
    sample = sampled(anchors, sample_anchors, "anchor").checkpoint(eager=True)
    truth = top_k_cosine(sample, items, k, width, block_rows).select("anchor_id", F.col("item_id").alias("id")).checkpoint(eager=True)
    home, cell = ({i: c for i, c in zip(ids, nearest_centre(unit, centres))} for ids, unit in
                  (_vectors_of(rows, width) for rows in (sample, items.join(truth.select("id").distinct(), "id", "left_semi"))))
    place = np.argsort(centre_order(centres), axis=1)
    needed = np.sort([place[home[r["anchor_id"]], cell[r["id"]]] + 1 for r in truth.collect()])
    reach = int(needed[math.ceil(target_recall * len(needed)) - 1]) if len(needed) else 1

    ranked = _ranked_in_blocks(anchors.select("id", "vector", F.lit(k).alias("k")), items, n_anchor, n_items, width, block_rows,
                               _pair_kernel(width, True, centres, reach))
    ranked = ranked.filter(F.col("rank") <= k).checkpoint(eager=True)
    need = min(k, max(0, n_items - 1))
    got = ranked.groupBy("anchor_id").agg(F.count(F.lit(1)).alias("_got"))
    short = (anchors.join(got.withColumnRenamed("anchor_id", "id"), "id", "left")
             .filter((F.coalesce(F.col("_got"), F.lit(0)) < need) | zero).select("id", "vector"))
    short = short.checkpoint(eager=True)
    exact = top_k_cosine(short, items, k, width, block_rows)
    kept = ranked.join(short.select(F.col("id").alias("anchor_id")), "anchor_id", "left_anti")
    return kept.select("anchor_id", "rank", "item_id", "score").unionByName(
        exact.select("anchor_id", "rank", "item_id", "score")).select(
        "anchor_id", F.col("rank").cast("int"), "item_id", "score")
