"""SimHash near-duplicates: 64-bit fingerprints linked within a small Hamming distance.

Candidates come from covering locality-sensitive hashing: structured bit masks for which any
two fingerprints within the distance agree under at least one mask, so no pair is missed.
Only distinct fingerprints take part, and a bucket is never expanded into its pairs: close members
of a bucket meet at the points one bit away from them, where only bits outside the bucket's mask differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.llm.common import documents, stored, text_slices
from hybridrec.llm.graph import connected_components
from hybridrec.llm.xxh64 import hash_spans

BITS = 64


WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([c + 32 if 65 <= c <= 90 else 32 if WHITE[c] else c for c in range(256)], np.uint8)
_ONES = np.uint64(0x0101010101010101)


def fingerprint_texts(data: np.ndarray, offsets: np.ndarray, shingle: int = 3) -> np.ndarray:
    """Fingerprints (unsigned) of the documents that ``offsets`` cut out of ``data``."""
    inner = np.zeros(len(data) + 1, bool)  # white space right before a word stays, as one space
    np.logical_not(WHITE[data], out=inner[:-1])
    solid, inner = inner[:-1], inner[1:].copy()
    inner[offsets[1:][offsets[1:] > 0] - 1] = False
    kept = solid | inner
    line, solid = LOWER[data[kept]], solid[kept]
    moved = np.concatenate([[0], np.cumsum(kept)])[offsets]
    edge = np.zeros(len(line) + 1, bool)
    edge[moved] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    first = np.searchsorted(starts, moved)  # of each document's words
    words = np.diff(first)
    counts = np.where(words >= shingle, words - shingle + 1, np.minimum(words, 1))
    out = np.zeros(len(words), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    begin = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begin[-1]) + np.repeat(first[full] - begin[:-1], n)
    hashes = hash_spans(line, starts[at], ends[at + np.repeat(np.minimum(words[full], shingle) - 1, n)], 42)
    # eight bits at a time are counted in the bytes of a word, over at most 255 hashes
    pieces = -(-n // 255)
    piece_of = np.concatenate([[0], np.cumsum(pieces)])
    cuts = np.repeat(begin[:-1], pieces) + 255 * (np.arange(piece_of[-1]) - np.repeat(piece_of[:-1], pieces))
    for plane in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(plane)) & _ONES, cuts)
        sums = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), piece_of[:-1], axis=0)
        for byte in range(8):
            out[full] |= (sums[:, byte] * 2 > n).astype(np.uint64) << np.uint64(8 * byte + plane)
    return out


def simhash(text, shingle: int = 3):
    """Column of SimHash fingerprints (long) of a string column; null counts as empty.

    A-Z are lower-cased, words are split at ASCII white space, and each run of ``shingle``
    words is hashed by XXH64 with seed 42.  A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [fingerprint_texts(data, offsets, shingle) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return fingerprint(text)


def covering_masks(distance: int) -> list[int]:
    """``2 ** (distance + 1) - 1`` masks such that any ``distance`` bits are all outside one of them.

    Bit i gets a non-zero vector v(i) of distance + 1 binary digits, and mask m holds the bits
    whose v(i) has an odd number of digits in common with m.  ``distance`` linear conditions in
    distance + 1 unknowns always have a non-zero solution, which is the mask that avoids them.
    """
    n = (1 << (distance + 1)) - 1
    return [sum(1 << i for i in range(BITS) if (((i % n) + 1) & m).bit_count() % 2) for m in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the distinct ``fingerprint`` values within ``distance`` bits.

    ``distance`` is 1 or 2.  Two values that close differ only outside one of the masks, so they
    share its bucket.  There, values within 2 bits have a common point at most one bit from each,
    and values within 1 bit are equal once that bit is cleared.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(covering_masks(distance))])
    tables = prints.select("fingerprint", F.explode(masks).alias("t")).select(
        "fingerprint", F.col("t.k").alias("table"), F.col("t.mask").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key"))
    shared = (tables.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low < high").select("table", "key"))
    members = tables.join(shared, ["table", "key"], "left_semi")
    free = F.filter(F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)]), lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    if distance == 2:
        met = members.select("fingerprint", "table", F.explode(F.concat(F.array(F.lit(0).cast("long")), free)).alias("flip")).select(
            "fingerprint", "table", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), F.lit(0).cast("long").alias("bit"))
    else:
        met = members.select("fingerprint", "table", F.explode(free).alias("bit")).select(
            "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.bitwise_not("bit")).alias("point"), "bit")
    # a point keeps the bits under the mask, so only members of one bucket meet, and at most one more than there are free bits
    around = met.groupBy("table", "point", "bit").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return (around.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id`` and two keys.

    ``component_id`` is the smallest id among all documents reachable through links of at most
    ``distance`` differing bits.  Documents without a word have fingerprint 0 and are linked
    like any other.  Repeated rows stay; null ids never become a component's id unless the
    whole component has none.  An empty table gives an empty result.  ``component`` is the
    least fingerprint of the component, ``row_key`` a hash of id and text.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle).alias("fingerprint"),
                                F.xxhash64(id_col, text_col).alias("row_key")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct, distance))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("fingerprint", "component_id", "component")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "row_key")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id come last in their group.  Rows that share the smallest id are told
    apart by a hash of their text, and of equal rows one stays.
    """
    groups = near_duplicate_groups(docs, shingle=shingle, distance=distance)
    first = groups.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"))
    keys = first.select(F.col("first.row_key").alias("__row_key"))
    kept = docs.withColumn("__row_key", F.xxhash64("doc_id", "text")).join(keys, "__row_key", "left_semi")
    once = Window.partitionBy("__row_key").orderBy("__row_key")
    return kept.withColumn("__copy", F.row_number().over(once)).where("__copy = 1").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
