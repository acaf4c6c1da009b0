"""Helpers shared by the corpus jobs: table access, stored stages, and byte-level NumPy tools.

Texts reach Python as Arrow arrays.  The NumPy helpers treat a slice of such an array as one
long byte string with document offsets, so hashing and scanning cost a few vector operations
per byte instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.session import table_path, work_path

SLICE_BYTES = 2 << 20

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(table_path(data_dir, "documents"))
    return table.select(*columns) if columns else table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def hash_sample(df: DataFrame, rows: int, *keys: str, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, or of each value of ``by``, picked by a hash of ``keys``.

    The choice depends on the rows alone, not on partitions or their order.  ``by`` has few values.
    """
    groups = df.groupBy(F.col(by) if by else F.lit(0).alias("all")).count().collect()
    share = F.lit(0)
    for value, n in groups:
        picked = int(min(1.0, rows / n) * (1 << 40))
        share = F.when(F.col(by).eqNullSafe(F.lit(value)), picked).otherwise(share) if by else F.lit(picked)
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) < share)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    ``offsets`` has one more entry than rows and starts at 0; null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every bit depends on all input bits."""
    h = h ^ (h >> np.uint64(33))
    h *= _M1
    h ^= h >> np.uint64(33)
    h *= _M2
    h ^= h >> np.uint64(33)
    return h


_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or of its inverse, modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), _BASE if kind == "up" else _UNBASE, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have[:n]


class SpanHashes:
    """64-bit hashes of any spans of one symbol sequence, from prefix sums of a polynomial.

    Equal spans have equal hashes wherever they stand.  Different spans of up to some hundred
    symbols collide with a chance near 2**-64 a pair.
    """

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power("up", len(codes)), out=self.sums[1:])
        self.down = _power("down", len(codes) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` symbols, by start."""
        if len(self.sums) <= width:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[:len(self.sums) - width])
