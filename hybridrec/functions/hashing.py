"""Seeded hashing used in place of random number generators.

Every random choice of the recommender (splits, samples, user picks, weight
initialisation) is a deterministic function of the data: the lowercase hex MD5
of ``'<seed>|' + parts joined by '|'``.  Results therefore do not depend on
partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_md5(*parts, seed: int = SEED) -> Column:
    """md5 of the UTF-8 text ``seed|part1|part2|...`` as 32 lowercase hex chars."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *cols))


def hash_number(*parts, word: int = 0, seed: int = SEED) -> Column:
    """The first (``word`` 0) or second (1) 8 hexadecimal digits of the seeded MD5, as a number."""
    return F.conv(F.substring(seeded_md5(*parts, seed=seed), 1 + 8 * word, 8), 16, 10).cast("bigint")


def unit_uniform(*parts, word: int = 0, seed: int = SEED) -> Column:
    """A uniform double in (0, 1) from 32 bits of the seeded MD5."""
    return (hash_number(*parts, word=word, seed=seed) + F.lit(0.5)) / F.lit(float(1 << 32))
