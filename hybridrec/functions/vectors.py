"""Vector expressions over ``array<double>`` columns.

These run per row inside Spark (higher-order array functions).  They are used
where each row carries both vectors already (a candidate list, a head vector);
one-against-all searches use the blocked search in ``operators.similarity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double_array(c) -> Column:
    return _c(c).cast("array<double>")


def dot(a, b) -> Column:
    """Sum of element-wise products, accumulated left to right in double precision."""
    prods = F.zip_with(as_double_array(a), as_double_array(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def norm(a) -> Column:
    sq = F.aggregate(as_double_array(a), F.lit(0.0), lambda acc, x: acc + x * x)
    return F.sqrt(sq)


def cosine(a, b) -> Column:
    """a.b / (|a| |b|); 0 when either vector is zero."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0))
