"""Column expressions shared by the operators (all JVM-side built-ins)."""

from hybridrec.functions.hashing import seeded_md5, SEED
from hybridrec.functions.parsing import (
    is_missing, clean_text, parse_decimal, parse_rating, parse_rating_count, legacy_rating_count,
)
from hybridrec.functions.ranking import round6, rank_within, top_n_within
from hybridrec.functions.vectors import dot, norm, cosine, as_double_array

__all__ = [
    "SEED", "seeded_md5", "is_missing", "clean_text", "parse_decimal", "parse_rating",
    "parse_rating_count", "legacy_rating_count", "round6", "rank_within", "top_n_within",
    "dot", "norm", "cosine", "as_double_array",
]
