"""Parsing and cleaning expressions for scraped review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing after trimming, compared case-insensitively.
MISSING_TOKENS = ["", "nan", "na", "n/a", "null", "none"]

# A plain decimal number with an optional exponent: 4, -2, 3.50, .5, 1e0, 2.5E-3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """The text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def is_missing(c) -> Column:
    """True when the value is null, blank, or a missing-value token."""
    c = _c(c)
    return c.isNull() | F.lower(strip_space(c)).isin(MISSING_TOKENS)


def clean_text(c) -> Column:
    """Missing values become the empty string; others stay verbatim."""
    c = _c(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def parse_decimal(c) -> Column:
    """Read text as a finite decimal number (plain or with exponent), else null.

    Only the decimal grammar is accepted, so words such as ``NaN``,
    ``Infinity`` or ``five`` and forms such as ``4,5`` give null.
    """
    c = _c(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_rating(c) -> Column:
    """The rating as a finite double, or null when missing or unreadable."""
    t = strip_space(c)
    v = parse_decimal(t)
    return F.when(~is_missing(c) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_rating_count(c) -> Column:
    """Rating counts as shown on a page: ``24,269``, ``3K``, ``1.5K`` -> 24269, 3000, 1500.

    Commas and white space are removed; a trailing ``K``/``k`` multiplies the
    rest by 1000.  Missing or unreadable text gives null.
    """
    raw = _c(c)
    t = F.regexp_replace(raw, r"[,\s]", "")
    has_k = t.rlike("[Kk]$")
    num = parse_decimal(F.regexp_replace(t, "[Kk]$", ""))
    value = F.when(has_k, num * F.lit(1000.0)).otherwise(num)
    return F.when(~is_missing(raw) & (F.length(t) > 0), value)


def legacy_rating_count(c) -> Column:
    """The older text-replacement reading: drop commas, replace every ``K`` by ``000``.

    So ``3K`` reads as 3000 but ``1.5K`` reads as ``1.5000``, that is 1.5.
    Junk gives null.
    """
    raw = _c(c)
    t = strip_space(F.regexp_replace(F.regexp_replace(raw, ",", ""), "K", "000"))
    return parse_decimal(t)
