"""Strict decimal parsing: Spark's casts accept forms such as '1d' or 'NaN'."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. No thousands separators, no NaN/Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column) -> Column:
    """The double value of a text that is a finite decimal number, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), finite_double(c))


def may_overflow(c: Column) -> Column:
    """Whether a decimal number could lie beyond a double's range; short ones without exponent never do."""
    return c.contains("e") | c.contains("E") | (F.length(c) > 300)


def finite_double(c: Column) -> Column:
    """The double value of a text known to be a decimal number; null beyond a double's range."""
    d = c.try_cast("double")
    return F.when(~may_overflow(c) | (F.abs(d) < float("inf")), d)


def _without_commas(c: Column) -> Column:
    return F.trim(F.replace(c, F.lit(","), F.lit("")))


def parse_number_text(c: Column) -> Column:
    """Decimal parse after removing ',' and surrounding white space."""
    return parse_decimal(_without_commas(c))


def is_number_text(c: Column) -> Column:
    """Whether parse_number_text finds a number, mostly told without computing it."""
    return _without_commas(c).rlike(DECIMAL_PATTERN) & (~may_overflow(c) | parse_number_text(c).isNotNull())


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def non_negative(c: Column) -> Column:
    """NaN and negative values become null."""
    return F.when(~F.isnan(c) & (c >= 0), c)


def clip(c: Column, lo, hi) -> Column:
    """Clip to [lo, hi]; null stays null and a null bound is ignored."""
    lo_c, hi_c = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(hi) if not isinstance(hi, Column) else hi
    return (F.when(c.isNull(), c)
            .when(lo_c.isNotNull() & (c < lo_c), lo_c)
            .when(hi_c.isNotNull() & (c > hi_c), hi_c)
            .otherwise(c))
