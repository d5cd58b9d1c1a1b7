"""Numeric helpers: half-up rounding, clipped ratios, strict integer text and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?\s*$"


def round2(x: Column) -> Column:
    """Round to two places, halves upward, with a small guard against binary representation
    (``floor(100x + 0.5 + 1e-7) / 100``)."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5) + F.lit(1e-7)).cast("double") / F.lit(100.0)


def clipped_ratio(num: Column, den: Column) -> Column:
    """``num / den`` clipped to [0, 5]; 0 when the denominator is not positive."""
    return (F.when(den <= 0, F.lit(0.0))
            .otherwise(F.least(F.greatest(num.cast("double") / den.cast("double"), F.lit(0.0)),
                               F.lit(5.0))))


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def nan_or_null_to_zero(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def strict_long(text: Column) -> Column:
    """An optionally signed decimal integer written as text (white space around allowed) as
    BIGINT; anything else, including fractions and out-of-range values, gives null."""
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Decimal or scientific number text as DOUBLE; anything else gives null."""
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))
