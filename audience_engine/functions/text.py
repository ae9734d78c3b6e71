"""Text predicates and formats shared by the tag, export and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null, empty, or made only of white space (spaces, tabs and line breaks).
_BLANK = r"^\s*$"


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text; never null itself."""
    return F.coalesce(col.rlike(_BLANK), F.lit(True))


def not_blank(col: Column) -> Column:
    return ~is_blank(col)


def weight_text(col: Column) -> Column:
    """A weight rounded half-up to 6 places, as a plain decimal.

    Trailing zeros are removed but one digit stays after the point:
    1 -> '1.0', 2.84 -> '2.84', 0.0001 -> '0.0001'.
    """
    fixed = F.round(col, 6).cast("decimal(38,6)").cast("string")
    return F.regexp_replace(fixed, r"(\.\d+?)0+$", "$1")


def round_half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half-up, computed exactly on integers.

    Both operands are non-negative counts; a zero denominator gives null.
    ``floor((2 * 10^places * n + d) / (2d)) / 10^places`` is the half-up
    rounding of n / d, and the floor is taken with ``pmod`` so that no
    floating-point division is involved.
    """
    scale = 10 ** places
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    num = n * (2 * scale) + d
    den = d * 2
    quotient = (num - F.pmod(num, den)) / den
    return F.when(d > 0, quotient / F.lit(float(scale)))
