"""Geohash cells as native column expressions.

A geohash of n characters takes 5n bits, alternating longitude and latitude
bits with longitude first. Each axis index is the position of the coordinate
among 2^bits equal slices of its range, which is what repeated bisection
gives; the index is corrected by one where floating-point division lands on
the wrong side of a slice boundary, and the top edge (longitude 180, latitude
90) falls into the last slice. The 5n-bit number is then written in base 32
with the geohash alphabet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The digits ``conv`` writes for base 32.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` (a let-binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _axis_index(value: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits

    def edge(k: Column) -> Column:
        return F.lit(low) + k.cast("double") * F.lit(span) / F.lit(float(cells))

    def corrected(v: Column, g: Column) -> Column:
        return (
            F.when((g > 0) & (edge(g) > v), g - 1)
            .when((g < cells - 1) & (edge(g + 1) <= v), g + 1)
            .otherwise(g)
        )

    def from_value(v: Column) -> Column:
        guess = F.floor((v - F.lit(low)) / F.lit(span) * F.lit(float(cells)))
        clamped = F.least(F.greatest(guess, F.lit(0)), F.lit(cells - 1)).cast("bigint")
        return _let(clamped, lambda g: corrected(v, g))

    return _let(value, from_value)


_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _spread_step(shift: int, mask: int) -> Callable[[Column], Column]:
    def step(v: Column) -> Column:
        return v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))

    return step


def _spread(x: Column) -> Column:
    """Insert a zero bit after each bit of a number below 2^32."""
    out = x.cast("bigint")
    for shift, mask in _SPREAD_STEPS:
        out = _let(out, _spread_step(shift, mask))
    return out


def geohash(latitude: Column, longitude: Column, precision: int = 8) -> Column:
    """The base-32 geohash of ``precision`` characters; null if either coordinate is."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    lon_part = _spread(_axis_index(longitude, -180.0, 360.0, lon_bits))
    lat_part = _spread(_axis_index(latitude, -90.0, 180.0, lat_bits))
    if lon_bits == lat_bits:
        code = F.shiftleft(lon_part, 1).bitwiseOR(lat_part)
    else:
        code = lon_part.bitwiseOR(F.shiftleft(lat_part, 1))
    digits = F.translate(F.conv(code.cast("string"), 10, 32), _CONV_DIGITS, GEOHASH_ALPHABET)
    return F.when(
        latitude.isNotNull() & longitude.isNotNull(), F.lpad(digits, precision, "0")
    )


def _gather_step(shift: int, mask: int) -> Callable[[Column], Column]:
    def step(v: Column) -> Column:
        return v.bitwiseOR(F.shiftright(v, shift)).bitwiseAND(F.lit(mask))

    return step


def _gather(x: Column) -> Column:
    """The number made of every other bit, from the lowest on; undoes ``_spread``."""
    masks = [mask for _, mask in reversed(_SPREAD_STEPS)]
    out = x.bitwiseAND(F.lit(masks[0]))
    for shift, mask in zip([1, 2, 4, 8, 16], [*masks[1:], 0x00000000FFFFFFFF], strict=True):
        out = _let(out, _gather_step(shift, mask))
    return out


def cell_indexes(cell: Column, precision: int = 8) -> tuple[Column, Column]:
    """Longitude and latitude index of a geohash of ``precision`` characters among the slices of either axis."""
    code = F.conv(F.translate(cell, GEOHASH_ALPHABET, _CONV_DIGITS), 32, 10).cast("bigint")
    low, high = _gather(code), _gather(F.shiftright(code, 1))
    return (high, low) if precision % 2 == 0 else (low, high)
