"""Checked broadcasts: a side is broadcast only after its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Rows and bytes a lookup side may hold and still be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Bytes of one row: text and binary by their length, other values as 8 bytes."""
    total = F.lit(0)
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            total = total + F.lit(8)
    return total


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows and ``max_bytes`` of data.

    Every task sends one partial count and sum, whatever the input's size.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when its rows and bytes are within bounds, else ``df``.

    Beyond the bounds the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast at run time or split on skewed keys.
    """
    return F.broadcast(df) if has_at_most(df, max_rows, max_bytes) else df
