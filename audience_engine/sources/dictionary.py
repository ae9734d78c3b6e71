"""``key##value`` text dictionaries.

A line is used when splitting it at ``##`` gives exactly two non-empty parts;
blank lines, comments, lines without ``##`` and lines with an empty key or
value are skipped. When a key repeats within a source, the line with the
greatest line number wins. Keys and values are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APP = "app"
DEVICE = "device"


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """``(source, line_no, line)`` rows to one ``(source, key, value)`` row per key."""
    parts = F.split(F.col("line"), "##", -1)
    used = lines.select(
        "source",
        "line_no",
        F.get(parts, 0).alias("key"),
        F.get(parts, 1).alias("value"),
        F.size(parts).alias("_parts"),
    ).where((F.col("_parts") == 2) & (F.length("key") > 0) & (F.length("value") > 0))
    return used.groupBy("source", "key").agg(F.max_by("value", "line_no").alias("value"))


def dictionary_for(dictionary: DataFrame, source: str) -> DataFrame:
    """The ``(key, value)`` pairs of one source."""
    return dictionary.where(F.col("source") == source).select("key", "value")
