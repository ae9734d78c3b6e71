"""The stored profile text form: ``(key->value),(key->value)``.

Import strips one leading ``(`` and one trailing ``)`` and splits at every
``),(``. Id items split at their first ``->``, tag items at their last, so
tags may contain ``,``, ``@`` and ``->``. Export writes the same form with
weights as plain decimals rounded to 6 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.text import weight_text

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _items(text: Column) -> Column:
    stripped = F.regexp_replace(F.regexp_replace(text, r"^\(", ""), r"\)\z", "")
    return F.when(text != "", F.split(stripped, r"\),\(", -1)).otherwise(
        F.array().cast("array<string>")
    )


def import_ids(profiles: DataFrame, key: str = "main_id", column: str = "ids") -> DataFrame:
    """Distinct ``(key, name, value)`` rows; every value of a name is kept."""
    items = profiles.select(F.col(key), F.explode(_items(F.col(column))).alias("_item"))
    parsed = items.select(
        key,
        F.regexp_extract("_item", r"^([\s\S]*?)->([\s\S]*)\z", 1).alias("name"),
        F.regexp_extract("_item", r"^([\s\S]*?)->([\s\S]*)\z", 2).alias("value"),
        F.col("_item").contains("->").alias("_ok"),
    )
    return (
        parsed.where(F.col("_ok") & (F.length("name") > 0) & (F.length("value") > 0))
        .select(key, "name", "value")
        .distinct()
    )


def import_tags(profiles: DataFrame, key: str = "main_id", column: str = "tags") -> DataFrame:
    """``(key, tag, weight)`` rows; a tag repeated in one string keeps its later weight."""
    items = profiles.select(F.col(key), F.posexplode(_items(F.col(column))).alias("_pos", "_item"))
    parsed = items.select(
        key,
        "_pos",
        F.regexp_extract("_item", r"^([\s\S]*)->([\s\S]*)\z", 1).alias("tag"),
        F.regexp_extract("_item", r"^([\s\S]*)->([\s\S]*)\z", 2).alias("_w"),
        F.col("_item").contains("->").alias("_ok"),
    )
    valid = parsed.where(
        F.col("_ok") & (F.length("tag") > 0) & F.col("_w").rlike(DECIMAL_PATTERN)
    ).withColumn("weight", F.col("_w").cast("double"))
    return valid.groupBy(key, "tag").agg(F.max_by("weight", "_pos").alias("weight"))


def decay(tags: DataFrame, coefficient: float = 0.92) -> DataFrame:
    """Yesterday's weights times the daily decay coefficient."""
    return tags.withColumn("weight", F.col("weight") * F.lit(coefficient))


def decay_lists(tags: DataFrame, coefficient: float = 0.92) -> DataFrame:
    """``decay`` of rows that hold lists of ``weights``."""
    return tags.withColumn("weights", F.transform("weights", lambda weight: weight * F.lit(coefficient)))


def ids_text(ids: Column) -> Column:
    """``array<struct<name, value>>`` to ``(name->value),…`` in array order."""
    return F.array_join(
        F.transform(ids, lambda e: F.concat(F.lit("("), e["name"], F.lit("->"), e["value"], F.lit(")"))),
        ",",
    )


def tags_text(tags: Column) -> Column:
    """``array<struct<tag, weight>>`` to ``(tag->weight),…`` sorted by tag."""
    ordered = F.array_sort(tags, lambda a, b: _compare(a["tag"], b["tag"]))
    return F.array_join(
        F.transform(
            ordered,
            lambda e: F.concat(F.lit("("), e["tag"], F.lit("->"), weight_text(e["weight"]), F.lit(")")),
        ),
        ",",
    )


def _compare(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))
