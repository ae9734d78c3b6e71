"""Business districts for cells without any, from the nearest cell that has some.

The cells with districts form a tree of ever smaller rectangles. All cells
without districts descend it together, one join for each level. A rectangle
lies within a circle around its centre, so it holds a cell no nearer than the
circle's near side and no farther than its far side; rectangles that begin
farther away than another one ends are left out. So each cell keeps the few
rectangles that may hold its nearest neighbour, however many cells lie in them
and however far away they are, and the answer is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.geohash import GEOHASH_ALPHABET, cell_indexes
from audience_engine.functions.text import not_blank
from audience_engine.operators.sizing import DEFAULT_BROADCAST_ROWS
from audience_engine.session import checkpointed

EARTH_RADIUS_M = 6_371_000.0
PRECISION = 8
# Bits of either axis in a cell's index, and how many of them each level of the tree adds.
AXIS_BITS = 20
BITS_PER_LEVEL = 2
# Distances are compared as whole metres.
SLACK_M = 1.001


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in metres between two points in radians."""
    across, along = F.sin((latitude - other_latitude) / 2), F.sin((longitude - other_longitude) / 2)
    half_chord = across * across + F.cos(latitude) * F.cos(other_latitude) * along * along
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _centre(index: Column, bits: int, span: float) -> Column:
    """Centre, in radians, of one of 2^bits equal slices of an axis."""
    return (index + 0.5) * F.lit(span / (1 << bits)) - F.lit(span / 2)


def _level(sources: DataFrame, bits: int) -> DataFrame:
    """The rectangles of one level that hold sources: parent, own index, centre and radius."""
    below, above = AXIS_BITS - bits, AXIS_BITS - bits + BITS_PER_LEVEL
    nodes = sources.select(
        F.shiftright("x", above).alias("parent_x"), F.shiftright("y", above).alias("parent_y"),
        F.shiftright("x", below).alias("node_x"), F.shiftright("y", below).alias("node_y"),
    ).distinct()
    latitude, longitude = _centre(F.col("node_y"), bits, math.pi), _centre(F.col("node_x"), bits, 2 * math.pi)
    half_height, half_width = math.pi / (1 << bits) / 2, math.pi / (1 << bits)
    corners = [distance_m(latitude, F.lit(0.0), latitude + side, F.lit(half_width)) for side in (half_height, -half_height)]
    radius = F.greatest(*corners) if bits < AXIS_BITS else F.lit(0.0)
    return nodes.select("*", latitude.alias("node_latitude"), longitude.alias("node_longitude"), radius.alias("radius"))


def _with_indexes(cells: DataFrame) -> DataFrame:
    x, y = cell_indexes(F.col("geo_hash"), PRECISION)
    return cells.withColumns({"x": x, "y": y})


def nearest_areas(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """``(geo_hash, source, area, distance_m)`` for each of ``cells`` that has no districts in ``areas``.

    Districts that are null or blank count as none. ``source`` is the nearest
    cell of ``areas`` with districts, by the distance between the centres in
    whole metres; the smallest one where several are as near. Without any
    such cell the last three columns are null. Both tables have a column
    ``geo_hash`` of 8 characters; rows of ``areas`` with any other are passed over.
    """
    valid = F.col("geo_hash").rlike(f"^[{GEOHASH_ALPHABET}]{{{PRECISION}}}\\z")
    named = areas.where(not_blank(F.col("area"))).groupBy("geo_hash").agg(F.min("area").alias("area"))
    lacking = checkpointed(cells.select("geo_hash").distinct().join(named, "geo_hash", "left_anti"))
    sources = checkpointed(_with_indexes(named.where(valid)))
    count = sources.count()

    latitude, longitude = _centre(F.col("y"), AXIS_BITS, math.pi), _centre(F.col("x"), AXIS_BITS, 2 * math.pi)
    left = _with_indexes(lacking).select(
        "geo_hash", latitude.alias("latitude"), longitude.alias("longitude"),
        F.lit(0).cast("bigint").alias("parent_x"), F.lit(0).cast("bigint").alias("parent_y"),
    )
    farthest_needed = F.min(F.col("away") + F.col("radius")).over(Window.partitionBy("geo_hash")) + SLACK_M
    for bits in range(BITS_PER_LEVEL, AXIS_BITS + 1, BITS_PER_LEVEL):
        level = _level(sources, bits)
        # A level has no more rectangles than there are sources or places for them.
        if min(count, 4**bits) <= DEFAULT_BROADCAST_ROWS // 4:
            level = F.broadcast(level)
        away = distance_m(F.col("latitude"), F.col("longitude"), F.col("node_latitude"), F.col("node_longitude"))
        left = (
            left.join(level, ["parent_x", "parent_y"])
            .withColumn("away", away)
            .withColumn("needed", farthest_needed)
            .where(F.col("away") - F.col("radius") <= F.col("needed"))
            .select(
                "geo_hash", "latitude", "longitude",
                F.col("node_x").alias("parent_x"), F.col("node_y").alias("parent_y"), "away",
            )
        )
    found = left.join(
        sources.select(F.col("geo_hash").alias("source"), "area", F.col("x").alias("parent_x"), F.col("y").alias("parent_y")),
        ["parent_x", "parent_y"],
    ).select("geo_hash", F.struct(F.floor(F.col("away") + 0.5).alias("distance_m"), "source", "area").alias("near"))
    nearest = found.groupBy("geo_hash").agg(F.min("near").alias("near"))
    return lacking.join(nearest, "geo_hash", "left").select("geo_hash", "near.source", "near.area", "near.distance_m")
