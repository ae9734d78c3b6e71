"""The nearest cell with districts, against a comparison with every such cell."""

import math
import os
import random

from audience_engine.functions.geohash import GEOHASH_ALPHABET
from audience_engine.operators.nearest_areas import nearest_areas
from audience_engine.plans import areas

AREAS = "geo_hash string, area string"


def centre(cell):
    """Latitude and longitude of a cell's centre, by halving."""
    low, high, axis = [-90.0, -180.0], [90.0, 180.0], 1
    for letter in cell:
        for bit in f"{GEOHASH_ALPHABET.index(letter):05b}":
            middle = (low[axis] + high[axis]) / 2
            (low if bit == "1" else high)[axis] = middle
            axis = 1 - axis
    return (low[0] + high[0]) / 2, (low[1] + high[1]) / 2


def metres(one, other):
    (a, b), (c, d) = (map(math.radians, centre(cell)) for cell in (one, other))
    half = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(half)) + 0.5)


def nearest(cells, named):
    """The answer for each cell by comparing it with all others."""
    want = {}
    for cell in set(cells) - set(named):
        distance, source = min((metres(cell, source), source) for source in named)
        want[cell] = (source, named[source], distance)
    return want


def test_nearest_cell_near_and_far(spark):
    draw = random.Random(8)

    def cells(prefix, count):
        return {prefix + "".join(draw.choices(GEOHASH_ALPHABET, k=8 - len(prefix))) for _ in range(count)}

    # Made-up places: a crowded town, scattered ones, both sides of the date line, and the poles.
    named = {cell: f"area of {cell}" for cell in cells("wx4g0", 300) | cells("w", 40) | cells("8", 5) | cells("zzz", 3)}
    asked = cells("wx4g0", 60) | cells("wx4g", 30) | cells("", 80) | cells("x", 20) | cells("000", 5) | set(list(named)[:9])
    blank = [(cell, draw.choice([None, "", " \t"])) for cell in sorted(asked - set(named))[:20]]
    table = spark.createDataFrame([*named.items(), *blank, ("short", "x"), ("wx4g0aaa", "x")], AREAS)
    rows = spark.createDataFrame([(cell,) for cell in [*asked, *asked]], "geo_hash string")
    got = {row["geo_hash"]: tuple(row)[1:] for row in nearest_areas(rows, table).collect()}
    assert got == nearest(asked, named)
    nowhere = nearest_areas(rows, table.where("area = ''")).collect()
    assert {tuple(row)[1:] for row in nowhere} == {(None, None, None)} and len(nowhere) == len(asked)


def test_cells_of_the_log(spark, medium_tables):
    cells = [row["geo_hash"] for row in areas.cell_centroids(spark, medium_tables).collect()]
    stored = spark.read.parquet(os.path.join(medium_tables, "business_areas.parquet")).collect()
    named = {row["geo_hash"]: row["area"] for row in stored if (row["area"] or "").strip()}
    got = {row["geo_hash"]: tuple(row)[1:] for row in areas.nearest_areas(spark, medium_tables).collect()}
    assert got and got == nearest(cells, named)
