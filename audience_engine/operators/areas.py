"""Business districts per geohash cell.

The area table maps a cell to its districts, ``name1:name2:…``; ``''`` means
the cell has none and null means an earlier lookup failed. New cells are
resolved from reverse-geocoder answers: log rows inside the mainland box are
averaged per cell, and only cells without a stored non-null area are looked
up, so each cell is asked once however many rows fall into it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.operators.sizing import broadcast_if_small


@dataclass(frozen=True)
class BoundingBox:
    min_longitude: float = 73.67
    max_longitude: float = 135.06
    min_latitude: float = 3.87
    max_latitude: float = 53.56


MAINLAND = BoundingBox()


def inside_box(df: DataFrame, box: BoundingBox = MAINLAND) -> DataFrame:
    """Rows with both coordinates inside ``box``, bounds included."""
    return df.where(
        F.col("longitude").between(box.min_longitude, box.max_longitude)
        & F.col("latitude").between(box.min_latitude, box.max_latitude)
    )


def cell_centroids(store: DataFrame, box: BoundingBox = MAINLAND) -> DataFrame:
    """Mean coordinates (rounded half-up to 6 places) and row count per cell."""
    return (
        inside_box(store.select("geoHash", "longitude", "latitude"), box)
        .groupBy(F.col("geoHash").alias("geo_hash"))
        .agg(
            F.round(F.avg("longitude"), 6).alias("avg_longitude"),
            F.round(F.avg("latitude"), 6).alias("avg_latitude"),
            F.count(F.lit(1)).alias("records"),
        )
    )


# District names of a geocoder answer in the column or argument `response`, which
# must be one JSON object and nothing else: as the only element of an array.
DISTRICTS_SQL = """
CASE
  WHEN response RLIKE '^\\\\s*\\\\{'
   AND variant_get(try_parse_json(concat('[', response, ']')), '$[1]') IS NULL
   AND schema_of_variant(variant_get(try_parse_json(concat('[', response, ']')), '$[0].status')) = 'STRING'
   AND try_variant_get(try_parse_json(concat('[', response, ']')), '$[0].status', 'string') = '1'
  THEN coalesce(array_join(filter(transform(
         try_variant_get(try_parse_json(concat('[', response, ']')),
                         '$[0].regeocode.addressComponent.businessAreas', 'array<variant>'),
         e -> CASE WHEN schema_of_variant(variant_get(e, '$.name')) = 'STRING'
                   THEN try_variant_get(e, '$.name', 'string') END),
       n -> n IS NOT NULL), ':'), '')
END
"""


def districts_from_responses(geo_responses: DataFrame) -> DataFrame:
    """``(geo_hash, area)`` from reverse-geocoder answers, one row per cell.

    A valid answer with status ``"1"`` gives the names of its
    ``regeocode.addressComponent.businessAreas`` objects in order, joined by
    ``:``; non-objects and objects without a string name are skipped, and a
    missing list gives ``''``. Anything but a single JSON object, or another
    status, gives null.
    """
    one = geo_responses.groupBy("geo_hash").agg(F.max("response").alias("response"))
    return one.select("geo_hash", F.expr(DISTRICTS_SQL).alias("area"))


def latest_answers(first: DataFrame, later: DataFrame) -> DataFrame:
    """``(geo_hash, response)``: each cell's latest answer, failed or not; ``later`` wins at equal times."""
    return (
        _all_answers(first, later)
        .groupBy("geo_hash")
        .agg(F.max(F.struct("requested_at", "round", "response")).alias("last"))
        .select("geo_hash", "last.response")
    )


def _all_answers(first: DataFrame, later: DataFrame) -> DataFrame:
    columns = ["geo_hash", "requested_at", "response"]
    return first.select(*columns, F.lit(0).alias("round")).unionByName(later.select(*columns, F.lit(1).alias("round")))


def district_periods(first: DataFrame, later: DataFrame) -> DataFrame:
    """``(geo_hash, area, valid_from, valid_to, answers)``: how long each cell had the same districts.

    A period starts with the first answer that gives its districts and ends
    when an answer gives others; the last one is open. Failed answers change
    nothing, and repeated ones count once. Where a cell has answers in both
    tables at the same time, that of ``later`` counts.
    """
    answers = (
        _all_answers(first, later)
        .groupBy("geo_hash", "requested_at")
        .agg(F.max(F.struct("round", "response"))["response"].alias("response"))
        .select("geo_hash", "requested_at", F.expr(DISTRICTS_SQL).alias("area"))
        .where("area is not null")
    )
    in_order = Window.partitionBy("geo_hash").orderBy("requested_at")
    starts = F.coalesce(F.lag("area").over(in_order) != F.col("area"), F.lit(True)).cast("int")
    periods = (
        answers.withColumn("starts", starts)
        .withColumn("period", F.sum("starts").over(in_order))
        .groupBy("geo_hash", "period")
        .agg(F.min("area").alias("area"), F.min("requested_at").alias("valid_from"), F.count(F.lit(1)).alias("answers"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("geo_hash").orderBy("period"))
    return periods.select("geo_hash", "area", "valid_from", following.alias("valid_to"), "answers")


# From longitude and latitude to an answer as in `DISTRICTS_SQL`, or None.
Geocoder = Callable[[float, float], str | None]


def ask_geocoder(cells: DataFrame, geocode: Geocoder, askers: int | None = None) -> DataFrame:
    """``(geo_hash, area)`` for each cell, from the caller's ``geocode``.

    It is asked once per cell, by ``askers`` tasks side by side (by default as
    many as the cluster has cores). A cell for which it raises an error or
    returns None has a null area.
    """

    def answer(longitude: float, latitude: float) -> str | None:
        try:
            return geocode(longitude, latitude)
        except Exception:  # whatever the caller's function raises concerns one cell only
            return None

    def ask(batches):
        for batch in batches:
            places = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            found = pa.array([answer(*place) for place in places], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["geo_hash", "response"])

    spread = cells.select("geo_hash", "avg_longitude", "avg_latitude").repartition(
        askers or cells.sparkSession.sparkContext.defaultParallelism, "geo_hash"
    )
    return spread.mapInArrow(ask, "geo_hash string, response string").select(
        "geo_hash", F.expr(DISTRICTS_SQL).alias("area")
    )


def known_areas(areas: DataFrame) -> DataFrame:
    """Stored cells whose lookup succeeded (``''`` included)."""
    return areas.where(F.col("area").isNotNull()).select("geo_hash", "area")


def new_cells(centroids: DataFrame, areas: DataFrame | None) -> DataFrame:
    """Cells without a stored non-null area; every cell when there is no table."""
    if areas is None:
        return centroids
    known = broadcast_if_small(known_areas(areas).select("geo_hash"))
    return centroids.join(known, "geo_hash", "left_anti")


def known_cells(centroids: DataFrame, areas: DataFrame) -> DataFrame:
    """Cells whose stored area is not null, with that area."""
    return centroids.join(broadcast_if_small(known_areas(areas)), "geo_hash", "inner")


def resolve_cells(cells: DataFrame, districts: DataFrame) -> DataFrame:
    """``(geo_hash, area)`` for each cell; null when the geocoder has no answer."""
    return cells.select("geo_hash").join(districts, "geo_hash", "left").select("geo_hash", "area")


def upsert_areas(areas: DataFrame | None, resolved: DataFrame) -> DataFrame:
    """The area table with ``resolved`` cells replacing or adding rows."""
    resolved = resolved.select("geo_hash", "area")
    if areas is None:
        return resolved
    kept = areas.select("geo_hash", "area").join(resolved.select("geo_hash"), "geo_hash", "left_anti")
    return kept.unionByName(resolved)


def refresh_known(known: DataFrame, districts: DataFrame) -> DataFrame:
    """Stored and current areas of known cells that have an answer."""
    joined = known.select("geo_hash", F.col("area").alias("old_area")).join(
        districts.select("geo_hash", F.col("area").alias("new_area")), "geo_hash", "inner"
    )
    changed = F.col("new_area").isNotNull() & ~F.col("new_area").eqNullSafe(F.col("old_area"))
    return joined.select("geo_hash", "old_area", "new_area", changed.alias("changed"))


def area_table(areas: DataFrame) -> DataFrame:
    """``(_area_cell, _area)`` of the area table, broadcast when proven small."""
    return broadcast_if_small(areas.select(F.col("geo_hash").alias("_area_cell"), F.col("area").alias("_area")))


def attach_areas(store: DataFrame, areas: DataFrame | None) -> DataFrame:
    """Add ``area``: the stored area of the row's cell, or null."""
    return attach_area_table(store, None if areas is None else area_table(areas))


def attach_area_table(store: DataFrame, table: DataFrame | None) -> DataFrame:
    """Add ``area`` from a prepared ``area_table``; null everywhere without one."""
    if table is None:
        return store.withColumn("area", F.lit(None).cast("string"))
    joined = store.join(table, store["geoHash"] == table["_area_cell"], "left")
    return joined.withColumn("area", F.col("_area")).drop("_area_cell", "_area")
