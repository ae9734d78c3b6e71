"""Business-district jobs over the store, the area table and geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import areas as area_ops
from audience_engine.operators import nearest_areas as nearest
from audience_engine.plans.ingest import load_store
from audience_engine.plans.store_sql import with_store
from audience_engine.sources.tables import BUSINESS_AREAS, GEO_RESPONSES, GEO_RESPONSES_LATER, read_table


def _located_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store rows with only their looked-up coordinates and cell."""
    return load_store(spark, tables, ["latitude", "longitude", "geoHash"])


def _areas(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, BUSINESS_AREAS)


def _districts(spark: SparkSession, tables: str) -> DataFrame:
    return area_ops.districts_from_responses(read_table(spark, tables, GEO_RESPONSES))


def cell_centroids(spark: SparkSession, tables: str) -> DataFrame:
    return area_ops.cell_centroids(_located_store(spark, tables))


def area_json_extract(spark: SparkSession, tables: str) -> DataFrame:
    return _districts(spark, tables)


def area_new_cells(spark: SparkSession, tables: str) -> DataFrame:
    cells = area_ops.new_cells(area_ops.cell_centroids(_located_store(spark, tables)), _areas(spark, tables))
    return cells.select("geo_hash", "avg_longitude", "avg_latitude")


def area_known_cells(spark: SparkSession, tables: str) -> DataFrame:
    cells = area_ops.known_cells(area_ops.cell_centroids(_located_store(spark, tables)), _areas(spark, tables))
    return cells.select("geo_hash", "avg_longitude", "avg_latitude", "area")


def area_resolve(spark: SparkSession, tables: str) -> DataFrame:
    cells = area_ops.new_cells(area_ops.cell_centroids(_located_store(spark, tables)), _areas(spark, tables))
    return area_ops.resolve_cells(cells, _districts(spark, tables))


def area_full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell of the log with the districts that the geocoder gives for it now."""
    cells = area_ops.cell_centroids(_located_store(spark, tables)).select("geo_hash", "avg_longitude", "avg_latitude")
    return cells.join(_districts(spark, tables), "geo_hash", "left")


def area_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which business districts each cell had from when to when, over repeated lookups."""
    return area_ops.district_periods(
        read_table(spark, tables, GEO_RESPONSES), read_table(spark, tables, GEO_RESPONSES_LATER)
    )


def area_attach(spark: SparkSession, tables: str) -> DataFrame:
    return area_ops.attach_areas(_located_store(spark, tables), _areas(spark, tables)).select(
        "uuid", "geoHash", "area"
    )


def nearest_areas(spark: SparkSession, tables: str) -> DataFrame:
    """The districts nearest to each cell of the log that has none of its own."""
    return nearest.nearest_areas(area_ops.cell_centroids(_located_store(spark, tables)), _areas(spark, tables))


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their own names; the tests compare each job with its statement.

CELL_CENTROIDS_SELECT = """
SELECT geoHash AS geo_hash, round(avg(longitude), 6) AS avg_longitude, round(avg(latitude), 6) AS avg_latitude,
       count(*) AS records
FROM store
WHERE longitude BETWEEN 73.67 AND 135.06 AND latitude BETWEEN 3.87 AND 53.56
GROUP BY geoHash
"""
CELL_CENTROIDS_SQL = with_store(CELL_CENTROIDS_SELECT)

AREA_NEW_CELLS_SQL = with_store(
    f"""
, cells AS ({CELL_CENTROIDS_SELECT})
SELECT geo_hash, avg_longitude, avg_latitude FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM business_areas b WHERE b.geo_hash = c.geo_hash AND b.area IS NOT NULL)
"""
)

AREA_KNOWN_CELLS_SQL = with_store(
    f"""
, cells AS ({CELL_CENTROIDS_SELECT})
SELECT c.geo_hash, c.avg_longitude, c.avg_latitude, b.area
FROM cells c JOIN business_areas b ON b.geo_hash = c.geo_hash AND b.area IS NOT NULL
"""
)

AREA_ATTACH_SQL = with_store(
    """
SELECT s.uuid, s.geoHash, b.area FROM store s LEFT JOIN business_areas b ON s.geoHash = b.geo_hash
"""
)
