"""Jobs over the store built from the ad log and the IP databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import ods as ods_ops
from audience_engine.operators.ip_lookup import distinct_ip_locations, distinct_ip_regions
from audience_engine.plans.store_sql import ID_COLUMN_NAMES, ip_number_sql, with_store
from audience_engine.sources.tables import AD_LOG, IP_LOCATIONS, IP_REGIONS, read_table


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """The ad log with the place of each row, which settles versions tied in time."""
    return ods_ops.with_place(read_table(spark, tables, AD_LOG))


def load_store(
    spark: SparkSession, tables: str, columns: list[str] | None = None, few_repeats: bool = False
) -> DataFrame:
    """The store rows (one per ``uuid``, enriched) built from ``tables``.

    ``columns`` names the store columns a job needs. Only those, with the
    key and version columns, are read from the log, and the IP lookups run
    only when a location column is among them, so a two-column report never
    scans the whole row. With ``few_repeats``, the repeated record ids are found
    first, so that only their rows are shuffled.
    """
    log = read_log(spark, tables)
    regions = read_table(spark, tables, IP_REGIONS)
    locations = read_table(spark, tables, IP_LOCATIONS)
    dedup = ods_ops.dedup_repeated if few_repeats else ods_ops.dedup_latest
    if columns is None:
        return ods_ops.enrich_location(dedup(log), regions, locations)
    located = any(c in ods_ops.LOCATION_COLUMNS for c in columns)
    raw = [c for c in columns if c in log.columns and c not in ods_ops.RAW_LOCATION_COLUMNS]
    keep = list(dict.fromkeys(["uuid", "run_date", "recv_ts", ods_ops.PLACE, *(["ip"] if located else []), *raw]))
    rows = dedup(log.select(*keep))
    return ods_ops.enrich_location(rows, regions, locations, columns=columns) if located else rows


def load_day_store(
    spark: SparkSession, tables: str, day, columns: list[str] | None = None
) -> DataFrame:
    """The store rows whose kept version arrived on ``day``.

    Only that day's log rows are read in full; a record also seen on other
    days is dropped when one of those rows is newer, which needs just the
    ``uuid`` and ``recv_ts`` of the rest of the log. The result equals the
    whole store filtered to ``run_date = day`` without deduplicating every
    day (a version tied in time with another day's is kept here).
    """
    log = read_log(spark, tables)
    regions = read_table(spark, tables, IP_REGIONS)
    locations = read_table(spark, tables, IP_LOCATIONS)
    day_rows = log.where(F.col("run_date") == F.lit(day))
    if columns is None:
        located, rows = True, day_rows
    else:
        located = any(c in ods_ops.LOCATION_COLUMNS for c in columns)
        raw = [c for c in columns if c in log.columns and c not in ods_ops.RAW_LOCATION_COLUMNS]
        keep = ["uuid", "run_date", "recv_ts", ods_ops.PLACE, *(["ip"] if located else []), *raw]
        rows = day_rows.select(*dict.fromkeys(keep))
    latest = ods_ops.dedup_latest(rows)
    others = log.where(F.col("run_date") != F.lit(day)).select(
        F.col("uuid").alias("_other_uuid"), F.col("recv_ts").alias("_other_ts")
    )
    newer = (latest["uuid"] == others["_other_uuid"]) & (others["_other_ts"] > latest["recv_ts"])
    kept = latest.join(others, newer, "left_anti")
    if not located:
        return kept
    return ods_ops.enrich_location(kept, regions, locations, columns=columns or ods_ops.LOCATION_COLUMNS)


def ingest_ods(spark: SparkSession, tables: str) -> DataFrame:
    """All store rows with every column."""
    return load_store(spark, tables)


def ip_region_join(spark: SparkSession, tables: str) -> DataFrame:
    """Province, city and carrier of every distinct client address."""
    return distinct_ip_regions(read_table(spark, tables, AD_LOG), read_table(spark, tables, IP_REGIONS))


def ip_location_join(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinates of every distinct client address."""
    return distinct_ip_locations(
        read_table(spark, tables, AD_LOG), read_table(spark, tables, IP_LOCATIONS)
    )


def geohash_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Each store record's 8-character geohash cell."""
    return load_store(spark, tables, ["latitude", "longitude", "geoHash"]).select(
        "uuid", "latitude", "longitude", F.col("geoHash").alias("geo_hash")
    )


def ods_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The latest received version of every log record."""
    return ods_ops.dedup_latest(read_log(spark, tables)).select(
        "uuid", "run_date", "recv_ts", "iswin", "winprice"
    )


def record_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Each store record's non-blank device identifiers as ``(uuid, name, value)``."""
    from audience_engine.operators.identity import store_record_ids

    return store_record_ids(load_store(spark, tables, ods_ops.ID_COLUMNS))


def records_with_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Store records with at least one id column present."""
    return ods_ops.records_with_ids(load_store(spark, tables, ods_ops.ID_COLUMNS)).select("uuid", "run_date")


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their own names; the tests compare each job with its statement.

IP_REGION_JOIN_SQL = f"""
WITH ips AS (SELECT DISTINCT ip, {ip_number_sql('ip')} AS ip_num FROM ad_log WHERE ip IS NOT NULL)
SELECT ips.ip, ips.ip_num,
       string_split(r.region, '|')[3] AS province,
       string_split(r.region, '|')[4] AS city,
       string_split(r.region, '|')[5] AS carrier
FROM ips LEFT JOIN ip_regions r ON ips.ip_num BETWEEN r.start_ip AND r.end_ip
"""

IP_LOCATION_JOIN_SQL = f"""
WITH ips AS (SELECT DISTINCT ip, {ip_number_sql('ip')} AS ip_num FROM ad_log WHERE ip IS NOT NULL)
SELECT ips.ip, CAST(l.latitude AS DOUBLE) AS latitude, CAST(l.longitude AS DOUBLE) AS longitude
FROM ips LEFT JOIN ip_locations l ON ips.ip_num BETWEEN l.start_ip AND l.end_ip
"""

GEOHASH_CELLS_SQL = with_store("SELECT uuid, latitude, longitude, geoHash AS geo_hash FROM store")

ODS_DEDUP_SQL = with_store("SELECT uuid, run_date, recv_ts, iswin, winprice FROM store")

RECORDS_WITH_IDS_SQL = with_store(
    f"SELECT uuid, run_date FROM store WHERE coalesce({', '.join(ID_COLUMN_NAMES)}) IS NOT NULL"
)

RECORD_IDS_SELECT = " UNION ALL ".join(
    f"SELECT uuid, '{c}' AS name, {c} AS value FROM store "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*')"
    for c in ID_COLUMN_NAMES
)
RECORD_IDS_SQL = with_store(RECORD_IDS_SELECT)
