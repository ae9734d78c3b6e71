"""The store (ODS): the ad log with one row per record id, enriched by IP.

Ingest keeps the latest received version of each ``uuid``, then appends
``province, city, latitude, longitude, geoHash`` looked up from the client
address, and drops the raw location fields the lookups replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.operators.ip_lookup import lookup_locations, lookup_regions
from audience_engine.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most
from audience_engine.session import checkpointed

# Raw location fields of the log, replaced by the looked-up ones.
RAW_LOCATION_COLUMNS = ["provincename", "cityname", "lang", "lat"]
# Columns added at ingest, in this order: two from the region database,
# three from the location database.
REGION_COLUMNS = ["province", "city"]
COORDINATE_COLUMNS = ["latitude", "longitude", "geoHash"]
LOCATION_COLUMNS = REGION_COLUMNS + COORDINATE_COLUMNS

# The 15 device identifier columns.
ID_BASES = ["imei", "mac", "idfa", "openudid", "androidid"]
ID_COLUMNS = ID_BASES + [b + "md5" for b in ID_BASES] + [b + "sha1" for b in ID_BASES]

# Where a log row stands: its file and its number there. The later place decides
# between versions of a record that arrived at the same time.
PLACE = "_place"


def with_place(log: DataFrame) -> DataFrame:
    """A log read from Parquet files with each row's ``PLACE``, as text in reading order."""
    row = F.lpad(F.col("_metadata.row_index").cast("string"), 15, "0")
    return log.withColumn(PLACE, F.concat_ws("#", F.col("_metadata.file_path"), row))


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[Column], tiebreak_all_columns: bool = True
) -> DataFrame:
    """One row per key: the first row by ``order``.

    Ties are broken by a hash of the whole row, so the result does not depend
    on partitioning; exact repeats collapse to one row.
    """
    ordering = list(order)
    if tiebreak_all_columns:
        ordering.append(F.xxhash64(*[F.col(c) for c in df.columns]).desc())
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_latest(ad_log: DataFrame) -> DataFrame:
    """The latest received version of every ``uuid``.

    Where rows have a ``PLACE``, it decides between versions tied in time, so
    every job keeps the same one whatever columns it reads.
    """
    newest = F.col("recv_ts").desc()
    if PLACE in ad_log.columns:
        return latest_per_key(ad_log, ["uuid"], [newest, F.col(PLACE).desc()], False).drop(PLACE)
    return latest_per_key(ad_log, ["uuid"], [newest])


def dedup_repeated(ad_log: DataFrame) -> DataFrame:
    """``dedup_latest`` for a log with few repeated ids, whose other rows stay where they are.

    Reads the log three times. A log with too many repeated ids to ship to every executor is
    deduplicated as a whole.
    """
    rows = ad_log.withColumn("_key", F.xxhash64("uuid"))
    # Ids with equal hashes are only looked at more closely, not taken for the same.
    repeated = checkpointed(rows.groupBy("_key").count().where("count > 1").select("_key"))
    if not has_at_most(repeated, DEFAULT_BROADCAST_ROWS):
        return dedup_latest(ad_log)
    once, again = (rows.join(F.broadcast(repeated), "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    latest = dedup_latest(again)
    return once.select(*latest.columns).unionByName(latest)


def enrich_location(
    df: DataFrame,
    ip_regions: DataFrame,
    ip_locations: DataFrame,
    precision: int = 8,
    columns: list[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Append the looked-up location ``columns`` and drop the raw ones.

    Each database is joined only when one of its columns is asked for.
    """
    out = df
    if any(c in REGION_COLUMNS for c in columns):
        out = lookup_regions(out, "ip", ip_regions).drop("carrier")
    if any(c in COORDINATE_COLUMNS for c in columns):
        out = lookup_locations(out, "ip", ip_locations, precision)
    added = [c for c in LOCATION_COLUMNS if c in out.columns and c not in df.columns]
    kept = [c for c in df.columns if c not in RAW_LOCATION_COLUMNS and c not in LOCATION_COLUMNS]
    return out.select(*kept, *added)


def ingest_ods(
    ad_log: DataFrame, ip_regions: DataFrame, ip_locations: DataFrame, precision: int = 8
) -> DataFrame:
    """Raw log rows to store rows: deduplicate by ``uuid``, then enrich."""
    return enrich_location(dedup_latest(ad_log), ip_regions, ip_locations, precision)


def records_with_ids(ods: DataFrame, id_columns: list[str] = ID_COLUMNS) -> DataFrame:
    """Rows where any id column is not null; an empty value counts as present."""
    present = [c for c in id_columns if c in ods.columns]
    return ods.where(F.coalesce(*[F.col(c) for c in present]).isNotNull())
