"""IP range lookups as equi-joins.

Both IP databases are lists of inclusive address ranges. A plain ``between``
join would plan as a nested loop, so each range is first exploded into the
address blocks (the top ``block_bits`` bits) it covers; the lookup is then an
equi-join on the block plus a ``between`` on the full address, which plans as
a hash join. The range tables are fixed lookup data, so they are broadcast
after a size check and the log side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.geohash import geohash
from audience_engine.functions.ip import ipv4_to_long
from audience_engine.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

DEFAULT_BLOCK_BITS = 16


def region_ranges(ip_regions: DataFrame) -> DataFrame:
    """Split ``country|area|province|city|carrier`` into province, city and carrier."""
    parts = F.split(F.col("region"), r"\|")
    return ip_regions.select(
        "start_ip",
        "end_ip",
        F.get(parts, 2).alias("province"),
        F.get(parts, 3).alias("city"),
        F.get(parts, 4).alias("carrier"),
    )


def location_ranges(ip_locations: DataFrame, precision: int = 8) -> DataFrame:
    """Coordinates widened to double, with their geohash computed once per range."""
    lat = F.col("latitude").cast("double")
    lon = F.col("longitude").cast("double")
    return ip_locations.select(
        "start_ip",
        "end_ip",
        lat.alias("latitude"),
        lon.alias("longitude"),
        geohash(lat, lon, precision).alias("geoHash"),
    )


def explode_blocks(ranges: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """One row per (range, address block it touches), as column ``ip_block``."""
    return ranges.where(F.col("start_ip") <= F.col("end_ip")).withColumn(
        "ip_block",
        F.explode(
            F.sequence(
                F.shiftright(F.col("start_ip"), block_bits),
                F.shiftright(F.col("end_ip"), block_bits),
            )
        ),
    )


def range_lookup(
    df: DataFrame,
    ip_num: Column,
    ranges: DataFrame,
    payload: list[str],
    block_bits: int = DEFAULT_BLOCK_BITS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``payload`` columns of the range holding ``ip_num`` onto ``df``.

    Rows whose number is null or in no range get nulls. Ranges are expected
    not to overlap (``ip_range_check`` reports overlaps); an address in two
    ranges would match both.
    """
    blocks = explode_blocks(ranges, block_bits).select(
        F.col("ip_block").alias("_rng_block"),
        F.col("start_ip").alias("_rng_start"),
        F.col("end_ip").alias("_rng_end"),
        *[F.col(c).alias(f"_rng_{c}") for c in payload],
    )
    blocks = broadcast_if_small(blocks, broadcast_rows)
    left = df.withColumn("_rng_ip", ip_num).withColumn(
        "_rng_key", F.shiftright(F.col("_rng_ip"), block_bits)
    )
    cond = (
        (left["_rng_key"] == blocks["_rng_block"])
        & (left["_rng_ip"] >= blocks["_rng_start"])
        & (left["_rng_ip"] <= blocks["_rng_end"])
    )
    joined = left.join(blocks, cond, "left")
    return joined.select(
        *[left[c] for c in df.columns],
        *[blocks[f"_rng_{c}"].alias(c) for c in payload],
    )


def lookup_regions(df: DataFrame, ip_col: str, ip_regions: DataFrame, **kw) -> DataFrame:
    """Add ``province, city, carrier`` for the IPv4 text in ``ip_col``."""
    return range_lookup(
        df, ipv4_to_long(F.col(ip_col)), region_ranges(ip_regions), ["province", "city", "carrier"], **kw
    )


def lookup_locations(
    df: DataFrame, ip_col: str, ip_locations: DataFrame, precision: int = 8, **kw
) -> DataFrame:
    """Add ``latitude, longitude, geoHash`` for the IPv4 text in ``ip_col``."""
    return range_lookup(
        df,
        ipv4_to_long(F.col(ip_col)),
        location_ranges(ip_locations, precision),
        ["latitude", "longitude", "geoHash"],
        **kw,
    )


def distinct_ip_regions(ad_log: DataFrame, ip_regions: DataFrame) -> DataFrame:
    """Province, city and carrier for every distinct non-null ip text of the log."""
    ips = ad_log.select("ip").where(F.col("ip").isNotNull()).distinct()
    numbered = ips.withColumn("ip_num", ipv4_to_long(F.col("ip")))
    out = range_lookup(numbered, F.col("ip_num"), region_ranges(ip_regions), ["province", "city", "carrier"])
    return out.select("ip", "ip_num", "province", "city", "carrier")


def distinct_ip_locations(ad_log: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Latitude and longitude for every distinct non-null ip text of the log."""
    ips = ad_log.select("ip").where(F.col("ip").isNotNull()).distinct()
    return lookup_locations(ips, "ip", ip_locations).select("ip", "latitude", "longitude")
