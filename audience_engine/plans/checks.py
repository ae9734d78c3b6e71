"""Validation jobs over the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators.range_check import check_ranges
from audience_engine.sources.tables import IP_LOCATIONS, IP_REGIONS, read_table


def ip_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Reversed and overlapping ranges, gaps and coverage of both IP databases."""
    return check_ranges("ip_regions", read_table(spark, tables, IP_REGIONS)).unionByName(
        check_ranges("ip_locations", read_table(spark, tables, IP_LOCATIONS))
    )
