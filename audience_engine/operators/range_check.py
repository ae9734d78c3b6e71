"""Validation of an IP range table: reversed and overlapping ranges, gaps, coverage.

Nothing here compares all pairs of ranges. Ranges are clipped to the address
blocks they touch (as for the lookup join), and each block is swept in
address order with window functions partitioned by block:

- an overlapping pair is counted once, at the later range's start, as the
  number of earlier ranges still open there;
- coverage is the union length of the clipped segments of each block;
- a gap starts right after some range's end, at an address no range holds,
  which is checked with the lookup join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.operators.ip_lookup import DEFAULT_BLOCK_BITS, explode_blocks, range_lookup


def _segments(ranges: DataFrame, block_bits: int) -> DataFrame:
    size = 1 << block_bits
    blocks = explode_blocks(ranges.select("start_ip", "end_ip"), block_bits)
    low = F.col("ip_block") * size
    high = low + (size - 1)
    return blocks.select(
        "ip_block",
        "start_ip",
        "end_ip",
        F.greatest(F.col("start_ip"), low).alias("seg_start"),
        F.least(F.col("end_ip"), high).alias("seg_end"),
        high.alias("block_end"),
        (F.col("start_ip") >= low).alias("starts_here"),
    )


def _overlapping_pairs(segments: DataFrame) -> DataFrame:
    opens = segments.select(
        "ip_block",
        F.col("seg_start").alias("pos"),
        F.lit(1).alias("kind"),
        F.col("starts_here").cast("int").alias("genuine"),
        "start_ip",
        "end_ip",
        F.lit(1).alias("delta"),
    )
    closes = segments.where(F.col("seg_end") < F.col("block_end")).select(
        "ip_block",
        (F.col("seg_end") + 1).alias("pos"),
        F.lit(0).alias("kind"),
        F.lit(0).alias("genuine"),
        "start_ip",
        "end_ip",
        F.lit(-1).alias("delta"),
    )
    w = Window.partitionBy("ip_block").orderBy("pos", "kind", "genuine", "start_ip", "end_ip").rowsBetween(
        Window.unboundedPreceding, -1
    )
    swept = opens.unionByName(closes).withColumn("open_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    return swept.where((F.col("kind") == 1) & (F.col("genuine") == 1)).agg(
        F.coalesce(F.sum("open_before"), F.lit(0)).cast("bigint").alias("overlapping_pairs")
    )


def _covered(segments: DataFrame) -> DataFrame:
    events = segments.select("ip_block", "block_end", F.col("seg_start").alias("pos"), F.lit(1).alias("delta")).unionByName(
        segments.select(
            "ip_block", "block_end", (F.col("seg_end") + 1).alias("pos"), F.lit(-1).alias("delta")
        )
    )
    per_pos = events.groupBy("ip_block", "block_end", "pos").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("ip_block").orderBy("pos")
    swept = per_pos.withColumn(
        "cover", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("next_pos", F.coalesce(F.lead("pos").over(w), F.col("block_end") + 1))
    return swept.where(F.col("cover") > 0).agg(
        F.coalesce(F.sum(F.col("next_pos") - F.col("pos")), F.lit(0)).cast("bigint").alias("covered_addresses")
    )


def _gaps(ranges: DataFrame, block_bits: int) -> DataFrame:
    valid = ranges.where(F.col("start_ip") <= F.col("end_ip"))
    top = valid.agg(F.max("end_ip")).scalar()
    after = valid.select((F.col("end_ip") + 1).alias("q")).where(F.col("q") <= top).distinct()
    marked = range_lookup(
        after, F.col("q"), valid.select("start_ip", "end_ip", F.lit(1).alias("hit")), ["hit"], block_bits
    )
    return marked.where(F.col("hit").isNull()).agg(F.count(F.lit(1)).alias("gaps"))


def check_ranges(name: str, ranges: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """One row: ``table_name, ranges, reversed, overlapping_pairs, gaps, covered_addresses``."""
    rng = ranges.select("start_ip", "end_ip")
    segments = _segments(rng, block_bits)
    reversed_rows = F.sum(F.when(F.col("start_ip") > F.col("end_ip"), 1).otherwise(0))
    return ranges.sparkSession.range(1).select(
        F.lit(name).alias("table_name"),
        rng.agg(F.count(F.lit(1))).scalar().alias("ranges"),
        rng.agg(F.coalesce(reversed_rows, F.lit(0)).cast("bigint")).scalar().alias("reversed"),
        _overlapping_pairs(segments).scalar().alias("overlapping_pairs"),
        _gaps(rng, block_bits).scalar().alias("gaps"),
        _covered(segments).scalar().alias("covered_addresses"),
    )
