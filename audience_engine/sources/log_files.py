"""Folders of JSON log files, read as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.session import checkpointed


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, line_no, line)`` of all text files under ``folder``, numbered from 1 within each file.

    Large files are read in blocks by many tasks. A line's number is its place
    in its block plus the lines of the blocks before.
    """
    lines = checkpointed(
        spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        )
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file", "block")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    )
    return lines.join(checkpointed(blocks), ["file", "block"]).select(
        "file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line"
    )
