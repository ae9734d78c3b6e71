"""A versioned wide-column cell store over Parquet.

A cell is ``(row_key, family, qualifier)`` with a text value; every write adds
a version, and a read returns the newest version of each cell, as a
wide-column store does by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def write_cells(cells: DataFrame, path: str) -> None:
    """Append versioned cells; values are written as text."""
    cells.select(
        F.col("row_key").cast("string"),
        F.col("family").cast("string"),
        F.col("qualifier").cast("string"),
        F.col("value").cast("string"),
        F.col("version").cast("timestamp_ntz"),
    ).write.mode("append").partitionBy("family").parquet(path)


def latest_cells(spark: SparkSession, path: str) -> DataFrame:
    """The newest value of each cell, its version and how many versions exist."""
    cells = spark.read.parquet(path)
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", "version").alias("value"),
        F.max("version").alias("version"),
        F.count(F.lit(1)).alias("versions"),
    )
