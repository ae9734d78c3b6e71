"""Table layouts over Parquet: create-or-keep, hash buckets and key ranges.

- ``create_table`` writes a new table, replacing an existing one by default
  or leaving it untouched when ``replace`` is false.
- ``write_hash_buckets`` spreads rows over a fixed number of buckets of the
  key, sorted within each bucket, as a catalog table. Two tables bucketed the
  same way on the join key are joined without a shuffle.
- ``write_key_ranges`` partitions rows by which range of split points the key
  falls into (``< 100``, ``[100, 500)``, ``>= 500`` for splits 100 and 500);
  ``read_key_range`` adds the matching range predicate so only the partitions
  that can hold the asked keys are listed and read.
- ``scan`` reads named columns under a condition; Catalyst pushes both into
  the Parquet scan.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.sources.tables import table_exists

RANGE_COLUMN = "key_range"


def create_table(spark: SparkSession, df: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write ``df`` at ``path``; an existing table is replaced, or kept when ``replace`` is false."""
    if replace or not table_exists(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_hash_buckets(
    spark: SparkSession, df: DataFrame, table: str, path: str, keys: list[str], buckets: int
) -> DataFrame:
    """Write ``df`` as catalog table ``table`` at ``path``, hash-bucketed and sorted on ``keys``."""
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def range_id(key: Column, splits: list[int]) -> Column:
    """The index of the range ``key`` falls into: 0 below the first split, and so on."""
    expr = F.when(key < splits[0], F.lit(0))
    for i, upper in enumerate(splits[1:], start=1):
        expr = expr.when(key < upper, F.lit(i))
    return expr.otherwise(F.lit(len(splits)))


def write_key_ranges(df: DataFrame, path: str, key: str, splits: list[int]) -> None:
    """Write ``df`` partitioned by the key range of ``key`` given ascending ``splits``."""
    df.withColumn(RANGE_COLUMN, range_id(F.col(key), splits)).write.mode("overwrite").partitionBy(
        RANGE_COLUMN
    ).parquet(path)


def read_key_range(
    spark: SparkSession, path: str, key: str, splits: list[int], low: int | None = None, high: int | None = None
) -> DataFrame:
    """Rows with ``low <= key < high`` (either bound optional), reading only the ranges that can hold them."""
    table = spark.read.parquet(path)
    first = 0 if low is None else bisect_right(splits, low)
    last = len(splits) if high is None else bisect_right(splits, high - 1)
    cond = F.col(RANGE_COLUMN).between(first, last)
    if low is not None:
        cond = cond & (F.col(key) >= low)
    if high is not None:
        cond = cond & (F.col(key) < high)
    return table.where(cond).drop(RANGE_COLUMN)


def scan(spark: SparkSession, path: str, columns: list[str] | None = None, condition: Column | None = None) -> DataFrame:
    """Named columns of the table at ``path`` under ``condition``; both reach the Parquet reader."""
    df = spark.read.parquet(path)
    if condition is not None:
        df = df.where(condition)
    return df.select(*columns) if columns else df
