"""Shared helpers: stored intermediate tables, checked inputs and gapless numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.session import work_folder

# Rows that one window task numbers at a time.
ROWS_PER_NUMBERING_TASK = 200_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Results that several jobs read are computed once, and a lost executor
    costs no earlier stage.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(df: DataFrame, key: str, order: str, name: str, rows_per_task: int = ROWS_PER_NUMBERING_TASK) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, … without gaps among the rows of each ``key``.

    ``df`` is read twice and should be stored. ``order`` must be unique. Rows
    of one key are dealt over hash buckets, numbered within each bucket and
    shifted by the sizes of the buckets before it, so that a key holding most
    rows is numbered by many tasks.
    """
    buckets = max(1, df.count() // rows_per_task + 1)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    before = (
        dealt.groupBy(key, "_bucket").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy(key).orderBy("_bucket")) - F.col("count"))
        .select(F.col(key).alias("_key"), F.col("_bucket").alias("_in"), "_before")
    )
    inside = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_in")))
        .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop("_bucket", "_inside", "_before", "_key", "_in")
    )


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the id's text falls into one fold of ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
