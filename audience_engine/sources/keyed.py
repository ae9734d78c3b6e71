"""Keyed tables over Parquet: upsert, insert-if-new, strict insert, partitions.

Parquet has no primary key, so key semantics are joins: an upsert keeps the
stored rows whose key is not in the batch and adds the batch; an insert keeps
only batch rows with new keys. A Parquet table cannot be overwritten by a
plan that reads it, so changed partitions are first written to a staging
folder next to the table and then swapped in with a dynamic partition
overwrite; untouched partitions are never rewritten. One writer per table is
assumed.
"""

from __future__ import annotations

import json
import uuid as _uuid
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audience_engine.session import checkpointed
from audience_engine.sources.tables import table_exists, write_completed


class KeyConflictError(RuntimeError):
    """A strict insert found keys that the table already holds.

    ``conflicts`` holds the batch rows whose keys were found.
    """

    def __init__(self, message: str, conflicts: DataFrame):
        super().__init__(message)
        self.conflicts = conflicts


def _holds_data(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet data file lies under ``path`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none or it holds no rows."""
    return spark.read.parquet(path) if _holds_data(spark, path) else None


def _align(batch: DataFrame, columns: list[str], like: DataFrame) -> DataFrame:
    types = dict(like.dtypes)
    present = set(batch.columns)
    return batch.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
            for c in columns
        ]
    )


def write_partitions(df: DataFrame, path: str, partition_by: list[str], file_format: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(file_format)
        .save(path)
    )


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    covered: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and return the table as written, columns in order.

    With ``partition_by`` only the partitions present in ``df`` are replaced,
    so re-publishing a day replaces that day alone. ``covered`` holds the
    partition values that ``df`` was made for; those without rows in it are
    emptied. Without ``partition_by`` the whole table is replaced. The explicit schema keeps an empty result readable.
    """
    if partition_by:
        write_partitions(df, path, partition_by)
        if covered is not None:
            _clear_missing(df, path, partition_by, covered)
    else:
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def clear_partition(like: DataFrame, path: str, column: str, value: str) -> None:
    """Overwrite one partition of the table at ``path`` with no rows.

    The equivalent of ``INSERT OVERWRITE ... PARTITION (column = value)``
    with an empty query: Spark's overwrite replaces the partition folder,
    and a folder without data files is no partition when the table is read.
    """
    empty = like.where(F.lit(False)).drop(column)
    empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def _clear_missing(
    df: DataFrame, path: str, partition_by: list[str], covered: DataFrame, file_format: str = "parquet"
) -> None:
    """Empty the stored partitions that ``covered`` names and ``df`` has no rows for."""

    def same(one: DataFrame, other: DataFrame) -> Column:
        # Null is a partition like any other.
        return reduce(and_, [one[column].eqNullSafe(other[column]) for column in partition_by])

    # Values are escaped in folder names, so the folders are taken from where the stored rows lie.
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    table = df.sparkSession.read.schema(df.schema).format(file_format).load(path)
    stored = table.select(*partition_by, folder.alias("_folder")).distinct()
    present, named = df.select(*partition_by).distinct(), covered.select(*partition_by).distinct()
    emptied = named.join(present, same(named, present), "left_anti")
    empty = df.where(F.lit(False)).drop(*partition_by)
    for row in stored.join(emptied, same(stored, emptied), "left_semi").select("_folder").collect():
        empty.write.mode("overwrite").format(file_format).save(unquote(row["_folder"]))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace the whole table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions under ``path``, ascending."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(int(status.getPath().getParent().getName().removeprefix("version=")) for status in found or [])


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table written by ``write_version``, or None."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}") if versions else None


def write_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version and read it back.

    Earlier versions stay, so ``df`` may read them, and a write that is cut
    short leaves the table as it was.
    """
    target = f"{path.rstrip('/')}/version={max(_versions(spark, path), default=0) + 1}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _staged_partition_swap(
    spark: SparkSession, content: DataFrame, path: str, partition_by: list[str], touched: DataFrame
) -> None:
    """Write ``content`` over the ``touched`` partitions, emptying those it has no rows for."""
    staging = f"{path.rstrip('/')}_staging_{_uuid.uuid4().hex[:12]}"
    touched = checkpointed(touched)
    content.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    staged = spark.read.schema(content.schema).parquet(staging).select(*content.columns)
    write_partitions(staged, path, partition_by)
    _clear_missing(staged, path, partition_by, touched)
    _delete(spark, staging)


def _deletion_paths(path: str) -> tuple[str, str]:
    """Where a deletion keeps the rows that stay in the partitions it rewrites, and the list of these partitions."""
    return f"{path.rstrip('/')}_rest/rows", f"{path.rstrip('/')}_rest/partitions"


def finish_deletion(spark: SparkSession, path: str, partition_by: list[str], file_format: str = "parquet") -> None:
    """Put in place what a ``delete`` that was cut short had still to write, if any."""
    rest, touched = _deletion_paths(path)
    # The list of partitions is written last and emptied first, so it tells whether anything is left to do.
    if not write_completed(spark, touched):
        return
    partitions = spark.read.parquet(touched)
    first = partitions.first()
    if first is None:
        return
    schema = StructType.fromJson(json.loads(first["_schema"]))
    rows = spark.read.schema(schema).format(file_format).load(rest).select(*schema.names)
    write_partitions(rows, path, partition_by, file_format)
    _clear_missing(rows, path, partition_by, partitions, file_format)
    spark.createDataFrame([], partitions.schema).write.mode("overwrite").parquet(touched)
    spark.createDataFrame([], schema).write.mode("overwrite").format(file_format).partitionBy(*partition_by).save(rest)


def delete(
    spark: SparkSession,
    path: str,
    gone: DataFrame,
    partition_by: list[str],
    derived: dict[str, Column] | None = None,
    file_format: str = "parquet",
) -> None:
    """Remove the rows whose values in the columns of ``gone`` occur there.

    ``derived`` says how to get those columns that the table doesn't store as
    such. Only partitions that lose a row are rewritten. What stays of them is
    first written next to the table, to ``<path>_rest``. If a run is cut short
    after that, ``finish_deletion`` or the next ``delete`` puts these
    partitions in place; if it is cut short earlier, the table is as it was.
    """
    finish_deletion(spark, path, partition_by, file_format)
    rest, touched = _deletion_paths(path)
    table = spark.read.format(file_format).load(path)
    marked = table.withColumns(derived or {})
    lost = checkpointed(marked.join(gone, gone.columns, "left_semi").select(*partition_by).distinct())
    if lost.isEmpty():
        return
    kept = marked.join(lost, partition_by, "left_semi").join(gone, gone.columns, "left_anti").select(*table.columns)
    kept.write.mode("overwrite").format(file_format).partitionBy(*partition_by).save(rest)
    lost.withColumn("_schema", F.lit(table.schema.json())).write.mode("overwrite").parquet(touched)
    finish_deletion(spark, path, partition_by, file_format)


def key_conflicts(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key the table already holds."""
    return batch.join(table.select(*keys).distinct(), keys, "left_semi")


def upsert(
    spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition_by: list[str]
) -> None:
    """Replace rows whose key is in ``batch`` and add the rest.

    ``batch`` must hold one row per key. Only partitions that gain or lose a
    row are rewritten; re-applying the same batch leaves the table unchanged.
    """
    table = read_or_none(spark, path)
    if table is None:
        write_table(batch, path, partition_by)
        return
    columns = table.columns
    batch = _align(batch, columns, table)
    replaced = table.select(*keys, *partition_by).join(batch.select(*keys), keys, "left_semi")
    touched = replaced.select(*partition_by).unionByName(batch.select(*partition_by)).distinct()
    kept = table.join(touched, partition_by, "left_semi").join(batch.select(*keys), keys, "left_anti")
    content = kept.select(*columns).unionByName(batch.select(*columns))
    _staged_partition_swap(spark, content, path, partition_by, touched)


def insert_new(
    spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition_by: list[str]
) -> None:
    """Append batch rows whose key is new; stored rows are never changed."""
    table = read_or_none(spark, path)
    if table is None:
        write_table(batch, path, partition_by)
        return
    fresh = _align(batch, table.columns, table).join(table.select(*keys), keys, "left_anti")
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)


def insert_strict(
    spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition_by: list[str]
) -> None:
    """Append ``batch``; refuse the whole batch when any key already exists."""
    table = read_or_none(spark, path)
    if table is not None:
        conflicts = key_conflicts(table, batch, keys)
        if not conflicts.isEmpty():
            raise KeyConflictError(f"batch holds keys already stored in {path}", conflicts)
        batch = _align(batch, table.columns, table)
    batch.write.mode("append").partitionBy(*partition_by).parquet(path)
