"""Streaming jobs over the log table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.session import work_folder
from audience_engine.sources.tables import AD_LOG, IP_LOCATIONS, IP_REGIONS, is_folder, read_table, table_path
from audience_engine.streaming.region_counts import current_counts, start_region_counts
from audience_engine.streaming.store import compact, read_store, start_store


# Bytes of log files that a micro-batch takes at most, enough to keep a cluster busy.
BATCH_BYTES = 1 << 30


def log_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The log table of ``tables`` read as a file stream with its own schema."""
    reader = spark.readStream.schema(read_table(spark, tables, AD_LOG).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(tables, AD_LOG)
    if is_folder(spark, path):
        return reader.parquet(path)
    # Only folders can be streamed, so a table that is a single file is picked out of the folder it lies in.
    return reader.option("pathGlobFilter", f"{AD_LOG}.parquet").parquet(tables)


def stream_region_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the whole log through the regional count; the final counts."""
    root = work_folder(spark, "stream-counts")
    query = start_region_counts(
        log_stream(spark, tables), read_table(spark, tables, IP_REGIONS), f"{root}/out", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return current_counts(spark, f"{root}/out")


def stream_ingest_ods(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the whole log into the store and compact it; the store rows."""
    root = f"{work_folder(spark, 'stream-store')}/store"
    lookups = (read_table(spark, tables, name) for name in (IP_REGIONS, IP_LOCATIONS))
    start_store(log_stream(spark, tables), *lookups, root).awaitTermination()
    compact(spark, root)
    return read_store(spark, root)
