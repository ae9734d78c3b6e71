"""JSON batch ingest: parse, quarantine, enrich and merge into the store.

The store is a Parquet table partitioned by ``run_date`` and keyed by
``uuid``. A batch of raw lines is split into accepted records and rejected
lines; rejected lines go to a quarantine table keyed by ``(file, line_no)``,
accepted records are enriched like the log and merged into the store.
Re-reading the same files leaves both tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.ods import enrich_location
from audience_engine.plans.ingest import load_store
from audience_engine.session import work_folder
from audience_engine.sources import json_log, keyed
from audience_engine.sources.tables import IP_LOCATIONS, IP_REGIONS, LOG_LINES, read_table

STORE_KEYS = ["uuid"]
STORE_PARTITIONS = ["run_date"]


def enrich_batch(lines: DataFrame, ip_regions: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Accepted records with the store's location columns."""
    return enrich_location(json_log.accepted_records(lines), ip_regions, ip_locations)


@dataclass
class BatchResult:
    batch: DataFrame
    rejected: DataFrame


def ingest_batch(
    spark: SparkSession,
    lines: DataFrame,
    ip_regions: DataFrame,
    ip_locations: DataFrame,
    store_path: str,
    quarantine_path: str,
    batch_path: str,
) -> BatchResult:
    """Quarantine bad lines, upsert accepted records into the store by uuid.

    The enriched batch is written to ``batch_path`` first, so the store merge
    reads a materialised batch rather than re-parsing the lines.
    """
    enriched = enrich_batch(lines, ip_regions, ip_locations)
    keyed.write_table(enriched, batch_path)
    batch = spark.read.schema(enriched.schema).parquet(batch_path)
    rejected = json_log.rejected_lines(lines, ["run_date"])
    keyed.upsert(spark, quarantine_path, rejected, ["file", "line_no"], ["run_date"])
    keyed.upsert(spark, store_path, batch, STORE_KEYS, STORE_PARTITIONS)
    quarantine = spark.read.schema(rejected.schema).parquet(quarantine_path).select(*rejected.columns)
    return BatchResult(batch, quarantine)


def write_store(spark: SparkSession, tables: str, store_path: str) -> DataFrame:
    """Write the store built from the log of ``tables`` and read it back."""
    return keyed.publish(spark, load_store(spark, tables, few_repeats=True), store_path, STORE_PARTITIONS)


def _batch(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_batch(
        read_table(spark, tables, LOG_LINES),
        read_table(spark, tables, IP_REGIONS),
        read_table(spark, tables, IP_LOCATIONS),
    )


def scan_json_log(spark: SparkSession, tables: str) -> DataFrame:
    return json_log.scan_lines(read_table(spark, tables, LOG_LINES))


def log_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return json_log.rejected_lines(read_table(spark, tables, LOG_LINES))


def json_log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the line batch into a fresh copy of the store; the enriched batch."""
    work = work_folder(spark, "json-ingest")
    write_store(spark, tables, f"{work}/store")
    result = ingest_batch(
        spark,
        read_table(spark, tables, LOG_LINES),
        read_table(spark, tables, IP_REGIONS),
        read_table(spark, tables, IP_LOCATIONS),
        f"{work}/store",
        f"{work}/quarantine",
        f"{work}/batch",
    )
    return result.batch


def ods_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the batch into a fresh store copy; every surviving row and its source."""
    work = work_folder(spark, "ods-upsert")
    store_path = f"{work}/store"
    store = write_store(spark, tables, store_path)
    batch = keyed.publish(spark, _batch(spark, tables), f"{work}/batch")
    keyed.upsert(spark, store_path, batch, STORE_KEYS, STORE_PARTITIONS)
    merged = spark.read.schema(store.schema).parquet(store_path)
    marks = batch.select("uuid", F.lit("batch").alias("_from"))
    return merged.join(marks, "uuid", "left").select(
        "uuid",
        F.coalesce(F.col("_from"), F.lit("store")).alias("source"),
        "run_date",
        "iswin",
        "winprice",
    )


def ods_insert_new(spark: SparkSession, tables: str) -> DataFrame:
    """Append batch records with new ids to a fresh store copy; the added rows."""
    work = work_folder(spark, "ods-insert")
    store_path = f"{work}/store"
    store = write_store(spark, tables, store_path)
    batch = keyed.publish(spark, _batch(spark, tables), f"{work}/batch")
    new_rows = batch.join(store.select("uuid"), "uuid", "left_anti").select("uuid", "file", "line_no", "run_date")
    added = keyed.publish(spark, new_rows, f"{work}/added")
    keyed.insert_new(spark, store_path, batch, STORE_KEYS, STORE_PARTITIONS)
    return added


def insert_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Try a strict insert of the batch into a fresh store copy; the conflicts.

    The insert is refused as a whole when any batch id is already stored, and
    the store stays as it was. Returns each conflicting batch record with the
    stored row's day; an empty result means the batch was appended.
    """
    work = work_folder(spark, "ods-strict-insert")
    store_path = f"{work}/store"
    store = write_store(spark, tables, store_path)
    batch = keyed.publish(spark, _batch(spark, tables), f"{work}/batch")
    stored_days = store.select("uuid", F.col("run_date").alias("stored_run_date"))
    try:
        keyed.insert_strict(spark, store_path, batch, STORE_KEYS, STORE_PARTITIONS)
    except keyed.KeyConflictError as refused:
        return refused.conflicts.join(stored_days, "uuid").select(
            "uuid", "file", "line_no", "stored_run_date"
        )
    return spark.createDataFrame([], "uuid string, file string, line_no bigint, stored_run_date date")
