"""Erasing the data of devices whose owners ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.text import not_blank
from audience_engine.operators.sizing import broadcast_if_small
from audience_engine.session import checkpointed
from audience_engine.sources import keyed

# Endings of the columns that hold an identifier as a hexadecimal hash.
HASHES = {"md5": F.md5, "sha1": F.sha1}

# The tables of the daily jobs that hold data of single devices: partition column and file format.
TABLES = [("store", "run_date", "parquet"), ("profiles", "profile_date", "parquet"), ("documents", "profile_date", "text")]


def carriers(ids: DataFrame, requested: DataFrame, id_name: str = "imei") -> DataFrame:
    """The rows of ``ids`` (``name, value`` and more) that hold a requested identifier, plain or hashed.

    ``requested`` has one column with plain values of ``id_name``. These must
    match exactly; hashes match whatever the case of their digits. Blank
    requests are passed over.
    """
    plain = requested.toDF("value").where(not_blank(F.col("value"))).distinct()
    forms = plain.select(F.lit(id_name).alias("_name"), F.col("value").alias("_form"))
    for ending, digest in HASHES.items():
        forms = forms.unionByName(plain.select(F.lit(id_name + ending).alias("_name"), digest("value").alias("_form")))
    form = F.when(F.col("name") == id_name, F.col("value")).otherwise(F.lower("value"))
    matches = (F.col("name") == F.col("_name")) & (form == F.col("_form"))
    return ids.join(broadcast_if_small(checkpointed(forms)), matches, "left_semi")


def erase_devices(spark: SparkSession, root: str, requested: DataFrame, id_name: str = "imei") -> DataFrame:
    """Erase the store rows, profiles and profile documents of the requested devices.

    ``root`` is the output folder of the daily jobs, of whose tables ``store/``,
    ``profiles/`` and ``documents/`` any may be missing. Returns what was erased:
    ``source`` ('store' or 'profile'), ``record`` (its uuid or main_id) and
    ``date``. Rows tied to a device only through other identifiers stay.
    Running it again with the same requests finishes an erasure that was cut
    short, and otherwise erases nothing.
    """
    requested = checkpointed(requested)
    for table, day, file_format in TABLES:
        keyed.finish_deletion(spark, f"{root}/{table}", [day], file_format)
    erased = spark.createDataFrame([], "source string, record string, date date")
    if keyed.table_exists(spark, f"{root}/store"):
        store = spark.read.parquet(f"{root}/store")
        columns = [name for name in (id_name, *(id_name + ending for ending in HASHES)) if name in store.columns]
        ids = store.unpivot(["uuid", "run_date"], columns, "name", "value")
        rows = checkpointed(carriers(ids, requested, id_name).select("uuid", "run_date").distinct())
        keyed.delete(spark, f"{root}/store", rows, ["run_date"])
        erased = erased.union(rows.select(F.lit("store"), "uuid", "run_date"))
    if keyed.table_exists(spark, f"{root}/profiles"):
        profiles = spark.read.parquet(f"{root}/profiles")
        ids = profiles.select("main_id", "profile_date", F.inline("ids"))
        rows = checkpointed(carriers(ids, requested, id_name).select("main_id", "profile_date").distinct())
        # The documents go first: once the profiles are gone, nothing tells which documents were theirs.
        if keyed.table_exists(spark, f"{root}/documents"):
            main_id = {"main_id": F.get_json_object("value", "$.main_id")}
            keyed.delete(spark, f"{root}/documents", rows, ["profile_date"], main_id, "text")
        keyed.delete(spark, f"{root}/profiles", rows, ["profile_date"])
        erased = erased.union(rows.select(F.lit("profile"), "main_id", "profile_date"))
    return erased
