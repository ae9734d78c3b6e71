"""Reading the input tables of a folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AD_LOG = "ad_log"
LOG_LINES = "log_lines"
IP_REGIONS = "ip_regions"
IP_LOCATIONS = "ip_locations"
DICTIONARY_LINES = "dictionary_lines"
GEO_RESPONSES = "geo_responses"
GEO_RESPONSES_LATER = "geo_responses_later"
BUSINESS_AREAS = "business_areas"
PROFILE_HISTORY = "profile_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Table ``name`` of ``folder``, or None where there is no such table yet."""
    return read_table(spark, folder, name) if table_exists(spark, table_path(folder, name)) else None


def write_completed(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left its ``_SUCCESS`` marker at ``path``."""
    return table_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset exists at ``path`` (any Hadoop file system)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of files (any Hadoop file system)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
