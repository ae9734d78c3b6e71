"""Search documents as JSON lines: one object of string fields per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_documents(json_docs: DataFrame, path: str, json_col: str = "json") -> None:
    """Write ready-made JSON objects as text files, one per line, replacing ``path``."""
    json_docs.select(F.col(json_col).alias("value")).write.mode("overwrite").text(path)


def read_documents(spark: SparkSession, path: str, id_field: str = "main_id") -> DataFrame:
    """``(id, doc)``: each document's id field and a map of its other fields."""
    raw = spark.read.text(path).select(F.from_json("value", "map<string,string>").alias("m"))
    return raw.where(F.col("m").isNotNull()).select(
        F.col("m")[id_field].alias(id_field),
        F.map_filter("m", lambda k, v: k != F.lit(id_field)).alias("doc"),
    )
