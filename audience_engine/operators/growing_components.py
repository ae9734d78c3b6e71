"""Identity components that grow day by day.

Each day's records are joined only to the components found so far, never to the
records of earlier days. Two tables are kept under one folder, a partition of
each for every day:

- ``changes``: a row for every vertex that was new, or whose component changed;
- ``roots``: for every label that was ever replaced, the label that counts now.

A vertex is entered once, under the label its component had on that day, and
``roots`` leads from there to today's. So a merge of two large components adds one row to
``roots``. The day's graph holds the day's records and, for each older component
they touch, one record standing for all of it.

A day is complete once its ``roots`` are written. Running the latest day again
starts from the day before, and so replaces it by the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import identity as idg
from audience_engine.session import checkpointed

CHANGES_SCHEMA = "kind string, name string, value string, component string, previous string, run_date date"
ROOTS_SCHEMA = "label string, current string, run_date date"
# Ties a record that comes again to the component it already has.
SAME_RECORD = "#record"


def completed_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days whose components are stored under ``root``, ascending."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/roots/run_date=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(dt.date.fromisoformat(s.getPath().getParent().getName().removeprefix("run_date=")) for s in found or [])


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """``run_date, kind, name, value, component, previous`` of every stored day; ``previous`` is null for new vertices."""
    if not completed_days(spark, root):
        return spark.createDataFrame([], CHANGES_SCHEMA).select("run_date", *_columns(CHANGES_SCHEMA))
    table = spark.read.schema(CHANGES_SCHEMA).parquet(f"{root.rstrip('/')}/changes")
    return table.select("run_date", *_columns(CHANGES_SCHEMA))


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ") if not field.startswith("run_date")]


def _same_vertex(one: DataFrame, other: DataFrame):
    return (one["kind"] == other["kind"]) & one["name"].eqNullSafe(other["name"]) & (one["value"] == other["value"])


def add_day(spark: SparkSession, root: str, day: dt.date, records: DataFrame, edges: DataFrame) -> None:
    """Join one day's ``records`` (``record``) and ``edges`` (``record, name, value``) to the stored components."""
    earlier = [done for done in completed_days(spark, root) if done < day]
    if earlier:
        roots = spark.read.schema(ROOTS_SCHEMA).parquet(f"{root}/roots").where(F.col("run_date") == F.lit(earlier[-1]))
        stored = read_changes(spark, root).where((F.col("run_date") < F.lit(day)) & F.col("previous").isNull())
    else:
        roots = spark.createDataFrame([], ROOTS_SCHEMA)
        stored = spark.createDataFrame([], CHANGES_SCHEMA)
    roots = roots.select("label", "current")
    stored = stored.select("kind", "name", "value", F.col("component").alias("label"))

    entering = checkpointed(idg.vertices(records, edges))
    known = checkpointed(
        entering.join(stored, _same_vertex(entering, stored))
        .select(entering["kind"], entering["name"], entering["value"], "label")
        .join(roots, "label", "left")
        .select("kind", "name", "value", F.coalesce("current", "label").alias("old"))
    )
    is_record = F.col("kind") == idg.RECORD_KIND
    name = F.when(is_record, F.lit(SAME_RECORD)).otherwise(F.col("name"))
    ties = known.select(F.col("old").alias("record"), name.alias("name"), "value").unionByName(
        known.where(is_record).select(F.col("value").alias("record"), F.lit(SAME_RECORD).alias("name"), "value")
    )
    touched = known.select(F.col("old").alias("record")).distinct()
    record_labels, id_labels = idg.components(
        records.select("record").unionByName(touched), edges.select("record", "name", "value").unionByName(ties).distinct()
    )

    moved = checkpointed(
        touched.join(record_labels, "record").where(F.col("record") != F.col("component"))
        .select(F.col("record").alias("previous"), "component")
    )
    # Every label that led to a component which has another label now.
    led = roots.withColumnRenamed("current", "previous").unionByName(moved.select(F.col("previous").alias("label"), "previous"))
    redirected = checkpointed(led.join(moved, "previous"))
    labels = idg.vertex_components(record_labels, id_labels)
    fresh = entering.join(known, _same_vertex(entering, known), "left_anti")
    new = fresh.join(labels, _same_vertex(fresh, labels)).select(
        fresh["kind"], fresh["name"], fresh["value"], "component", F.lit(None).cast("string").alias("previous")
    )
    changed = stored.join(redirected, "label").select("kind", "name", "value", "component", "previous")
    new.unionByName(changed).write.mode("overwrite").parquet(f"{root}/changes/run_date={day.isoformat()}")
    kept = roots.join(redirected.select("label"), "label", "left_anti")
    kept.unionByName(redirected.select("label", F.col("component").alias("current"))).write.mode("overwrite").parquet(
        f"{root}/roots/run_date={day.isoformat()}"
    )
