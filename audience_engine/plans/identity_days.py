"""Identity jobs that carry their components from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import growing_components as growing
from audience_engine.operators import identity as idg
from audience_engine.operators.ods import ID_COLUMNS
from audience_engine.plans.profiles import profile_inputs
from audience_engine.session import work_folder
from audience_engine.sources import keyed


def grow_components(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Bring the components stored under ``root`` up to date with the log; all their changes.

    The first day also adds the stored profiles. Days already stored are
    skipped, except the latest, which may have been cut short or grown since.
    """
    store, history = profile_inputs(spark, tables, ID_COLUMNS)
    path = f"{work_folder(spark, 'store-by-day')}/store"
    # One partition for each day, so that a day's run reads nothing else.
    keyed.write_table(store.select("uuid", "run_date", *ID_COLUMNS), path, ["run_date"])
    by_day = spark.read.parquet(path)
    days = sorted(row["run_date"] for row in by_day.select("run_date").distinct().collect())
    done = growing.completed_days(spark, root)
    for day in days:
        if day in done[:-1]:
            continue
        rows = by_day.where(F.col("run_date") == F.lit(day))
        old = history if day == days[0] else None
        records = idg.graph_records(rows, old.records if old else None)
        edges = idg.graph_edges(idg.store_record_ids(rows), old.ids if old else None)
        growing.add_day(spark, root, day, records, edges)
    return growing.read_changes(spark, root)


def components_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """For each day of the log, the vertices that were new or changed their component."""
    return grow_components(spark, tables, work_folder(spark, "components-by-day"))
