"""The store of log records, kept up to date while the ad log streams in.

Every micro-batch is enriched like the batch ingest and written once, as a
partition ``batches/batch_id=<n>`` with the newest version of each record in it.
Writing a batch again, as after a stop, replaces that partition by the same
rows. Which version of a record counts is settled on reading, by arrival time
and place in the log, so versions may come in any order and however late, and the
stream itself keeps no state that could grow or expire too early.

``compact`` merges the batches so far into ``base/through=<n>``. A base counts once
it is complete; until then, and after a stop, readers go on with the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from audience_engine.operators.ods import PLACE, enrich_location, latest_per_key, with_place


def newest_versions(rows: DataFrame) -> DataFrame:
    """The version of each record that arrived last; of equals that further on in the log."""
    return latest_per_key(rows, ["uuid"], [F.col("recv_ts").desc(), F.col(PLACE).desc()], False)


def _complete(spark: SparkSession, root: str, folder: str, mark: str) -> list[int]:
    """The numbers ``n`` of the finished folders ``<root>/<folder>/<mark>=n``, ascending."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{folder}/{mark}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(s.getPath().getParent().getName().removeprefix(f"{mark}=")) for s in found or [])


def start_store(
    log_stream: DataFrame, ip_regions: DataFrame, ip_locations: DataFrame, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start writing a stream of log rows to the store under ``root``.

    By default the stream ends when it has read what there is. A later start
    with the same ``root`` goes on where it ended.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The newest versions are enriched only; the others would never be read.
        rows = enrich_location(newest_versions(batch), ip_regions, ip_locations)
        rows.write.mode("overwrite").parquet(f"{root}/batches/batch_id={batch_id}")

    writer = with_place(log_stream).writeStream.foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def _versions(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The versions that count, with their places, and the number of the last batch among them."""
    bases, batches = _complete(spark, root, "base", "through"), _complete(spark, root, "batches", "batch_id")
    through = bases[-1] if bases else -1
    paths = [f"{root}/batches/batch_id={n}" for n in batches if n > through]
    rows = spark.read.parquet(*paths) if paths else None
    if bases:
        base = spark.read.parquet(f"{root}/base/through={through}")
        if rows is None:
            return base, through  # Holds one version of each record already.
        rows = rows.unionByName(base)
    return None if rows is None else newest_versions(rows), max([through, *batches])


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    """The store rows as of the last finished batch, or None before the first."""
    rows, _ = _versions(spark, root)
    return None if rows is None else rows.drop(PLACE)


def compact(spark: SparkSession, root: str) -> None:
    """Merge all finished batches into one base, partitioned by day."""
    rows, through = _versions(spark, root)
    if rows is not None and through not in _complete(spark, root, "base", "through"):
        rows.write.mode("overwrite").partitionBy("run_date").parquet(f"{root}/base/through={through}")
