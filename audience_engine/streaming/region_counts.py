"""Regional record counts kept current while the ad log streams in.

The log is read as a file stream. Of every micro-batch, the newest version of
each record is located by the same range lookup as in the batch store, and
written once with its arrival time and place in the log, as
``<output>/versions/batch_id=<n>``. Writing a batch id twice replaces it, so a
restart from the checkpoint counts nothing double.

Which version of a record counts is settled on reading, over these few columns.
So a record counts once however often and in whatever order its versions arrive,
and the stream keeps no state for each record in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from audience_engine.operators.ip_lookup import lookup_regions
from audience_engine.operators.ods import PLACE, with_place
from audience_engine.streaming.store import newest_versions

GROUP_COLUMNS = ["report_date", "province", "city"]


def start_region_counts(
    log_stream: DataFrame, ip_regions: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the streaming count; returns the running ``StreamingQuery``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        located = lookup_regions(newest_versions(batch), "ip", ip_regions)
        located.select("uuid", "recv_ts", PLACE, *GROUP_COLUMNS).write.mode("overwrite").parquet(
            f"{output}/versions/batch_id={batch_id}"
        )

    rows = with_place(log_stream).select("uuid", "recv_ts", PLACE, F.col("run_date").alias("report_date"), "ip")
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The records of every region and day, as of the last batch."""
    versions = spark.read.parquet(f"{output}/versions")
    return newest_versions(versions).groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("count"))
