"""The streaming store against the batch ingest, over restarts, replays and versions that come late."""

import os
from collections import Counter

from pyspark.sql import functions as F

from audience_engine.operators.ods import PLACE, ingest_ods, with_place
from audience_engine.plans import ingest, reports, streaming_jobs
from audience_engine.streaming.store import compact, read_store, start_store


def rows_of(df, columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_store_equals_batch_ingest_after_every_start(spark, small_tables, scratch):
    log = spark.read.parquet(f"{small_tables}/ad_log.parquet")
    regions, locations = (spark.read.parquet(f"{small_tables}/{name}.parquet") for name in ("ip_regions", "ip_locations"))
    root, files = f"{scratch}/store", f"{scratch}/log"
    assert read_store(spark, root) is None
    versions = F.pmod(F.xxhash64("uuid", "recv_ts", "iswin"), F.lit(3))
    for part in range(3):
        # Later files hold older versions of some records, newer ones of others, and exact repeats.
        rows = log.where(versions == part)
        again = log.where((versions == (part + 1) % 3) & F.col("uuid").startswith("0"))
        rows.unionByName(again).coalesce(1).write.mode("append").parquet(files)
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(files)
        start_store(stream, regions, locations, root).awaitTermination()
        want = ingest_ods(with_place(spark.read.parquet(files)), regions, locations)
        got = read_store(spark, root)
        assert got.columns == want.columns
        assert rows_of(got, want.columns) == rows_of(want, want.columns)
        if part == 1:
            compact(spark, root)
            compact(spark, root)
            assert rows_of(read_store(spark, root), want.columns) == rows_of(want, want.columns)
    # The last batch written twice, as after a stop between writing it and noting it.
    last = spark.read.parquet(f"{root}/batches/batch_id=2")
    assert PLACE in last.columns
    again = spark.createDataFrame(last.collect(), last.schema)
    again.write.mode("overwrite").parquet(f"{root}/batches/batch_id=2")
    assert rows_of(read_store(spark, root), want.columns) == rows_of(want, want.columns)


def test_streamed_log_equals_the_store(spark, small_tables):
    want = ingest.ingest_ods(spark, small_tables)
    got = streaming_jobs.stream_ingest_ods(spark, small_tables)
    assert rows_of(got, want.columns) == rows_of(want, want.columns)


def test_streams_read_a_log_of_several_files(spark, small_tables, scratch):
    for name in ("ip_regions", "ip_locations"):
        os.symlink(f"{small_tables}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{small_tables}/ad_log.parquet").repartition(3).write.parquet(f"{scratch}/ad_log.parquet")
    want = ingest.ingest_ods(spark, scratch)
    assert rows_of(streaming_jobs.stream_ingest_ods(spark, scratch), want.columns) == rows_of(want, want.columns)
    want = reports.region_counts(spark, scratch)
    assert rows_of(streaming_jobs.stream_region_counts(spark, scratch), want.columns) == rows_of(want, want.columns)
