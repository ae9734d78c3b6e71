"""The store rows: one day's store against the whole store filtered to that day."""

import datetime as dt
import os

from pyspark.sql import functions as F

from audience_engine.plans.ingest import load_day_store, load_store
from audience_engine.plans.profiles import PROFILE_STORE_COLUMNS


def test_day_store_equals_filtered_store(spark, data_root):
    # The odd tables carry repeated rows and later versions of records.
    tables = os.path.join(data_root, "odd")
    full = load_store(spark, tables, PROFILE_STORE_COLUMNS).cache()
    days = [r[0] for r in full.select("run_date").distinct().orderBy("run_date").collect()]
    assert days
    for day in days[:3] + days[-2:]:
        want = full.where(F.col("run_date") == F.lit(day))
        got = load_day_store(spark, tables, day, PROFILE_STORE_COLUMNS).select(*want.columns)
        assert want.exceptAll(got).isEmpty(), day
        assert got.exceptAll(want).isEmpty(), day
    full.unpersist()


def test_pruned_store_reads_only_needed_columns(spark, small_tables):
    plan = load_store(spark, small_tables, ["appid"])._jdf.queryExecution().executedPlan().toString()
    assert "imei" not in plan and "keywords" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_full_store_range_lookup_is_an_equi_join(spark, small_tables):
    plan = load_store(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan


def test_whole_rows_stay_in_place_unless_their_id_repeats(spark, scratch):
    moments = [dt.datetime(2024, 5, 1, hour) for hour in (1, 2)]
    rows = [("a", moments[0], "1.0.0.1"), ("a", moments[1], "1.0.0.2"), ("b", moments[0], None), (None, moments[0], "1.0.0.1")]
    log = spark.createDataFrame(rows, "uuid string, recv_ts timestamp_ntz, ip string").withColumn("run_date", F.to_date("recv_ts"))
    log.write.parquet(f"{scratch}/ad_log.parquet")
    regions = spark.createDataFrame([(16777216, 16777217, "C|0|P|T|0")], "start_ip long, end_ip long, region string")
    regions.write.parquet(f"{scratch}/ip_regions.parquet")
    places = spark.createDataFrame([(16777216, 16777218, 30.0, 120.0)], "start_ip long, end_ip long, latitude float, longitude float")
    places.write.parquet(f"{scratch}/ip_locations.parquet")
    few = load_store(spark, scratch, few_repeats=True)
    assert few.columns == load_store(spark, scratch).columns
    assert sorted(map(str, few.collect())) == sorted(map(str, load_store(spark, scratch).collect()))
    assert few.count() == 3
    assert "LeftAnti" in few._jdf.queryExecution().executedPlan().toString()
