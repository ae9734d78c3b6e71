"""The daily job over several days, keyed writes that move rows, and ties between versions."""

import datetime as dt
import os

import pytest

from audience_engine.operators.areas import districts_from_responses
from audience_engine.plans import exports, ingest, profiles, streaming_jobs
from audience_engine.plans import reports
from audience_engine.sources import keyed


def link_tables(source, target, leave_out=()):
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in leave_out:
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    return target


def test_upsert_that_moves_a_partitions_only_row(spark, scratch):
    path = f"{scratch}/store"
    schema = "uuid string, v int, run_date date"
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    keyed.upsert(spark, path, spark.createDataFrame([("a", 1, first), ("b", 1, second)], schema), ["uuid"], ["run_date"])
    for _ in range(2):
        keyed.upsert(spark, path, spark.createDataFrame([("a", 2, second)], schema), ["uuid"], ["run_date"])
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 2, second), ("b", 1, second)]


def test_publishing_a_day_that_lost_its_rows(spark, scratch):
    path = f"{scratch}/report"
    schema = "n int, report_date date"
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2)], "report_date date")
    keyed.publish(spark, spark.createDataFrame([(d, dt.date(2024, 1, d)) for d in (1, 2, 3)], schema), path, ["report_date"])
    again = spark.createDataFrame([(5, dt.date(2024, 1, 2))], schema)
    got = keyed.publish(spark, again, path, ["report_date"], covered=days)
    assert sorted(r["n"] for r in got.collect()) == [3, 5]


def test_answers_with_more_than_one_object_are_invalid(spark):
    good = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"East"},{"name":"West"}]}}}'
    # Damaged on purpose for the test.
    answers = {"a": good, "b": good + " junk }", "c": good + good, "d": good + "," + good, "e": '{"status":"0"}', "f": ""}
    rows = spark.createDataFrame(list(answers.items()), "geo_hash string, response string")
    want = dict.fromkeys(answers) | {"a": "East:West"}
    assert {r["geo_hash"]: r["area"] for r in districts_from_responses(rows).collect()} == want
    exports.register_sql_functions(spark)
    assert {r[0]: r[1] for r in rows.selectExpr("geo_hash", "area_of(response)").collect()} == want


def test_every_job_keeps_the_same_version_of_a_tied_record(spark, data_root):
    odd = os.path.join(data_root, "odd")
    label = {r["main_id"] for r in profiles.user_profiles(spark, odd).select("main_id").collect()}
    components = profiles.connected_components(spark, odd)
    assert label == {r[0] for r in components.select("component").distinct().collect()}
    stream = streaming_jobs.stream_region_counts(spark, odd).collect()
    assert sorted(map(str, stream)) == sorted(map(str, reports.region_counts(spark, odd).collect()))


def test_reports_read_only_their_columns(spark, small_tables):
    plan = ingest.load_store(spark, small_tables, ["province", "city"])._jdf.queryExecution().executedPlan().toString()
    assert "uuid" in plan and "keywords" not in plan and "imei" not in plan
