"""Merged tags of large components, repeated log records, and stored tables."""

import os

from pyspark.sql import functions as F

from audience_engine.operators import ods, profile_text, profiles
from audience_engine.plans.profiles import History
from audience_engine.session import checkpointed


def test_tags_of_large_components_are_summed_like_others(spark, monkeypatch):
    labels = spark.createDataFrame([(f"r{i}", "a" if i < 9 else "b") for i in range(12)], "record string, component string")
    lists = [("a", ["x", "y"], 1.0)] * 9 + [("b", ["x"], 1.0)] * 3 + [("a", ["x"], 0.5), ("b", [], 1.0)]
    tags = spark.createDataFrame(lists, "component string, tags array<string>, weight double")
    want = [("a", "x", 9.5), ("a", "y", 9.0), ("b", "x", 3.0)]
    for size in (profiles.LARGE_COMPONENT, 5):
        monkeypatch.setattr(profiles, "LARGE_COMPONENT", size)
        assert sorted(tuple(r) for r in profiles.merge_tags(tags, labels).collect()) == want


def test_earlier_profiles_stay_one_row_until_merged(spark, monkeypatch):
    schema = "main_id string, ids array<struct<name:string,value:string>>, tags array<struct<tag:string,weight:double>>"
    earlier = History.from_profiles(spark.createDataFrame([("a", [("mac", "1")], [("x", 2.0), ("y", 4.0)]), ("b", [], [])], schema))
    assert earlier.tags.count() == 2
    lists = profile_text.decay_lists(earlier.tags, 0.5).withColumnRenamed("main_id", "component")
    records = spark.createDataFrame([("a", ["x", "z"], 1.0)], "component string, tags array<string>, weight double")
    labels = spark.createDataFrame([("a", "a"), ("b", "b"), ("r", "a")], "record string, component string")
    for size in (profiles.LARGE_COMPONENT, 1):
        monkeypatch.setattr(profiles, "LARGE_COMPONENT", size)
        merged = profiles.merge_tags(records.unionByName(lists, allowMissingColumns=True), labels)
        assert sorted(tuple(r) for r in merged.collect()) == [("a", "x", 2.0), ("a", "y", 2.0), ("a", "z", 1.0)]


def test_documents_are_made_within_each_profile(spark):
    schema = "main_id string, ids array<struct<name:string,value:string>>, tags array<struct<tag:string,weight:double>>"
    # "F!q" sorts between "F" and "F@a", though both of these are of family F.
    tags = [("F", 1.0), ("F!q@1", 2.0), ("F@a", 3.5), ("KW@b@c", 1.0), ("KW@a", 0.0001)]
    rows = [("a", [("imei", "2"), ("imei", "1"), ("mac", "x")], tags), ("b", [], [])]
    docs = profiles.profile_documents(spark.createDataFrame(rows, schema).repartition(2).localCheckpoint())
    assert {r["main_id"]: r["doc"] for r in docs.collect()} == {
        "a": {"imei": "1", "mac": "x", "F": ":1.0,a:3.5", "F!q": "1:2.0", "KW": "a:0.0001,b@c:1.0"}, "b": {},
    }
    assert "Exchange" not in docs._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_records_are_looked_at_again(spark, monkeypatch):
    rows = [("a", 1, "p1"), ("a", 2, "p2"), ("b", 1, "p3"), ("c", 3, "p4"), ("c", 3, "p5"), (None, 1, "p6"), (None, 2, "p7")]
    log = spark.createDataFrame(rows, f"uuid string, recv_ts int, {ods.PLACE} string").withColumn("own", F.col(ods.PLACE))
    want = {("a", 2, "p2"), ("b", 1, "p3"), ("c", 3, "p5"), (None, 2, "p7")}
    assert {tuple(r) for r in ods.dedup_repeated(log).collect()} == want
    monkeypatch.setattr(ods, "DEFAULT_BROADCAST_ROWS", 1)
    assert {tuple(r) for r in ods.dedup_repeated(log).collect()} == want


def test_stored_tables_are_compressed(spark):
    stored = checkpointed(spark.range(100_000).select(F.lit("the same text in every row").alias("text")))
    files = [path.removeprefix("file://") for path in stored.inputFiles()]
    assert stored.count() == 100_000
    assert 0 < sum(os.path.getsize(path) for path in files) < 100_000
