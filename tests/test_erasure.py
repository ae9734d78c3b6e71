"""Erasing devices from the tables of the daily jobs."""

import datetime as dt
import hashlib
import json
import os

import pytest

from audience_engine.plans.erasure import erase_devices
from audience_engine.sources import keyed

DAYS = [dt.date(2024, 1, day) for day in (1, 2, 3)]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


@pytest.fixture()
def root(spark, scratch):
    # Made-up identifiers; "A1" and "ü" are asked to be erased.
    store = [
        ("plain", DAYS[0], "A1", None, None), ("case", DAYS[0], "a1", None, None), ("none", DAYS[0], None, None, None),
        ("md5", DAYS[1], None, md5("A1").upper(), None), ("sha1", DAYS[1], "other", None, sha1("ü")),
        ("wrong column", DAYS[2], None, sha1("A1"), "A1"),
    ]
    profiles = [
        ("p1", DAYS[0], [("mac", "A1"), ("imei", "B"), ("imei", "A1")]), ("p1", DAYS[1], [("imei", "B")]),
        ("p2", DAYS[1], [("imeisha1", sha1("A1"))]), ("p3", DAYS[2], []), ("p4", DAYS[2], None),
    ]
    keyed.publish(
        spark, spark.createDataFrame(store, "uuid string, run_date date, imei string, imeimd5 string, imeisha1 string"),
        f"{scratch}/store", ["run_date"],
    )
    keyed.publish(
        spark, spark.createDataFrame(profiles, "main_id string, profile_date date, ids array<struct<name:string,value:string>>"),
        f"{scratch}/profiles", ["profile_date"],
    )
    documents = [(json.dumps({"main_id": name}), day) for name, day, _ in profiles]
    keyed.write_partitions(
        spark.createDataFrame(documents, "value string, profile_date date"), f"{scratch}/documents", ["profile_date"], "text"
    )
    return scratch


def left(spark, root):
    store = {row["uuid"] for row in spark.read.parquet(f"{root}/store").collect()}
    profiles = {(row["main_id"], row["profile_date"]) for row in spark.read.parquet(f"{root}/profiles").collect()}
    documents = {(json.loads(row["value"])["main_id"], row["profile_date"]) for row in spark.read.text(f"{root}/documents").collect()}
    return store, profiles, documents


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith((".parquet", ".txt"))}


ERASED = {
    ("store", "plain", DAYS[0]), ("store", "md5", DAYS[1]), ("store", "sha1", DAYS[1]),
    ("profile", "p1", DAYS[0]), ("profile", "p2", DAYS[1]),
}
LEFT = {("p1", DAYS[1]), ("p3", DAYS[2]), ("p4", DAYS[2])}
REST = ({"case", "none", "wrong column"}, LEFT, LEFT)


def test_requested_devices_go_everywhere(spark, root):
    requested = spark.createDataFrame([("A1",), ("ü",), ("A1",), (" ",), (None,)], "device string")
    before = files(root)
    assert {tuple(row) for row in erase_devices(spark, root, requested).collect()} == ERASED
    assert left(spark, root) == REST
    untouched = {path for path in before if f"={DAYS[2]}" in path}
    assert len(untouched) >= 3 and untouched <= files(root)
    assert erase_devices(spark, root, requested).isEmpty()
    assert left(spark, root) == REST


@pytest.mark.parametrize("writes", range(5))
def test_an_erasure_cut_short_is_finished(spark, root, monkeypatch, writes):
    requested = spark.createDataFrame([("A1",), ("ü",)], "device string")
    real, calls = keyed.write_partitions, []

    def breaks(df, path, partition_by, *rest):
        calls.append(path)
        if len(calls) > writes // 2:
            if writes % 2:  # the old partitions are gone, the new ones not yet there
                real(df.limit(0), path, partition_by, *rest)
                keyed._clear_missing(df.limit(0), path, partition_by, df, *rest)
            raise OSError("cut short")
        real(df, path, partition_by, *rest)

    monkeypatch.setattr(keyed, "write_partitions", breaks)
    with pytest.raises(OSError):
        erase_devices(spark, root, requested)
    monkeypatch.setattr(keyed, "write_partitions", real)
    erase_devices(spark, root, requested)
    assert left(spark, root) == REST


def test_a_table_can_lose_all_rows(spark, scratch, monkeypatch):
    path, days = f"{scratch}/table", spark.createDataFrame([("a", DAYS[0]), ("b", DAYS[1])], "key string, day date")
    keyed.publish(spark, days, path, ["day"])
    real = keyed.write_partitions

    def breaks(df, *rest):
        # Both old partitions are gone, the new ones not yet there.
        df.write.mode("overwrite").parquet(path)
        raise OSError("cut short")

    monkeypatch.setattr(keyed, "write_partitions", breaks)
    with pytest.raises(OSError):
        keyed.delete(spark, path, days.select("key").where("key = 'a'"), ["day"])
    monkeypatch.setattr(keyed, "write_partitions", real)
    keyed.finish_deletion(spark, path, ["day"])
    keyed.publish(spark, days.where("key = 'b'"), path, ["day"])
    assert [row["key"] for row in spark.read.parquet(path).collect()] == ["b"]
    keyed.delete(spark, path, days.select("key"), ["day"])
    assert spark.read.schema(days.schema).parquet(path).isEmpty()
