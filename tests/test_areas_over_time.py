"""The area table over several lookups, a caller's own geocoder, and numbered log lines."""

import datetime as dt
import json
import os

from audience_engine.operators.areas import ask_geocoder, district_periods, latest_answers
from audience_engine.plans import tags
from audience_engine.sources import keyed
from audience_engine.sources.log_files import read_lines

ANSWERS = "geo_hash string, requested_at timestamp_ntz, response string"


def answer(*names):
    areas = [{"name": name} for name in names]
    return json.dumps({"status": "1", "regeocode": {"addressComponent": {"businessAreas": areas}}})


def day(number):
    return dt.datetime(2024, 1, number)


def test_periods_of_districts(spark):
    # Made-up answers: c changes and changes back, d has two answers at once, e only failed.
    first = [("c", day(1), answer("A")), ("c", day(1), answer("A")), ("d", day(1), answer("A")), ("e", day(1), "{")]
    later = [
        ("c", day(2), answer("A")), ("c", day(3), '{"status":"0"}'), ("c", day(4), answer("B", "A")),
        ("c", day(5), answer("A")), ("d", day(1), answer()),
    ]
    tables = spark.createDataFrame(first, ANSWERS), spark.createDataFrame(later, ANSWERS)
    periods = sorted((tuple(r) for r in district_periods(*tables).collect()), key=lambda r: (r[0], r[2]))
    assert periods == [
        ("c", "A", day(1), day(4), 2),
        ("c", "B:A", day(4), day(5), 1),
        ("c", "A", day(5), None, 1),
        ("d", "", day(1), None, 1),
    ]
    assert {r["geo_hash"]: r["response"] for r in latest_answers(*tables).collect()} == {
        "c": answer("A"), "d": answer(), "e": "{",
    }


def test_a_geocoders_error_concerns_one_cell(spark):
    def geocode(longitude, latitude):
        return {1.0: answer("A", "B"), 2.0: None}[longitude]  # no entry: an error

    cells = spark.createDataFrame(
        [("p", 1.0, 0.0), ("q", 2.0, 0.0), ("r", 3.0, 0.0)], "geo_hash string, avg_longitude double, avg_latitude double"
    )
    assert {r[0]: r[1] for r in ask_geocoder(cells, geocode).collect()} == {"p": "A:B", "q": None, "r": None}


def test_an_unfinished_version_is_not_read(spark, scratch):
    path = f"{scratch}/areas"
    assert keyed.read_version(spark, path) is None
    keyed.write_version(spark, spark.range(3), path)
    os.makedirs(f"{path}/version=2")
    assert keyed.read_version(spark, path).count() == 3
    assert keyed.write_version(spark, keyed.read_version(spark, path).limit(1), path).count() == 1


def test_lines_are_numbered_across_blocks(spark, scratch):
    texts = {"a": [f"line {i}" for i in range(500)], "b": ["", "x", ""], "c": ["only"]}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write("".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(f"{name}.json", i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert {(os.path.basename(r["file"]), r["line_no"], r["line"]) for r in got} == want
    assert len(got) == len(want)


def test_a_tag_job_joins_no_other_lookup(spark, small_tables):
    plan = tags.tag_channel(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "channelid" in plan and "keywords" not in plan
