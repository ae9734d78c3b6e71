"""Audience lists, look-alikes and click attribution against plain Python."""

import datetime as dt
import math
import random

import pytest

from audience_engine.operators.attribution import last_impressions
from audience_engine.operators.audiences import Audience, members, resemblance

TAGS = "component string, tag string, weight double"


def test_clicks_go_to_the_last_impression(spark):
    # Made-up events; times in steps of half an hour, so that many are equal.
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)

    def events(count, prefix):
        return [
            (f"{prefix}{i:03}", start + dt.timedelta(minutes=30 * draw.randrange(200)), draw.choice("ab"), draw.choice([1, 2, None]))
            for i in range(count)
        ]

    clicks, shown = events(150, "c"), events(60, "i")
    schema = "uuid string, recv_ts timestamp_ntz, user string, advertiser int"
    got = last_impressions(
        spark.createDataFrame(clicks, schema), spark.createDataFrame(shown, schema), ["user", "advertiser"], 5
    )
    want = {}
    for uuid, at, user, advertiser in clicks:
        fits = [
            (at - t, i) for i, t, u, a in shown
            if advertiser and (u, a) == (user, advertiser) and dt.timedelta(0) <= at - t <= dt.timedelta(hours=5)
        ]
        want[uuid] = min(fits)[1] if fits else None
    assert {r["uuid"]: r["impression"] for r in got.collect()} == want
    assert None in want.values() and len(set(want.values())) > 10


def test_audience_needs_all_tags_and_no_excluded_one(spark):
    rows = [
        ("both", "x", 1.9999999), ("both", "y", 1.0),
        ("light", "x", 1.9), ("light", "y", 5.0),
        ("one", "x", 3.0),
        ("barred", "x", 3.0), ("barred", "y", 3.0), ("barred", "z", 0.0),
    ]
    audiences = [Audience("strict", {"x": 2.0, "y": 1.0}, ("z",)), Audience("loose", {"x": 2.0}), Audience("none", {"?": 0.0})]
    got = {tuple(r) for r in members(spark.createDataFrame(rows, TAGS), audiences).collect()}
    assert got == {("strict", "both"), ("loose", "both"), ("loose", "one"), ("loose", "barred")}
    with pytest.raises(ValueError):
        Audience("everybody", {})


def test_resemblance_is_a_cosine(spark):
    tags = {
        "s1": {"seed": 1.0, "x": 3.0, "y": 4.0}, "s2": {"seed": 9.0, "x": 2.0}, "s3": {"seed": 1.0},
        "a": {"x": 1.0, "z": 1.0}, "scaled": {"x": 7.0, "z": 7.0}, "b": {"z": 2.0}, "zero": {"x": 0.0},
    }
    rows = [(user, tag, weight) for user, own in tags.items() for tag, weight in own.items()]
    users = spark.createDataFrame([(user,) for user in [*tags, "bare"]], "component string")
    got = dict(map(tuple, resemblance(users, spark.createDataFrame(rows, TAGS), "seed").collect()))
    near = 1.6 / math.hypot(1.6, 0.8) / math.sqrt(2)
    assert got == pytest.approx({"a": near, "scaled": near, "b": 0, "zero": 0, "bare": 0})
    nobody = resemblance(users, spark.createDataFrame(rows, TAGS), "no such tag")
    assert {r["score"] for r in nobody.collect()} == {0.0}
