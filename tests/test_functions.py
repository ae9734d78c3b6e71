"""Geohash, IPv4 parsing, blank tests, ratios and weight text."""

from pyspark.sql import functions as F

from audience_engine.functions.geohash import geohash
from audience_engine.functions.ip import ipv4_to_long
from audience_engine.functions.text import is_blank, round_half_up_ratio, weight_text


def _python_geohash(lat, lon, precision=8):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], "", True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bit = lon >= mid
            lon_lo, lon_hi = (mid, lon_hi) if bit else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = lat >= mid
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        bits.append(int(bit))
        even = not even
        if len(bits) == 5:
            out += alphabet[int("".join(map(str, bits)), 2)]
            bits = []
    return out


def test_geohash_known_point_and_edges(spark):
    df = spark.createDataFrame(
        [(31.863907, 117.28079), (90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (None, 1.0)],
        "lat float, lon float",
    )
    got = [
        r[0]
        for r in df.select(geohash(F.col("lat").cast("double"), F.col("lon").cast("double"))).collect()
    ]
    assert got == ["wtemkb9k", "zzzzzzzz", "00000000", "s0000000", None]


def test_geohash_matches_bisection(spark):
    import random

    rnd = random.Random(3)
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)]
    # Points exactly on cell boundaries.
    points += [(-90 + 180 * k / 2**20, -180 + 360 * k / 2**20) for k in range(0, 2**20, 2**14)]
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"))).collect()]
    assert got == [_python_geohash(a, b) for a, b in points]


def test_ipv4_parsing(spark):
    texts = ["36.62.163.115", "0.0.0.0", "255.255.255.255", "256.1.2.3", " 1.2.3.4", "1.2.3", "01.2.3.4",
             "2408:8000::1", "", None, "1.2.3.4 ", "+1.2.3.4"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [ (36 << 24) + (62 << 16) + (163 << 8) + 115, 0, 2**32 - 1] + [None] * 9


def test_blank(spark):
    df = spark.createDataFrame([(v,) for v in [None, "", " ", "\t", " \t ", "a", " a"]], "v string")
    assert [r[0] for r in df.select(is_blank(F.col("v"))).collect()] == [True] * 5 + [False] * 2


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(23, 40), (1, 3), (2, 3), (5, 0), (0, 7), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.58, 0.33, 0.67, None, 0.0, 0.13]


def test_weight_text(spark):
    df = spark.createDataFrame([(1.0,), (2.84,), (0.0001,), (0.7163929600000001,), (5e-4,), (3.0000004,)], "w double")
    got = [r[0] for r in df.select(weight_text(F.col("w"))).collect()]
    assert got == ["1.0", "2.84", "0.0001", "0.716393", "0.0005", "3.0"]


def test_broadcast_bound_counts_rows_and_bytes(spark):
    from audience_engine.operators.sizing import has_at_most

    df = spark.createDataFrame([("x" * 100, 1)] * 10, "s string, n long")
    assert has_at_most(df, 10, 10 * 108)
    assert not has_at_most(df, 9, 10 * 108)
    assert not has_at_most(df, 10, 10 * 108 - 1)
