"""Shared identifiers, sessions, audience overlap, price quantiles and unusual values, against plain Python.

All rows are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql import functions as F

from audience_engine.operators import identity as idg
from audience_engine.operators import trends
from audience_engine.operators.sessions import sessions
from audience_engine.operators.shared_ids import shared_identifiers, split_users, users_without_shared


def linked(edges, records):
    """The smallest record linked to each record."""
    label = {record: record for record in records}
    while True:
        by_id = defaultdict(list)
        for record, *identifier in edges:
            by_id[tuple(identifier)].append(label[record])
        after = dict(label)
        for record, *identifier in edges:
            after[record] = min(after[record], *by_id[tuple(identifier)])
        if after == label:
            return label
        label = after


def test_shared_identifiers_link_nothing(spark):
    rnd = random.Random(5)
    records = [f"r{i:03}" for i in range(160)]
    edges = {(r, name, f"{name}{rnd.randrange(60)}") for r in records[:150] for name in rnd.sample(["imei", "mac", "idfa"], 2)}
    # A placeholder on every third record, and a record with very many values of one name.
    edges |= {(r, "imei", "000") for r in records[:150:3]} | {(records[0], "mac", f"m{i}") for i in range(50)}
    carried = defaultdict(set)
    for record, name, value in edges:
        carried[record].add((name, value))
    values = defaultdict(set)
    for own in carried.values():
        for identifier in own:
            for name, value in own:
                if name != identifier[0]:
                    values[identifier, name].add(value)
    for most in (3, 6):
        shared = {identifier for (identifier, _), found in values.items() if len(found) > most}
        assert ("imei", "000") in shared and len(shared) < len(set().union(*carried.values()))
        users = linked([edge for edge in edges if edge[1:] not in shared], records)
        got = users_without_shared(
            spark.createDataFrame([(r,) for r in records], "record string"),
            spark.createDataFrame(sorted(edges), "record string, name string, value string"), most,
        )
        assert {r["record"]: (r["user_id"], r["shared_ids"]) for r in got.collect()} == {
            record: (users[record], len(carried[record] & shared)) for record in records
        }


def test_identifiers_are_compared_by_number(spark):
    edges = spark.createDataFrame([(n, "imei", 1) for n in range(5)] + [(n, "mac", 10 + n) for n in range(5)], "node long, name string, identifier long")
    assert [r["identifier"] for r in shared_identifiers(edges).collect()] == [1]
    # The record "a" is in the log and a stored profile, and names one identifier in both.
    nodes = spark.createDataFrame([("a", 0), ("a", 1), ("b", 2), ("c", 4), ("d", 6), ("e", 8)], "record string, node long")
    names = [(0, "mac", "m0"), (1, "mac", "m0"), (2, "mac", "m1"), (4, "mac", "m2"), (6, "mac", "m3"), (8, "mac", "m3")]
    carried = spark.createDataFrame(names + [(n, "imei", "000") for n in (0, 1, 2, 4, 6)], "node long, name string, value string")
    got = split_users(*idg.node_components(nodes, carried), carried).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", "a", "a", 1), ("b", "b", "a", 1), ("c", "c", "a", 1), ("d", "d", "a", 1), ("e", "d", "a", 0),
    ]


def test_sessions_end_after_a_pause(spark):
    rnd = random.Random(6)
    start = dt.datetime(2024, 5, 1, 23, 10)
    events = [(f"u{rnd.randrange(4)}", start + dt.timedelta(minutes=rnd.randrange(3000)), i) for i in range(200)]
    # Exactly the pause apart, just less, and at the same moment.
    events += [("v", start + dt.timedelta(seconds=s), 1) for s in (0, 0, 1800, 3599, 5398)]
    want = []
    for user in sorted({user for user, _, _ in events}):
        last = None
        for _, time, amount in sorted(event for event in events if event[0] == user):
            if last is None or time - last >= dt.timedelta(minutes=30):
                want.append([user, time, time, 0, 0])
            last = time
            want[-1][2:] = [time, want[-1][3] + 1, want[-1][4] + amount]
    table = spark.createDataFrame(events, "user string, time timestamp_ntz, amount long").repartition(3)
    got = sessions(table, "user", "time", {"events": F.count(F.lit(1)), "total": F.sum("amount")})
    assert sorted(list(row) for row in got.collect()) == want
    assert [row[3] for row in want if row[0] == "v"] == [2, 3]


def test_quantiles_of_merged_days(spark):
    rnd = random.Random(8)
    prices = [(day, channel, rnd.lognormvariate(5, 1)) for day in range(3) for channel in ("x", None) for _ in range(4000)]
    prices.append((9, "rare", 7.0))
    daily = trends.price_summaries(spark.createDataFrame(prices, "day int, channel string, price double").repartition(4), ["day", "channel"], "price")
    for keys in (["day", "channel"], ["channel"]):
        groups = defaultdict(list)
        for day, channel, price in prices:
            groups[(day, channel) if len(keys) == 2 else (channel,)].append(price)
        got = trends.with_quantiles(trends.merged_summaries(daily, keys)).collect()
        assert {tuple(row[key] for key in keys): row["wins"] for row in got} == {key: len(own) for key, own in groups.items()}
        for row in got:
            own = groups[tuple(row[key] for key in keys)]
            estimates = [row[name] for name in trends.QUANTILES]
            assert estimates == sorted(estimates) and min(own) <= estimates[0] and estimates[-1] <= max(own)
            for estimate, rank in zip(estimates, trends.QUANTILES.values(), strict=True):
                r, e = rank * len(own), 1 + len(own) / 100
                assert sum(x <= estimate for x in own) >= r - e and sum(x < estimate for x in own) <= r + e


def test_unusual_values_against_all_earlier_days(spark):
    rnd = random.Random(9)
    rows = [
        (group, dt.date(2024, 5, 1) + dt.timedelta(days=day), rnd.choice([3, 4, 5, 6, 40, 12]) * (1 if group else 100))
        for group in ("a", "b", None)
        for day in range(25)
        if rnd.random() < 0.8
    ]
    want = Counter()
    for group, date, value in rows:
        earlier = [old for other, day, old in rows if other == group and day < date]
        if len(earlier) >= 5:
            baseline = median(earlier)
            spread = median(abs(old - baseline) for old in earlier)
            if abs(value - baseline) > 5 * max(spread, 1):
                want[group, date, value, baseline, spread] += 1
    assert want
    table = spark.createDataFrame(rows, "dim string, day date, value long").repartition(3)
    assert Counter(map(tuple, trends.unusual_values(table, ["dim"], "day", "value").collect())) == want
