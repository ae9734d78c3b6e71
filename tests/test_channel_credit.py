"""Channel credit against paths walked one by one in plain Python, on made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from audience_engine.operators.channel_credit import channel_credit


def plain_credit(events):
    """Credits from the paths themselves; chances are found by letting the chain run for long."""
    groups = defaultdict(list)
    for uuid, time, clicked, channel, user in events:
        groups[user].append((time, clicked, uuid, channel))
    steps, clicks, impressions = defaultdict(Counter), 0, Counter()
    for own in groups.values():
        path = []
        for _, clicked, _, channel in [*sorted(own, key=lambda e: e[:3]), (None, None, None, None)]:
            if clicked is False:
                path.append(("channel", channel))
                impressions[channel] += 1
                continue
            if path:
                clicks += bool(clicked)
                stops = ["start", *path, "click" if clicked else "none"]
                for one, other in zip(stops, stops[1:], strict=False):
                    steps[one][other] += 1
            path = []

    def chance(without=None):
        reach = dict.fromkeys(steps, 0.0) | {"click": 1.0, "none": 0.0}
        for _ in range(3000):
            for stop, ahead in steps.items():
                total = sum(n * reach[after] for after, n in ahead.items() if after != ("channel", without) or without == "-")
                reach[stop] = total / sum(ahead.values())
        return reach["start"]

    whole = chance("-")
    effects = {channel: 1 - chance(channel) / whole if whole else 0.0 for channel in impressions}
    total = sum(effects.values())
    return {c: (impressions[c], e, clicks * e / total if total else 0.0) for c, e in effects.items()}, clicks


@pytest.mark.parametrize("click_share", [0.25, 0.0])
def test_credit_equals_walking_the_paths(spark, click_share):
    rnd = random.Random(13)
    start = dt.datetime(2024, 5, 1)
    events = [
        # Few distinct times, so that impressions and clicks often tie; the first user has most events.
        (f"e{i:04}", start + dt.timedelta(minutes=20 * rnd.randrange(40)), rnd.random() < click_share,
         rnd.choice(["x", "y", "z", "", None]), min(rnd.randrange(12), rnd.randrange(12)))
        for i in range(400)
    ]
    table = spark.createDataFrame(events, "uuid string, recv_ts timestamp_ntz, clicked boolean, channel string, user int")
    got = {row["channel"]: tuple(row)[1:] for row in channel_credit(table.repartition(3), ["user"]).collect()}
    want, clicks = plain_credit(events)
    assert set(got) == set(want)
    for channel, values in want.items():
        assert got[channel] == pytest.approx(values, abs=2e-6)
    assert sum(row[2] for row in got.values()) == pytest.approx(clicks, abs=1e-5)
    assert channel_credit(table.where("false"), ["user"]).count() == 0
