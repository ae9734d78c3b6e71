"""Components that grow day by day, against components found anew each day in plain Python."""

import datetime as dt
import random
from collections import Counter

from audience_engine.operators import growing_components as growing
from audience_engine.operators import identity as idg
from audience_engine.plans import identity_days, profiles

DAYS = [dt.date(2024, 5, day) for day in (1, 2, 3, 5)]


def plain_components(edges, records):
    """The smallest record linked to each vertex, by spreading labels until nothing changes."""
    label = {("record", None, record): record for record in records}
    label |= {("id", name, value): record for record, name, value in edges}
    while True:
        before = dict(label)
        for record, name, value in edges:
            ends = ("record", None, record), ("id", name, value)
            for end in ends:
                label[end] = min(label[other] for other in ends)
        if label == before:
            return label


def made_up_days():
    rnd = random.Random(11)
    days = []
    for k in range(len(DAYS)):
        records = [f"r{rnd.randrange(1000):03}-{k}" for _ in range(25)]
        if k:
            # A record that comes again, with other identifiers.
            records.append(days[0][0][0])
        edges = {(r, rnd.choice(["imei", "mac"]), f"v{rnd.randrange(45)}") for r in records for _ in range(rnd.randrange(3))}
        days.append((records, sorted(edges)))
    return days


def test_each_day_equals_components_found_anew(spark, scratch):
    days = made_up_days()
    records, edges, want, last = [], [], Counter(), {}
    for day, (new_records, new_edges) in zip(DAYS, days, strict=True):
        records += new_records
        edges += new_edges
        now = plain_components(edges, records)
        want.update((day, *vertex, label, last.get(vertex)) for vertex, label in now.items() if last.get(vertex) != label)
        last = now
    assert any(row[5] for row in want)

    def add(day, part):
        growing.add_day(
            spark, scratch, day, spark.createDataFrame([(r,) for r in part[0]], "record string"),
            spark.createDataFrame(part[1], "record string, name string, value string"),
        )

    for day, part in zip(DAYS, days, strict=True):
        add(day, part)
    assert Counter(map(tuple, growing.read_changes(spark, scratch).collect())) == want
    # The latest day once more, as after a stop, gives the same rows.
    add(DAYS[-1], days[-1])
    assert Counter(map(tuple, growing.read_changes(spark, scratch).collect())) == want
    assert growing.completed_days(spark, scratch) == DAYS


def test_last_day_equals_components_of_the_whole_log(spark, small_tables, scratch):
    changes = identity_days.grow_components(spark, small_tables, scratch).collect()
    last = {}
    for row in sorted(changes, key=lambda row: row["run_date"]):
        vertex = (row["kind"], row["name"], row["value"])
        assert row["previous"] == last.get(vertex)
        last[vertex] = row["component"]
    whole = profiles.connected_components(spark, small_tables).collect()
    assert last == {(row["kind"], row["name"], row["value"]): row["component"] for row in whole}
    assert {idg.RECORD_KIND, idg.ID_KIND} == {kind for kind, _, _ in last}
