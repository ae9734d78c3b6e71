"""Area refreshes, merged identifiers, SQL functions and stored cells against plain Python."""

import datetime as dt
import json
import os
from collections import defaultdict

from audience_engine.plans import areas, exports, ingest, profiles
from audience_engine.sources import cells


def districts(response):
    """The district names of one geocoder answer, or None if it failed."""
    try:
        answer = json.loads(response)
    except ValueError:
        return None
    if not isinstance(answer, dict) or answer.get("status") != "1":
        return None
    found = answer
    for key in ("regeocode", "addressComponent", "businessAreas"):
        found = found.get(key) if isinstance(found, dict) else None
    names = [area.get("name") for area in found if isinstance(area, dict)] if isinstance(found, list) else []
    return ":".join(name for name in names if isinstance(name, str))


def answers(spark, tables):
    last = {}
    for row in spark.read.parquet(os.path.join(tables, "geo_responses.parquet")).collect():
        last[row["geo_hash"]] = max(row["response"], last.get(row["geo_hash"], ""))
    return {cell: districts(response) for cell, response in last.items()}


def test_sql_functions(spark, medium_tables):
    got = defaultdict(dict)
    for row in exports.sql_functions(spark, medium_tables).collect():
        got[row["function"]][row["key"]] = (row["input"], row["output"])
    assert {cell: output for cell, (_, output) in got["area_of"].items()} == answers(spark, medium_tables)
    ages = [pair for pair in got["age_add"].values() if (pair[0] or "").strip().isdecimal()]
    assert ages and all(int(output) == int(age) + 1 for age, output in ages)
    called = spark.sql("SELECT age_add(' 41 '), age_add('4x'), age_add(NULL), gender_code(' 男'), gender_code('女'), gender_code(NULL)")
    assert tuple(called.first()) == (42, None, None, "M", "F", "F")


def test_merged_ids_are_those_of_all_linked_records(spark, small_tables):
    carried = defaultdict(set)
    for query in (ingest.record_ids, profiles.profile_import_ids):
        for record, name, value in query(spark, small_tables).collect():
            carried[record].add((name, value))
    # Groups of records that share an identifier, merged one record at a time.
    groups = []
    for record, ids in carried.items():
        touching = [group for group in groups if group[1] & ids]
        groups = [group for group in groups if not group[1] & ids]
        groups.append(({record}.union(*(group[0] for group in touching)), ids.union(*(group[1] for group in touching))))
    want = {min(records): ids for records, ids in groups}
    got = {row[0]: [(item["name"], item["value"]) for item in row["ids"]] for row in profiles.merge_ids(spark, small_tables).collect()}
    assert {user: set(ids) for user, ids in got.items() if ids} == want
    assert all(len(ids) == len(set(ids)) for ids in got.values())


def test_the_newest_version_of_each_cell_is_read(spark, scratch):
    # Made-up cells; the second write holds an older version of one of them.
    schema = "row_key string, family string, qualifier string, value string, version timestamp_ntz"
    days = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]
    first = [("u", "tags", "a", "old", days[0]), ("u", "ids", "a", "id", days[0]), ("v", "tags", "a", "new", days[2])]
    second = [("u", "tags", "a", "new", days[1]), ("v", "tags", "a", "old", days[1])]
    for rows in (first, second):
        cells.write_cells(spark.createDataFrame(rows, schema), f"{scratch}/cells")
    got = {tuple(row) for row in cells.latest_cells(spark, f"{scratch}/cells").collect()}
    assert got == {
        ("u", "tags", "a", "new", days[1], 2), ("u", "ids", "a", "id", days[0], 1), ("v", "tags", "a", "new", days[2], 2),
    }
