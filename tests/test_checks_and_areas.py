"""Range checks, geocoder answers, reach estimates and graph summaries against plain Python."""

import json
import os

import pytest

from audience_engine.plans import areas, checks, profiles, reports


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _strict(text):
    def no_constants(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None


def _area(response):
    doc = _strict(response)
    if not isinstance(doc, dict) or doc.get("status") != "1":
        return None
    regeo = doc.get("regeocode")
    comp = regeo.get("addressComponent") if isinstance(regeo, dict) else None
    found = comp.get("businessAreas") if isinstance(comp, dict) else None
    if not isinstance(found, list):
        return ""
    return ":".join(e["name"] for e in found if isinstance(e, dict) and isinstance(e.get("name"), str))


def test_area_json_extract(spark, tables):
    answers = {r["geo_hash"]: r["response"] for r in spark.read.parquet(f"{tables}/geo_responses.parquet").collect()}
    got = {r["geo_hash"]: r["area"] for r in areas.area_json_extract(spark, tables).collect()}
    assert got == {cell: _area(text) for cell, text in answers.items()}


def _range_facts(pairs):
    valid = sorted((s, e) for s, e in pairs if s <= e)
    overlapping = 0
    for i, (s, e) in enumerate(valid):
        for s2, e2 in valid[i + 1:]:
            if s2 > e:
                break
            overlapping += 1
    covered, gaps, reach = 0, 0, None
    for s, e in valid:
        if reach is None:
            covered, reach = e - s + 1, e
        elif s > reach:
            if s > reach + 1:
                gaps += 1
            covered += e - s + 1
            reach = e
        elif e > reach:
            covered += e - reach
            reach = e
    return overlapping, gaps, covered


def test_ip_range_check(spark, tables):
    got = {r["table_name"]: r for r in checks.ip_range_check(spark, tables).collect()}
    for name in ["ip_regions", "ip_locations"]:
        pairs = [(r["start_ip"], r["end_ip"]) for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]
        overlapping, gaps, covered = _range_facts(pairs)
        row = got[name]
        assert row["ranges"] == len(pairs)
        assert row["reversed"] == sum(1 for s, e in pairs if s > e)
        assert (row["overlapping_pairs"], row["gaps"], row["covered_addresses"]) == (overlapping, gaps, covered)


def test_range_check_on_made_up_ranges(spark):
    # Made-up ranges: an overlap across a block boundary, a nested range, a reversed one and a gap.
    pairs = [(10, 20), (15, 70000), (16, 17), (70005, 70010), (90, 80), (200000, 200000)]
    df = spark.createDataFrame(pairs, "start_ip long, end_ip long")
    from audience_engine.operators.range_check import check_ranges

    row = check_ranges("made_up", df).first()
    overlapping, gaps, covered = _range_facts(pairs)
    assert (row["overlapping_pairs"], row["gaps"], row["covered_addresses"], row["reversed"]) == (
        overlapping, gaps, covered, 1
    )


def test_reach_estimates_within_five_percent(spark, tables):
    store = reports.load_store(spark, tables, ["appid", "imei"]).collect()
    exact = {}
    for r in store:
        seen = exact.setdefault(r["appid"], set())
        if r["imei"] is not None and r["imei"].strip(" \t\n\x0b\f\r") != "":
            seen.add(r["imei"])
    got = {r["appid"]: r["reach"] for r in reports.approx_reach_by_app(spark, tables).collect()}
    assert set(got) == set(exact)
    for app, values in exact.items():
        if not values:
            assert got[app] == 0.0
        else:
            assert abs(got[app] - len(values)) <= 0.05 * len(values), app


def test_graph_summaries_agree(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    labels = profiles.connected_components(spark, tables).collect()
    sizes = {r["component"]: r for r in profiles.component_sizes(spark, tables).collect()}
    members = {r["component"]: r for r in profiles.component_members(spark, tables).collect()}
    counts = profiles.identity_graph_counts(spark, tables).first()
    records = {}
    ids = {}
    for r in labels:
        target = records if r["kind"] == "record" else ids
        target.setdefault(r["component"], []).append(r["value"])
    assert set(sizes) == set(records) == set(members)
    for comp, recs in records.items():
        assert members[comp]["records"] == sorted(recs)
        assert members[comp]["record_count"] == len(recs)
        assert comp == min(recs)
        assert sizes[comp]["records"] == len(recs)
        assert sizes[comp]["identifiers"] == len(ids.get(comp, []))
        assert sizes[comp]["vertices"] == len(recs) + len(ids.get(comp, []))
    assert set(ids) <= set(records)
    assert counts["records"] == sum(map(len, records.values()))
    assert counts["identifiers"] == sum(map(len, ids.values()))
    assert counts["components"] == len(records)
    assert counts["largest"] == max(map(len, records.values()))
    assert counts["edges"] == profiles.identity_edges(spark, tables).count()
