"""Profile jobs on real tables against a Python union-find, and their text forms."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from audience_engine.operators import identity as idg
from audience_engine.plans import exports, ingest, profiles, tags
from audience_engine.session import checkpointed


def _weight_text(w):
    d = Decimal(repr(w)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    text = format(d, "f").rstrip("0")
    return text + "0" if text.endswith(".") else text


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def python_profiles(records, id_rows, weight_rows):
    """Profiles by union-find: records linked through shared (name, value) pairs."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for rec, name, value in id_rows:
        a, b = find(("r", rec)), find(("i", name, value))
        if a != b:
            parent[a] = b
    members = {}
    for r in records:
        members.setdefault(find(("r", r)), []).append(r)
    label = {root: min(rs) for root, rs in members.items()}
    comp = {r: label[find(("r", r))] for r in records}
    ids = {c: set() for c in label.values()}
    for rec, name, value in id_rows:
        ids[comp[rec]].add((name, value))
    weights = {}
    for rec, tag, w in weight_rows:
        key = (comp[rec], tag)
        weights[key] = weights.get(key, 0.0) + w
    tag_lists = {c: [] for c in label.values()}
    for (c, t), w in weights.items():
        tag_lists[c].append((t, w))
    return {c: (sorted(ids[c]), sorted(tag_lists[c])) for c in label.values()}


def assert_same_profiles(got, want):
    assert set(got) == set(want)
    for main_id, (ids, tag_list) in want.items():
        got_ids, got_tags = got[main_id]
        assert got_ids == ids, main_id
        assert [t for t, _ in got_tags] == [t for t, _ in tag_list], main_id
        for (_, a), (_, b) in zip(got_tags, tag_list):
            assert abs(a - b) < 1e-9, main_id


def profile_dict(rows):
    return {r["main_id"]: ([(e["name"], e["value"]) for e in r["ids"]],
                           [(e["tag"], e["weight"]) for e in r["tags"]]) for r in rows}


@pytest.fixture(scope="module")
def expected_profiles(spark, tables):
    store_ids = [(r["uuid"], r["name"], r["value"]) for r in ingest.record_ids(spark, tables).collect()]
    hist_ids = [(r["main_id"], r["name"], r["value"]) for r in profiles.profile_import_ids(spark, tables).collect()]
    records = {r["uuid"] for r in ingest.ods_dedup(spark, tables).collect()}
    records |= {r["main_id"] for r in spark.read.parquet(f"{tables}/profile_history.parquet").collect()}
    weights = [(r["uuid"], r["tag"], r["weight"]) for r in tags.record_tags(spark, tables).collect()]
    weights += [(r["main_id"], r["tag"], r["weight"]) for r in profiles.decay_tags(spark, tables).collect()]
    return python_profiles(records, store_ids + hist_ids, weights)


@pytest.fixture(scope="module")
def built_profiles(spark, tables):
    return profile_dict(profiles.user_profiles(spark, tables).collect())


def test_user_profiles_match_union_find(expected_profiles, built_profiles):
    assert_same_profiles(built_profiles, expected_profiles)


def test_export_text(spark, tables, built_profiles):
    got = {r["main_id"]: (r["ids"], r["tags"]) for r in profiles.profile_export_text(spark, tables).collect()}
    for main_id, (ids, tag_list) in built_profiles.items():
        want_ids = ",".join(f"({n}->{v})" for n, v in ids)
        want_tags = ",".join(f"({t}->{_weight_text(w)})" for t, w in sorted(tag_list))
        assert got[main_id] == (want_ids, want_tags), main_id


def _document(ids, tag_list):
    doc = {}
    for name, value in ids:
        doc[name] = min(doc.get(name, value), value)
    families = {}
    for tag, w in tag_list:
        family, _, value = tag.partition("@")
        families.setdefault(family, []).append((value, _weight_text(w)))
    for family, items in families.items():
        doc[family] = ",".join(f"{v}:{w}" for v, w in sorted(items))
    return doc


def test_documents_json_and_round_trip(spark, tables, built_profiles):
    docs = {r["main_id"]: dict(r["doc"]) for r in profiles.profile_documents(spark, tables).collect()}
    texts = {r["main_id"]: r["json"] for r in profiles.profile_documents_json(spark, tables).collect()}
    scanned = {r["main_id"]: dict(r["doc"]) for r in exports.document_scan(spark, tables).collect()}
    for main_id, (ids, tag_list) in built_profiles.items():
        want = _document(ids, tag_list)
        assert docs[main_id] == want, main_id
        full = dict(want, main_id=main_id)
        assert texts[main_id] == json.dumps(full, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert scanned == docs


def test_profile_cells(spark, tables, built_profiles):
    got = {(r["row_key"], r["family"], r["qualifier"]): r["value"]
           for r in profiles.profile_cells(spark, tables).collect()}
    want = {}
    for main_id, (ids, tag_list) in built_profiles.items():
        for name, value in ids:
            key = (main_id, "ids", name)
            want[key] = min(want.get(key, value), value)
        for tag, w in tag_list:
            want[(main_id, "tags", tag)] = _weight_text(w)
    assert got == want


def test_graph_counts_need_no_list_of_edges(spark, monkeypatch):
    store = spark.createDataFrame(
        [("a", "i1", "m1"), ("b", "i1", None), ("c", None, "m2")], "uuid string, imei string, mac string"
    ).withColumn("run_date", F.current_date())
    # The record "a" is a stored profile too, and names one identifier in both.
    old = spark.createDataFrame([("a", "(imei->i1),(mac->m2)", "")], "main_id string, ids string, tags string")
    graph = profiles.build_graph(store, profiles.History.from_text(old))
    graph.edges = None
    monkeypatch.setattr(profiles, "_graph", lambda *_: graph)
    # Records, identifiers, edges, components and the records of the largest.
    assert tuple(profiles.identity_graph_counts(spark, "").first()) == (3, 3, 5, 1, 3)


def test_rows_find_their_user_by_number(spark):
    store = spark.createDataFrame([("a", "i1"), ("b", "i1"), ("c", None)], "uuid string, imei string").withColumn("run_date", F.current_date())
    store = checkpointed(idg.numbered(store))
    old = spark.createDataFrame([("b", "(imei->i2)", "")], "main_id string, ids string, tags string")
    graph = profiles.build_graph(store, profiles.History.from_text(old))
    rows = store.select(idg.NODE, F.upper("uuid").alias("own"))
    assert sorted(tuple(r) for r in profiles.with_users(rows, graph).select("own", "component").collect()) == [("A", "a"), ("B", "a"), ("C", "c")]


def test_components_keep_their_labels_when_handled_by_number(spark):
    rows = [("c", "i1"), ("b", "i1"), ("d", None), (None, "i1"), (None, None)]
    store = spark.createDataFrame(rows, "uuid string, imei string").withColumn("run_date", F.current_date())
    old = spark.createDataFrame([("a", "(imei->i1)", ""), ("d", "(imei->i2)", "")], "main_id string, ids string, tags string")
    graph = profiles.build_graph(store, profiles.History.from_text(old))
    numbered = graph.by_number()
    for own, other in ((numbered.record_labels, graph.record_labels), (numbered.id_labels, graph.id_labels)):
        assert dict(own.dtypes)["component"] == "bigint"
        assert sorted(map(str, idg.named(own, graph.labels).collect())) == sorted(map(str, other.collect()))
    assert {tuple(r) for r in graph.record_labels.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), (None, None)}
