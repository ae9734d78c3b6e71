"""Connected components of the identity graph against a union-find."""

import random

from audience_engine.operators import identity as idg


def union_find_labels(records, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in records:
        find(("r", r))
    for rec, name, value in edges:
        a, b = find(("r", rec)), find(("i", name, value))
        if a != b:
            parent[a] = b
    members = {}
    for r in records:
        members.setdefault(find(("r", r)), []).append(r)
    label = {root: min(rs) for root, rs in members.items()}
    rec_labels = {r: label[find(("r", r))] for r in records}
    id_labels = {(n, v): label[find(("i", n, v))] for _, n, v in edges}
    return rec_labels, id_labels


def run_components(spark, records, edges):
    rec_df = spark.createDataFrame([(r,) for r in records], "record string")
    edge_df = spark.createDataFrame(edges, "record string, name string, value string")
    rec_labels, id_labels = idg.components(rec_df, edge_df.distinct())
    got_rec = {r["record"]: r["component"] for r in rec_labels.collect()}
    got_ids = {(r["name"], r["value"]): r["component"] for r in id_labels.collect()}
    return got_rec, got_ids


def test_hand_checked_graph(spark):
    # Made up for the test: a phone and a tablet tied by a browser, a pair tied
    # by two ids at once, and a record alone.
    edges = [
        ("phone", "imei", "10"), ("phone", "openudid", "b7"),
        ("browser", "openudid", "b7"), ("browser", "idfa", "f3"),
        ("tablet", "idfa", "f3"),
        ("left", "mac", "c1"), ("left", "imei", "20"), ("right", "mac", "c1"), ("right", "imei", "20"),
        ("alone", "imei", "30"),
    ]
    got_rec, got_ids = run_components(spark, ["phone", "tablet", "browser", "left", "right", "alone"], edges)
    assert got_rec == {
        "phone": "browser", "tablet": "browser", "browser": "browser", "left": "left", "right": "left", "alone": "alone",
    }
    assert got_ids == {
        ("imei", "10"): "browser", ("openudid", "b7"): "browser", ("idfa", "f3"): "browser",
        ("mac", "c1"): "left", ("imei", "20"): "left", ("imei", "30"): "alone",
    }


def test_rounds_over_many_tasks_match_union_find(spark, monkeypatch):
    # With a bound of no edges, no task may merge what is left alone.
    monkeypatch.setattr(idg, "EDGES_PER_TASK", 0)
    chain = [(i, i + 1) for i in range(60)]
    hub = [(100, 100 + i) for i in range(1, 40)]
    df = spark.createDataFrame(chain + hub, "src long, dst long").repartition(7)
    got = {r["src"]: r["dst"] for r in idg.star_components(df).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 40)}


def test_rounds_leave_out_nodes_tied_to_one_other(spark, monkeypatch):
    monkeypatch.setattr(idg, "EDGES_PER_TASK", 0)
    seen = []
    large_star = idg._large_star
    monkeypatch.setattr(idg, "_large_star", lambda edges: seen.append(edges.count()) or large_star(edges))
    # Two hubs with 50 nodes each, and one node tied to both.
    edges = [(hub, hub + i) for hub in (100, 200) for i in range(1, 51)] + [(100, 201)]
    df = spark.createDataFrame(edges, "src long, dst long").repartition(5)
    got = {r["src"]: r["dst"] for r in idg.star_components(df).collect()}
    assert got == dict.fromkeys([*range(101, 151), *range(200, 251)], 100)
    assert max(seen) < 10


def test_long_chain_and_cycle(spark):
    n = 300
    records = [f"r{i:04d}" for i in range(n)]
    # A chain r0 - r1 - ... linked by ids shared between neighbours, then a cycle back.
    edges = []
    for i in range(n - 1):
        edges.append((records[i], "imei", f"link{i}"))
        edges.append((records[i + 1], "imei", f"link{i}"))
    edges.append((records[-1], "mac", "back"))
    edges.append((records[0], "mac", "back"))
    records.append("lonely")
    got_rec, got_ids = run_components(spark, records, edges)
    want_rec, want_ids = union_find_labels(records, edges)
    assert got_rec == want_rec
    assert got_ids == want_ids


def test_random_graphs_match_union_find(spark):
    rnd = random.Random(7)
    for trial in range(3):
        records = [f"u{i:03d}" for i in range(120)]
        edges = set()
        for r in records:
            for _ in range(rnd.randint(0, 3)):
                name = rnd.choice(["imei", "mac", "idfa"])
                edges.add((r, name, f"v{rnd.randint(0, 150)}"))
        # One placeholder value carried by many records.
        for r in rnd.sample(records, 30):
            edges.add((r, "idfa", "00000000"))
        edges = sorted(edges)
        got_rec, got_ids = run_components(spark, records, edges)
        want_rec, want_ids = union_find_labels(records, edges)
        assert got_rec == want_rec, trial
        assert got_ids == want_ids, trial


def test_same_value_under_two_names_does_not_link(spark):
    edges = [("a", "imei", "X"), ("b", "imeimd5", "X")]
    got_rec, _ = run_components(spark, ["a", "b"], edges)
    assert got_rec == {"a": "a", "b": "b"}


def test_store_record_ids_skip_blank(spark):
    # Made-up store rows with blank, tab-only and padded identifiers.
    df = spark.createDataFrame(
        [("u1", "IM1", " ", None), ("u2", "\t", "", " MA2 ")], "uuid string, imei string, mac string, idfa string"
    )
    got = sorted(tuple(r) for r in idg.store_record_ids(df).collect())
    assert got == [("u1", "imei", "IM1"), ("u2", "idfa", " MA2 ")]


def _node_union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_star_rounds_match_union_find_on_random_node_graphs(spark):
    rnd = random.Random(11)
    for n, m in [(60, 30), (200, 180), (300, 600), (80, 79)]:
        if m == n - 1:
            order = list(range(n))
            rnd.shuffle(order)
            edges = list(zip(order, order[1:]))
        else:
            edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
        edges = [(a, b) for a, b in edges if a != b]
        df = spark.createDataFrame(edges, "src long, dst long")
        got = {r["src"]: r["dst"] for r in idg.star_components(df).collect()}
        want = _node_union_find(edges)
        assert got == {k: v for k, v in want.items() if k != v}, (n, m)


def test_star_forest_check(spark):
    forest = spark.createDataFrame([(5, 1), (7, 1), (9, 2)], "src long, dst long")
    two_centres = spark.createDataFrame([(5, 1), (5, 2)], "src long, dst long")
    chain = spark.createDataFrame([(5, 3), (3, 1)], "src long, dst long")
    assert idg._is_star_forest(forest)
    assert not idg._is_star_forest(two_centres)
    assert not idg._is_star_forest(chain)


def test_each_task_passes_on_one_node_of_an_identifier(spark):
    edges = spark.range(4000).selectExpr("id as node", "'imei' as name", "if(id % 4 = 0, '000', cast(id div 8 as string)) as value")
    met = idg._meet_in_tasks(edges.repartition(3), ["name", "value"]).collect()
    assert sum(r["value"] == "000" for r in met) == 3
    ids, links = idg.linked_nodes(edges.repartition(3), ["name", "value"])
    assert {r["value"]: r["first"] for r in ids.collect()} == {"000": 0} | {str(i): 8 * i + 1 for i in range(500)}
    got = {r["src"]: r["dst"] for r in idg.star_components(links).collect()}
    assert got == {n: 0 if n % 4 == 0 else n // 8 * 8 + 1 for n in range(4000) if n and n % 8 != 1}
