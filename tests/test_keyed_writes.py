"""Keyed writes of the JSON batch into the store against plain Python sets."""

import os

import pytest
from pyspark.sql import functions as F

from audience_engine.plans import batch_ingest
from audience_engine.plans.ingest import load_store
from audience_engine.sources import keyed


@pytest.fixture(scope="module")
def store_and_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    store = {r["uuid"]: (r["run_date"], r["iswin"], r["winprice"])
             for r in load_store(spark, tables, ["iswin", "winprice"]).collect()}
    batch = {r["uuid"]: (r["run_date"], r["iswin"], r["winprice"], r["file"], r["line_no"])
             for r in batch_ingest.json_log_ingest(spark, tables).collect()}
    return tables, store, batch


def test_upsert_prefers_batch_rows(spark, store_and_batch):
    tables, store, batch = store_and_batch
    want = {u: ("store", *v) for u, v in store.items()}
    want.update({u: ("batch", *v[:3]) for u, v in batch.items()})
    got = {r["uuid"]: (r["source"], r["run_date"], r["iswin"], r["winprice"])
           for r in batch_ingest.ods_upsert(spark, tables).collect()}
    assert got == want


def test_insert_new_adds_only_unseen_ids(spark, store_and_batch):
    tables, store, batch = store_and_batch
    want = {u: (v[3], v[4], v[0]) for u, v in batch.items() if u not in store}
    got = {r["uuid"]: (r["file"], r["line_no"], r["run_date"])
           for r in batch_ingest.ods_insert_new(spark, tables).collect()}
    assert got == want


def test_strict_insert_reports_every_conflict(spark, store_and_batch):
    tables, store, batch = store_and_batch
    want = {u: (v[3], v[4], store[u][0]) for u, v in batch.items() if u in store}
    got = {r["uuid"]: (r["file"], r["line_no"], r["stored_run_date"])
           for r in batch_ingest.insert_key_conflicts(spark, tables).collect()}
    assert want and got == want


def test_a_covered_partition_without_rows_is_emptied(spark, scratch):
    names = ["cars/new", "a=b", "two words", "100%", "1+1", "plain", None]
    rows = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "name string, n long")
    path = f"{scratch}/lists"
    for gone in names:
        keyed.publish(spark, rows, path, ["name"], covered=rows)
        rest = rows.where(~F.col("name").eqNullSafe(F.lit(gone)))
        covered = rows.where(F.col("name").eqNullSafe(F.lit(gone)))
        written = keyed.publish(spark, rest, path, ["name"], covered=covered)
        assert {row["n"] for row in written.collect()} == set(range(len(names))) - {names.index(gone)}
