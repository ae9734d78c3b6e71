"""Table layouts and property-graph helpers on small made-up tables."""

from pyspark.sql import functions as F

from audience_engine.operators import identity as idg
from audience_engine.sources import layouts


def test_create_table_keeps_or_replaces(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a")], "id int, v string")
    second = spark.createDataFrame([(2, "b")], "id int, v string")
    layouts.create_table(spark, first, path)
    assert [tuple(r) for r in layouts.create_table(spark, second, path, replace=False).collect()] == [(1, "a")]
    assert [tuple(r) for r in layouts.create_table(spark, second, path).collect()] == [(2, "b")]


def test_key_ranges_read_only_needed_partitions(spark, scratch):
    path = f"{scratch}/ranges"
    df = spark.range(0, 1000).withColumn("v", F.col("id") * 2)
    splits = [100, 500]
    layouts.write_key_ranges(df, path, "id", splits)
    for low, high in [(None, 100), (50, 150), (100, 500), (499, None), (None, None), (600, 601)]:
        got = sorted(r["id"] for r in layouts.read_key_range(spark, path, "id", splits, low, high).collect())
        lo = 0 if low is None else low
        hi = 1000 if high is None else high
        assert got == list(range(lo, hi)), (low, high)
    plan = layouts.read_key_range(spark, path, "id", splits, 600, 601)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "key_range" in plan


def test_scan_pushes_columns_and_filters(spark, scratch):
    path = f"{scratch}/scan"
    spark.range(100).withColumn("a", F.col("id") % 7).withColumn("b", F.lit("x")).write.parquet(path)
    df = layouts.scan(spark, path, ["id", "a"], F.col("a") == 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(a), EqualTo(a,3)]" in plan
    assert "ReadSchema: struct<id:bigint,a:bigint>" in plan
    assert sorted(r["id"] for r in df.collect()) == [i for i in range(100) if i % 7 == 3]


def test_bucketed_tables_join_without_shuffle(spark, scratch):
    left = spark.range(2000).withColumn("x", F.col("id") % 13)
    right = spark.range(0, 4000, 2).withColumn("y", F.col("id") % 5)
    a = layouts.write_hash_buckets(spark, left, "bucket_left", f"{scratch}/bl", ["id"], 4)
    b = layouts.write_hash_buckets(spark, right, "bucket_right", f"{scratch}/br", ["id"], 4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.sql("DROP TABLE IF EXISTS bucket_left")
        spark.sql("DROP TABLE IF EXISTS bucket_right")


def test_default_vertices_and_triplets(spark):
    # A made-up property graph: vertex 4 appears only in an edge.
    vertices = spark.createDataFrame([(1, "a", 30), (2, "b", 40), (3, "c", 50)], "id long, name string, age int")
    edges = spark.createDataFrame([(1, 2, "friend"), (2, 3, "colleague"), (3, 4, "friend")], "src long, dst long, rel string")
    full = idg.with_default_vertices(vertices, edges, {"name": "unknown", "age": 0})
    assert sorted(tuple(r) for r in full.collect()) == [(1, "a", 30), (2, "b", 40), (3, "c", 50), (4, "unknown", 0)]
    trip = {(r["src"], r["dst"]): (r["src_name"], r["rel"], r["dst_name"]) for r in idg.triplets(full, edges).collect()}
    assert trip == {(1, 2): ("a", "friend", "b"), (2, 3): ("b", "colleague", "c"), (3, 4): ("c", "friend", "unknown")}


def test_republishing_a_day_replaces_only_that_day(spark, scratch):
    import datetime as dt

    from audience_engine.sources import keyed

    path = f"{scratch}/report"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    schema = "report_date date, k string, n long"
    keyed.publish(spark, spark.createDataFrame([(d1, "a", 1), (d2, "b", 2)], schema), path, ["report_date"])
    again = keyed.publish(spark, spark.createDataFrame([(d1, "c", 3)], schema), path, ["report_date"])
    assert sorted(tuple(r) for r in again.collect()) == [(d1, "c", 3), (d2, "b", 2)]
    keyed.clear_partition(again, path, "report_date", d1.isoformat())
    assert [tuple(r) for r in spark.read.schema(schema).parquet(path).select("report_date", "k", "n").collect()] == [(d2, "b", 2)]
