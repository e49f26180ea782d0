"""Smaller operators: expectations, stage counts, map expansion, result-map explosion, batches."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from litlake.operators.enrich import batch_keys, explode_result_map, key_batches, map_to_columns
from litlake.operators.incremental import distinct_versions, latest_by_key
from litlake.operators.relational import expect_or_drop, seeded_sample, stage_counts
from litlake.plans.current import crossref_works, load


def test_expect_or_drop_counts_failures(spark, sf001):
    items = load(spark, sf001, "crossref_items")
    seen = Observation("crossref")
    works = crossref_works(items, ("doi",), observation=seen)
    assert works.count() == items.select("doi").filter("doi is not null").distinct().count()
    assert seen.get["failed_valid_doi"] == items.filter("doi is null").count()


def test_expect_or_drop_treats_null_predicates_as_failures(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    kept = expect_or_drop(df, {"positive": F.col("x") > 0})
    assert sorted(r.x for r in kept.collect()) == [1, 3]


def test_stage_counts(spark):
    df = spark.range(10)
    rows = {r.stage: r.n for r in stage_counts({"all": df, "even": df.filter("id % 2 = 0")}).collect()}
    assert rows == {"all": 10, "even": 5}


def test_map_to_columns_with_and_without_keys(spark):
    df = spark.createDataFrame(
        [("a", {"x": "1", "y": None}), ("b", None), ("c", {"z": "3"})], "k string, m map<string,string>"
    )
    fixed = {r.k: (r.x, r.z) for r in map_to_columns(df, "m", ["x", "z"]).collect()}
    assert fixed == {"a": ("1", None), "b": (None, None), "c": (None, "3")}
    found = map_to_columns(df, "m")
    assert found.columns == ["k", "x", "y", "z"]


def test_explode_result_map(spark):
    df = spark.createDataFrame(
        [(1, {"10.1/a": ("s3://made-up/a", 200), "10.1/b": None})], "batch int, m map<string,struct<path:string,code:int>>"
    )
    rows = sorted(explode_result_map(df, "m", "doi").collect())
    assert [(r.doi, r.path, r.code) for r in rows] == [("10.1/a", "s3://made-up/a", 200), ("10.1/b", None, None)]


def test_batches_are_stable_and_bounded(spark):
    keys = spark.createDataFrame([(f"10.1/{i:04d}",) for i in range(1000)], "doi string")
    one = {r.batch_id: tuple(r.dois) for r in key_batches(keys, "doi", size=30, buckets=7).collect()}
    two = {r.batch_id: tuple(r.dois) for r in key_batches(keys.repartition(13), "doi", size=30, buckets=7).collect()}
    assert one == two
    assert all(1 <= len(v) <= 30 for v in one.values())
    assert sorted(d for v in one.values() for d in v) == sorted(r.doi for r in keys.collect())
    assert batch_keys(keys, "doi").select("batch_id").distinct().count() >= 1000 // 30


def test_seeded_sample_ignores_partitioning(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(500)], "doi string")
    a = sorted(r.doi for r in seeded_sample(keys, "doi", 100, 42).collect())
    b = sorted(r.doi for r in seeded_sample(keys.repartition(9), "doi", 100, 42).collect())
    assert a == b and len(a) == 100


def test_latest_by_key_is_order_independent_and_whole(spark):
    rows = [("k", 1, "a"), ("k", 3, "b"), ("k", 3, "c"), ("k", None, "d"), ("j", None, "e")]
    df = spark.createDataFrame(rows, "key string, v int, payload string")
    first = {r.key: (r.v, r.payload) for r in latest_by_key(df, ["key"], ["v"]).collect()}
    second = {r.key: (r.v, r.payload) for r in latest_by_key(df.repartition(3).orderBy(F.rand(7)), ["key"], ["v"]).collect()}
    assert first == second
    assert first["k"][0] == 3 and first["k"][1] in ("b", "c") and first["j"] == (None, "e")
    assert distinct_versions(df, ["key", "v"]).count() == 4


def test_retry_failed_makes_failed_keys_pending_again(spark, sf001):
    from litlake.operators.enrich import pending_keys
    from litlake.plans.harvest import current_dois, harvest_retry_candidates, ledger

    works, done = current_dois(spark, sf001), ledger(spark, sf001)
    plain = pending_keys(works, done, "doi")
    retry = pending_keys(works, done, "doi", retry_failed=True)
    failed = harvest_retry_candidates(spark, sf001).select("doi").join(works, "doi", "left_semi")
    assert retry.count() == plain.count() + failed.count()
    assert retry.exceptAll(plain.unionByName(failed)).count() == 0


def test_folding_the_same_changes_twice_changes_nothing(spark):
    from litlake.operators.incremental import reduce_latest

    rows = [("k", 1, "a"), ("k", 3, "b"), ("j", 2, "c")]
    df = spark.createDataFrame(rows, "key string, v int, payload string")
    changes = latest_by_key(df, ["key"], ["v"], keep_sequence=True)
    once = reduce_latest(None, changes, ["key"])
    twice = reduce_latest(once, changes, ["key"])
    assert sorted(once.collect()) == sorted(twice.collect())
    later = latest_by_key(spark.createDataFrame([("k", 2, "z"), ("j", 5, "y")], "key string, v int, payload string"), ["key"], ["v"], keep_sequence=True)
    folded = {r.key: (r.v, r.payload) for r in reduce_latest(twice, later, ["key"]).collect()}
    assert folded == {"k": (3, "b"), "j": (5, "y")}
