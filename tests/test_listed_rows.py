"""Rows picked or left out by a long list of keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litlake.operators import relational
from litlake.operators.relational import rows_listed, rows_not_listed


@pytest.fixture
def no_broadcasts(spark):
    """Every list is too long to be broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_rows_by_a_list_of_keys(spark, monkeypatch, no_broadcasts, words):
    """With one word of marks, most rows that pass them are not on the list."""
    monkeypatch.setattr(relational, "MARK_WORDS", words)
    rows = spark.range(500).select(F.lit("text").alias("text"), F.when(F.col("id") > 9, (F.col("id") / 2).cast("int").cast("string")).alias("key"))
    listed = spark.createDataFrame([(str(k),) for k in [*range(40, 90), 50, 9999]] + [(None,)], "key string")
    inside, outside = rows_listed(rows, listed, ["key"]), rows_not_listed(rows, listed, ["key"])
    assert inside.columns == outside.columns == rows.columns
    assert sorted(int(r.key) for r in inside.collect()) == sorted([*range(40, 90)] * 2)
    assert sorted(-1 if r.key is None else int(r.key) for r in outside.collect()) == sorted([-1] * 10 + [k for k in range(5, 250) if not 40 <= k < 90] * 2)


def test_rows_off_the_list_are_not_shuffled(spark, no_broadcasts):
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    listed = spark.createDataFrame([(5,), (7,)], "id long")
    marked = relational.mark_listed(rows, listed, ["id"])
    assert marked.filter("_listed").count() < 20
    for picked in (rows_listed(rows, listed, ["id"]), rows_not_listed(rows, listed, ["id"])):
        plan = picked._jdf.queryExecution().executedPlan().toString()
        shuffled = plan[plan.index("Exchange hashpartitioning(id"):]
        assert "getbit" in shuffled and "BroadcastHashJoin" in shuffled
