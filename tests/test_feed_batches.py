"""How much of a feed one step takes up, and what it leaves in place."""

from __future__ import annotations

import tempfile
from pyspark.sql import functions as F

from litlake.operators.incremental import latest_by_key, reduce_latest


def test_rows_without_changes_are_not_shuffled(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        rows = spark.range(5000).select("id", F.lit("old").alias("text"), F.lit(1).alias("at"))
        table = latest_by_key(rows, ["id"], ["at"], keep_sequence=True).localCheckpoint()
        new = spark.createDataFrame([(7, "a", 2), (7, "b", 3), (9, "c", 0), (6000, "d", 1)], "id long, text string, at int")
        folded = reduce_latest(table, latest_by_key(new, ["id"], ["at"], keep_sequence=True).localCheckpoint(), ["id"])
        got = {r.id: r.text for r in folded.collect()}
        assert len(got) == folded.count() == 5001
        assert {k: v for k, v in got.items() if v != "old"} == {7: "b", 6000: "d"}
        assert "SortMergeJoin" not in folded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
