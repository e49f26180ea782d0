"""Streaming feed monitoring: landed rows per feed and arrival day, maintained across runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.dates import utc_date
from litlake.sources.storage import SnapshotTable
from litlake.streaming.feeds import FEEDS, use_rocksdb_state


def daily_counts_stream(sources: dict[str, DataFrame]) -> DataFrame:
    """Running (feed, UTC arrival day) counts of rows and of rows with a NULL key.

    The state is one small counter per (feed, day), so it stays bounded by the calendar.
    """
    parts = [
        df.select(
            F.lit(feed).alias("feed"),
            utc_date(F.col("landed_at")).alias("day"),
            FEEDS[feed].key().isNull().alias("null_key"),
        )
        for feed, df in sources.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    return rows.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("null_key").alias("n_null_key"))


def run_daily_counts(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> SnapshotTable:
    """Process everything available and store the complete count table after each batch.

    Counts live in the query's state store; each batch's full result replaces the stored table
    under a batch-named snapshot, so a restart from the checkpoint neither loses nor double
    counts rows.
    """
    use_rocksdb_state(spark)
    table = SnapshotTable(spark, f"{root.rstrip('/')}/daily_counts")

    def store(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, version=batch_id)

    query = (
        daily_counts_stream(sources).writeStream.outputMode("complete").foreachBatch(store)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoints/daily_counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
