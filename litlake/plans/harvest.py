"""Harvest planning and monitoring over the fetch ledger and the current Crossref DOIs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.functions.identifiers import url_host
from litlake.operators.enrich import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_PARTITIONS,
    FetcherFactory,
    enrich_batches,
    enrich_rows,
    harvest_pending,
    key_batches,
    map_to_columns,
    pending_keys,
    result_to_ledger,
)
from litlake.operators.enrich import harvest_stats as ledger_stats
from litlake.operators.enrich import harvested_dois as ledger_dois
from litlake.operators.relational import limit_work, seeded_sample
from litlake.plans.current import CURRENT_CROSSREF_SQL as _CUR
from litlake.plans.current import crossref_works, load
from litlake.sources.schemas import HARVEST_RESULT_KEYS
from litlake.sources.storage import materialize, new_workspace

# One harvest run takes at most this many DOIs.
RUN_LIMIT = 100_000
# Size of the trial work list and of the random trial sample.
TRIAL_SIZE = 100
SAMPLE_SEED = 42

_HOUR_MICROS = 3_600_000_000


def current_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossref_works(load(spark, data_dir, "crossref_items"), ("doi",))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "harvest_ledger")


def pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_keys(current_dois(spark, data_dir), ledger(spark, data_dir), "doi")


def pending_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref DOIs with no ledger entry of exactly equal DOI."""
    return pending(spark, data_dir)


def harvest_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 pending DOIs in code-point order, ranked 1 to n."""
    first = limit_work(pending(spark, data_dir), TRIAL_SIZE, [F.col("doi")])
    return first.select("doi", F.row_number().over(Window.orderBy("doi")).cast("int").alias("rank"))


def harvest_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 pending DOIs drawn uniformly without replacement under seed 42, reproducibly."""
    return seeded_sample(pending(spark, data_dir), "doi", TRIAL_SIZE, SAMPLE_SEED)


def harvest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending DOIs packed into stable fetch batches of at most 30."""
    return key_batches(pending(spark, data_dir), "doi")


def harvested_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOIs recovered from 'https://doi.org/' ledger URLs, with their ledger row counts."""
    return ledger_dois(ledger(spark, data_dir))


def harvest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, errors, error rate, last error and DOIs per hour over the whole ledger."""
    return ledger_stats(ledger(spark, data_dir))


def harvest_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows, errors and distinct DOIs per UTC hour."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("last_harvested") / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS))
    return ledger(spark, data_dir).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("error").alias("n_errors"), F.count_distinct("doi").alias("n_dois")
    )


_LEDGER_FIELDS = ("s3_path", "last_harvested", "url", "code", "elapsed", "resolved_url", "content_type", "is_soft_block", "error")


def harvest_latest_per_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent ledger attempt per DOI, with the number of attempts."""
    rows = ledger(spark, data_dir).filter(F.col("doi").isNotNull())
    order = F.struct("last_harvested", F.xxhash64(*_LEDGER_FIELDS).alias("tie"))
    grouped = rows.groupBy("doi").agg(
        F.max_by(F.struct(*_LEDGER_FIELDS), order).alias("r"), F.count(F.lit(1)).alias("n_attempts")
    )
    return grouped.select("doi", *[F.col("r")[c].alias(c) for c in _LEDGER_FIELDS], "n_attempts")


def harvest_retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOIs whose latest attempt (any row at the latest time) failed."""
    rows = ledger(spark, data_dir).filter(F.col("doi").isNotNull())
    grouped = rows.groupBy("doi").agg(
        F.max(F.struct("last_harvested", F.col("error").isNotNull().alias("failed"))).alias("last"),
        F.count(F.lit(1)).alias("n_attempts"),
    )
    return grouped.filter(F.col("last.failed")).select("doi", F.col("last.last_harvested").alias("last_attempt"), "n_attempts")


def retry_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref DOIs an opt-in retry run would fetch: never tried, or last attempt failed."""
    return pending_keys(current_dois(spark, data_dir), ledger(spark, data_dir), "doi", retry_failed=True)


def harvest_soft_block_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-block rate per resolved landing-page host."""
    rows = ledger(spark, data_dir).filter(F.col("resolved_url").contains("://"))
    grouped = rows.groupBy(url_host(F.col("resolved_url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce("is_soft_block", F.lit(False))).alias("n_soft_blocked")
    )
    return grouped.withColumn("soft_block_rate", F.col("n_soft_blocked") / F.col("n_rows"))


def harvest_response_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring in raw fetch result maps: maps holding each, and those with a value."""
    entries = load(spark, data_dir, "harvest_responses").select(F.explode("result").alias("map_key", "value"))
    return entries.groupBy("map_key").agg(F.count(F.lit(1)).alias("n_maps"), F.count("value").alias("n_values"))


def harvest_elapsed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 fetch latency per content type (rank error under 0.01%)."""
    rows = ledger(spark, data_dir).filter(F.col("elapsed").isNotNull())
    q = F.percentile_approx(F.col("elapsed").cast("double"), [0.5, 0.9, 0.99], 10_000)
    grouped = rows.groupBy("content_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return grouped.select("content_type", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def run_pending_harvest(
    spark: SparkSession, works: DataFrame, done: DataFrame, make_fetcher: FetcherFactory, limit: int | None = RUN_LIMIT,
    deadline: float | None = None, target: str | None = None,
) -> DataFrame:
    """Fetch the pending keys of ``works`` once and return the ledger rows this run appended.

    ``target`` is the ledger's folder, by default a new one; ``deadline`` ends fetches that take longer.
    """
    run_dir = harvest_pending(works, done, make_fetcher, target or new_workspace(spark, "harvest_ledger"), limit=limit, deadline=deadline)
    return spark.read.parquet(run_dir)


def run_retry_harvest(spark: SparkSession, failed: DataFrame, make_fetcher: FetcherFactory, target: str | None = None) -> DataFrame:
    """Fetch DOIs whose latest attempt failed once more; returns the ledger rows this run appended.

    ``failed`` has one row per DOI with ``last_attempt``; further columns reach the fetcher. Each row
    is dated after every earlier attempt, failures too, so the outcome is the DOI's latest state.
    The rows are written once, as a new run folder of the ledger at ``target``.
    """
    todo = materialize(failed)
    tasks = max(1, -(-todo.count() // DEFAULT_BATCH_SIZE))
    fetched = result_to_ledger(enrich_batches(todo, "doi", make_fetcher, partitions=min(tasks, DEFAULT_PARTITIONS)))
    tried = F.greatest(F.current_timestamp(), F.col("last_attempt") + F.expr("INTERVAL 1 MICROSECOND"))
    rows = fetched.join(todo.select("doi", "last_attempt"), "doi").withColumn("last_harvested", tried).select(*fetched.columns)
    run = f"{target or new_workspace(spark, 'harvest_ledger')}/run={uuid.uuid4().hex}"
    rows.write.parquet(run)
    return spark.read.parquet(run)


# Fewest tasks of the per-row fetch, and rows per task beyond that.
MIN_FETCH_TASKS = 30
ROWS_PER_FETCH_TASK = 50_000


def harvest_content(spark: SparkSession, works: DataFrame, make_fetcher: FetcherFactory) -> DataFrame:
    """Fetch every row of ``works`` once over many tasks and expand the result map into columns.

    The work list is written first (a lost executor then re-fetches only its own rows) and sized:
    at least 30 tasks, more as the list grows. The table is written once; a failed fetch leaves
    every result column NULL.
    """
    target = new_workspace(spark, "harvested_content")
    works.write.mode("overwrite").parquet(f"{target}/_work")
    todo = spark.read.parquet(f"{target}/_work")
    tasks = max(MIN_FETCH_TASKS, -(-todo.count() // ROWS_PER_FETCH_TASK))
    fetched = enrich_rows(todo, "doi", make_fetcher, partitions=tasks)
    expanded = map_to_columns(fetched.select(F.col("doi").alias("DOI"), "result"), "result", HARVEST_RESULT_KEYS)
    expanded.write.mode("overwrite").parquet(f"{target}/content")
    return spark.read.parquet(f"{target}/content")



# SQL statements of the results above (checked against the Spark plans in tests).

PENDING_DOIS_SQL = f"""
WITH cur AS ({_CUR})
SELECT doi FROM cur WHERE doi NOT IN (SELECT doi FROM harvest_ledger WHERE doi IS NOT NULL)
"""

HARVEST_WORK_LIST_SQL = f"""
WITH cur AS ({_CUR}),
p AS (SELECT doi FROM cur WHERE doi NOT IN (SELECT doi FROM harvest_ledger WHERE doi IS NOT NULL))
SELECT doi, CAST(row_number() OVER (ORDER BY doi) AS INTEGER) AS rank FROM p ORDER BY doi LIMIT 100
"""

HARVESTED_DOIS_SQL = """
SELECT substr(url, 17) AS doi, count(*) AS n_rows FROM harvest_ledger
WHERE starts_with(url, 'https://doi.org/') GROUP BY 1
"""

HARVEST_STATS_SQL = """
SELECT count(*) AS processed, count(error) AS errors,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(error) / count(*) END AS error_pct,
       arg_max(error, last_harvested) FILTER (WHERE error IS NOT NULL) AS last_error,
       min(last_harvested) AS first_harvested, max(last_harvested) AS last_harvested,
       CASE WHEN max(last_harvested) = min(last_harvested) THEN NULL
            ELSE count(*) / ((epoch_us(max(last_harvested)) - epoch_us(min(last_harvested))) / 3600000000.0) END AS dois_per_hour
FROM harvest_ledger
"""

HARVEST_HOURLY_THROUGHPUT_SQL = """
SELECT date_trunc('hour', last_harvested) AS hour, count(*) AS n_rows, count(error) AS n_errors,
       count(DISTINCT doi) AS n_dois
FROM harvest_ledger GROUP BY 1
"""

HARVEST_RETRY_CANDIDATES_SQL = """
WITH last AS (SELECT doi, max(last_harvested) AS t, count(*) AS n FROM harvest_ledger WHERE doi IS NOT NULL GROUP BY doi)
SELECT l.doi, l.t AS last_attempt, l.n AS n_attempts FROM last l
WHERE EXISTS (SELECT 1 FROM harvest_ledger h WHERE h.doi = l.doi AND h.last_harvested = l.t AND h.error IS NOT NULL)
"""

HARVEST_SOFT_BLOCK_BY_HOST_SQL = """
SELECT lower(regexp_extract(resolved_url, '^.*?://([^/:]*)', 1)) AS host, count(*) AS n_rows,
       count(*) FILTER (WHERE is_soft_block) AS n_soft_blocked,
       count(*) FILTER (WHERE is_soft_block) / count(*) AS soft_block_rate
FROM harvest_ledger WHERE contains(resolved_url, '://') GROUP BY 1
"""

HARVEST_RESPONSE_KEY_INVENTORY_SQL = """
WITH e AS (SELECT unnest(map_keys(result)) AS k, unnest(map_values(result)) AS v FROM harvest_responses WHERE result IS NOT NULL)
SELECT k AS map_key, count(*) AS n_maps, count(v) AS n_values FROM e GROUP BY 1
"""

HARVEST_ELAPSED_PERCENTILES_SQL = """
WITH g AS (SELECT content_type, count(*) AS n, list_sort(list(CAST(elapsed AS DOUBLE))) AS v
           FROM harvest_ledger WHERE elapsed IS NOT NULL GROUP BY content_type)
SELECT content_type, n, v[CAST(ceil(0.5 * n) AS BIGINT)] AS p50, v[CAST(ceil(0.9 * n) AS BIGINT)] AS p90,
       v[CAST(ceil(0.99 * n) AS BIGINT)] AS p99
FROM g
"""


def harvest_coverage_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Crossref publisher: current DOIs, DOIs ever attempted, and DOIs whose latest attempt succeeded.

    Shows where the next harvest runs should go. The ledger is reduced to one latest state per
    DOI before it meets the works, so a DOI fetched many times weighs once.
    """
    works = crossref_works(load(spark, data_dir, "crossref_items"), ("doi", "publisher"))
    rows = ledger(spark, data_dir).filter(F.col("doi").isNotNull())
    latest = rows.groupBy("doi").agg(
        F.max(F.struct("last_harvested", F.col("error").isNull().alias("ok"))).alias("last")
    ).select("doi", F.lit(True).alias("attempted"), F.col("last.ok").alias("ok"))
    joined = works.join(latest, on="doi", how="left")
    return joined.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_works"),
        F.count_if(F.coalesce("attempted", F.lit(False))).alias("n_attempted"),
        F.count_if(F.coalesce("ok", F.lit(False))).alias("n_harvested"),
    )


HARVEST_COVERAGE_BY_PUBLISHER_SQL = f"""
WITH cur AS ({_CUR}),
last AS (SELECT doi, max(last_harvested) AS t FROM harvest_ledger WHERE doi IS NOT NULL GROUP BY doi),
state AS (SELECT l.doi, bool_or(h.error IS NULL) AS ok FROM last l JOIN harvest_ledger h ON h.doi = l.doi AND h.last_harvested = l.t GROUP BY l.doi)
SELECT publisher, count(*) AS n_works, count(s.doi) AS n_attempted, count(*) FILTER (WHERE s.ok) AS n_harvested
FROM cur LEFT JOIN state s USING (doi) GROUP BY publisher
"""

HARVEST_LATEST_PER_DOI_SQL = """
SELECT doi, s3_path, last_harvested, url, code, elapsed, resolved_url, content_type, is_soft_block, error, n_attempts FROM (
  SELECT *, count(*) OVER (PARTITION BY doi) AS n_attempts,
         row_number() OVER (PARTITION BY doi ORDER BY last_harvested DESC) AS _rank
  FROM harvest_ledger WHERE doi IS NOT NULL)
WHERE _rank = 1
"""
