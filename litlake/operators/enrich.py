"""Enriching keys through an external lookup (landing-page fetches) and tracking what is done.

A *fetcher factory* is any picklable callable returning a fetcher; a fetcher is a callable taking
one input row as a dict and returning a ``{str: str | None}`` result map (or None for "no
result"). Fetchers run on executors inside ``mapInArrow``: one client per partition for per-row
enrichment, one per batch with a bounded thread pool for concurrent enrichment. A failing key is
recorded as an error row and never fails its batch.

Fetching is at-least-once: a retried task fetches its keys again, so jobs write each result
once, in a single write, and nothing else re-triggers the fetch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from litlake.functions.identifiers import doi_from_url
from litlake.operators.deadline import DeadlineFetchers
from litlake.operators.relational import first_keys

Fetcher = Callable[[dict], "Mapping[str, str | None] | None"]
FetcherFactory = Callable[[], Fetcher]

RESULT_MAP = MapType(StringType(), StringType())
_ARROW_MAP = pa.map_(pa.string(), pa.string())

# Batch size and task spread of the distributed harvest.
DEFAULT_BATCH_SIZE = 30
DEFAULT_PARTITIONS = 180
# Seconds that a fetch may take.
DEFAULT_DEADLINE = 60.0


def harvested_dois(ledger: DataFrame) -> DataFrame:
    """DOIs recovered from ledger URLs 'https://doi.org/DOI', with the ledger rows giving each."""
    recovered = ledger.select(doi_from_url(F.col("url")).alias("doi")).filter(F.col("doi").isNotNull())
    return recovered.groupBy("doi").agg(F.count(F.lit(1)).alias("n_rows"))


def failed_last(ledger: DataFrame, key: str = "doi") -> DataFrame:
    """Keys whose latest attempt failed (any row at their greatest ``last_harvested`` has an error)."""
    last = ledger.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct("last_harvested", F.col("error").isNotNull().alias("failed"))).alias("last")
    )
    return last.filter(F.col("last.failed")).select(key)


def pending_keys(works: DataFrame, ledger: DataFrame, key: str = "doi", retry_failed: bool = False) -> DataFrame:
    """Rows of ``works`` whose key has no ledger row of exactly equal key.

    A recorded failure counts as done, unless ``retry_failed``: then keys whose latest attempt
    failed are pending again.
    """
    done = ledger.select(key).filter(F.col(key).isNotNull())
    if retry_failed:
        done = done.join(failed_last(ledger, key), on=key, how="left_anti")
    return works.join(done, on=key, how="left_anti")


def batch_keys(df: DataFrame, key: str, size: int = DEFAULT_BATCH_SIZE, buckets: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Number rows into batches of at most ``size`` keys: adds ``batch_id``.

    Keys are hashed into ``buckets`` and numbered in key order within their bucket, so batch ids
    depend only on the keys, never on partitioning, and every bucket is numbered in its own task.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    ranked = df.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(key)))
    )
    batch = F.col("_bucket") * F.lit(1 << 32) + F.floor((F.col("_n") - 1) / F.lit(size))
    return ranked.withColumn("batch_id", batch.cast("bigint")).drop("_bucket", "_n")


def key_batches(df: DataFrame, key: str, size: int = DEFAULT_BATCH_SIZE, buckets: int = DEFAULT_PARTITIONS) -> DataFrame:
    """One row per batch: (batch_id, keys in key order). Each list holds at most ``size`` keys."""
    numbered = batch_keys(df.select(key), key, size, buckets)
    return numbered.groupBy("batch_id").agg(F.array_sort(F.collect_list(key)).alias(f"{key}s"))


def _fetch_one(fetch: Fetcher, row: dict) -> tuple[dict | None, str | None]:
    try:
        result = fetch(row)
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    if result is None:
        return None, "fetch returned no result"
    return {str(k): (None if v is None else str(v)) for k, v in result.items()}, None


def _output_schema(key_field: StructField) -> StructType:
    return StructType([key_field, StructField("result", RESULT_MAP), StructField("error", StringType())])


def _arrow_out(key: str, key_type: pa.DataType, keys: list, results: list, errors: list) -> pa.RecordBatch:
    maps = [None if r is None else list(r.items()) for r in results]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, type=key_type), pa.array(maps, type=_ARROW_MAP), pa.array(errors, type=pa.string())],
        names=[key, "result", "error"],
    )


class _Rows(Sequence):
    """The rows of an Arrow batch, each made into a dict only when it is asked for."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch

    def __len__(self) -> int:
        return self.batch.num_rows

    def __getitem__(self, number: int) -> dict:
        return self.batch.slice(number, 1).to_pylist()[0]


def enrich_rows(df: DataFrame, key: str, make_fetcher: FetcherFactory, partitions: int = 30) -> DataFrame:
    """One lookup per row, spread over ``partitions`` tasks with one client per task.

    Output: (key, result map, error); an exception or an empty answer gives a NULL result and
    the error text.
    """
    out_schema = _output_schema(df.schema[key])
    key_type = to_arrow_type(df.schema[key].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = make_fetcher()
        for batch in batches:
            rows = batch.to_pylist()
            done = [_fetch_one(fetch, r) for r in rows]
            yield _arrow_out(key, key_type, [r[key] for r in rows], [d[0] for d in done], [d[1] for d in done])

    return df.repartition(partitions).mapInArrow(run, out_schema)


def enrich_batches(
    df: DataFrame,
    key: str,
    make_fetcher: FetcherFactory,
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int = DEFAULT_PARTITIONS,
    concurrency: int = DEFAULT_BATCH_SIZE,
    deadline: float | None = None,
) -> DataFrame:
    """Concurrent lookups: keys packed into batches, one client per batch, one thread per key.

    Batches are spread over ``partitions`` tasks; within a batch at most ``concurrency`` lookups
    run at once. With a ``deadline`` (in seconds, from the start of each lookup) every client has a
    process of its own instead, and a lookup that does not answer in time is ended and gives an
    error that starts with 'Timeout'; without one, timeouts belong inside the fetcher.
    Output: (key, result map, error), one row per input row.
    """
    out_schema = _output_schema(df.schema[key])
    key_type = to_arrow_type(df.schema[key].dataType)
    numbered = batch_keys(df, key, batch_size, partitions)
    spread = numbered.repartition(partitions, "batch_id").sortWithinPartitions("batch_id")

    def make_client() -> Callable[[dict], tuple]:
        fetch = make_fetcher()
        return lambda row: _fetch_one(fetch, row)

    def run_in_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with DeadlineFetchers(make_client, concurrency, deadline) as fetchers:
            for batch in batches:
                done = fetchers.fetch(_Rows(batch))
                yield _arrow_out(key, key_type, batch.column(key).to_pylist(), [d[0] for d in done], [d[1] for d in done])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, list[dict]] = {}
        order: list[int] = []
        for batch in batches:
            for row in batch.to_pylist():
                bid = row.pop("batch_id")
                if bid not in pending:
                    pending[bid] = []
                    order.append(bid)
                pending[bid].append(row)
            while len(order) > 1:
                yield _run_batch(pending.pop(order.pop(0)))
        while order:
            yield _run_batch(pending.pop(order.pop(0)))

    def _run_batch(rows: list[dict]) -> pa.RecordBatch:
        fetch = make_fetcher()
        with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(rows)))) as pool:
            done = list(pool.map(lambda r: _fetch_one(fetch, r), rows))
        return _arrow_out(key, key_type, [r[key] for r in rows], [d[0] for d in done], [d[1] for d in done])

    return spread.mapInArrow(run if deadline is None else run_in_time, out_schema)


def result_to_ledger(fetched: DataFrame, key: str = "doi") -> DataFrame:
    """Fetch outcomes as ledger rows: text fields kept, typed fields cast (NULL when not castable).

    A failed fetch keeps only the key and a non-NULL error text.
    """
    m = F.col("result")
    ok = m.isNotNull()

    def text(name: str):
        return F.when(ok, F.try_element_at(m, F.lit(name)))

    stamp = text("last_harvested")
    zoned = F.when(stamp.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), stamp).otherwise(F.concat(stamp, F.lit("Z")))
    return fetched.select(
        F.col(key),
        text("s3_path").alias("s3_path"),
        zoned.try_cast("timestamp").alias("last_harvested"),
        text("url").alias("url"),
        text("code").try_cast("int").alias("code"),
        text("elapsed").try_cast("float").alias("elapsed"),
        text("resolved_url").alias("resolved_url"),
        text("content_type").alias("content_type"),
        text("is_soft_block").try_cast("boolean").alias("is_soft_block"),
        F.when(ok, text("error")).otherwise(F.coalesce(F.col("error"), F.lit("fetch failed"))).alias("error"),
    )


def map_to_columns(df: DataFrame, col: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Replace a map column with one column per key.

    With ``keys`` the columns are exactly those (missing keys give NULL, other keys are
    dropped). Without, the keys are the sorted union over all non-NULL maps, found by a
    distributed distinct; only that key list reaches the driver.
    """
    if keys is None:
        found = df.select(F.explode(F.map_keys(F.col(col))).alias("k")).distinct().orderBy("k")
        keys = [r.k for r in found.collect()]
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.try_element_at(F.col(col), F.lit(k)).alias(k) for k in keys])


def explode_result_map(df: DataFrame, col: str, key_name: str = "key") -> DataFrame:
    """One row per entry of a key-to-struct map, the struct flattened; a NULL struct gives NULLs."""
    others = [c for c in df.columns if c != col]
    exploded = df.select(*others, F.explode(F.col(col)).alias(key_name, "_v"))
    return exploded.select(*others, key_name, "_v.*")


def harvest_stats(ledger: DataFrame) -> DataFrame:
    """One row summarising the ledger: processed, errors, error rate, last error, throughput."""
    failed = F.col("error").isNotNull()
    span_hours = (F.unix_micros(F.max("last_harvested")) - F.unix_micros(F.min("last_harvested"))) / F.lit(3_600_000_000.0)
    return ledger.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count("error").alias("errors"),
        F.try_divide(F.count("error") * F.lit(100.0), F.count(F.lit(1))).alias("error_pct"),
        F.max_by(F.when(failed, F.col("error")), F.when(failed, F.col("last_harvested"))).alias("last_error"),
        F.min("last_harvested").alias("first_harvested"),
        F.max("last_harvested").alias("last_harvested"),
        F.try_divide(F.count(F.lit(1)).cast("double"), span_hours).alias("dois_per_hour"),
    )


def harvest_pending(
    works: DataFrame,
    ledger: DataFrame,
    make_fetcher: FetcherFactory,
    target: str,
    limit: int | None = 100_000,
    key: str = "doi",
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int = DEFAULT_PARTITIONS,
    concurrency: int = DEFAULT_BATCH_SIZE,
    retry_failed: bool = False,
    deadline: float | None = None,
) -> str:
    """The incremental harvest: pending keys, first ``limit`` in key order (None: all), fetch, one append.

    ``works`` holds one row per key (extra columns reach the fetcher). The run's work list is
    written first, so the fetch stage reads a stored table (a lost executor re-fetches only its
    own batches, never recomputes the joins) and the task fan-out is sized from the list: at most
    ``partitions`` tasks, never more than there are full batches. Results are written once as a
    new run folder under ``target`` (the ledger's append location), whose path is returned. A
    rerun with the appended rows in ``ledger`` fetches only what is left.
    """
    import uuid

    spark = works.sparkSession
    run_id = uuid.uuid4().hex
    work_dir = f"{target.rstrip('/')}/_work/run={run_id}"
    pending = pending_keys(works, ledger, key, retry_failed)
    (pending if limit is None else first_keys(pending, key, limit)).write.mode("overwrite").parquet(work_dir)
    todo = spark.read.parquet(work_dir)
    n = todo.count()
    tasks = max(1, min(partitions, -(-n // batch_size)))
    fetched = enrich_batches(todo, key, make_fetcher, batch_size, tasks, concurrency, deadline)
    run_dir = f"{target.rstrip('/')}/run={run_id}"
    result_to_ledger(fetched, key).write.mode("overwrite").parquet(run_dir)
    return run_dir

