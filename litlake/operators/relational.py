"""General relational building blocks: expectations, top-one per key, capped work lists, unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from litlake.sources.storage import materialize


def expect_or_drop(
    df: DataFrame, rules: Mapping[str, Column], observation: Observation | None = None
) -> DataFrame:
    """Keep rows passing every named rule; count the failures of each rule on the side.

    Failures are counted with ``observe`` in the same pass that filters, so measuring costs no
    extra job. A rule whose predicate is NULL counts as failed. Read the counts from
    ``observation.get`` (keys ``failed_<rule>``) after an action has run.
    """
    passed = {name: F.coalesce(pred, F.lit(False)) for name, pred in rules.items()}
    if observation is not None:
        df = df.observe(
            observation,
            *[F.count_if(~ok).alias(f"failed_{name}") for name, ok in passed.items()],
        )
    return df.filter(reduce(lambda a, b: a & b, passed.values()))


def rule_failure_counts(df: DataFrame, rules: Mapping[str, Column], group: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per rule with the number of rows breaking it (zero counts included).

    All rules are counted in a single aggregation pass; NULL predicates count as broken.
    """
    aggs = [F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    out = counted.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_rows)")
    for name, value in (group or {}).items():
        out = out.withColumn(name, value)
    return out


def best_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Top one row per key under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial group limit before the
    shuffle, which also bounds hot keys map-side.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def limit_work(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order``: a deterministic cap on one run's work list."""
    return df.orderBy(*order).limit(n)


def first_keys(df: DataFrame, key: str, n: int, small: int = 10_000, ranges: int | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (distinct keys), exactly, for any ``n``.

    Small caps use Spark's top-k (each task keeps its best ``n``, one task merges them). Large
    caps would make that merge hold tasks x ``n`` rows, so instead the keys are range-partitioned,
    each range is counted (one number per range reaches the driver), whole ranges below the
    boundary are kept as they are and only the boundary range is sorted and cut.
    """
    if n <= small:
        return limit_work(df, n, [F.col(key)])
    spark = df.sparkSession
    parts = ranges or max(1, spark.sparkContext.defaultParallelism * 4)
    ranged = df.repartitionByRange(parts, F.col(key)).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged)
    counts = sorted((r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    taken, boundary, rest = 0, None, 0
    for rng, cnt in counts:
        if taken + cnt >= n:
            boundary, rest = rng, n - taken
            break
        taken += cnt
    if boundary is None:
        return ranged.drop("_range")
    below = ranged.filter(F.col("_range") < boundary)
    edge = limit_work(ranged.filter(F.col("_range") == boundary), rest, [F.col(key)])
    return below.unionByName(edge).drop("_range")


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` distinct rows chosen uniformly without replacement, reproducibly.

    Every row gets a pseudo-random rank from a hash of its key and the seed, so the choice depends
    on the data and seed only, never on partitioning; the top-``n`` is a bounded sort.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(rank, F.col(key)).limit(n)


def union_matches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def stage_counts(stages: Mapping[str, DataFrame], label: str = "stage") -> DataFrame:
    """Row count of each named stage, as one (label, n) row per stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias(label), "n") for name, df in stages.items()]
    return union_matches(*parts)


#: Most words, of 64 bits each, in the broadcast marks of a list of keys.
MARK_WORDS = 1 << 20


def mark_listed(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with ``_listed``: false only for rows whose keys are surely not among those of ``listed``.

    Every listed key sets one bit of a table that is broadcast, whose size is bounded however long the
    list is. A long list lets more rows pass that are not on it, so callers compare those that pass.
    """
    place = F.xxhash64(*keys)
    word, bit = F.shiftrightunsigned(place, 6).bitwiseAND(F.lit(MARK_WORDS - 1)), place.bitwiseAND(F.lit(63)).cast("int")
    marks = listed.dropna(subset=list(keys)).select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = F.broadcast(marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    found = known & F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return df.withColumn("_word", word).join(marks, "_word", "left").select(*df.columns, found.alias("_listed"))


def rows_listed(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys are in ``listed``; rows that cannot be are dropped before the shuffle.

    ``listed`` is read twice, so it should be stored. The second step is an inner join with distinct
    keys because Spark would move a semi join in front of the first one.
    """
    may_be = mark_listed(df, listed, keys).filter("_listed")
    return may_be.join(listed.select(*keys).distinct(), list(keys)).select(*df.columns)


def rows_not_listed(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys are not in ``listed``; only those that may be in it are shuffled."""
    marked = mark_listed(df, listed, keys)
    found = listed.select(*keys).distinct().withColumn("_found", F.lit(True))
    others = marked.filter("_listed").join(found, list(keys), "left").filter(F.col("_found").isNull())
    return marked.filter("not _listed").select(*df.columns).unionByName(others.select(*df.columns))
