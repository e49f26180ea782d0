"""Loading the landed tables and building the current (latest-version) work tables in batch.

The batch current tables equal what the streaming ingest jobs store (their reduction is the same
``latest_by_key``), so reports can derive them straight from the landed rows without a round trip
through storage. Callers name the columns they need; Catalyst then prunes the rest down to the
Parquet scan, including nested fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from litlake.operators.incremental import latest_by_key
from litlake.operators.relational import expect_or_drop
from litlake.plans.feeds import (
    CROSSREF_WORK_COLUMNS,
    PUBMED_WORK_COLUMNS,
    REPOSITORY_WORK_COLUMNS,
    crossref_work_columns,
    pubmed_work_columns,
    repository_work_columns,
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _current(
    landed: DataFrame,
    exprs: dict,
    key: str,
    version: str,
    columns: Sequence[str],
    extra: dict | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    exprs = {**exprs, **(extra or {})}
    columns = list(columns) + [c for c in (extra or {}) if c not in columns]
    wanted = [c for c in columns if c != key]
    # The key rule is applied to the landed rows, before the projection, so it reaches the scan.
    valid = expect_or_drop(landed, {f"valid_{key}": exprs[key].isNotNull()}, observation)
    flat = valid.select(
        exprs[key].alias(key),
        *[exprs[c].alias(c) for c in wanted],
        exprs[version].alias("_version"),
        F.col("landed_at").alias("_landed_at"),
    )
    latest = latest_by_key(flat, [key], ["_version", "_landed_at"], payload=wanted)
    return latest.select(*columns) if key in columns else latest.select(key, *wanted)


def crossref_works(
    items: DataFrame, columns: Sequence[str] = CROSSREF_WORK_COLUMNS, extra: dict | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """One row per exact DOI: the item with the greatest indexed time (NULL lowest).

    Ties on the indexed time go to the latest landed row, then to a payload hash. ``extra`` maps
    further output names to expressions over the landed item (raw fields the table drops). Rows
    with a NULL DOI are dropped; pass an ``observation`` to count them (``failed_valid_doi``).
    """
    return _current(items, crossref_work_columns(), "doi", "indexed_date", columns, extra, observation)


def pubmed_works(articles: DataFrame, columns: Sequence[str] = PUBMED_WORK_COLUMNS, extra: dict | None = None) -> DataFrame:
    """One row per PMID: the article with the greatest revision date (NULL lowest)."""
    return _current(articles, pubmed_work_columns(), "pmid", "updated_date", columns, extra)


def repository_works(records: DataFrame, columns: Sequence[str] = REPOSITORY_WORK_COLUMNS, extra: dict | None = None) -> DataFrame:
    """One row per OAI identifier: the record with the greatest datestamp (NULL lowest)."""
    return _current(records, repository_work_columns(), "identifier", "updated_date", columns, extra)


def winning_rows(landed: DataFrame, exprs: dict, key: str, version: str) -> DataFrame:
    """The whole landed rows that win in a current table, with ``key`` added.

    For reports that need raw fields the work table does not keep.
    """
    raw = [c for c in landed.columns if c != "landed_at"]
    flat = landed.select(
        exprs[key].alias("_key"), *raw, exprs[version].alias("_version"), F.col("landed_at").alias("_landed_at")
    ).filter(F.col("_key").isNotNull())
    latest = latest_by_key(flat, ["_key"], ["_version", "_landed_at"], payload=raw)
    return latest.withColumnRenamed("_key", key)


# SQL statements of the current tables over the landed tables, for checking the Spark plans with
# another engine. Ties on the version go to the latest landed row; remaining ties are unordered.
CURRENT_CROSSREF_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY doi ORDER BY indexed.date_time DESC NULLS LAST, landed_at DESC) AS _rank
  FROM crossref_items WHERE doi IS NOT NULL)
WHERE _rank = 1
"""

CURRENT_PUBMED_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, MedlineCitation.PMID._VALUE AS pmid,
    row_number() OVER (
      PARTITION BY MedlineCitation.PMID._VALUE
      ORDER BY try_cast(concat_ws('-', MedlineCitation.DateRevised.Year, MedlineCitation.DateRevised.Month,
                                  MedlineCitation.DateRevised.Day) AS DATE) DESC NULLS LAST,
               landed_at DESC) AS _rank
  FROM pubmed_articles WHERE MedlineCitation.PMID._VALUE IS NOT NULL)
WHERE _rank = 1
"""

# Repository records: datestamp read by the OAI rule, the latest per identifier.
CURRENT_REPOSITORY_SQL = r"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *,
    header.identifier AS identifier,
    CASE WHEN regexp_full_match(header.datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(header.datestamp || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(header.datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
           THEN try_strptime(replace(replace(header.datestamp, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S')
    END AS updated_date,
    lower(CASE WHEN starts_with(header.identifier, 'oai:') THEN split_part(header.identifier, ':', 2)
               ELSE split_part(header.identifier, ':', 1) END) AS repository,
    substr(lower(regexp_replace(
      list_filter(metadata.dc.identifier, lambda x: regexp_matches(x, '^(?i)(doi:|https://doi\.org/)'))[1],
      '^(?i)(doi:|https://doi\.org/)', '')), 1, 1000) AS doi,
    row_number() OVER (PARTITION BY header.identifier ORDER BY updated_date DESC NULLS LAST, landed_at DESC) AS _rank
  FROM oai_records WHERE header.identifier IS NOT NULL)
WHERE _rank = 1
"""
