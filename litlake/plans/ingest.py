"""The ingest jobs: streaming feeds to current tables, and the batch DOAJ job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.plans.current import load
from litlake.plans.feeds import flatten_doaj
from litlake.sources.readers import landed_table_stream
from litlake.sources.sinks import overwrite_table
from litlake.sources.storage import list_dirs, new_workspace
from litlake.streaming.feeds import CROSSREF, PUBMED, REPOSITORY, FeedSpec, read_current, run_feed
from litlake.streaming.monitoring import run_daily_counts

FEED_TABLES = {"crossref": "crossref_items", "pubmed": "pubmed_articles", "repository": "oai_records"}


def _feed_job(spark: SparkSession, data_dir: str, spec: FeedSpec, root: str | None) -> DataFrame:
    """Bring the feed's tables under ``root`` up to date; a new folder by default.

    With a lasting ``root`` a later call resumes and reads only what has arrived since.
    """
    source = landed_table_stream(spark, data_dir, FEED_TABLES[spec.name], spec.landed_schema)
    layout = run_feed(spark, spec, source, root or new_workspace(spark, f"{spec.name}_feed"))
    current = read_current(spark, layout, spec)
    if current is None:  # nothing has ever arrived
        columns = spec.flatten()
        return spark.createDataFrame([], spec.landed_schema).select(*[columns[c].alias(c) for c in spec.columns])
    return current


def crossref_works_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream landed Crossref items into the current crossref_works table (latest per DOI)."""
    return _feed_job(spark, data_dir, CROSSREF, root)


def pubmed_works_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream landed PubMed articles into the current pubmed_works table (latest per PMID)."""
    return _feed_job(spark, data_dir, PUBMED, root)


def repository_works_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream landed OAI-PMH records into the current repository_works table."""
    return _feed_job(spark, data_dir, REPOSITORY, root)


def crossref_version_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The Crossref version log: each (DOI, indexed time) pair once, kept across runs."""
    source = landed_table_stream(spark, data_dir, FEED_TABLES["crossref"], CROSSREF.landed_schema)
    layout = run_feed(spark, CROSSREF, source, root or new_workspace(spark, "crossref_feed"), current=False)
    if not list_dirs(spark, layout.version_log):
        return spark.createDataFrame([], CROSSREF.landed_schema).drop("landed_at")
    return spark.read.parquet(layout.version_log)


def doaj_articles_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flatten every DOAJ record into doaj_articles, replacing the table."""
    target = root or new_workspace(spark, "doaj_articles")
    overwrite_table(flatten_doaj(load(spark, data_dir, "doaj_records")), target)
    return spark.read.parquet(target)


def landing_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming landed-row counts per feed and UTC arrival day."""
    sources = {
        feed: landed_table_stream(spark, data_dir, table, spec.landed_schema)
        for (feed, table), spec in zip(FEED_TABLES.items(), (CROSSREF, PUBMED, REPOSITORY))
    }
    table = run_daily_counts(spark, sources, new_workspace(spark, "landing_counts"))
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "feed string, day date, n_rows bigint, n_null_key bigint")
    return result.select("feed", "day", "n_rows", "n_null_key").withColumn("n_rows", F.col("n_rows").cast("bigint"))


# SQL statements of the results above (checked against the Spark plans in tests).
LANDING_DAILY_COUNTS_SQL = """
SELECT 'crossref' AS feed, CAST(landed_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE doi IS NULL) AS n_null_key
FROM crossref_items GROUP BY ALL
UNION ALL
SELECT 'pubmed', CAST(landed_at AS DATE), count(*), count(*) FILTER (WHERE MedlineCitation.PMID._VALUE IS NULL)
FROM pubmed_articles GROUP BY ALL
UNION ALL
SELECT 'repository', CAST(landed_at AS DATE), count(*), count(*) FILTER (WHERE header.identifier IS NULL)
FROM oai_records GROUP BY ALL
"""

DOAJ_ARTICLES_JOB_SQL = """
SELECT header.identifier AS article_id, header.datestamp AS datestamp, header.setSpec AS categories,
       metadata."oai_dc:dc"."dc:title" AS title, metadata."oai_dc:dc"."dc:identifier" AS identifiers,
       metadata."oai_dc:dc"."dc:date" AS publication_date, metadata."oai_dc:dc"."dc:relation" AS related_links,
       metadata."oai_dc:dc"."dc:description" AS description, metadata."oai_dc:dc"."dc:creator" AS authors,
       metadata."oai_dc:dc"."dc:publisher" AS publisher, metadata."oai_dc:dc"."dc:type" AS type,
       metadata."oai_dc:dc"."dc:subject" AS subjects, metadata."oai_dc:dc"."dc:language" AS languages,
       metadata."oai_dc:dc"."dc:source" AS source
FROM doaj_records
"""
