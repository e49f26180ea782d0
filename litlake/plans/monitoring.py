"""Feed monitoring and data-quality reports: versions, duplicates, coverage, validation rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.functions.dates import date_from_parts, datestamp_timestamp
from litlake.functions.identifiers import doaj_doi, doi_key
from litlake.functions.nested import first_element
from litlake.plans.current import CURRENT_CROSSREF_SQL, CURRENT_PUBMED_SQL, CURRENT_REPOSITORY_SQL, crossref_works, load, pubmed_works, repository_works
from litlake.plans.feeds import pubmed_pmid, pubmed_updated_date

# Landing time up to which the Crossref table is reconstructed by ``crossref_works_as_of``.
AS_OF_CUTOFF = "2024-01-01T00:00:00Z"

_WHITESPACE_ENDS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only ASCII spaces)."""
    return F.regexp_replace(col, _WHITESPACE_ENDS, "")


def feed_keys() -> dict[str, tuple[Column, Column]]:
    """Key and version expression of each streaming feed, over its landed rows."""
    return {
        "crossref": (F.col("doi"), F.col("indexed.date_time")),
        "pubmed": (pubmed_pmid(), pubmed_updated_date()),
        "repository": (F.col("header.identifier"), datestamp_timestamp(F.col("header.datestamp"))),
    }


FEED_TABLES = {"crossref": "crossref_items", "pubmed": "pubmed_articles", "repository": "oai_records"}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def crossref_works_as_of(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The Crossref current state as of a landing time: latest version, its title, versions seen."""
    items = load(spark, data_dir, "crossref_items")
    landed = items.filter((F.col("landed_at") < F.lit(cutoff).cast("timestamp")) & F.col("doi").isNotNull())
    version = F.col("indexed.date_time")
    order = F.struct(version.alias("v"), F.col("landed_at").alias("t"), F.xxhash64("title").alias("h"))
    grouped = landed.groupBy("doi").agg(
        F.max(version).alias("indexed_date"),
        F.max_by(first_element(F.col("title")), order).alias("title"),
        F.count_distinct(version).alias("n_versions"),
    )
    return grouped.select("doi", "indexed_date", "title", "n_versions")


def earliest_newer_landing(rows: DataFrame) -> DataFrame:
    """Per (k, v): the earliest landing time among rows of the same key with a greater version.

    A suffix minimum over each key's versions, in two levels so a key with a huge number of
    versions is not sorted in one task: versions are grouped by calendar month (``v`` must be a
    date or timestamp), each month's minimum is carried down over the key's months (a window over
    at most one row per month), and within a month a window over that month's versions finishes
    the scan.
    """
    per_version = rows.groupBy("k", "v").agg(F.min("landed_at").alias("first_landed"))
    per_version = per_version.withColumn("m", F.date_trunc("month", F.col("v")))
    per_month = per_version.groupBy("k", "m").agg(F.min("first_landed").alias("month_first"))
    later_months = Window.partitionBy("k").orderBy(F.col("m").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_month.select("k", "m", F.min("month_first").over(later_months).alias("after_month"))
    later_in_month = Window.partitionBy("k", "m").orderBy(F.col("v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = per_version.select("k", "m", "v", F.min("first_landed").over(later_in_month).alias("after_in_month"))
    joined = within.join(carried, on=["k", "m"], how="inner")
    return joined.select("k", "v", F.least("after_in_month", "after_month").alias("newer_first_landed"))


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows landing after a newer version of the same key had already landed."""
    parts = []
    for feed, (key, version) in feed_keys().items():
        rows = load(spark, data_dir, FEED_TABLES[feed]).select(key.alias("k"), version.alias("v"), "landed_at")
        bounds = earliest_newer_landing(rows.filter(F.col("k").isNotNull() & F.col("v").isNotNull()))
        flagged = rows.join(bounds, on=["k", "v"], how="left")
        late = F.coalesce(F.col("landed_at") > F.col("newer_first_landed"), F.lit(False))
        parts.append(flagged.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")).select(
            F.lit(feed).alias("feed"), "n_rows", "n_late"
        ))
    return _union(parts)


def version_counts_per_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Crossref DOI: landed rows, distinct versions and the first and last version."""
    items = load(spark, data_dir, "crossref_items").filter(F.col("doi").isNotNull())
    version = F.col("indexed.date_time")
    return items.groupBy("doi").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min(version).alias("first_indexed"),
        F.max(version).alias("last_indexed"),
    )


def feed_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed at each stage: landed, version log, NULL keys dropped, current table."""
    parts = []
    for feed, (key, version) in feed_keys().items():
        if feed == "repository":
            version = F.col("header.datestamp")
        rows = load(spark, data_dir, FEED_TABLES[feed]).select(key.alias("k"), version.alias("v"))
        pairs = rows.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
        counts = pairs.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("landed"),
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("k").isNull()).alias("null_key_dropped"),
            F.count_distinct("k").alias("current"),
        )
        parts.append(counts.select(
            F.lit(feed).alias("feed"),
            F.expr("stack(4, 'landed', landed, 'versions', versions, 'null_key_dropped', null_key_dropped, 'current', current) as (stage, n)"),
        ))
    return _union(parts).select("feed", "stage", F.col("n").cast("bigint").alias("n"))


def duplicate_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, distinct rows ignoring arrival time, and repeats."""
    parts = []
    for feed, table in {**FEED_TABLES, "doaj": "doaj_records"}.items():
        rows = load(spark, data_dir, table)
        payload = rows.drop("landed_at")
        distinct = payload.groupBy(*payload.columns).agg(F.count(F.lit(1)).alias("copies"))
        counts = distinct.agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        parts.append(counts.select(
            F.lit(feed).alias("feed"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            "n_distinct",
            (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
        ))
    return _union(parts)


def abstract_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current works with a non-blank abstract, per feed."""
    crossref = crossref_works(load(spark, data_dir, "crossref_items"), ("doi", "abstract")).select("abstract")
    pubmed = pubmed_works(load(spark, data_dir, "pubmed_articles"), ("pmid", "abstract")).select("abstract")
    parts = []
    for source, df in (("crossref", crossref), ("pubmed", pubmed)):
        present = F.coalesce(strip_whitespace(F.col("abstract")) != F.lit(""), F.lit(False))
        parts.append(df.agg(F.count(F.lit(1)).alias("n_works"), F.count_if(present).alias("n_with_abstract")).select(
            F.lit(source).alias("source"), "n_works", "n_with_abstract",
            F.try_divide(F.col("n_with_abstract").cast("double"), F.col("n_works")).alias("share"),
        ))
    return _union(parts)


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared languages (trimmed, lower-cased) per feed."""
    crossref = crossref_works(load(spark, data_dir, "crossref_items"), ("doi", "language")).select(F.lit("crossref").alias("source"), "language")
    repo = repository_works(load(spark, data_dir, "oai_records"), ("identifier", "language")).select(F.lit("repository").alias("source"), "language")
    doaj = load(spark, data_dir, "doaj_records").select(
        F.lit("doaj").alias("source"), F.explode(F.col("metadata")["oai_dc:dc"]["dc:language"]).alias("language")
    )
    values = _union([crossref, repo, doaj])
    return values.groupBy("source", F.lower(strip_whitespace(F.col("language"))).alias("language")).agg(F.count(F.lit(1)).alias("n"))


def repository_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current repository works per repository, with DOI and date coverage."""
    works = repository_works(load(spark, data_dir, "oai_records"), ("identifier", "repository", "ids", "published_date"))
    return works.groupBy("repository").agg(
        F.count(F.lit(1)).alias("n_works"), F.count("ids.doi").alias("n_with_doi"), F.count("published_date").alias("n_with_date")
    )


def doaj_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct DOAJ articles per subject heading."""
    records = load(spark, data_dir, "doaj_records").filter(F.col("header.identifier").isNotNull())
    subjects = records.select(F.col("header.identifier").alias("id"), F.explode(F.col("metadata")["oai_dc:dc"]["dc:subject"]).alias("subject"))
    return subjects.groupBy("subject").agg(F.count_distinct("id").alias("n_articles"))


def pubmed_publication_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current PubMed works per listed publication type (value and UI)."""
    types = F.col("MedlineCitation.Article.PublicationTypeList.PublicationType")
    works = pubmed_works(load(spark, data_dir, "pubmed_articles"), ("pmid",), extra={"pub_types": types})
    rows = works.select("pmid", F.explode("pub_types").alias("t")).filter(F.col("t._VALUE").isNotNull())
    return rows.groupBy(F.col("t._VALUE").alias("publication_type"), F.col("t._UI").alias("ui")).agg(
        F.count_distinct("pmid").alias("n_works")
    )


def date_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dates missing or failing to parse under the feeds' rules, over the current rows."""
    pub = F.col("MedlineCitation.Article.Journal.JournalIssue.PubDate")
    revised = F.col("MedlineCitation.DateRevised")
    pubmed = pubmed_works(
        load(spark, data_dir, "pubmed_articles"), ("pmid", "publication_date", "updated_date"),
        extra={"raw_pub": pub, "raw_revised": revised},
    )
    repo = repository_works(
        load(spark, data_dir, "oai_records"), ("identifier", "published_date", "updated_date"),
        extra={"raw_dates": F.col("metadata.dc.date"), "raw_stamp": F.col("header.datestamp")},
    )

    def measure(df: DataFrame, feed: str, field: str, raw_null: Column) -> DataFrame:
        parsed_null = F.col(field).isNull()
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(raw_null).alias("n_raw_null"),
            F.count_if(~raw_null & parsed_null).alias("n_unparsed"),
        ).select(F.lit(feed).alias("feed"), F.lit(field).alias("field"), "n_rows", "n_raw_null", "n_unparsed")

    def parts_null(c: str) -> Column:
        return F.col(c).isNull() | F.col(c)["Year"].isNull()

    return _union([
        measure(pubmed, "pubmed", "publication_date", parts_null("raw_pub")),
        measure(pubmed, "pubmed", "updated_date", parts_null("raw_revised")),
        measure(repo, "repository", "published_date", F.coalesce(F.size("raw_dates") <= 0, F.lit(True))),
        measure(repo, "repository", "updated_date", F.col("raw_stamp").isNull()),
    ])


def _crossref_doi_keys(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    works = crossref_works(load(spark, data_dir, "crossref_items"), ("doi", *extra))
    return works.select(doi_key(F.col("doi")).alias("_doi_key"), F.col("doi").alias("crossref_doi"), *extra)


def repository_crossref_doi_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository works linked to Crossref works through the DOI in their identifiers."""
    repo = repository_works(load(spark, data_dir, "oai_records"), ("identifier", "repository", "ids"))
    repo = repo.filter(F.col("ids.doi").isNotNull()).select("identifier", "repository", F.col("ids.doi").alias("_doi_key"))
    joined = repo.join(_crossref_doi_keys(spark, data_dir), on="_doi_key", how="inner")
    return joined.select("identifier", "repository", F.col("crossref_doi").alias("doi"))


def doaj_latest(records: DataFrame) -> DataFrame:
    """One row per DOAJ identifier: the copy with the greatest datestamp (text order, NULL lowest)."""
    dc = F.col("metadata")["oai_dc:dc"]
    rows = records.filter(F.col("header.identifier").isNotNull()).select(
        F.col("header.identifier").alias("article_id"),
        F.col("header.datestamp").alias("datestamp"),
        dc["dc:title"].alias("title"),
        doaj_doi(dc["dc:identifier"]).alias("doi"),
    )
    order = F.struct("datestamp", F.xxhash64("title", "doi").alias("h"))
    grouped = rows.groupBy("article_id").agg(
        F.max_by(F.struct("datestamp", "title", "doi"), order).alias("r"), F.count(F.lit(1)).alias("n_copies")
    )
    return grouped.select("article_id", "r.datestamp", "r.title", "r.doi", "n_copies")


def doaj_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per DOAJ article, the copy with the latest datestamp, with its DOI and copies."""
    return doaj_latest(load(spark, data_dir, "doaj_records"))


def doaj_crossref_doi_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest DOAJ articles linked to Crossref works by DOI, with the Crossref publisher."""
    doaj = doaj_latest_articles(spark, data_dir).filter(F.col("doi").isNotNull()).select("article_id", F.col("doi").alias("_doi_key"))
    joined = doaj.join(_crossref_doi_keys(spark, data_dir, "publisher"), on="_doi_key", how="inner")
    return joined.select("article_id", F.col("crossref_doi").alias("doi"), "publisher")


def validation_rules() -> dict[str, dict[str, Column]]:
    """Per feed, each named rule as the predicate of breaking it (NULL means not broken)."""
    doi = F.col("doi")
    pub = F.col("MedlineCitation.Article.Journal.JournalIssue.PubDate")
    identifier = F.col("header.identifier")
    return {
        "crossref": {
            "null_doi": doi.isNull(),
            "doi_not_10": ~doi.startswith("10."),
            "doi_untrimmed": doi != strip_whitespace(doi),
            "no_title": F.coalesce(F.size("title") <= 0, F.lit(True)),
            "null_version": F.col("indexed.date_time").isNull(),
        },
        "pubmed": {
            "null_pmid": pubmed_pmid().isNull(),
            "no_title": F.col("MedlineCitation.Article.ArticleTitle").isNull(),
            "null_version": pubmed_updated_date().isNull(),
            "bad_pub_date": pub["Year"].isNotNull() & date_from_parts(pub["Year"], pub["Month"], pub["Day"]).isNull(),
        },
        "repository": {
            "null_identifier": identifier.isNull(),
            "no_oai_prefix": ~identifier.startswith("oai:"),
            "null_version": datestamp_timestamp(F.col("header.datestamp")).isNull(),
        },
    }


def count_rule_breaks(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, n_rows) for every rule, zero counts included, in one pass over ``df``."""
    counted = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counted.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_rows)")


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each validation rule of the three streaming feeds, before anything is dropped."""
    parts = []
    for feed, rules in validation_rules().items():
        counts = count_rule_breaks(load(spark, data_dir, FEED_TABLES[feed]), rules)
        parts.append(counts.select(F.lit(feed).alias("feed"), "rule", F.col("n_rows").cast("bigint").alias("n_rows")))
    return _union(parts)



# SQL statements of the results above (checked against the Spark plans in tests).
VERSION_COUNTS_PER_DOI_SQL = """
SELECT doi, count(*) AS n_rows, count(DISTINCT indexed.date_time) AS n_versions,
       min(indexed.date_time) AS first_indexed, max(indexed.date_time) AS last_indexed
FROM crossref_items WHERE doi IS NOT NULL GROUP BY doi
"""

_DISTINCT_ROWS_SQL = """
SELECT 'crossref' AS feed, (SELECT count(*) FROM crossref_items) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM crossref_items)) AS n_distinct
UNION ALL SELECT 'pubmed', (SELECT count(*) FROM pubmed_articles),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM pubmed_articles))
UNION ALL SELECT 'repository', (SELECT count(*) FROM oai_records),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM oai_records))
UNION ALL SELECT 'doaj', (SELECT count(*) FROM doaj_records),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM doaj_records))
"""

DUPLICATE_DELIVERY_COUNTS_SQL = f"SELECT feed, n_rows, n_distinct, n_rows - n_distinct AS n_repeated FROM ({_DISTINCT_ROWS_SQL})"

DOAJ_SUBJECT_COUNTS_SQL = """
WITH s AS (SELECT header.identifier AS id, unnest(metadata."oai_dc:dc"."dc:subject") AS subject
           FROM doaj_records WHERE header.identifier IS NOT NULL)
SELECT subject, count(DISTINCT id) AS n_articles FROM s GROUP BY subject
"""

REPOSITORY_RECORD_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_REPOSITORY_SQL}),
dated AS (SELECT repository, doi, metadata.dc.date[1] AS d FROM cur)
SELECT repository, count(*) AS n_works, count(doi) AS n_with_doi,
       count(*) FILTER (WHERE (regexp_full_match(d, '[0-9]{{4}}') AND try_strptime(d || '-01-01', '%Y-%m-%d') IS NOT NULL)
                           OR (regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)) AS n_with_date
FROM dated GROUP BY repository
"""

REPOSITORY_CROSSREF_DOI_LINKS_SQL = f"""
WITH r AS ({CURRENT_REPOSITORY_SQL}), c AS ({CURRENT_CROSSREF_SQL})
SELECT r.identifier, r.repository, c.doi FROM r JOIN c ON r.doi = lower(c.doi) WHERE r.doi IS NOT NULL
"""

LANGUAGE_DISTRIBUTION_SQL = f"""
WITH c AS ({CURRENT_CROSSREF_SQL}), r AS ({CURRENT_REPOSITORY_SQL}),
v AS (
  SELECT 'crossref' AS source, language FROM c
  UNION ALL SELECT 'repository', metadata.dc.language FROM r
  UNION ALL SELECT 'doaj', unnest(metadata."oai_dc:dc"."dc:language") FROM doaj_records)
SELECT source, lower(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS language, count(*) AS n FROM v GROUP BY ALL
"""

PUBMED_PUBLICATION_TYPE_COUNTS_SQL = f"""
WITH p AS ({CURRENT_PUBMED_SQL}),
t AS (SELECT pmid, unnest(MedlineCitation.Article.PublicationTypeList.PublicationType) AS x FROM p)
SELECT x._VALUE AS publication_type, x._UI AS ui, count(DISTINCT pmid) AS n_works FROM t
WHERE x._VALUE IS NOT NULL GROUP BY ALL
"""

# PubMed date parts read by the feed's rule: missing trailing parts are 1, a day without a month
# is read as the month, a NULL year or a month name gives NULL.
_PUB_DATE_SQL = """try_cast(CASE
  WHEN d.Year IS NULL THEN NULL
  WHEN d.Month IS NULL AND d.Day IS NULL THEN d.Year || '-01-01'
  WHEN d.Month IS NULL THEN d.Year || '-' || d.Day || '-01'
  WHEN d.Day IS NULL THEN d.Year || '-' || d.Month || '-01'
  ELSE d.Year || '-' || d.Month || '-' || d.Day END AS DATE)"""

FEED_VALIDATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM crossref_items),
p AS (SELECT MedlineCitation.PMID._VALUE AS pmid, MedlineCitation.Article.ArticleTitle AS title,
             MedlineCitation.DateRevised AS r, MedlineCitation.Article.Journal.JournalIssue.PubDate AS d FROM pubmed_articles),
o AS (SELECT header.identifier AS id, header.datestamp AS ds FROM oai_records)
SELECT 'crossref' AS feed, 'null_doi' AS rule, count(*) FILTER (WHERE doi IS NULL) AS n_rows FROM c
UNION ALL SELECT 'crossref', 'doi_not_10', count(*) FILTER (WHERE NOT starts_with(doi, '10.')) FROM c
UNION ALL SELECT 'crossref', 'doi_untrimmed', count(*) FILTER (WHERE doi <> regexp_replace(doi, '^\\s+|\\s+$', '', 'g')) FROM c
UNION ALL SELECT 'crossref', 'no_title', count(*) FILTER (WHERE title IS NULL OR len(title) = 0) FROM c
UNION ALL SELECT 'crossref', 'null_version', count(*) FILTER (WHERE indexed.date_time IS NULL) FROM c
UNION ALL SELECT 'pubmed', 'null_pmid', count(*) FILTER (WHERE pmid IS NULL) FROM p
UNION ALL SELECT 'pubmed', 'no_title', count(*) FILTER (WHERE title IS NULL) FROM p
UNION ALL SELECT 'pubmed', 'null_version', count(*) FILTER (WHERE try_cast(concat_ws('-', r.Year, r.Month, r.Day) AS DATE) IS NULL) FROM p
UNION ALL SELECT 'pubmed', 'bad_pub_date', count(*) FILTER (WHERE d.Year IS NOT NULL AND {_PUB_DATE_SQL} IS NULL) FROM p
UNION ALL SELECT 'repository', 'null_identifier', count(*) FILTER (WHERE id IS NULL) FROM o
UNION ALL SELECT 'repository', 'no_oai_prefix', count(*) FILTER (WHERE NOT starts_with(id, 'oai:')) FROM o
UNION ALL SELECT 'repository', 'null_version', count(*) FILTER (WHERE NOT (
    regexp_full_match(ds, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL
    OR regexp_full_match(ds, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?')
       AND try_strptime(replace(replace(ds, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL) OR ds IS NULL) FROM o
"""

_DOAJ_LATEST_SQL = """
SELECT article_id, datestamp, title, doi, n_copies FROM (
  SELECT header.identifier AS article_id, header.datestamp AS datestamp, metadata."oai_dc:dc"."dc:title" AS title,
         lower(regexp_replace(list_filter(metadata."oai_dc:dc"."dc:identifier",
               lambda x: starts_with(x, '10.') OR starts_with(x, 'https://doi.org/'))[1], '^https://doi\\.org/', '')) AS doi,
         count(*) OVER (PARTITION BY header.identifier) AS n_copies,
         row_number() OVER (PARTITION BY header.identifier ORDER BY header.datestamp DESC NULLS LAST) AS _rank
  FROM doaj_records WHERE header.identifier IS NOT NULL)
WHERE _rank = 1
"""

DOAJ_LATEST_ARTICLES_SQL = _DOAJ_LATEST_SQL

DOAJ_CROSSREF_DOI_LINKS_SQL = f"""
WITH d AS ({_DOAJ_LATEST_SQL}), c AS ({CURRENT_CROSSREF_SQL})
SELECT d.article_id, c.doi, c.publisher FROM d JOIN c ON d.doi = lower(c.doi) WHERE d.doi IS NOT NULL
"""

CROSSREF_WORKS_AS_OF_SQL = f"""
WITH l AS (SELECT * FROM crossref_items WHERE landed_at < TIMESTAMPTZ '{AS_OF_CUTOFF}' AND doi IS NOT NULL)
SELECT doi, max(indexed.date_time) AS indexed_date,
       arg_max_null(title[1], (indexed.date_time IS NOT NULL, indexed.date_time, landed_at)) AS title,
       count(DISTINCT indexed.date_time) AS n_versions
FROM l GROUP BY doi
"""

ABSTRACT_COVERAGE_BY_SOURCE_SQL = f"""
WITH c AS ({CURRENT_CROSSREF_SQL}), p AS ({CURRENT_PUBMED_SQL}),
v AS (SELECT 'crossref' AS source, abstract FROM c
      UNION ALL SELECT 'pubmed', MedlineCitation.Article.Abstract.AbstractText FROM p)
SELECT source, count(*) AS n_works,
       count(*) FILTER (WHERE regexp_replace(abstract, '^\\s+|\\s+$', '', 'g') <> '') AS n_with_abstract,
       count(*) FILTER (WHERE regexp_replace(abstract, '^\\s+|\\s+$', '', 'g') <> '') / count(*) AS share
FROM v GROUP BY source
"""

DATE_PARSE_QUALITY_SQL = f"""
WITH p AS (SELECT MedlineCitation.Article.Journal.JournalIssue.PubDate AS d, MedlineCitation.DateRevised AS r FROM ({CURRENT_PUBMED_SQL})),
o AS (SELECT metadata.dc.date AS dates, header.datestamp AS ds, updated_date FROM ({CURRENT_REPOSITORY_SQL}))
SELECT 'pubmed' AS feed, 'publication_date' AS field, count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL OR d.Year IS NULL) AS n_raw_null,
       count(*) FILTER (WHERE NOT (d IS NULL OR d.Year IS NULL) AND {_PUB_DATE_SQL} IS NULL) AS n_unparsed FROM p
UNION ALL
SELECT 'pubmed', 'updated_date', count(*), count(*) FILTER (WHERE r IS NULL OR r.Year IS NULL),
       count(*) FILTER (WHERE NOT (r IS NULL OR r.Year IS NULL) AND try_cast(concat_ws('-', r.Year, r.Month, r.Day) AS DATE) IS NULL) FROM p
UNION ALL
SELECT 'repository', 'published_date', count(*), count(*) FILTER (WHERE dates IS NULL OR len(dates) = 0),
       count(*) FILTER (WHERE NOT (dates IS NULL OR len(dates) = 0) AND NOT (
         (regexp_full_match(dates[1], '[0-9]{{4}}') AND try_strptime(dates[1] || '-01-01', '%Y-%m-%d') IS NOT NULL)
         OR (regexp_full_match(dates[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(dates[1], '%Y-%m-%d') IS NOT NULL))
         OR NOT (dates IS NULL OR len(dates) = 0) AND dates[1] IS NULL) FROM o
UNION ALL
SELECT 'repository', 'updated_date', count(*), count(*) FILTER (WHERE ds IS NULL),
       count(*) FILTER (WHERE ds IS NOT NULL AND updated_date IS NULL) FROM o
"""

_FEED_KEYS_SQL = r"""
SELECT 'crossref' AS feed, doi AS k, CAST(indexed.date_time AS VARCHAR) AS log_v, indexed.date_time AS v, landed_at FROM crossref_items
UNION ALL
SELECT 'pubmed', CAST(MedlineCitation.PMID._VALUE AS VARCHAR),
       CAST(try_cast(concat_ws('-', MedlineCitation.DateRevised.Year, MedlineCitation.DateRevised.Month, MedlineCitation.DateRevised.Day) AS DATE) AS VARCHAR),
       CAST(try_cast(concat_ws('-', MedlineCitation.DateRevised.Year, MedlineCitation.DateRevised.Month, MedlineCitation.DateRevised.Day) AS DATE) AS TIMESTAMP),
       landed_at FROM pubmed_articles
UNION ALL
SELECT 'repository', header.identifier, header.datestamp,
       CASE WHEN regexp_full_match(header.datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(header.datestamp || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(header.datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
              THEN try_strptime(replace(replace(header.datestamp, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END,
       landed_at FROM oai_records
"""

FEED_STAGE_COUNTS_SQL = f"""
WITH r AS ({_FEED_KEYS_SQL}),
pairs AS (SELECT DISTINCT feed, k, log_v FROM r)
SELECT feed, 'landed' AS stage, count(*) AS n FROM r GROUP BY feed
UNION ALL SELECT feed, 'versions', count(*) FROM pairs GROUP BY feed
UNION ALL SELECT feed, 'null_key_dropped', count(*) FILTER (WHERE k IS NULL) FROM pairs GROUP BY feed
UNION ALL SELECT feed, 'current', count(DISTINCT k) FROM r GROUP BY feed
"""

LATE_VERSIONS_SQL = f"""
WITH r AS (SELECT feed, k, v, CAST(landed_at AS TIMESTAMP) AS t FROM ({_FEED_KEYS_SQL}))
SELECT a.feed, count(*) AS n_rows,
       count(*) FILTER (WHERE a.k IS NOT NULL AND a.v IS NOT NULL AND EXISTS (
         SELECT 1 FROM r b WHERE b.feed = a.feed AND b.k = a.k AND b.v > a.v AND b.t < a.t)) AS n_late
FROM r a GROUP BY a.feed
"""
