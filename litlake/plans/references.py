"""Citations from reference lists: references without a DOI resolved to works, and journal citation rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.functions.dates import utc_date
from litlake.functions.identifiers import doi_key
from litlake.functions.titles import is_linkable_title_key, title_key
from litlake.plans.current import CURRENT_CROSSREF_SQL, crossref_works, load
from litlake.plans.monitoring import strip_whitespace


def _known(text: Column) -> Column:
    """``text`` without outer white space; NULL when nothing is left."""
    return F.nullif(strip_whitespace(text), F.lit(""))


def _elements(lists: DataFrame, source: str) -> DataFrame:
    """Reference elements without a DOI whose title is long enough to match on, from (doi, references)."""
    elements = lists.select(F.col("doi").alias("citing_doi"), F.posexplode("references").alias("ref_index", "r")).filter("r.doi IS NULL")
    return elements.select(
        F.lit(source).alias("source"), "citing_doi", "ref_index", title_key(F.col("r.article_title")).alias("key"),
        _known(F.col("r.year")).alias("year"), _known(F.col("r.first_page")).alias("first_page"),
    ).filter(is_linkable_title_key(F.col("key")))


def resolve_references(works: DataFrame, deposits: DataFrame) -> DataFrame:
    """Every work that a reference without a DOI may mean, with the number of such works.

    Title keys and years are equal, and so are first pages where both are known. ``works`` has the
    columns doi, title, page, created_date and references; ``deposits`` doi and references.
    """
    elements = _elements(works, "work").unionByName(_elements(deposits, "deposit"))
    targets = works.select(
        F.col("doi").alias("cited_doi"), title_key(F.col("title")).alias("key"),
        F.date_format(utc_date(F.col("created_date")), "yyyy").alias("year"), _known(F.substring_index("page", "-", 1)).alias("page"),
    ).filter(is_linkable_title_key(F.col("key")))
    agrees = F.coalesce(F.col("first_page") == F.col("page"), F.lit(False))
    unknown = F.col("first_page").isNull() | F.col("page").isNull()
    found = elements.join(targets, ["key", "year"]).withColumn("page_agrees", agrees).filter(agrees | unknown)
    element = Window.partitionBy("source", "citing_doi", "ref_index")
    return found.withColumn("n_matches", F.count(F.lit(1)).over(element)).select(
        "source", "citing_doi", "ref_index", "cited_doi", "page_agrees", "n_matches")


def reference_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossref references without a DOI linked to current works by title, year and first page."""
    works = crossref_works(load(spark, data_dir, "crossref_items"), ("doi", "title", "page", "created_date", "references"))
    deposits = load(spark, data_dir, "reference_deposits").select("doi", F.col("reference").alias("references"))
    return resolve_references(works, deposits)


def journal_citation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year citation rate per ISSN and year: citations in that year of works from the two years before.

    Citing works are counted per cited DOI and year before they meet the journals, so a much-cited
    work is one row for each year.
    """
    works = crossref_works(load(spark, data_dir, "crossref_items"), ("doi", "created_date", "source_issns", "references"))
    works = works.withColumn("year", F.year(utc_date(F.col("created_date")))).filter("year IS NOT NULL")
    issns = F.array_distinct(F.filter("source_issns", lambda i: _known(i).isNotNull()))
    published = works.select(doi_key(F.col("doi")).alias("cited"), "year", F.explode(issns).alias("issn"))
    later = F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year")
    last_year = works.select(F.max("year")).scalar()
    citable = published.groupBy("issn", "year").count().select("issn", "count", later).filter(F.col("year") <= last_year)
    citable = citable.groupBy("issn", "year").agg(F.sum("count").alias("n_citable"))
    cited = F.explode(F.array_distinct(F.transform("references", lambda r: doi_key(r["doi"])))).alias("cited")
    citing = works.select("year", cited).filter("cited IS NOT NULL").groupBy("cited", "year").count()
    citations = published.select("issn", "cited", later).join(citing, ["cited", "year"]).groupBy("issn", "year").agg(F.sum("count").alias("n"))
    counts = citable.join(citations, ["issn", "year"], "left").select("issn", "year", "n_citable", F.coalesce("n", F.lit(0)).alias("n_citations"))
    return counts.withColumn("citation_rate", F.col("n_citations") / F.col("n_citable"))


JOURNAL_CITATION_RATES_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
w AS (SELECT doi, year(created.date_time) AS y, issn, reference FROM cur WHERE created.date_time IS NOT NULL),
j AS (SELECT DISTINCT doi, y, i FROM (SELECT doi, y, unnest(issn) AS i FROM w) WHERE trim(i) <> ''),
c AS (SELECT DISTINCT doi, y, lower(r.doi) AS k FROM (SELECT doi, y, unnest(reference) AS r FROM w) WHERE r.doi IS NOT NULL),
citable AS (SELECT i AS issn, y + d AS year, count(*) AS n_citable FROM j, (VALUES (1), (2)) AS t(d)
            WHERE y + d <= (SELECT max(y) FROM w) GROUP BY ALL),
cited AS (SELECT j.i AS issn, c.y AS year, count(*) AS n FROM j JOIN c ON lower(j.doi) = c.k AND c.y - j.y IN (1, 2) GROUP BY ALL)
SELECT issn, year, n_citable, coalesce(n, 0) AS n_citations, coalesce(n, 0) / n_citable AS citation_rate
FROM citable LEFT JOIN cited USING (issn, year)
"""
