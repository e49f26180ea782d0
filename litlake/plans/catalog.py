"""Catalogue reports over the current works: publishers, years, citations, people, funders, ISSNs.

Counts of distinct works per hot value (a much-cited DOI, a large organisation) are planned by
Spark as a shuffle on (value, work) followed by a pre-aggregated shuffle on the value alone, so a
hot value is spread over many tasks before it is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.dates import utc_date
from litlake.functions.identifiers import doi_key, orcid_id
from litlake.plans.current import CURRENT_CROSSREF_SQL, CURRENT_PUBMED_SQL, crossref_works, load, pubmed_works
from litlake.plans.feeds import flatten_organizations


def _crossref(spark: SparkSession, data_dir: str, columns, extra=None) -> DataFrame:
    return crossref_works(load(spark, data_dir, "crossref_items"), columns, extra)


def works_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref works per publisher, with abstract and reference coverage."""
    works = _crossref(spark, data_dir, ("doi", "publisher", "abstract", "references"))
    return works.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_works"),
        F.count("abstract").alias("n_with_abstract"),
        F.count_if(F.coalesce(F.size("references") > 0, F.lit(False))).alias("n_with_references"),
    )


def works_per_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref works per (UTC creation year, type)."""
    works = _crossref(spark, data_dir, ("doi", "created_date", "type"))
    year = F.year(utc_date(F.col("created_date"))).cast("int").alias("year")
    return works.groupBy(year, "type").agg(F.count(F.lit(1)).alias("n_works"))


def citation_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reference element with a DOI: (citing_doi, cited_doi_key)."""
    works = _crossref(spark, data_dir, ("doi", "references"))
    refs = works.select(F.col("doi").alias("citing_doi"), F.explode("references").alias("r"))
    return refs.filter(F.col("r.doi").isNotNull()).select("citing_doi", doi_key(F.col("r.doi")).alias("cited_doi_key"))


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (citing DOI, cited DOI key) edges with the number of reference elements giving each."""
    refs = citation_references(spark, data_dir)
    return refs.groupBy("citing_doi", "cited_doi_key").agg(F.count(F.lit(1)).alias("n_refs"))


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cited DOI key: citing works, reference elements, and whether Crossref holds the DOI."""
    edges = citation_edges(spark, data_dir)
    counts = edges.groupBy("cited_doi_key").agg(
        F.count(F.lit(1)).alias("n_citing_works"), F.sum("n_refs").alias("n_references")
    )
    held = (
        _crossref(spark, data_dir, ("doi",))
        .select(doi_key(F.col("doi")).alias("cited_doi_key"))
        .distinct()
        .withColumn("in_crossref", F.lit(True))
    )
    joined = counts.join(held, on="cited_doi_key", how="left")
    return joined.select(
        "cited_doi_key", "n_citing_works", "n_references",
        F.coalesce(F.col("in_crossref"), F.lit(False)).alias("in_crossref"),
    )


def pubmed_reference_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per identifier inside each current PubMed work's references, with positions."""
    works = pubmed_works(load(spark, data_dir, "pubmed_articles"), ("pmid", "references"))
    refs = works.select("pmid", F.posexplode("references").alias("ref_pos0", "r"))
    ids = refs.select("pmid", "ref_pos0", F.posexplode("r.ids").alias("id_pos0", "i"))
    return ids.select(
        "pmid",
        (F.col("ref_pos0") + 1).cast("int").alias("ref_pos"),
        (F.col("id_pos0") + 1).cast("int").alias("id_pos"),
        F.col("i.id_type").alias("id_type"),
        F.col("i.id_value").alias("id_value"),
    )


def affiliated_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (doi, org_id) pairs from ROR-typed affiliation ids of current Crossref authors."""
    works = _crossref(spark, data_dir, ("doi",), extra={"raw_authors": F.col("author")})
    affiliations = works.select("doi", F.explode(F.flatten(F.transform("raw_authors", lambda a: a["affiliation"]))).alias("aff"))
    ids = affiliations.select("doi", F.explode("aff.id").alias("i"))
    ror = ids.filter((F.col("i.id_type") == "ROR") & F.col("i.id").isNotNull())
    return ror.select("doi", F.col("i.id").alias("org_id")).distinct()


def organizations(spark: SparkSession, data_dir: str, snapshot: str = "org_snapshot_new") -> DataFrame:
    """A registry snapshot flattened into the organisations table's columns."""
    return flatten_organizations(load(spark, data_dir, snapshot))


def works_per_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref works per affiliated organisation id, with its registry name and country."""
    pairs = affiliated_organizations(spark, data_dir)
    counts = pairs.groupBy("org_id").agg(F.count(F.lit(1)).alias("n_works"))
    orgs = organizations(spark, data_dir).select(F.col("id").alias("org_id"), "name", "country_code")
    return counts.join(orgs, on="org_id", how="left").select("org_id", "n_works", "name", "country_code")


def works_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref works per country of their authors' affiliated organisations."""
    pairs = affiliated_organizations(spark, data_dir)
    orgs = organizations(spark, data_dir).select(F.col("id").alias("org_id"), "country_code")
    located = pairs.join(orgs, on="org_id", how="inner").filter(F.col("country_code").isNotNull())
    return located.select("doi", "country_code").distinct().groupBy("country_code").agg(F.count(F.lit(1)).alias("n_works"))


def works_per_orcid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref works per author ORCID, with the family names written for it."""
    works = _crossref(spark, data_dir, ("doi", "authors"))
    authors = works.select("doi", F.explode("authors").alias("a")).filter(F.col("a.ORCID").isNotNull())
    rows = authors.select("doi", orcid_id(F.col("a.ORCID")).alias("orcid"), F.col("a.family").alias("family"))
    return rows.groupBy("orcid").agg(
        F.count_distinct("doi").alias("n_works"),
        F.array_sort(F.collect_set("family")).alias("family_names"),
    )


def works_per_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Crossref works, distinct awards and names per funder DOI."""
    works = _crossref(spark, data_dir, ("doi", "funder"))
    funders = works.select("doi", F.explode("funder").alias("f")).filter(F.col("f.doi").isNotNull())
    funders = funders.select("doi", F.lower("f.doi").alias("funder_doi"), F.col("f.name").alias("name"), F.col("f.award").alias("award"))
    per_funder = funders.groupBy("funder_doi").agg(
        F.count_distinct("doi").alias("n_works"), F.array_sort(F.collect_set("name")).alias("names")
    )
    awards = (
        funders.select("funder_doi", F.explode("award").alias("award_id"))
        .groupBy("funder_doi").agg(F.count_distinct("award_id").alias("n_awards"))
    )
    joined = per_funder.join(awards, on="funder_doi", how="left")
    return joined.select("funder_doi", "n_works", F.coalesce("n_awards", F.lit(0)).alias("n_awards"), "names")


def works_per_issn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current works per ISSN, counted in Crossref (DOIs) and PubMed (PMIDs)."""
    crossref = _crossref(spark, data_dir, ("doi", "source_issns"))
    pubmed = pubmed_works(load(spark, data_dir, "pubmed_articles"), ("pmid", "source_issns"))
    c = (
        crossref.select("doi", F.explode("source_issns").alias("issn")).filter(F.col("issn").isNotNull())
        .groupBy("issn").agg(F.count_distinct("doi").alias("n_crossref"))
    )
    p = (
        pubmed.select("pmid", F.explode("source_issns").alias("issn")).filter(F.col("issn").isNotNull())
        .groupBy("issn").agg(F.count_distinct("pmid").alias("n_pubmed"))
    )
    joined = c.join(p, on="issn", how="full_outer")
    return joined.select("issn", F.coalesce("n_crossref", F.lit(0)).alias("n_crossref"), F.coalesce("n_pubmed", F.lit(0)).alias("n_pubmed"))


# SQL statements of the results above (checked against the Spark plans in tests).

WORKS_PER_PUBLISHER_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL})
SELECT publisher, count(*) AS n_works, count(abstract) AS n_with_abstract,
       count(*) FILTER (WHERE len(reference) > 0) AS n_with_references
FROM cur GROUP BY publisher
"""

WORKS_PER_YEAR_AND_TYPE_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL})
SELECT CAST(year(created.date_time) AS INTEGER) AS year, type, count(*) AS n_works
FROM cur GROUP BY ALL
"""

CITATION_EDGES_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
refs AS (SELECT doi AS citing_doi, unnest(reference) AS r FROM cur)
SELECT citing_doi, lower(r.doi) AS cited_doi_key, count(*) AS n_refs
FROM refs WHERE r.doi IS NOT NULL GROUP BY ALL
"""

CITATION_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
refs AS (SELECT doi AS citing_doi, unnest(reference) AS r FROM cur),
edges AS (SELECT citing_doi, lower(r.doi) AS cited_doi_key FROM refs WHERE r.doi IS NOT NULL)
SELECT cited_doi_key, count(DISTINCT citing_doi) AS n_citing_works, count(*) AS n_references,
       cited_doi_key IN (SELECT lower(doi) FROM cur) AS in_crossref
FROM edges GROUP BY cited_doi_key
"""

PUBMED_REFERENCE_IDS_SQL = f"""
WITH cur AS ({CURRENT_PUBMED_SQL}),
refs AS (SELECT pmid, unnest(PubmedData.ReferenceList.Reference) AS r,
                generate_subscripts(PubmedData.ReferenceList.Reference, 1) AS ref_pos FROM cur),
ids AS (SELECT pmid, ref_pos, unnest(r.ArticleIdList.ArticleId) AS i,
               generate_subscripts(r.ArticleIdList.ArticleId, 1) AS id_pos FROM refs)
SELECT pmid, CAST(ref_pos AS INTEGER) AS ref_pos, CAST(id_pos AS INTEGER) AS id_pos,
       i._IdType AS id_type, i._VALUE AS id_value
FROM ids
"""

_ROR_PAIRS_SQL = f"""
cur AS ({CURRENT_CROSSREF_SQL}),
authors AS (SELECT doi, unnest(author) AS a FROM cur),
affs AS (SELECT doi, unnest(a.affiliation) AS f FROM authors),
ids AS (SELECT doi, unnest(f.id) AS i FROM affs),
pairs AS (SELECT DISTINCT doi, i.id AS org_id FROM ids WHERE i.id_type = 'ROR' AND i.id IS NOT NULL),
orgs AS (SELECT id AS org_id,
                list_filter(names, lambda n: list_contains(n.types, 'label'))[1].value AS name,
                locations[1].geonames_details.country_code AS country_code
         FROM org_snapshot_new)
"""

WORKS_PER_ORGANIZATION_SQL = f"""
WITH {_ROR_PAIRS_SQL}
SELECT p.org_id, count(*) AS n_works, any_value(o.name) AS name, any_value(o.country_code) AS country_code
FROM pairs p LEFT JOIN orgs o USING (org_id) GROUP BY p.org_id
"""

WORKS_PER_COUNTRY_SQL = f"""
WITH {_ROR_PAIRS_SQL}
SELECT o.country_code, count(DISTINCT p.doi) AS n_works
FROM pairs p JOIN orgs o USING (org_id) WHERE o.country_code IS NOT NULL GROUP BY o.country_code
"""

WORKS_PER_ORCID_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
authors AS (SELECT doi, unnest(author) AS a FROM cur)
SELECT upper(regexp_extract(a.orcid, '[^/]*$')) AS orcid, count(DISTINCT doi) AS n_works,
       coalesce(list_sort(list_distinct(list(a.family) FILTER (WHERE a.family IS NOT NULL))), []) AS family_names
FROM authors WHERE a.orcid IS NOT NULL GROUP BY 1
"""

WORKS_PER_FUNDER_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
funders AS (SELECT doi, unnest(funder) AS f FROM cur),
rows AS (SELECT doi, lower(f.doi) AS funder_doi, f.name AS name, f.award AS award FROM funders WHERE f.doi IS NOT NULL),
awards AS (SELECT funder_doi, count(DISTINCT a) AS n_awards FROM (SELECT funder_doi, unnest(award) AS a FROM rows) GROUP BY 1)
SELECT r.funder_doi, count(DISTINCT r.doi) AS n_works, coalesce(any_value(w.n_awards), 0) AS n_awards,
       coalesce(list_sort(list_distinct(list(r.name) FILTER (WHERE r.name IS NOT NULL))), []) AS names
FROM rows r LEFT JOIN awards w USING (funder_doi) GROUP BY r.funder_doi
"""

WORKS_PER_ISSN_SQL = f"""
WITH c AS ({CURRENT_CROSSREF_SQL}), p AS ({CURRENT_PUBMED_SQL}),
ci AS (SELECT issn, count(DISTINCT doi) AS n_crossref FROM (SELECT doi, unnest(issn) AS issn FROM c) WHERE issn IS NOT NULL GROUP BY 1),
pi AS (SELECT issn, count(DISTINCT pmid) AS n_pubmed FROM (
         SELECT pmid, unnest(list_distinct(list_filter([MedlineCitation.Article.Journal.ISSN._VALUE,
                MedlineCitation.MedlineJournalInfo.ISSNLinking], lambda x: x IS NOT NULL AND trim(x) <> ''))) AS issn FROM p)
       GROUP BY 1)
SELECT coalesce(ci.issn, pi.issn) AS issn, coalesce(n_crossref, 0) AS n_crossref, coalesce(n_pubmed, 0) AS n_pubmed
FROM ci FULL OUTER JOIN pi ON ci.issn = pi.issn
"""


def reference_resolution_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citing publisher: reference elements, those carrying a DOI, and those whose DOI Crossref holds.

    A measure of how well each publisher's reference lists can be turned into citation edges.
    """
    works = _crossref(spark, data_dir, ("doi", "publisher", "references"))
    refs = works.select("publisher", F.explode("references").alias("r")).select(
        "publisher", doi_key(F.col("r.doi")).alias("cited_doi_key")
    )
    held = _crossref(spark, data_dir, ("doi",)).select(doi_key(F.col("doi")).alias("cited_doi_key")).distinct()
    held = held.withColumn("held", F.lit(True))
    # Counted before the join, so a much-cited DOI is one row for each publisher; references
    # without a DOI stay out of the join.
    counted = refs.groupBy("publisher", "cited_doi_key").agg(F.count(F.lit(1)).alias("n"))
    with_doi = counted.filter(F.col("cited_doi_key").isNotNull()).join(held, on="cited_doi_key", how="left")
    without = counted.filter(F.col("cited_doi_key").isNull()).withColumn("held", F.lit(None).cast("boolean"))
    return with_doi.unionByName(without).groupBy("publisher").agg(
        F.sum("n").alias("n_references"),
        F.sum(F.when(F.col("cited_doi_key").isNotNull(), F.col("n")).otherwise(0)).alias("n_with_doi"),
        F.sum(F.when(F.col("held"), F.col("n")).otherwise(0)).alias("n_in_crossref"),
    )


REFERENCE_RESOLUTION_BY_PUBLISHER_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
refs AS (SELECT publisher, lower(unnest(reference).doi) AS k FROM cur),
held AS (SELECT DISTINCT lower(doi) AS k FROM cur)
SELECT publisher, count(*) AS n_references, count(refs.k) AS n_with_doi, count(held.k) AS n_in_crossref
FROM refs LEFT JOIN held ON refs.k = held.k GROUP BY publisher
"""
