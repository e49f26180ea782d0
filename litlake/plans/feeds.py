"""Flattening of each landed feed into its work table's columns.

Each flattener is one ``select`` of built-in expressions over the nested record, so Catalyst can
prune unread nested fields down to the Parquet scan and keep the projection in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.functions.dates import date_from_parts, datestamp_timestamp, year_or_date
from litlake.functions.identifiers import doi_from_identifiers, repository_of
from litlake.functions.nested import (
    article_ids,
    crossref_authors,
    first_element,
    issn_set,
    label_name,
    primary_location,
    pubmed_authors,
    reference_list,
)
from litlake.functions.titles import title_key

CROSSREF_WORK_COLUMNS = (
    "doi", "title", "normalized_title", "type", "authors", "publisher", "source_name",
    "source_issns", "abstract", "references", "funder", "language", "issue", "page", "volume",
    "deposited_date", "indexed_date", "created_date",
)
PUBMED_WORK_COLUMNS = (
    "pmid", "ids", "title", "normalized_title", "abstract", "type", "authors", "source_title",
    "source_issns", "volume", "issue", "references", "publication_date", "created_date",
    "updated_date",
)
REPOSITORY_WORK_COLUMNS = (
    "identifier", "repository", "title", "normalized_title", "authors", "identifiers", "ids",
    "publisher", "language", "type", "rights", "published_date", "updated_date",
)
DOAJ_ARTICLE_COLUMNS = (
    "article_id", "datestamp", "categories", "title", "identifiers", "publication_date",
    "related_links", "description", "authors", "publisher", "type", "subjects", "languages",
    "source",
)
ORGANIZATION_COLUMNS = (
    "id", "name", "country_code", "country_name", "location_name", "latitude", "longitude",
    "geonames_id", "types", "relationships", "links", "established", "external_ids",
    "created_date", "updated_date",
)


def crossref_work_columns() -> dict[str, Column]:
    """Crossref work columns as expressions over a landed item."""
    first_title = first_element(F.col("title"))
    return {
        "doi": F.col("doi"),
        "title": first_title,
        "normalized_title": title_key(first_title),
        "type": F.col("type"),
        "authors": crossref_authors(F.col("author")),
        "publisher": F.col("publisher"),
        "source_name": first_element(F.col("container_title")),
        "source_issns": F.col("issn"),
        "abstract": F.col("abstract"),
        "references": F.col("reference"),
        "funder": F.col("funder"),
        "language": F.col("language"),
        "issue": F.col("issue"),
        "page": F.col("page"),
        "volume": F.col("volume"),
        "deposited_date": F.col("deposited.date_time"),
        "indexed_date": F.col("indexed.date_time"),
        "created_date": F.col("created.date_time"),
    }


def pubmed_pmid() -> Column:
    return F.col("MedlineCitation.PMID._VALUE")


def pubmed_updated_date() -> Column:
    revised = F.col("MedlineCitation.DateRevised")
    return date_from_parts(revised["Year"], revised["Month"], revised["Day"])


def pubmed_work_columns(month_names: bool = False) -> dict[str, Column]:
    """PubMed work columns as expressions over a landed PubmedArticle."""
    article = F.col("MedlineCitation.Article")
    journal = article["Journal"]
    pub = journal["JournalIssue"]["PubDate"]
    completed = F.col("MedlineCitation.DateCompleted")
    revised = F.col("MedlineCitation.DateRevised")
    return {
        "pmid": pubmed_pmid(),
        "ids": article_ids(F.col("PubmedData.ArticleIdList.ArticleId")),
        "title": article["ArticleTitle"],
        "normalized_title": title_key(article["ArticleTitle"]),
        "abstract": article["Abstract"]["AbstractText"],
        "type": first_element(article["PublicationTypeList"]["PublicationType"]["_VALUE"]),
        "authors": pubmed_authors(article["AuthorList"]["Author"]),
        "source_title": journal["Title"],
        "source_issns": issn_set(journal["ISSN"]["_VALUE"], F.col("MedlineCitation.MedlineJournalInfo.ISSNLinking")),
        "volume": journal["JournalIssue"]["Volume"],
        "issue": journal["JournalIssue"]["Issue"],
        "references": reference_list(F.col("PubmedData.ReferenceList.Reference")),
        "publication_date": date_from_parts(pub["Year"], pub["Month"], pub["Day"], month_names),
        "created_date": date_from_parts(completed["Year"], completed["Month"], completed["Day"], month_names),
        "updated_date": date_from_parts(revised["Year"], revised["Month"], revised["Day"], month_names),
    }


def repository_work_columns() -> dict[str, Column]:
    """Repository work columns as expressions over a landed OAI-PMH record."""
    dc = F.col("metadata.dc")
    identifier = F.col("header.identifier")
    return {
        "identifier": identifier,
        "repository": repository_of(identifier),
        "title": dc["title"],
        "normalized_title": title_key(dc["title"]),
        "authors": dc["creator"],
        "identifiers": dc["identifier"],
        "ids": F.struct(doi_from_identifiers(dc["identifier"]).alias("doi")),
        "publisher": dc["publisher"],
        "language": dc["language"],
        "type": dc["type"],
        "rights": dc["rights"],
        "published_date": year_or_date(first_element(dc["date"])),
        "updated_date": datestamp_timestamp(F.col("header.datestamp")),
    }


def doaj_article_columns() -> dict[str, Column]:
    dc = F.col("metadata")["oai_dc:dc"]
    return {
        "article_id": F.col("header.identifier"),
        "datestamp": F.col("header.datestamp"),
        "categories": F.col("header.setSpec"),
        "title": dc["dc:title"],
        "identifiers": dc["dc:identifier"],
        "publication_date": dc["dc:date"],
        "related_links": dc["dc:relation"],
        "description": dc["dc:description"],
        "authors": dc["dc:creator"],
        "publisher": dc["dc:publisher"],
        "type": dc["dc:type"],
        "subjects": dc["dc:subject"],
        "languages": dc["dc:language"],
        "source": dc["dc:source"],
    }


def organization_columns() -> dict[str, Column]:
    location = primary_location(F.col("locations"))
    return {
        "id": F.col("id"),
        "name": label_name(F.col("names")),
        **location,
        "types": F.col("types"),
        "relationships": F.col("relationships"),
        "links": F.col("links"),
        "established": F.col("established"),
        "external_ids": F.col("external_ids"),
        "created_date": F.col("admin.created.date"),
        "updated_date": F.col("admin.last_modified.date"),
    }


def _project(df: DataFrame, columns: dict[str, Column], keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[c.alias(n) for n, c in columns.items()], *keep)


def flatten_crossref(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Crossref items to crossref_works columns (``keep`` carries extra input columns along)."""
    return _project(items, crossref_work_columns(), keep)


def flatten_pubmed(articles: DataFrame, keep: tuple[str, ...] = (), month_names: bool = False) -> DataFrame:
    """PubmedArticle records to pubmed_works columns."""
    return _project(articles, pubmed_work_columns(month_names), keep)


def flatten_repository(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """OAI-PMH Dublin Core records to repository_works columns."""
    return _project(records, repository_work_columns(), keep)


def flatten_doaj(records: DataFrame) -> DataFrame:
    """DOAJ records to doaj_articles columns: renames only, one row per record."""
    return _project(records, doaj_article_columns())


def flatten_organizations(snapshot: DataFrame) -> DataFrame:
    """Registry snapshot rows to organisation table columns."""
    return _project(snapshot, organization_columns())
