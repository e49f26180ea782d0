"""Array and struct reshaping of nested feed records, as higher-order Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PubMed ArticleId types picked into the `ids` struct, with the output field of each.
ARTICLE_ID_FIELDS = (("pubmed", "pmid"), ("pmc", "pmcid"), ("pii", "pii"), ("mid", "mid"), ("doi", "doi"))


def first_element(arr: Column) -> Column:
    """First element, or NULL for a NULL or empty array."""
    return F.get(arr, 0)


def crossref_authors(authors: Column) -> Column:
    """Crossref authors as (given, family, name, ORCID, affiliations), order kept.

    ``affiliations`` lists the affiliation names; a NULL affiliation array stays NULL.
    """
    return F.transform(
        authors,
        lambda a: F.struct(
            a["given"].alias("given"),
            a["family"].alias("family"),
            a["name"].alias("name"),
            a["orcid"].alias("ORCID"),
            F.transform(a["affiliation"], lambda x: x["name"]).alias("affiliations"),
        ),
    )


def pubmed_authors(authors: Column) -> Column:
    """PubMed authors as (given, family, initials, affiliations); affiliations is [one] or []."""
    return F.transform(
        authors,
        lambda a: F.struct(
            a["ForeName"].alias("given"),
            a["LastName"].alias("family"),
            a["Initials"].alias("initials"),
            F.array_compact(F.array(a["AffiliationInfo"]["Affiliation"])).alias("affiliations"),
        ),
    )


def conform_authors(authors: Column) -> Column:
    """PubMed-shaped authors in Crossref's shape; name is 'given family' without NULL parts."""
    return F.transform(
        authors,
        lambda a: F.struct(
            a["given"].alias("given"),
            a["family"].alias("family"),
            F.concat_ws(" ", a["given"], a["family"]).alias("name"),
            F.lit(None).cast("string").alias("ORCID"),
            a["affiliations"].alias("affiliations"),
        ),
    )


def article_ids(ids: Column) -> Column:
    """First value of each ArticleId type; pmid as a bigint (NULL if not numeric), the rest lower-cased."""
    def of_type(id_type: str):
        return lambda x: x["_IdType"] == F.lit(id_type)

    fields = []
    for id_type, name in ARTICLE_ID_FIELDS:
        value = F.get(F.filter(ids, of_type(id_type)), 0)["_VALUE"]
        value = value.try_cast("bigint") if name == "pmid" else F.lower(value)
        fields.append(value.alias(name))
    return F.struct(*fields)


def reference_list(references: Column) -> Column:
    """PubMed references as (citation, ids: [(id_type, id_value)])."""
    return F.transform(
        references,
        lambda r: F.struct(
            r["Citation"].alias("citation"),
            F.transform(
                r["ArticleIdList"]["ArticleId"],
                lambda i: F.struct(i["_IdType"].alias("id_type"), i["_VALUE"].alias("id_value")),
            ).alias("ids"),
        ),
    )


def issn_set(*cols: Column) -> Column:
    """The given ISSNs in order without NULLs, blanks or repeats; values untrimmed; never NULL."""
    return F.array_distinct(
        F.filter(F.array(*cols), lambda x: x.isNotNull() & (F.trim(x) != F.lit("")))
    )


def label_name(names: Column) -> Column:
    """`value` of the first name whose types contain 'label', else NULL."""
    return F.get(F.filter(names, lambda n: F.array_contains(n["types"], "label")), 0)["value"]


def primary_location(locations: Column) -> dict[str, Column]:
    """Fields of the first location, keyed by output column name."""
    first = F.get(locations, 0)
    details = first["geonames_details"]
    return {
        "country_code": details["country_code"],
        "country_name": details["country_name"],
        "location_name": details["name"],
        "latitude": details["lat"],
        "longitude": details["lng"],
        "geonames_id": first["geonames_id"],
    }
