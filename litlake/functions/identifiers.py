"""Identifier expressions: DOI keys, repository names, ORCIDs, hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The resolver prefix that marks a DOI URL.
DOI_URL_PREFIX = "https://doi.org/"

# Longest DOI kept from a repository identifier.
MAX_REPOSITORY_DOI_CHARS = 1000


def doi_key(col: Column) -> Column:
    """The cross-feed DOI key: lower-cased, not trimmed. NULL stays NULL."""
    return F.lower(col)


def repository_of(identifier: Column) -> Column:
    """Repository name of an OAI identifier.

    Split on ':'; the second part when the identifier starts with 'oai:' (case-sensitive), else
    the first; lower-cased.
    """
    parts = F.split(identifier, ":")
    return F.lower(F.when(identifier.startswith("oai:"), F.get(parts, 1)).otherwise(F.get(parts, 0)))


def doi_from_identifiers(identifiers: Column) -> Column:
    """First identifier carrying a DOI as 'doi:...' or 'https://doi.org/...' (any case).

    The prefix is removed and the DOI lower-cased and cut to 1,000 characters. Other forms
    (dx.doi.org, bare DOIs) do not count. NULL if none.
    """
    pattern = r"(?i)^(doi:|https://doi\.org/)"
    hits = F.filter(identifiers, lambda x: x.rlike(pattern))
    first = F.get(hits, 0)
    return F.substring(F.lower(F.regexp_replace(first, pattern, "")), 1, MAX_REPOSITORY_DOI_CHARS)


def doaj_doi(identifiers: Column) -> Column:
    """First DOAJ identifier that is a DOI ('10.' or 'https://doi.org/'), prefix removed, lower-cased."""
    hits = F.filter(identifiers, lambda x: x.startswith("10.") | x.startswith(DOI_URL_PREFIX))
    first = F.get(hits, 0)
    return F.lower(
        F.when(first.startswith(DOI_URL_PREFIX), F.substring(first, len(DOI_URL_PREFIX) + 1, 1 << 30))
        .otherwise(first)
    )


def doi_from_url(url: Column) -> Column:
    """The DOI of a 'https://doi.org/DOI' URL (case-sensitive prefix), else NULL."""
    return F.when(
        url.startswith(DOI_URL_PREFIX), F.substring(url, len(DOI_URL_PREFIX) + 1, 1 << 30)
    )


def url_host(url: Column) -> Column:
    """Host of a URL: text after the first '://' up to '/', ':' or the end, lower-cased.

    NULL when the URL has no '://'.
    """
    return F.when(
        F.instr(url, "://") > 0,
        F.lower(F.regexp_extract(url, r"^.*?://([^/:]*)", 1)),
    )


def orcid_id(orcid: Column) -> Column:
    """An ORCID URL or id reduced to the text after its last '/', upper-cased."""
    return F.upper(F.substring_index(orcid, "/", -1))
