"""Hand-derived cases for the column functions (title keys, identifiers, dates, nested fields)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from litlake.functions.dates import date_from_parts, datestamp_timestamp, year_or_date
from litlake.functions.identifiers import doaj_doi, doi_from_identifiers, orcid_id, repository_of, url_host
from litlake.functions.nested import article_ids, issn_set, label_name
from litlake.functions.titles import title_key

TITLE_CASES = [
    (None, ""),
    ("", ""),
    ("The Effect of Café Culture on Sleep", "effectcafeculturesleep"),
    ("À la carte", "lacarte"),
    ("<i>E. coli</i> in Water", "ecoliiwater"),
    ("x<y and z>w", "xw"),
    ("COVID-19: Part 2", "covidpart"),
    ("Vitamin A and the Eye", "vitaminandeye"),
    ("of_mice", "ofmice"),
    ("a² law", "alaw"),
    ("Straße", "straße"),
    ("x" * 500 + "y", "x" * 500),
    ("<b unclosed tag", "bunclosedtag"),
    ("line<i\n>break", "lineibreak"),
    ("한국", "한국"),
]


def test_title_key_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLE_CASES], "t string")
    got = [r.k for r in df.select(title_key(F.col("t")).alias("k")).collect()]
    assert got == [k for _, k in TITLE_CASES]


def test_title_key_drops_closing_tags_on_request(spark):
    df = spark.createDataFrame([("<i>E. coli</i> in Water",)], "t string")
    from litlake.functions.titles import title_key as key

    assert df.select(key(F.col("t"), closing_tags=True).alias("k")).first().k == "ecoliwater"


def _one(spark, expr, rows, ddl):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_article_ids(spark):
    ids = [("10.1/AB", "doi"), ("10.1/c", "doi"), ("7", "pubmed")]
    df = spark.createDataFrame([(ids,), ([("x", "pubmed")],)], "a array<struct<_VALUE:string,_IdType:string>>")
    got = [r.i for r in df.select(article_ids(F.col("a")).alias("i")).collect()]
    assert got[0].pmid == 7 and got[0].doi == "10.1/ab" and got[0].pmcid is None
    assert got[1].pmid is None


def test_issn_set(spark):
    got = _one(spark, issn_set(F.col("a"), F.col("b")), [("1234-5678", "1234-5678"), (None, " ")], "a string, b string")
    assert got == [["1234-5678"], []]


@pytest.mark.parametrize(
    "parts, expected",
    [
        (("2020", "3", "7"), dt.date(2020, 3, 7)),
        (("2020", "3", None), dt.date(2020, 3, 1)),
        (("2020", None, None), dt.date(2020, 1, 1)),
        (("2020", "Jan", "05"), None),
        (("2020", "02", "30"), None),
        ((None, None, None), None),
        (("2020", None, "7"), dt.date(2020, 7, 1)),
    ],
)
def test_date_from_parts(spark, parts, expected):
    got = _one(spark, date_from_parts(F.col("y"), F.col("m"), F.col("d")), [parts], "y string, m string, d string")
    assert got == [expected]


def test_date_from_parts_month_names_opt_in(spark):
    got = _one(spark, date_from_parts(F.col("y"), F.col("m"), F.col("d"), month_names=True), [("2020", "Jan", "05")], "y string, m string, d string")
    assert got == [dt.date(2020, 1, 5)]


def test_year_or_date(spark):
    rows = [("1999",), ("1999-05-04",), ("1999-05",), ("1999-05-04T10:00:00Z",), ("1999-13-01",), (None,)]
    got = _one(spark, year_or_date(F.col("s")), rows, "s string")
    assert got == [dt.date(1999, 1, 1), dt.date(1999, 5, 4), None, None, None, None]


def test_datestamp_timestamp_is_utc(spark):
    rows = [("2021-04-28T19:21:43Z",), ("2022-03-21 09:21:32Z",), ("2022-07-04",), ("",), ("junk",), ("2022-02-30",)]
    got = _one(spark, F.unix_seconds(datestamp_timestamp(F.col("s"))), rows, "s string")
    expect = [
        int(dt.datetime(2021, 4, 28, 19, 21, 43, tzinfo=dt.timezone.utc).timestamp()),
        int(dt.datetime(2022, 3, 21, 9, 21, 32, tzinfo=dt.timezone.utc).timestamp()),
        int(dt.datetime(2022, 7, 4, tzinfo=dt.timezone.utc).timestamp()),
        None, None, None,
    ]
    assert got == expect


def test_repository_of(spark):
    got = _one(spark, repository_of(F.col("s")), [("oai:Lib.Example.org:42",), ("Shelf:9",), ("OAI:x:1",)], "s string")
    assert got == ["lib.example.org", "shelf", "oai"]


def test_doi_from_identifiers(spark):
    rows = [(["urn:x", "DOI:10.1/AB", "https://doi.org/10.1/c"],), (["http://dx.doi.org/10.1/c"],), (["10.1/c"],), ([],), (None,)]
    got = _one(spark, doi_from_identifiers(F.col("a")), rows, "a array<string>")
    assert got == ["10.1/ab", None, None, None, None]


def test_doaj_doi(spark):
    rows = [(["1234-5678", "https://doi.org/10.5/X"],), (["10.7/Y", "https://doi.org/10.5/X"],), (["https://example.org/a"],)]
    assert _one(spark, doaj_doi(F.col("a")), rows, "a array<string>") == ["10.5/x", "10.7/y", None]


def test_label_name(spark):
    rows = [([("EU", ["acronym"]), ("Example U", ["label"])],), ([("EU", ["acronym"])],)]
    got = _one(spark, label_name(F.col("n")), rows, "n array<struct<value:string,types:array<string>>>")
    assert got == ["Example U", None]


def test_url_host_and_orcid(spark):
    assert _one(spark, url_host(F.col("u")), [("https://Journals.Example.com:8080/a",), ("no-scheme",), ("http://x.example.org",)], "u string") == [
        "journals.example.com", None, "x.example.org"
    ]
    assert _one(spark, orcid_id(F.col("o")), [("https://orcid.org/0000-0002-1825-009x",), ("0000-0001",)], "o string") == [
        "0000-0002-1825-009X", "0000-0001"
    ]


def test_first_keys_exact_for_large_caps(spark, sf001):
    from litlake.operators.relational import first_keys

    dois = spark.read.parquet(f"{sf001}/crossref_items.parquet").select("doi").filter("doi is not null").distinct()
    want = [r.doi for r in dois.orderBy("doi").limit(300).collect()]
    got = sorted(r.doi for r in first_keys(dois, "doi", 300, small=10, ranges=16).collect())
    assert got == want
    everything = first_keys(dois, "doi", 10**6, small=10, ranges=16).count()
    assert everything == dois.count()
