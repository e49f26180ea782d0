"""The unified catalogue and reference resolution against row-by-row statements of their rules."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from litlake.functions.titles import title_key
from litlake.plans.current import crossref_works, load
from litlake.plans.references import reference_resolution
from litlake.plans.unified import unify_works

LONG, OTHER = "A long title about harvested rivers", "Another long title about frozen lakes"


def test_every_copy_finds_its_works(spark):
    """Made-up works and copies: by DOI, by title, shared titles, short titles, and copies alone."""
    merged = spark.createDataFrame(
        [("10.1/A", 1, LONG), ("10.1/b", None, LONG), (None, 2, "Short"), ("10.1/c", None, None)], "doi string, pmid long, title string")
    copies = spark.createDataFrame([
        ("repository", "r1", "10.1/a", "x"), ("repository", "r2", None, LONG), ("doaj", "d1", None, LONG.upper()),
        ("doaj", "d2", "10.1/new", OTHER), ("repository", "r3", "10.1/new", None), ("repository", "r4", None, OTHER),
        ("repository", "r5", None, "Short"), ("doaj", "d3", None, "Short"), ("doaj", "d4", None, None)], "feed string, id string, doi string, title string")
    got = sorted(((r.doi_key, r.pmid, r.title, r.repository_ids, r.doaj_ids) for r in unify_works(merged, copies).collect()), key=repr)
    assert got == sorted([
        ("10.1/a", 1, LONG, ["r1", "r2"], ["d1"]), ("10.1/b", None, LONG, ["r2"], ["d1"]), (None, 2, "Short", [], []), ("10.1/c", None, None, [], []),
        ("10.1/new", None, OTHER, ["r3"], ["d2"]), (None, None, OTHER, ["r4"], []),
        (None, None, "Short", ["r5"], []), (None, None, "Short", [], ["d3"]), (None, None, None, [], ["d4"])], key=repr)


def test_references_resolve_to_every_matching_work(spark, sf001):
    works = crossref_works(load(spark, sf001, "crossref_items"), ("doi", "title", "page", "created_date", "references"))
    rows = works.withColumn("key", title_key(F.col("title"))).withColumn("year", F.year("created_date")).collect()
    by_key = defaultdict(list)
    for r in rows:
        if len(r.key) > 20 and r.year:
            by_key[r.key, str(r.year)].append((r.doi, (r.page or "").split("-")[0].strip()))
    deposits = load(spark, sf001, "reference_deposits").select("doi", F.col("reference").alias("references"))
    want = []
    for source, lists in (("work", works.select("doi", "references")), ("deposit", deposits)):
        elements = lists.select("doi", F.posexplode("references").alias("at", "r")).filter("r.doi IS NULL").select("doi", "at", "r.*", title_key(F.col("r.article_title")).alias("k"))
        for e in elements.drop("key").collect():
            page = (e.first_page or "").strip()
            found = [(d, bool(p and p == page)) for d, p in by_key.get((e.k, (e.year or "").strip()), []) if not p or not page or p == page]
            want += [(source, e[0], e.at, d, same, len(found)) for d, same in found]
    assert want and sorted(tuple(r) for r in reference_resolution(spark, sf001).collect()) == sorted(want)
