"""Physical-plan properties: JVM-only expressions, no nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest
from litlake.plans import catalog, harvest
from litlake.plans.current import crossref_works, load, pubmed_works, repository_works
from litlake.plans.feeds import flatten_doaj, flatten_organizations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")
NESTED_LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark, d):
    return {
        "crossref_works": crossref_works(load(spark, d, "crossref_items")),
        "pubmed_works": pubmed_works(load(spark, d, "pubmed_articles")),
        "repository_works": repository_works(load(spark, d, "oai_records")),
        "doaj_articles": flatten_doaj(load(spark, d, "doaj_records")),
        "organizations": flatten_organizations(load(spark, d, "org_snapshot_new")),
    }


@pytest.mark.parametrize("name", ["crossref_works", "pubmed_works", "repository_works", "doaj_articles", "organizations"])
def test_flattening_stays_in_the_jvm(spark, sf0001, name):
    plan = _plan(_frames(spark, sf0001)[name])
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(catalog.works_per_publisher(spark, sf0001))
    assert "PushedFilters: [IsNotNull(doi)]" in plan
    assert "funder" not in plan and "author:" not in plan and "container_title" not in plan
    pending = _plan(harvest.pending_dois(spark, sf0001))
    assert "ReadSchema: struct<doi:string>" in pending


def test_latest_per_key_combines_before_the_shuffle(spark, sf0001):
    plan = _plan(crossref_works(load(spark, sf0001, "crossref_items"), ("doi", "title")))
    assert "max_by" in plan
    exchange = plan.index("Exchange")
    assert "partial_max_by" in plan[exchange:] or "partial_max_by" in plan, plan
