"""Results do not depend on the session time zone (all dates and hours are UTC by definition)."""

from __future__ import annotations

import pytest

from litlake.plans import catalog, harvest, ingest, monitoring
from litlake.plans.current import load, repository_works
from tests.conftest import rows_of_spark

QUERIES = {
    "works_per_year_and_type": catalog.works_per_year_and_type,
    "harvest_hourly_throughput": harvest.harvest_hourly_throughput,
    "crossref_works_as_of": monitoring.crossref_works_as_of,
    "date_parse_quality": monitoring.date_parse_quality,
    "late_versions": monitoring.late_versions,
    "doaj_articles_job": ingest.doaj_articles_job,
    "repository_dates": lambda spark, d: repository_works(load(spark, d, "oai_records"), ("identifier", "published_date", "updated_date")),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_any_session_zone(spark, sf0001, name):
    query = QUERIES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(query(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = rows_of_spark(query(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
