"""Feed jobs read a table as one file, as a folder of part files, and when it is empty."""

from __future__ import annotations

import os
import tempfile

import pytest

from litlake.plans import ingest

JOBS = {
    "crossref_items": ingest.crossref_works_job, "pubmed_articles": ingest.pubmed_works_job, "oai_records": ingest.repository_works_job,
}


@pytest.mark.parametrize("table", JOBS)
def test_same_rows_from_a_file_a_folder_and_none_from_an_empty_table(spark, sf0001, table):
    folder, nothing = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    rows.repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    rows.limit(0).write.parquet(os.path.join(nothing, f"{table}.parquet"))
    one, parts, none = (JOBS[table](spark, d) for d in (sf0001, folder, nothing))
    key = one.columns[0]
    assert one.count() == parts.count() > 0
    assert one.select(key).exceptAll(parts.select(key)).count() == 0
    assert none.count() == 0 and none.columns == one.columns


def test_a_lasting_root_is_resumed(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest.repository_works_job(spark, sf0001, root).count()
    assert ingest.repository_works_job(spark, sf0001, root).count() == first
    assert spark.read.parquet(f"{root}/landing").count() == spark.read.parquet(f"{sf0001}/oai_records.parquet").count()
