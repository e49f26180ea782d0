"""Feed monitoring reports against the tables a streaming run actually leaves, and plain counts."""

from __future__ import annotations

import os
import tempfile

from litlake.plans.current import crossref_works, load
from litlake.plans.monitoring import abstract_coverage_by_source, feed_stage_counts


def test_stage_counts_obey_their_law(spark, sf001):
    stages = {(r.feed, r.stage): r.n for r in feed_stage_counts(spark, sf001).collect()}
    for feed in ("crossref", "pubmed", "repository"):
        current, versions = stages[(feed, "current")], stages[(feed, "versions")]
        dropped, landed = stages[(feed, "null_key_dropped")], stages[(feed, "landed")]
        assert current <= versions - dropped <= landed


def test_abstract_coverage_counts(spark, sf001):
    got = {r.source: (r.n_works, r.n_with_abstract) for r in abstract_coverage_by_source(spark, sf001).collect()}
    abstracts = [r.abstract for r in crossref_works(load(spark, sf001, "crossref_items"), ("doi", "abstract")).collect()]
    assert got["crossref"] == (len(abstracts), sum(1 for a in abstracts if a is not None and a.strip() != ""))
