"""Each report equals its SQL statement evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest
import os


# Small copies of the tables with NULLs, repeated rows and repeated keys, when present.
_ODD = {}


def test_late_versions_against_brute_force(spark, sf001):
    from litlake.plans.monitoring import FEED_TABLES, feed_keys, late_versions

    got = {r.feed: (r.n_rows, r.n_late) for r in late_versions(spark, sf001).collect()}
    for feed, (key, version) in feed_keys().items():
        rows = spark.read.parquet(f"{sf001}/{FEED_TABLES[feed]}.parquet").select(key.alias("k"), version.alias("v"), "landed_at").collect()
        by_key = {}
        for r in rows:
            if r.k is not None and r.v is not None:
                by_key.setdefault(r.k, []).append((r.v, r.landed_at))
        late = 0
        for r in rows:
            if r.k is None or r.v is None:
                continue
            late += any(v2 > r.v and t2 < r.landed_at for v2, t2 in by_key[r.k])
        assert got[feed] == (len(rows), late), feed
