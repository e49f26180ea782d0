"""The latest-per-key reduction against a brute-force statement, on random rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from litlake.operators.incremental import latest_by_key, reduce_latest

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3), st.text("xyz", max_size=3)),
    min_size=1, max_size=60,
)


def _best_versions(data):
    best = {}
    for key, version, landed, _ in data:
        rank = (version is not None, version if version is not None else -1, landed)
        best[key] = max(best.get(key, rank), rank)
    return best


@settings(max_examples=5, deadline=None)
@given(rows, st.integers(1, 4))
def test_latest_by_key_picks_a_whole_top_row_whatever_the_split(spark, data, split):
    ddl = "key string, version int, landed int, payload string"
    df = spark.createDataFrame(data, ddl)
    once = {r.key: (r.version, r.landed, r.payload) for r in latest_by_key(df, ["key"], ["version", "landed"]).collect()}
    best = _best_versions(data)
    assert set(once) == set(best)
    for key, (version, landed, payload) in once.items():
        assert (key, version, landed, payload) in data
        assert (version is not None, version if version is not None else -1, landed) == best[key]
    # Folding the rows in ``split`` arbitrary chunks gives the same table.
    table = None
    for i in range(split):
        part = spark.createDataFrame(data[i::split] or data[:1], ddl)
        table = reduce_latest(table, latest_by_key(part, ["key"], ["version", "landed"], keep_sequence=True), ["key"])
    folded = {r.key: (r.version, r.landed, r.payload) for r in table.collect()}
    assert folded == once
