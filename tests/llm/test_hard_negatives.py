"""Hard negatives against a full sort of all scores, over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from litlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def _rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    x = (centres[rng.integers(0, 6, 300)] + 0.4 * rng.normal(size=(300, 8))) / 4
    x[50:90] = x[50]  # a group of equal vectors
    rows = [(i, [float(v) for v in np.float32(v)], int(rng.integers(0, 3)), None) for i, v in enumerate(x)]
    odd = [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8, [0.5] * 7]
    return rows + [(300 + i, v, 1, None) for i, v in enumerate(odd)] + [(400, [0.1] * 8, None, None), (410, [0.5] * 7, 2, None)]


def _statement(rows: list[tuple]) -> set[tuple]:
    usable = [(i, l, [math.floor(256 * c) for c in v]) for i, v, l, _ in rows if l is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    out = set()
    for anchor, label, q in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, l) for i, l, v in usable if len(v) == len(q) and i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out |= {(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(inside)}
    return out


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_negatives_equal_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "TOGETHER", block // 4)
    monkeypatch.setattr(hard_negatives, "SCORED", 16)
    rows = _rows()
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 10 = 0").collect()
    assert {tuple(r) for r in got} == _statement(rows) and len(got) == len(_statement(rows))


def test_cells_are_visited_by_falling_bounds_that_hold():
    rng = np.random.default_rng(1)
    x, q = rng.normal(size=(2000, 6)), rng.normal(size=(5, 6))
    index = hard_negatives.MultiIndex(x)
    left, right = index.bounds(q)
    for k in range(5):
        visits = list(index.visit(left[k], right[k]))
        assert sorted(np.concatenate([rows for _, rows in visits])) == list(range(2000))
        bounds = [b for b, _ in visits]
        assert bounds == sorted(bounds, reverse=True)
        assert all((x[rows] @ q[k]).max() <= b for b, rows in visits)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
