"""Fingerprints of made-up texts: their agreement against the true share of common shingles."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from litlake.llm.fingerprints import likeness, with_fingerprint


def _shingles(text: str | None) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _pairs(size: int) -> list[tuple[str, str]]:
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    out = []
    for k in range(150):
        a, b = [[word() for _ in range(size)] for _ in range(2)]
        cut = size * k // 150
        out.append((" ".join(a), " ".join(a[:cut] + b[cut:])))
    return out


def _compared(spark, pairs: list[tuple]) -> list:
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "fa"), "b", "fb")
    return df.select("a", "b", "fa", "fb", likeness(F.col("fa"), F.col("fb")).alias("near")).collect()


def test_agreement_estimates_the_common_shingles(spark):
    for size, error in ((2000, 0.05), (60, 0.07)):
        rows = _compared(spark, _pairs(size))
        true = np.array([len(_shingles(r.a) & _shingles(r.b)) / len(_shingles(r.a) | _shingles(r.b)) for r in rows])
        off = np.array([r.near for r in rows]) - true
        assert np.sqrt((off**2).mean()) < error and abs(off.mean()) < 0.02
        assert all(len(r.fa) == 128 for r in rows)


def test_short_blank_and_very_long_texts(spark):
    long = "word " * 300_000
    rows = _compared(spark, [(None, ""), (" \n", "a"), ("A b\tc", "a  B c "), ("a b c d e f", "a b c d e f"), (long, long.upper()), ("one", "two")])
    assert [r.near for r in rows] == [1.0, 0.0, 1.0, 1.0, 1.0, rows[5].near] and rows[5].near < 0.2
    assert rows[0].fa == rows[0].fb == rows[1].fa == ""
    assert len(rows[4].fa) == 128


def test_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, fingerprint string")
    (row,) = with_fingerprint(docs).collect()
    assert row.asDict().keys() == {"doc_id", "text", "fingerprint"} and len(row.fingerprint) == 128
    assert with_fingerprint(docs.limit(0)).collect() == []
