"""Spelling variants against all pairs of words, over made-up words."""

from __future__ import annotations

import random

import pytest

from litlake.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _statement(n: dict[str, int]) -> set[tuple]:
    near = {w: sorted((v for v in n if _near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _words(letters: str, size: int) -> dict[str, int]:
    rng = random.Random(size)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(size)}
    return {w: rng.choice([3, 4, 7, 15, 40, 90]) for w in words} | {"ab" * 300: 3, "ab" * 300 + "b": 9, "ÿéàö×": 5, "yéàö×": 11}


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters):
    n = _words(letters, 500)
    got = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long").repartition(3))
    assert {tuple(r) for r in got.collect()} == _statement(n)


def test_many_small_boxes_in_several_parts_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BOX", 20)
    monkeypatch.setattr(spelling, "SAMPLE", 60)
    n = _words("abcd", 400)
    got = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == _statement(n)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 2)
    texts = [None, "", "Élan élan WORDS, words-words", "words1words " + "later " * 50_000, "cafés Cafés CAFéS CAFÉS ab"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("words", 5), ("later", 50_000), ("cafés", 3)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert spelling.word_counts(spark.createDataFrame([], "text string")).collect() == []
