"""Toxic wording and clean words that begin like it."""

from __future__ import annotations

import random

from litlake.llm import quality


def test_clean_words_that_begin_like_insults(spark):
    """All texts are made up for the test, the insults too."""
    rng = random.Random(6)
    plain = "the river runs along a green valley and people walk there every day with their dogs".split()
    def text(*words: str) -> str:
        return " ".join(rng.sample([*rng.sample(plain, 12), *words], 12 + len(words)))
    insults = ["pathetic", "worthless", "loser", "дурак", "你是白痴吗", "白痴一个", "那个白痴又来了"]
    rows = [(i, text(rng.choice(insults)) if i % 2 else text(), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = quality.learn(docs.drop("toxic"), docs.drop("text"))
    for words in (["path", "pathology"], ["worth", "lose"], ["дуб", "душа"], ["你好", "白天"]):
        assert model.score(text(*words))[1] < 0.5, words
    for words in (["Pathetic!"], ["(worthless)", "loser,"], ["Дурак"], ["他真是白痴。"]):
        assert model.score(text(*words))[1] >= 0.5, words
