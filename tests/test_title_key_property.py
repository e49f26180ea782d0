"""The title key equals a per-row statement of its rule on random strings."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litlake.functions.titles import STOPWORDS, TITLE_KEY_MAX_CHARS, title_key

PIECES = [
    "The", "the", "A", "an", "of", "and", "Café", "À", "straße", "øre", "<i>", "</i>", "<b", ">", "<", "x<y",
    "²", "_", "mice", " ", "  ", "\n", "-", "19", "Ωμέγα", "ΣΟΦΙΑ", "한국어", "研究", "naïve", "İstanbul", "é", "ﬁ",
]


def stated_key(title: str | None) -> str:
    """The rule in plain Python: cut, lower, strip accents, strip opening tags, drop stop words, keep letters."""
    if not title:
        return ""

    def word(c: str) -> bool:
        return c == "_" or c.isalnum()

    text = title[:TITLE_KEY_MAX_CHARS].lower()
    text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    kept, i = [], 0
    while i < len(text):
        if text[i] == "<" and i + 1 < len(text) and word(text[i + 1]):
            j = i + 1
            while j < len(text) and text[j] not in ">\n":
                j += 1
            if j < len(text) and text[j] == ">":
                i = j + 1
                continue
        kept.append(text[i])
        i += 1
    text, out, i = "".join(kept), [], 0
    while i < len(text):
        if word(text[i]):
            j = i
            while j < len(text) and word(text[j]):
                j += 1
            if text[i:j] not in STOPWORDS:
                out.append(text[i:j])
            i = j
        else:
            out.append(text[i])
            i += 1
    return "".join(c for c in "".join(out) if c.isalpha())


titles = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=40, max_size=40)


@settings(max_examples=5, deadline=None)
@given(titles)
def test_title_key_matches_stated_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.k for r in df.select(title_key(F.col("t")).alias("k")).collect()]
    assert got == [stated_key(t) for t in batch]
