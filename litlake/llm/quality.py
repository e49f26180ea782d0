"""A quality classifier that learns from heuristic labellers, without human quality labels.

Labellers look at simple properties of a text and vote bad or abstain. They overlap and err,
so expectation maximisation over the counts of all vote patterns estimates how accurate each one
is and how likely a text with a given pattern is good. These posterior labels then train a linear
scorer over hashed words and properties, which judges every document. A second scorer of
the same kind learns toxic wording from labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents, word_bounds, word_hashes
from litlake.llm.features import fit_sparse, map_texts, sampled, unspaced, wordings

#: Documents that each scorer learns from, about.
TRAINING_TEXTS = 12_000
#: Hashed columns of the scorers, and levels into which each property is cut.
COLUMNS, LEVELS = 1 << 18, 16

#: Labellers are chosen so that each condemns at most this share of the good texts. Without that
#: bound, a fault that only one labeller sees would be explained as that labeller's error.
FALSE_ALARMS = 0.0005

#: Each labeller: a property of the text, and the value from which it votes bad. Below that it abstains.
LABELLERS = (
    ("capitals", 0.5),
    ("symbols", 0.08),
    ("mark_runs", 0.3),
    ("repeats", 0.15),
    ("echoes", 0.15),
    ("bare_marks", 0.1),
    ("common_word", 0.2),
    ("long_words", 0.6),
)


def properties(text: str) -> np.ndarray:
    """The labellers' properties of a text, each from 0 to 1.

    Lengths are counted in characters; in scripts without spaces two characters count as a word.
    """
    raw = text.encode("utf-8", "replace")
    words = word_hashes(raw)
    if not len(words):
        return np.zeros(len(LABELLERS))
    data = np.frombuffer(raw, np.uint8)
    marks = _KIND[data] == 2
    kind = np.bincount(_KIND[data if raw.isascii() else data[(data & 0xC0) != 0x80]], minlength=4)
    lengths = kind[:3].sum() / (len(words) + (0 if raw.isascii() else unspaced(data).sum() / 2))
    _, counts = np.unique(words, return_counts=True)
    return np.array([
        kind[1] / max(1, kind[0] + kind[1]),
        kind[2] / (kind[:3].sum() + 20),
        min(1, (marks[1:] & marks[:-1]).sum() / len(words)),
        np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0,
        np.mean(words[2:] == words[:-2]) if len(words) > 2 else 0,
        np.mean(marks[word_bounds(data)[0]]),
        counts.max() / len(words) if len(words) >= 20 else 0,
        min(1, max(0, lengths - 8) / 20),
    ])


#: 0 small letters, digits and other scripts, 1 capitals, 2 ASCII marks, 3 space and control.
_KIND = np.array([3 if b <= 32 or b == 127 else 1 if 65 <= b <= 90 else 0 if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 2 for b in range(256)])


def votes(values: np.ndarray) -> int:
    """The labellers' votes as the bits of a number; a bit is set where one votes bad."""
    return sum(1 << i for i, (value, (_, bad)) in enumerate(zip(values, LABELLERS)) if value >= bad)


def posteriors(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """How likely a text with each vote pattern is good, from the counts of all patterns.

    Starts from the belief that a text with any bad vote is bad.
    """
    codes = np.array(sorted(counts), np.int64)
    n = np.array([counts[c] for c in codes.tolist()], float)
    bad = codes[:, None] >> np.arange(len(LABELLERS)) & 1
    good = np.where(bad.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        prior = (n @ good + 1) / (n.sum() + 2)
        odds = np.full(len(codes), np.log(prior / (1 - prior)))
        for weight, sign, most in ((n * good, 1, FALSE_ALARMS), (n * (1 - good), -1, 0.999)):
            rate = np.minimum((weight @ bad + 0.1) / (weight.sum() + 1), most)
            odds += sign * (bad @ np.log(rate) + (1 - bad) @ np.log(1 - rate))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(codes.tolist(), good.tolist()))


def columns_of(text: str, values: np.ndarray) -> np.ndarray:
    """The distinct hashed columns of a text: its words and the levels of its properties."""
    words = wordings(text) & np.uint64(COLUMNS - 1)
    levels = COLUMNS + np.arange(len(values)) * LEVELS + np.minimum((values * LEVELS).astype(int), LEVELS - 1)
    return np.concatenate([np.unique(words).astype(np.int64), levels])


_SIZE = COLUMNS + len(LABELLERS) * LEVELS


@dataclass(frozen=True)
class QualityModel:
    quality: tuple[np.ndarray, float]
    toxicity: tuple[np.ndarray, float] | None

    def score(self, text: str) -> tuple[float, float, bool]:
        """Probability of good quality, probability of toxic wording, and whether the text is kept."""
        columns = columns_of(text, properties(text))
        good, toxic = (
            0.0 if m is None else float(1 / (1 + np.exp(-np.clip(m[0][columns].sum() + m[1], -30, 30))))
            for m in (self.quality, self.toxicity)
        )
        return good, toxic, good >= 0.5 and toxic < 0.5


def _training(docs: DataFrame, keep: list[str], id_col: str, text_col: str, total: int) -> list:
    def run(text: str) -> tuple[int, bytes]:
        values = properties(text)
        return votes(values), columns_of(text, values).astype("<i4").tobytes()

    return map_texts(sampled(docs, id_col, min(1.0, TRAINING_TEXTS / max(total, 1))), keep, text_col, run, "votes long, columns binary").collect()


def learn(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Estimate the labellers' accuracy over all of ``docs`` and train the scorers on samples.

    ``labels`` (id, toxic 0 or 1) is what the toxicity scorer learns from; without it, or without
    any toxic example, no document counts as toxic.
    """
    cast = map_texts(docs, [], text_col, lambda t: (votes(properties(t)),), "votes long")
    counts = {r[0]: r[1] for r in cast.groupBy("votes").count().collect()}  # at most 2 ** labellers rows
    good = posteriors(counts)
    rows = _training(docs, [], id_col, text_col, sum(counts.values()))
    quality = fit_sparse([np.frombuffer(r[1], "<i4") for r in rows], np.array([good[r[0]] for r in rows]), _SIZE)
    toxicity = None
    if labels is not None:
        known = docs.select(id_col, text_col).join(labels.filter("toxic is not null").select(id_col, "toxic"), id_col)
        rows = _training(known, ["toxic"], id_col, text_col, labels.count())
        toxic = np.array([float(r[0]) for r in rows])
        if toxic.any():
            toxicity = fit_sparse([np.frombuffer(r[2], "<i4") for r in rows], toxic, _SIZE)
    return QualityModel(quality, toxicity)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, quality, toxicity, kept) for every row, from its whole text; a null text is empty."""
    return map_texts(docs, [id_col], text_col, model.score, "quality double, toxicity double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that the model keeps, with all their columns."""
    kept = F.pandas_udf(lambda texts: texts.map(lambda t: model.score(t or "")[2]), "boolean")
    return docs.filter(kept(text_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is worth training on."""
    docs = documents(spark, data_dir)
    return score_quality(docs, learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
