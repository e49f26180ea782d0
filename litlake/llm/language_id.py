"""Language identification with error-correcting output codes.

Every language has a codeword, a row of a Hadamard matrix, so any two differ in half of their bits.
One logistic regression over hashed byte trigrams predicts each bit. A text gets the language whose
codeword has the smallest loss, where a bit counts by how well its classifier did on the texts it
learned from. Texts whose two best codewords are nearly as good are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents
from litlake.llm.features import TRIGRAM_COLUMNS, fit_dense, map_texts, sampled, trigram_vector

#: Texts of each language to learn from, about; all of them where there are fewer.
TEXTS_PER_LANGUAGE = 1200
#: Below this difference in probability between the two best languages a text is ambiguous.
CLEAR_MARGIN = 0.2
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; any two rows differ in half of a power of two bits."""
    bits = max(8, 1 << languages.bit_length()) - 1
    common = (np.arange(languages)[:, None] + 1) & (np.arange(bits)[None, :] + 1)
    return 1 - 2 * (np.bitwise_count(common) % 2).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    bit_weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is ambiguous."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        votes = trigram_vector(text.encode("utf-8", "replace")) @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -codewords(len(self.languages)) * votes) @ self.bit_weights
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(np.argmax(share))
        return self.languages[best], float(share[best]), bool(share[best] - np.delete(share, best).max(initial=0) < CLEAR_MARGIN)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows with a text and a language; a bounded sample of each language is read."""
    labelled = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((TRIGRAM_COLUMNS + 1, 0)), np.zeros(0))
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col(lang_col) == language, min(1.0, TEXTS_PER_LANGUAGE / n)).otherwise(share)
    rows = map_texts(
        sampled(labelled, id_col, share), [lang_col], text_col,
        lambda t: (trigram_vector(t.encode("utf-8", "replace")).tobytes(),), "vector binary",
    ).collect()
    x = np.array([np.frombuffer(r[1], np.float32) for r in rows]).reshape(-1, TRIGRAM_COLUMNS)
    bits = codewords(len(languages))[[languages.index(r[0]) for r in rows]]
    weights = fit_dense(x, (bits > 0).astype(np.float32))
    right = ((x @ weights[:-1] + weights[-1]) * bits > 0).mean(axis=0) if len(x) else np.ones(bits.shape[1])
    return LanguageModel(languages, weights, np.maximum(2 * right - 1, 0.01))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) for every row, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0. Other columns play no part.
    """
    return map_texts(docs, [id_col], text_col, model.predict, "lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = learn(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
