"""Numeric features of texts, and a small logistic regression over them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.llm.common import mix, word_bounds, word_hashes

#: Columns of the letter-trigram vectors (a power of two).
TRIGRAM_COLUMNS = 2048
#: Marks and special spaces that part words. Joiners, which stand within words, are not among them.
_MARKS = re.compile(r"[!-/:-@\[-`{-~\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u200b\u2010-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]+")


def trigram_vector(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams: a vector of length 1, or 0 without any."""
    data = np.frombuffer(text.lower(), np.uint8)
    if len(data) < 3:
        return np.zeros(TRIGRAM_COLUMNS, np.float32)
    codes = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
    columns = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_COLUMNS.bit_length() + 1)
    return np.sqrt(np.bincount(columns, minlength=TRIGRAM_COLUMNS) / len(codes)).astype(np.float32)


def map_texts(docs: DataFrame, keep: list[str], text: str, run: Callable[[str], tuple], columns: str) -> DataFrame:
    """``keep`` and what ``run`` returns for each row's text (null: empty), as ``columns``."""
    names = [c.split()[0] for c in columns.split(", ")]
    schema = ", ".join([*(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep), columns])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [run(t or "") for t in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *map(pa.array, zip(*rows))], names=[*keep, *names])

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(each, schema)


def sampled(docs: DataFrame, id_col: str, share: Column | float) -> DataFrame:
    """A repeatable random share of the rows, drawn by id."""
    return docs.filter(F.pmod(F.xxhash64(id_col, F.lit(11)), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share)


def fit_dense(x: np.ndarray, y: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regressions of the 0/1 columns of ``y`` on ``x``; the last weight row is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros((x.shape[1], y.shape[1]), x.dtype)
    ahead, momentum = w, 0.9
    for _ in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        step = ahead - 4.0 * (slope + 1e-5 * ahead)
        ahead = step + momentum * (step - w)
        w = step
    return w


def fit_sparse(columns: list[np.ndarray], y: np.ndarray, size: int, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of columns: (weight of each column, constant)."""
    flat = np.concatenate(columns) if columns else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    w, constant = np.zeros(size), 0.0
    seen, seen_constant = np.full(size, 1e-6), 1e-6
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[flat], len(columns)) + constant, -30, 30))) - y
        slope = np.bincount(flat, error[row], size) + 1e-2 * w
        seen += slope**2
        w -= 0.3 * slope / np.sqrt(seen)
        seen_constant += error.sum() ** 2
        constant -= 0.3 * error.sum() / np.sqrt(seen_constant)
    return w, float(constant)


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where a character of a script without spaces starts: Chinese, Japanese, Thai and Lao."""
    out = (data >= 0xE3) & (data <= 0xE9)
    out[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    return out


def wordings(text: str) -> np.ndarray:
    """Hashes of a text's whole words, lower-cased and without marks.

    Chinese, Japanese, Thai and Lao are written without spaces, so every two neighbouring
    characters of these scripts count as a word too.
    """
    raw = _MARKS.sub(" ", text.lower()).encode("utf-8", "replace")
    words = word_hashes(raw)
    if raw.isascii():
        return words
    data = np.frombuffer(raw, np.uint8)
    own = unspaced(data)
    at = np.flatnonzero(own[:-3] & own[3:])
    pairs = np.zeros(len(at), np.uint64)
    for i in range(6):
        pairs = (pairs << np.uint64(8)) | data[at + i]
    return np.concatenate([words, mix(pairs)])
