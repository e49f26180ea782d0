"""Shared pieces of the corpus operators: table access and byte-level word hashing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from litlake.sources.storage import new_workspace

#: The six ASCII white-space characters: tab, line feed, vertical tab, form feed, return, space.
WHITE_SPACE = "\t\n\x0b\x0c\r "

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Texts are hashed in pieces of about this many bytes, so memory does not follow the longest text.
_PIECE = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so that joins are planned by its true size."""
    path = new_workspace(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``, with all columns.

    The dropped ids are stored first, so Spark sees how many there are: it broadcasts a short list
    and leaves the texts where they are, and shuffles both sides only for a long one.
    """
    return docs.join(stored(dropped.select(id_col)), id_col, "left_anti").select(*docs.columns)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd 64-bit multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 16)
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, m, np.uint64))])
                for m in (np.uint64(_MULTIPLIER), np.uint64(_INVERSE))
            )
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """``h`` with ``h[i]`` the polynomial hash of the first ``i`` bytes, modulo 2**64."""
    up, _ = _POWERS.get(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=out[1:])
    return out


def substring_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``; equal substrings get equal hashes wherever they stand."""
    _, down = _POWERS.get(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    edges = np.diff(np.concatenate([[True], _IS_SPACE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def _pieces(text: bytes):
    """Cut a text after white space, into pieces of about ``_PIECE`` bytes."""
    at = 0
    while len(text) - at > _PIECE:
        end = at + _PIECE
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each white-space separated word, A-Z lower-cased, in text order."""
    out = []
    for piece in _pieces(text.lower()):
        data = np.frombuffer(piece, np.uint8)
        start, end = word_bounds(data)
        out.append(substring_hash(prefix_hash(data), start, end))
    return np.concatenate(out)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    w = word_hashes(text)
    if not len(w):
        return w
    n = min(words, len(w))
    out = np.full(len(w) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_MULTIPLIER) + w[i : len(w) - n + 1 + i])
    return np.unique(out)
