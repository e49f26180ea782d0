"""Packing tokenised documents into training sequences of equal length and similar cost.

Each task packs the documents it reads, in batches of bounded size, so nothing is shuffled; small
partitions are read together, as each task leaves some padding. Whole
sequences are cut off long documents first. What is left is placed in descending length, each into
the sequence with the lowest attention cost so far (a linear plus a quadratic term in the length of
every piece) that still has room. A document that fits nowhere whole is cut over the sequences with
the most room, so a batch leaves less than one sequence of padding.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = np.array([1], "<u4").tobytes()
#: Attention cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1 / 1024
#: Tokens that a task packs together.
BATCH_TOKENS = 4_000_000
#: Bytes of text that a task reads at least, if there are as many.
LEAST_BYTES = 1 << 22
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class ByteTokenizer(dict):
    """Token ids of a byte-level BPE vocabulary, as little-endian unsigned 32-bit integers.

    ``path`` is a file of ranks (base64 token and id on each line); the JSON file of the same name
    beside it lists the added tokens, whose strings in a text become their single ids. The split
    pattern always breaks before a single space, so words are encoded once with that space and
    remembered here; a text with longer runs of white space or an added token is encoded whole.
    Runs of white space that are too long for the pattern's engine are left to ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
            self._added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self._added)
        self._json = f"{os.path.splitext(path)[0]}.json"

    def _whole(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode(text, allowed_special="all")
        except ValueError:  # the pattern's engine gives up on very long runs of white space
            from tokenizers import Tokenizer

            ids = Tokenizer.from_file(self._json).encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self._whole(f" {word}")
        return ids

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(self.__getitem__, words))
        except KeyError:
            return self._whole(text)


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pieces of the documents of these lengths: rows of (document, start, length, sequence, offset).

    Every token lies in exactly one piece, no sequence holds more than ``capacity`` tokens, and all
    sequences but those of the last shortfall (less than ``capacity`` tokens in all) are full.
    """
    full = lengths // capacity
    rest = lengths % capacity
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    pieces = [np.stack([doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)], axis=1)]
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    placed = []
    for i in np.argsort(-rest, kind="stable"):
        at, left = full[i] * capacity, rest[i]
        while left:
            fits = np.where(room >= left, cost, np.inf)
            k = int(np.argmin(fits))
            if fits[k] == np.inf:
                k = int(np.argmax(room))
            n = min(left, room[k])
            placed.append((i, at, n, len(doc) + k, capacity - room[k]))
            room[k] -= n
            cost[k] += LINEAR * n + QUADRATIC * n * n
            at, left = at + n, left - n
    return np.concatenate([*pieces, np.array(placed, np.int64).reshape(-1, 5)])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document in pieces: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document's tokens are its text's and one end token; a null text is empty. ``start`` counts
    the document's tokens before the piece, ``offset`` those before it in its sequence, and
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    Rows that repeat an id are packed as documents of their own; an empty table gives no pieces.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.array([len(t) // 4 for t in tokens], np.int64)
            pieces = pack(lengths)
            doc, start, length, sequence, offset = pieces.T
            sums = [zlib.crc32(memoryview(tokens[d])[4 * s : 4 * (s + n)]) for d, s, n in pieces[:, :3].tolist()]
            columns = (start, length, np.array(sums, np.int64), lengths[doc], sequence + next_sequence, offset)
            next_sequence += int(sequence.max(initial=-1)) + 1
            own = pa.concat_arrays(ids).take(pa.array(doc))
            return pa.RecordBatch.from_arrays([own, *map(pa.array, columns)], names=["id", *_FIELDS])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids.append(part.column(0))
                for text in part.column(1).to_pylist():
                    tokens.append(tokenizer.ids(text or "") + END_OF_DOCUMENT)
                    held += len(tokens[-1]) // 4
                if held >= BATCH_TOKENS:
                    yield packed()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield packed()

    schema = f"id {id_type}, " + ", ".join(f"{name} long" for name in _FIELDS)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return docs.select(id_col, text_col).coalesce(max(1, size // LEAST_BYTES)).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), default_vocabulary())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
