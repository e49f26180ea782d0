"""Removing long byte strings that occur more than once in a corpus, with suffix arrays.

Equal strings have to meet in one place. Every string of the given length holds a sampled anchor,
the smallest hash of its substrings of ``ANCHOR_BYTES``, and equal strings hold the same one. So a
text falls into fragments, each with one anchor, and only fragments whose anchor occurs again can
hold a repeat. Equal fragments are compared once. Fragments are dealt by anchor to shards of bounded
size; each shard gets a suffix array by induced sorting, and common prefixes of neighbouring
suffixes show which strings are repeated. An anchor in a common passage can have more fragments than
a shard holds, since their edges differ; their strings meet by hashes of all their bytes instead.
What was found returns to every place of the fragment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents, prefix_hash, stored, substring_hash
from litlake.llm.suffix_array import repeated_starts, suffix_array
from litlake.sources.storage import materialize

REPEAT_BYTES = 200
ANCHOR_BYTES = 80
#: Bytes of fragments in one suffix array, about. Anchors with more are compared by hashes of strings.
SHARD_BYTES = 1_500_000
#: Texts are cut into fragments in pieces of at most this many bytes (a power of two).
_PIECE = 1 << 20


def fragments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, content, start, starts) of the fragments of a text, in arrays.

    A fragment covers the strings of ``length`` bytes that begin at its ``starts`` positions from
    ``start`` on; ``anchor`` and ``content`` are hashes of their common anchor and of all its bytes.
    """
    window = length - ANCHOR_BYTES + 1
    mask = np.uint64(2 * _PIECE - 1)
    for at in range(0, len(text) - length + 1, _PIECE):
        data = np.frombuffer(text, np.uint8, min(len(text) - at, _PIECE + length - 1), at)
        prefix = prefix_hash(data)
        places = np.arange(len(data) - ANCHOR_BYTES + 1)
        hashes = substring_hash(prefix, places, places + ANCHOR_BYTES)
        least = (hashes & ~mask) | places.astype(np.uint64)
        width = 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: len(least) - window + width], least[window - width :])
        place = (least & mask).astype(np.int64)
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        end = np.append(start[1:], len(place)) + length - 1
        yield hashes[place[start]], substring_hash(prefix, start, end), start + at, end - start - length + 1


def _located(docs: DataFrame, length: int) -> DataFrame:
    """All fragments of documents (id, text as bytes): (id, anchor, content, start, starts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [(i, f) for i, text in enumerate(part.column(1)) for f in fragments(text.as_py(), length)]
                row = np.repeat([i for i, _ in found], [len(f[0]) for _, f in found]).astype(np.int64)
                columns = [np.concatenate([f[k] for _, f in found] or [np.zeros(0)]).astype(np.uint64).view(np.int64) for k in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(columns[0]), pa.array(columns[1]), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                    names=["id", "anchor", "content", "start", "starts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, anchor long, content long, start int, starts int")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of one place of each fragment: (anchor, content, copies, bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                places = batch.column("places")[i].as_py()
                yield pa.RecordBatch.from_arrays([
                    *(pa.array([p[k] for p in places], pa.int64()) for k in ("anchor", "content", "copies")),
                    pa.array([text[p["start"] : p["start"] + p["starts"] + length - 1] for p in places], pa.binary()),
                ], names=["anchor", "content", "copies", "bytes"])

    return texts.mapInArrow(run, "anchor long, content long, copies long, bytes binary")


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """Runs of repeated strings in a shard's fragments: (anchor, content, first, last) start positions.

    A fragment with several places stands in the array twice, which shows all of it as repeated.
    """
    twice = np.flatnonzero(table.column("copies").to_numpy() > 1)
    row = np.concatenate([np.arange(len(table)), twice])
    pieces = table.column("bytes").to_pylist()
    # The byte 255, which no UTF-8 text holds, keeps matches within their fragment.
    text = np.frombuffer(b"\xff".join([pieces[i] for i in row]) + b"\xff", np.uint8)
    sizes = np.array([len(pieces[i]) for i in row])
    begin = np.cumsum(sizes + 1) - sizes - 1
    own = np.repeat(np.arange(len(row)), sizes + 1)
    within = np.arange(len(text)) - begin[own]
    found = repeated_starts(text, suffix_array(text), length, within <= sizes[own] - length)[: begin[len(table)] if len(twice) else None]
    edges = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    return pa.table({
        "anchor": table.column("anchor").take(pa.array(own[first])), "content": table.column("content").take(pa.array(own[first])),
        "first": pa.array(within[first].astype(np.int32)), "last": pa.array(within[last].astype(np.int32)),
    })


def split_frequent(cut: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fragments whose anchor's fragments fit into one suffix array, and the others."""
    frequent = stored(cut.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size")).filter(F.col("size") > SHARD_BYTES).select("anchor"))
    return cut.join(frequent, "anchor", "left_anti"), cut.join(frequent, "anchor", "left_semi")


def _strings(cut: DataFrame, length: int) -> DataFrame:
    """Every string of fragments by its hash: (anchor, content, copies, first, string)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                pieces = part.column("bytes").to_pylist()
                sizes = np.array([len(p) for p in pieces])
                starts = sizes - length + 1
                own = np.repeat(np.arange(len(pieces)), starts)
                first = np.arange(len(own)) - (np.cumsum(starts) - starts)[own]
                place = (np.cumsum(sizes) - sizes)[own] + first
                hashes = substring_hash(prefix_hash(np.frombuffer(b"".join(pieces), np.uint8)), place, place + length)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(own)) for c in ("anchor", "content", "copies")), pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64))],
                    names=["anchor", "content", "copies", "first", "string"])

    return cut.select("anchor", "content", "copies", "bytes").mapInArrow(run, "anchor long, content long, copies long, first int, string long")


def _repeats_by_hash(cut: DataFrame, length: int) -> DataFrame:
    """What ``_repeats`` finds, for fragments of anchors of any frequency."""
    strings = _strings(cut, length)
    again = stored(strings.groupBy("anchor", "string").agg(F.sum("copies").alias("n")).filter("n > 1").select("anchor", "string"))
    starts = strings.join(again, ["anchor", "string"], "left_semi").groupBy("anchor", "content").agg(F.collect_list("first").alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts")
            own = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first = lists.flatten().to_numpy()
            first = first[np.lexsort((first, own))]
            new = np.append(True, (own[1:] != own[:-1]) | (first[1:] != first[:-1] + 1))[: len(own)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(own[new])) for c in ("anchor", "content")), pa.array(first[new]), pa.array(first[np.append(new[1:], True)[: len(own)]])],
                names=["anchor", "content", "first", "last"])

    return starts.mapInArrow(run, "anchor long, content long, first int, last int")


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges covered by repeated strings: (id, spans), for the rows that have any.

    A string of ``length`` UTF-8 bytes is repeated if it begins anywhere else too, in the same text
    or another. ``spans`` holds structs (first, end) that may overlap. Rows need distinct ids.
    """
    texts = docs.filter(F.octet_length(text_col) >= length).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    located = _located(texts, length)
    again = located.groupBy("anchor").count().filter("count > 1").select("anchor")
    places = materialize(located.join(again, "anchor"))
    distinct = places.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "starts")).alias("at"))
    wanted = distinct.groupBy(F.col("at.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "content", "copies", "at.start", "at.starts")).alias("places"))
    cut = materialize(_cut(texts.join(wanted, "id").select("text", "places"), length))
    total = cut.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    rare, frequent = split_frequent(cut)
    shards = rare.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(1 + total // SHARD_BYTES)).alias("shard"))
    runs = shards.applyInArrow(lambda t: _repeats(t, length), "anchor long, content long, first int, last int")
    if not frequent.isEmpty():
        runs = runs.unionByName(_repeats_by_hash(frequent, length))
    return places.join(runs, ["anchor", "content"]).groupBy("id").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length).alias("end"))).alias("spans")
    ).withColumnRenamed("id", id_col)


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the spans, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if first > at or not runs:  # spans that touch are one run
            kept.append(text[at:first])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every row's text: (id, n_bytes, n_removed, n_spans, kept).

    Every byte of a repeated string goes, at all its places; ``kept`` are the remaining bytes in
    order, which need not be whole characters. A null text is empty. An empty table gives an empty
    result, and other columns are ignored.
    """
    spans = repeated_spans(docs, length, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                rows = [cut_spans(t, s or []) for t, s in zip(texts, part.column(2).to_pylist())]
                sizes = [len(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, (k, _) in zip(sizes, rows)], pa.int64()),
                    pa.array([n for _, n in rows], pa.int64()), pa.array([k for k, _ in rows], pa.binary()),
                ], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.join(spans, id_col, "left").select(id_col, "text", "spans").mapInArrow(
        run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents after removing strings of 200 bytes that occur twice."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
