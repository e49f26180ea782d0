"""Near-duplicate documents by HyperMinHash, verified on whole shingle sets.

A document's set of word shingles is sketched in registers. Each holds the smallest hash that fell
into it, cut to a count of leading zeros and a few mantissa bits. Bands of registers bring similar
documents into common buckets; register agreement, corrected for the chance that different hashes
share a code, estimates the Jaccard similarity. A small histogram of each set bounds it from above,
so pairs that cannot be similar are dropped without error. What is left is confirmed on full sets.

Documents with equal sets count as one throughout, which takes care of large groups of copies. A
bucket is first compared with one leader, so a large group of near copies falls together without
listing its pairs. What then still lies apart in a bucket is compared block by block: each document
first with its most similar partners, then, where that joined nothing, with all, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents, mix, shingles, stored, without_rows
from litlake.llm.features import map_texts
from litlake.operators.graph import connected_components
from litlake.sources.storage import materialize

#: Bands of registers. Two sets with Jaccard 0.8 share no band once in 300,000 times.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Two different hashes share a register's code about this often.
SAME_CODE = 2.0 ** -(MANTISSA_BITS + 1.5)
#: Pairs estimated this far below the threshold are still confirmed (over five standard errors).
MARGIN = 0.17
#: Bins of a set's histogram, and the bytes of registers before it in a sketch.
BINS = 256
#: Partners that a document tries first in a block, and the bands in which it looks for them.
FIRST_PARTNERS, FIRST_BANDS = 2, 4
#: Members of a bucket that one task compares with a leader or with each other at a time.
BLOCK = 256


def _codes(values: np.ndarray, attempt: int) -> np.ndarray:
    """Leading zeros and mantissa of 64-bit hashes; a later attempt's codes differ from earlier ones."""
    high = (values >> np.uint64(11)).astype(np.float64) + 1
    mantissa, exponent = np.frexp(high)
    code = ((54 - exponent).astype(np.uint32) << MANTISSA_BITS) | ((mantissa - 0.5) * 2 * (1 << MANTISSA_BITS)).astype(np.uint32)
    return (code ^ np.uint32(attempt * 40503 & 0xFFFF)).astype(np.uint16)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of hashes, all filled.

    Every hash falls into one register in each attempt. Registers that stay empty take the first
    later attempt that reaches them; after as many attempts as registers, all hashes go to each
    register left. So small sets have full sketches too, comparable with those of large ones.
    """
    out = np.zeros(REGISTERS, np.uint16)
    if not len(hashes):
        return out
    empty = np.ones(REGISTERS, bool)
    for attempt in range(2 * REGISTERS):
        h = mix(hashes + np.uint64((attempt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if attempt < REGISTERS:
            to = ((h & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(24)).astype(np.int64)
        elif empty[attempt - REGISTERS]:
            to = np.full(len(h), attempt - REGISTERS)
        else:
            continue
        h = mix(h)
        least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, to, h)
        new = np.zeros(REGISTERS, bool)
        new[to] = True
        new &= empty
        out[new] = _codes(least[new], attempt)
        empty &= ~new
        if not empty.any():
            break
    return out


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one sketch with each row of others."""
    return ((many == one).mean(axis=1) - SAME_CODE) / (1 - SAME_CODE)


def histogram(hashes: np.ndarray) -> np.ndarray:
    """How many hashes fall into each bin, 255 at most."""
    return np.minimum(np.bincount((hashes >> np.uint64(40)) % np.uint64(BINS), minlength=BINS), 255).astype(np.uint8)


def may_be_similar(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these histograms and sizes can reach the similarity.

    Histograms differ by no more than the sets do, which bounds the intersection from above.
    """
    both = (n_a + n_b - np.abs(a.astype(np.int16) - b).sum(axis=-1)) / 2
    return 100 * both >= percent * (n_a + n_b - both)


def _split(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Registers and histograms of stored sketches."""
    rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, 2 * REGISTERS + BINS)
    return np.ascontiguousarray(rows[:, : 2 * REGISTERS]).view(np.uint16), rows[:, 2 * REGISTERS :]


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """100 * intersection >= percent * union, for sorted distinct arrays."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _described(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, content, sketch): ``content`` identifies the set, independent of order."""

    def run(text: str) -> tuple[int, bytes, bytes]:
        s = shingles(text.encode("utf-8", "replace"), words)
        content = np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)])
        return len(s), content.tobytes(), sketch(s).tobytes() + histogram(s).tobytes()

    return map_texts(docs, [id_col], text_col, run, "n_shingles long, content binary, sketch binary").withColumnRenamed(id_col, "id")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each member with the smallest member of all its buckets: (leader, id)."""
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last")
    return members.join(leaders.select("bucket", "leader"), "bucket").groupBy("id").agg(F.min("leader").alias("leader")).filter("id > leader").select("leader", "id")


def _apart(members: DataFrame, labels: DataFrame, classes: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Pairs that may be similar and share a bucket but no component yet: distinct (leader, id).

    In such a bucket the largest component is left where it is, in blocks; the other members
    visit every block. With ``most``, a visitor takes that many partners from a block, by estimate.
    """
    labelled = members.join(labels, "id")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    labelled = labelled.join(mixed.select("bucket"), "bucket")
    sizes = labelled.groupBy("bucket", "component").count()
    main = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all"))
    labelled = labelled.join(main, "bucket")
    blocks = F.ceil(F.col("all") / BLOCK).cast("int")
    home = F.pmod(F.xxhash64("id"), blocks).cast("int")
    visitor = F.col("component") != F.col("main.component")
    visits = F.explode(F.when(visitor, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(home)))
    rows = stored(labelled.select("bucket", visits.alias("block"), home.alias("home"), "id", "component", visitor.alias("visitor")))
    rows = rows.join(classes.select("id", "n_shingles", "sketch"), "id")  # wide, so only now

    def compare(table: pa.Table) -> pa.Table:
        rows = table.select(["id", "component", "n_shingles", "sketch", "visitor"]).to_pydict()
        registers, bins = _split(rows["sketch"])
        component, size, ids = np.array(rows["component"]), np.array(rows["n_shingles"]), np.array(rows["id"])
        at_home = (table.column("home").to_numpy() == table.column("block")[0].as_py())
        pairs = set()
        for i in np.flatnonzero(rows["visitor"]):
            likely = estimate(registers[i], registers)
            near = np.flatnonzero((likely >= percent / 100 - MARGIN) & (component != component[i]) & at_home)
            near = near[may_be_similar(bins[i], size[i], bins[near], size[near], percent)]
            if most:
                near = near[np.argsort(-likely[near], kind="stable")[:most]]
            pairs.update((min(ids[i], ids[j]), max(ids[i], ids[j])) for j in near)
        kind = table.schema.field("id").type
        return pa.table({"leader": pa.array([a for a, _ in pairs], kind), "id": pa.array([b for _, b in pairs], kind)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("bucket", "block").applyInArrow(compare, f"leader {kind}, id {kind}").distinct()


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (leader, id) whose sketches allow the similarity."""

    def test(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        (one, bins), (other, other_bins) = _split(a), _split(b)
        likely = ((one == other).mean(axis=1) - SAME_CODE) / (1 - SAME_CODE) >= percent / 100 - MARGIN
        return pd.Series(likely & may_be_similar(bins, n_a.to_numpy(), other_bins, n_b.to_numpy(), percent))

    pairs, sketches = stored(pairs), classes.select("id", "n_shingles", "sketch")
    leading = pairs.select("leader").distinct().join(sketches.toDF("leader", "size", "leading"), "leader")
    both = pairs.join(sketches, "id").join(leading, "leader")
    return both.filter(F.pandas_udf(test, "boolean")("leading", "size", "sketch", "n_shingles")).select("leader", "id")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough.

    A leader's text meets its members' texts in blocks, so each text moves once for a pair and a
    popular leader is spread over many tasks. The list of texts to compare is stored first: while it
    is short enough to be broadcast, all other texts stay where they are.
    """
    pairs = stored(pairs)
    blocks = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    member = pairs.join(blocks, "leader").select("leader", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "id")
    leading = blocks.select("leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("leader").alias("id"))
    rows = stored(member.unionByName(leading)).join(texts, "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table.column("id").to_pylist(), table.column("leader")[0].as_py()
        text = table.column("text")
        first = shingles((text[ids.index(own)].as_py() or "").encode("utf-8", "replace"), words)
        near = [i for k, i in enumerate(ids) if i != own and _similar(first, shingles((text[k].as_py() or "").encode("utf-8", "replace"), words), percent)]
        kind = table.schema.field("id").type
        return pa.table({"leader": pa.array([own] * len(near), kind), "id": pa.array(near, kind)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("leader", "block").applyInArrow(compare, f"leader {kind}, id {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its group of near duplicates: (id, n_shingles, component_id, kept).

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths; groups follow links, and the smallest id of a group stays.
    Words are separated by ASCII white space, and A-Z are lower-cased. Documents without words (null
    and blank texts too) are linked with nothing. Rows that repeat an id share its group; an empty
    table gives an empty result.
    """
    described = materialize(_described(docs, words, id_col, text_col))
    filled = described.filter("n_shingles > 0")
    classes = materialize(filled.groupBy("content", "n_shingles").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")))
    starts = [F.substring("sketch", F.lit(1 + 2 * ROWS * k), F.lit(2 * ROWS)) for k in range(BANDS)]
    bucket = F.posexplode(F.array(*[F.xxhash64(F.lit(k), s) for k, s in enumerate(starts)])).alias("band", "bucket")
    members = classes.select("id", bucket)
    shared = members.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = materialize(members.join(shared, "bucket").select("bucket", "band", "id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = materialize(_confirmed(_promising(_leader_pairs(members), classes, percent), texts, words, percent))
    nodes = classes.select("id")
    for most, some in ((FIRST_PARTNERS, members.filter(F.col("band") < FIRST_BANDS)), (None, members)):
        rest = _apart(some, _labels(nodes, links), classes, percent, most)
        links = materialize(links.unionByName(_confirmed(rest, texts, words, percent)))
    labels = _labels(nodes, links).join(classes.select("id", "content", "n_shingles"), "id").select("content", "n_shingles", "component")
    return described.join(labels, ["content", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) of every node; only linked nodes take part in the rounds."""
    linked = connected_components(links.select(F.explode(F.array("leader", "id")).alias("node")), links, src="leader", dst="id")
    return materialize(nodes.join(linked.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("component", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, one of each group, with all their columns."""
    return without_rows(docs, near_duplicates(docs, words, percent, id_col, text_col).filter(~F.col("kept")), id_col)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(documents(spark, data_dir), words=2)
