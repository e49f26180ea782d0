"""Near-duplicate vectors: every pair with a high cosine, found with cover trees.

Vectors are dealt to cells around sampled pivots, and large cells to several blocks. Two cells meet
only if their covering radii leave room for a close pair. Where two blocks meet, each is arranged
in a cover tree with halving radii and both trees are descended together: a pair of nodes is
dropped when its covering radii prove that all vectors are too far apart, accepted whole when they
prove that all are close, and opened otherwise. The result is exact. Equal vectors count as one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.operators.graph import connected_components
from litlake.sources.storage import materialize

COSINE = 0.93
#: Vectors of one block, at most about; pivots are drawn for every so many vectors, up to a limit.
BLOCK = 2048
MOST_PIVOTS = 1024
#: Radius of the top level of a tree, and size from which a node is not divided further.
TOP_RADIUS, LEAF = 0.5, 8


@dataclass
class Node:
    """Vectors ``rows`` within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: list["Node"] = field(default_factory=list)


def cover(x: np.ndarray, rows: np.ndarray, radius: float) -> list[Node]:
    """Nodes of one level of a cover tree over ``x[rows]``, with the levels below them."""
    out = []
    while len(rows):
        far = np.sqrt(np.maximum(0, 2 - 2 * (x[rows] @ x[rows[0]])))
        own = far <= radius
        own[0] = True
        node = Node(x[rows[0]], float(far[own].max()), rows[own])
        if len(node.rows) > LEAF and node.radius > 1e-6:
            node.parts = cover(x, node.rows, min(radius, node.radius) / 2)
        out.append(node)
        rows = rows[~own]
    return out


def close_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``x`` and ``y`` have at least this cosine, by dual traversal."""
    linked = np.zeros((len(x), len(y)), bool)
    reach = np.sqrt(2 - 2 * cosine)
    waiting = [(cover(x, np.arange(len(x)), TOP_RADIUS), cover(y, np.arange(len(y)), TOP_RADIUS))]
    while waiting:
        a, b = waiting.pop()
        between = np.sqrt(np.maximum(0, 2 - 2 * (np.array([n.centre for n in a]) @ np.array([n.centre for n in b]).T)))
        radii = np.array([n.radius for n in a])[:, None] + np.array([n.radius for n in b])
        for i, j in zip(*np.nonzero(between - radii <= reach + 1e-9)):
            p, q = a[i], b[j]
            if between[i, j] + radii[i, j] <= reach - 1e-6:
                linked[np.ix_(p.rows, q.rows)] = True
            elif p.parts or q.parts:
                waiting.append((p.parts or [p], q.parts or [q]))
            else:
                linked[np.ix_(p.rows, q.rows)] = x[p.rows] @ y[q.rows].T >= cosine
    return linked


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row or column (numbered after the rows) that each is linked with, over any path."""
    rows, columns = np.arange(linked.shape[0]), linked.shape[0] + np.arange(linked.shape[1])
    none = sum(linked.shape)
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], none).min(axis=0, initial=none))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _units(vectors: pa.ChunkedArray | list) -> np.ndarray:
    x = np.array(vectors.to_pylist() if hasattr(vectors, "to_pylist") else vectors, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _in_cells(classes: DataFrame, total: int) -> tuple[DataFrame, np.ndarray]:
    """Every class with the nearest pivot of its space: (..., cell, far); and the pivots."""
    share = min(1.0, min(MOST_PIVOTS, 1 + total // BLOCK * 2) / max(total, 1))
    drawn = classes.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("space", "vector").orderBy("id").collect()
    spaces = sorted({r["space"] for r in drawn})
    of = {s: [i for i, r in enumerate(drawn) if r["space"] == s] for s in spaces}
    pivots = {s: _units([drawn[i]["vector"] for i in of[s]]) for s in spaces}

    def nearest(batches):
        for batch in batches:
            spaces_here = np.array(batch.column("space").to_pylist(), object)
            cell, far = np.full(batch.num_rows, -1), np.full(batch.num_rows, 2.0)
            for s in set(spaces_here) & pivots.keys():
                at = np.flatnonzero(spaces_here == s)
                cosines = _units(batch.column("vector").take(pa.array(at))) @ pivots[s].T
                best = cosines.argmax(axis=1)
                cell[at] = np.array(of[s])[best]
                far[at] = np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(at)), best]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], names=[*batch.schema.names, "cell", "far"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema) + ", cell long, far double"
    dims = {len(v) for p in pivots.values() for v in p}
    centres = np.zeros((len(drawn), max(dims, default=0)))
    for s in spaces:
        for i, v in zip(of[s], pivots[s]):
            centres[i, : len(v)] = v
    return classes.mapInArrow(nearest, schema), centres


def _meetings(cells: list, centres: np.ndarray, cosine: float) -> list[tuple]:
    """Pairs of cells of a space whose radii leave room for a close pair: (space, cell, other, blocks of each)."""
    reach, out, by_space = np.sqrt(2 - 2 * cosine), [], {}
    for c in cells:
        by_space.setdefault(c["space"], []).append(c)
    for space, own in by_space.items():
        for i, a in enumerate(own):
            for b in own[i:]:
                known = a["cell"] >= 0 and b["cell"] >= 0
                gap = np.linalg.norm(centres[a["cell"]] - centres[b["cell"]]) - a["radius"] - b["radius"] if known else 0
                if gap <= reach + 1e-9:
                    out.append((space, a["cell"], b["cell"], a["blocks"], b["blocks"]))
    return out


def near_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Every row with its links: (id, n_links, component_id, kept).

    Two vectors are linked when they have the same label, the same length and a cosine of at least
    ``cosine``, in double precision. A vector without a label, or one that is null, zero or holds a
    null or non-finite component, is linked with nothing. Groups follow links, and the smallest id
    stays. Rows that repeat an id count as vectors of their own; an empty table gives an empty result.
    """
    vector = F.col(vector_col)
    usable = F.col(label_col).isNotNull() & F.exists(vector, lambda v: v != 0) & ~F.exists(
        vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = materialize(vectors.select(
        F.col(id_col).alias("id"),
        F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", F.size(vector), F.col(label_col).cast("string"))).alias("space"),
        vector.alias("vector"),
        F.struct(F.xxhash64(vector, F.lit(1)).alias("a"), F.xxhash64(vector, F.lit(2)).alias("b")).alias("content"),
    ))
    classes = rows.filter("space is not null").groupBy("space", "content").agg(
        F.min("id").alias("id"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes)
    placed, centres = _in_cells(classes.select("id", "space", "vector", "copies"), classes.count())
    placed = materialize(placed)
    cells = placed.groupBy("space", "cell").agg(F.max("far").alias("radius"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    meetings = vectors.sparkSession.createDataFrame(
        _meetings(cells.collect(), centres, cosine), "space string, cell long, other long, blocks int, other_blocks int")
    found = materialize(_met(placed, meetings, cosine))
    own = found.groupBy("id").agg(F.sum("n").alias("n"))
    links = found.filter("root <> id").select("id", "root").distinct()
    groups = connected_components(links.select(F.explode(F.array("id", "root")).alias("node")), links, src="root", dst="id")
    result = classes.select("space", "content", "id", "copies").join(own, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "space", "content", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(result, ["space", "content"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _met(placed: DataFrame, meetings: DataFrame, cosine: float) -> DataFrame:
    """(id, n, root) of the vectors linked where two blocks met: n links there, and one vector reached."""
    here = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    there = F.pmod(F.xxhash64("id", F.lit(3)), F.col("other_blocks")).cast("int")
    pair = ["space", "cell", "other"]
    first = placed.join(F.broadcast(meetings), ["space", "cell"]).select(
        *pair, here.alias("i"), F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("j"), F.lit(0).alias("side"), "id", "vector", "copies")
    second = placed.withColumnRenamed("cell", "other").join(F.broadcast(meetings), ["space", "other"]).select(
        *pair, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), there.alias("j"), F.lit(1).alias("side"), "id", "vector", "copies")
    # Within a cell each pair of blocks meets once, and a block meets itself with one copy of its rows.
    rows = first.filter("cell <> other or i <= j").unionByName(second.filter("cell <> other or i < j"))

    def compare(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        alone = not side.any() and table.column("cell")[0] == table.column("other")[0] and table.column("i")[0] == table.column("j")[0]
        parts = [table] if alone else [table.filter(pa.array(side == k)) for k in (0, 1)]
        ids = np.concatenate([p.column("id").to_numpy() for p in parts])
        copies = [p.column("copies").to_numpy() for p in parts]
        x = [_units(p.column("vector")) for p in parts if len(p)]
        if len(x) < len(parts):
            return pa.table({"id": ids[:0], "n": copies[0][:0], "root": ids[:0]})
        linked = close_pairs(x[0], x[-1], cosine)
        if alone:
            np.fill_diagonal(linked, False)
            rows, columns = _roots(linked)
            n, root = linked @ copies[0], np.minimum(rows, columns - len(rows))
        else:
            n, root = np.concatenate([linked @ copies[1], linked.T @ copies[0]]), np.concatenate(_roots(linked))
        some = n > 0
        return pa.table({"id": ids[some], "n": n[some].astype(np.int64), "root": ids[root[some]]})

    return rows.groupBy(*pair, "i", "j").applyInArrow(compare, "id long, n long, root long")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.93 or more within their label."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
