"""Hard negatives: for an anchor and one of its positives, the closest vectors of other labels that are not too close.

The negatives of a positive lie in a window of scores: a lower bound keeps out easy ones, an upper
bound those that may be unlabelled positives. They are found with an inverted multi-index. Rows are
dealt to blocks at random, so that no label or cluster fills a task. In each block the left and the right
halves of the vectors get a codebook each, and a pair of codes forms a cell. An anchor's bound
on the scores in a cell is the sum of two half scores, each with the radius around its code, and a
heap over the two sorted lists of halves yields the cells from the highest bound down. The visit of a
block ends when the next bound proves that nothing left can enter any window. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.sources.storage import materialize

#: Rows of a block and anchors that search it together, about; codes of each codebook.
BLOCK, TOGETHER, CODES = 1 << 14, 1 << 12, 16
#: Rows scored at once.
SCORED = 512
POSITIVES, NEGATIVES = 5, 10
#: The window of a negative's score, in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90


class Halves:
    """The codebook of one half of the vectors: codes, the code of each row, and the radius of each code."""

    def __init__(self, x: np.ndarray):
        n = min(CODES, len(x))
        self.codes = x[np.linspace(0, len(x) - 1, n).astype(int)]
        for _ in range(4):
            self.of = self._nearest(x)
            self.codes = np.array([x[self.of == c].mean(axis=0) if (self.of == c).any() else self.codes[c] for c in range(n)])
        self.of = self._nearest(x)
        far = np.linalg.norm(x - self.codes[self.of], axis=1)
        self.radius = np.array([far[self.of == c].max(initial=0) for c in range(n)])

    def _nearest(self, x: np.ndarray) -> np.ndarray:
        return ((self.codes**2).sum(axis=1) - 2 * (x @ self.codes.T)).argmin(axis=1)

    def bounds(self, q: np.ndarray) -> np.ndarray:
        """For each query the highest score that a row of each code can have in this half."""
        exact = q @ self.codes.T + np.linalg.norm(q, axis=1)[:, None] * self.radius
        return exact + 1e-9 * np.abs(exact) + 1e-6


class MultiIndex:
    """The rows of a block in cells of two half-space codes."""

    def __init__(self, x: np.ndarray):
        middle = x.shape[1] // 2
        self.x, self.halves = x, (Halves(x[:, :middle]), Halves(x[:, middle:]))
        width = len(self.halves[1].codes)
        cell = self.halves[0].of * width + self.halves[1].of
        order = np.argsort(cell, kind="stable")
        edges = np.searchsorted(cell[order], np.arange(len(self.halves[0].codes) * width + 1))
        self.cells = [[order[edges[i * width + j] : edges[i * width + j + 1]] for j in range(width)] for i in range(len(self.halves[0].codes))]

    def bounds(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.x.shape[1] // 2
        return self.halves[0].bounds(q[:, :middle]), self.halves[1].bounds(q[:, middle:])

    def visit(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Cells from the highest bound down, several small ones at once: (bound of the first, rows)."""
        i_order, j_order = np.argsort(-left), np.argsort(-right)
        a, b = left[i_order].tolist(), right[j_order].tolist()
        heap, seen = [(-a[0] - b[0], 0, 0)], {(0, 0)}
        rows, n, first = [], 0, None
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = self.cells[i_order[i]][j_order[j]]
            if len(cell):
                first = -bound if first is None else first
                rows.append(cell)
                n += len(cell)
                if n >= SCORED:
                    yield first, np.concatenate(rows)
                    rows, n, first = [], 0, None
            for k, m in ((i + 1, j), (i, j + 1)):
                if k < len(a) and m < len(b) and (k, m) not in seen:
                    seen.add((k, m))
                    heapq.heappush(heap, (-a[k] - b[m], k, m))
        if rows:
            yield first, np.concatenate(rows)


class Window:
    """The best rows whose scores lie between two bounds; ties go to the smaller id."""

    def __init__(self, low: float, high: float, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= max(self.low, self.least())) & (scores <= self.high)
        if inside.any():
            scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
            best = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[best], ids[best]

    def least(self) -> float:
        """A row with a lower score cannot enter."""
        return self.scores[-1] if len(self.scores) == self.size else self.low


def _quantised(vectors) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1)


def _search(rows: pa.Table, anchors: pa.Table, alike: bool, size: int) -> pa.Table:
    """The best rows of a block in each window of each anchor: (anchor, number of the window, id, score).

    ``alike`` tells whether rows of the anchor's label are wanted, without the anchor itself, or all others.
    """
    out = [(np.zeros(0, np.int64),) * 4]
    if len(rows) and len(anchors):
        index, queries = MultiIndex(_quantised(rows.column("vector"))), _quantised(anchors.column("vector"))
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        left, right = index.bounds(queries)
        windows_of = anchors.column("windows").to_pylist()
        for k, (anchor, label) in enumerate(zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist())):
            windows = [Window(w["low"], w["high"], size) for w in windows_of[k]]
            for bound, cell in index.visit(left[k], right[k]):
                if all(bound < w.least() for w in windows):
                    break
                wanted = (labels[cell] == label) & (ids[cell] != anchor) if alike else labels[cell] != label
                cell = cell[wanted]
                scores = index.x[cell] @ queries[k]
                for w in windows:
                    w.add(scores, ids[cell])
            out += [(np.full(len(w.ids), anchor), np.full(len(w.ids), n), w.ids, w.scores.astype(np.int64)) for n, w in enumerate(windows)]
    anchor, window, found, score = map(np.concatenate, zip(*out))
    return pa.table({"anchor": anchor, "window": window, "id": found, "score": score})


def _nearest(rows: DataFrame, anchors: DataFrame, blocks: int, alike: bool, size: int) -> DataFrame:
    """The best ``size`` rows in each window of each anchor, over all blocks: (anchor, window, best)."""
    groups = max(1, -(-anchors.count() // TOGETHER))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["width", "block", "together"]
    rows, anchors = (df.toDF(*df.columns) for df in (rows, anchors))  # columns of their own, as both come from one table
    index = rows.withColumn("block", deal(blocks, 1)).withColumn("together", every(groups)).groupBy(*key)
    queries = anchors.withColumn("together", deal(groups, 2)).withColumn("block", every(blocks)).groupBy(*key)
    found = index.cogroup(queries).applyInArrow(lambda a, b: _search(a, b, alike, size), "anchor long, window long, id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, size)
    return found.groupBy("anchor", "window").agg(best.alias("best"))


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
    lowest: int = LOWEST, highest: int = HIGHEST, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Negatives of every anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are rounded down to whole ``scale``-ths, and a score is the integer inner product with
    the anchor. ``anchors`` is a condition on the rows that are anchors. An anchor's positives are the
    ``positives`` rows of its label with the highest scores, without rows of its own id; each gets the first
    ``negatives`` rows of other labels whose scores are ``lowest`` to ``highest`` hundredths of its own.
    Of equal scores the smaller id comes first. Rows with a null label or vector, or with a null or
    non-finite component, take no part, and vectors are compared with others of their length only.
    Repeated ids are expected in no anchor. Scores must stay below 2**53. An empty table gives an empty result.
    """
    vector = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    whole = F.col(label_col).isNotNull() & ~F.exists(vector_col, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = materialize(vectors.filter(whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
        F.size(vector_col).alias("width"), F.expr(anchors).alias("is_anchor")))
    blocks = max(1, -(-rows.count() // BLOCK))
    asking, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = materialize(_nearest(rows, asking.withColumn("windows", everything), blocks, True, positives).select(F.col("anchor").alias("id"), "best"))
    # A score s lies in the window of a positive's score p when lowest * p <= 100 * s <= highest * p.
    windows = F.transform("best", lambda p: window(F.ceil(-p["less"] * lowest / 100), F.floor(-p["less"] * highest / 100)))
    found = _nearest(rows, asking.join(near, "id").withColumn("windows", windows).drop("best"), blocks, False, negatives)
    positive = F.get("near", F.col("window").cast("int"))
    return found.join(near.select(F.col("id").alias("anchor"), F.col("best").alias("near")), "anchor").select(
        F.col("anchor").alias("anchor_id"), positive["id"].alias("positive_id"), (-positive["less"]).alias("positive_score"), F.posexplode("best").alias("at", "negative"),
    ).select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score", (-F.col("negative.less")).alias("negative_score"))
