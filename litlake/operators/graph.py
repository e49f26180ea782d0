"""Iterative graph computations as rounds of joins and aggregates.

Each round is an ordinary distributed join plus aggregate; the driver only reads one small
aggregate per round to decide whether to stop, observed while the round is written (no extra
job). The state of every round is checkpointed to the
session's checkpoint folder, which cuts the lineage (so plans do not grow with the number of
rounds) and lets a lost executor recover from the last round instead of from the first.

Hubs (a node with a large share of all edges) are handled by the aggregates combining map-side
(``min``, ``sum``) before any shuffle on the node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from litlake.sources.storage import materialize as _checkpointed, stored


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (src, reachable node) pair with the fewest edges needed, as (src, dst, depth).

    Breadth-first from all nodes at once: round k extends the pairs first found in round k-1 by
    one edge and keeps only pairs not seen before, so cycles end the search instead of looping.
    """
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct()
    e = _checkpointed(e)
    closure = _checkpointed(e.select(F.col("_from").alias(src), F.col("_to").alias(dst), F.lit(1).alias("depth")))
    frontier = closure
    depth = 1
    while True:
        depth += 1
        step = frontier.join(e, frontier[dst] == e["_from"], "inner").select(
            frontier[src].alias(src), e["_to"].alias(dst)
        ).distinct()
        fresh = step.join(closure.select(src, dst), on=[src, dst], how="left_anti").withColumn("depth", F.lit(depth))
        seen = Observation(f"closure-{depth}")
        fresh = _checkpointed(fresh.observe(seen, F.count(F.lit(1)).alias("n")))
        if seen.get["n"] == 0:
            break
        closure = _checkpointed(closure.unionByName(fresh))
        frontier = fresh
    return closure.withColumn("depth", F.col("depth").cast("int"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    node: str = "node",
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_rounds: int = 200,
) -> DataFrame:
    """PageRank with uniform teleport and the rank of dangling nodes spread over all nodes.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u)/outdegree(u) + S/N), S being the rank
    held by nodes without out-edges. Iterates until no rank moves by more than ``tolerance``
    relative to itself; the distance left to the fixed point is then at most
    ``tolerance * d / (1 - d)`` relative (about 6e-5 with the defaults). ``edges`` must be distinct, without self-loops, between listed nodes.
    Returns (node, rank).
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = nodes.select(F.col(node).alias("v")).distinct()
    n = v.count()
    if n == 0:
        return v.select(F.col("v").alias(node), F.lit(0.0).alias("rank"))
    # Links are hash-partitioned by source and the rank state by node, once, with the same
    # partition count; checkpoints keep that partitioning, so every round joins the links where
    # they lie and only the per-node sums move. Adaptive execution would hide that partitioning
    # from the next round's plan, so it is paused for the loop: each round's one shuffle is a
    # map-side-combined sum, which needs no skew handling.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _pagerank_rounds(v, n, edges, node, src, dst, damping, tolerance, max_rounds, parts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _pagerank_rounds(v, n, edges, node, src, dst, damping, tolerance, max_rounds, parts) -> DataFrame:
    out_deg = edges.groupBy(F.col(src).alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    state = v.join(out_deg, on="v", how="left").select("v", F.coalesce("deg", F.lit(0)).alias("deg"), F.lit(1.0 / n).alias("rank"))
    state = _checkpointed(state.repartition(parts, "v"))
    links = _checkpointed(edges.select(F.col(src).alias("u"), F.col(dst).alias("w")).repartition(parts, "u"))
    dangling = state.filter(F.col("deg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        share = state.filter(F.col("deg") > 0).select(F.col("v").alias("u"), (F.col("rank") / F.col("deg")).alias("share"))
        incoming = links.join(share, on="u", how="inner").groupBy(F.col("w").alias("v")).agg(F.sum("share").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = state.join(incoming, on="v", how="left").select(
            "v", "deg",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("prev"),
        )
        round_stats = Observation(f"pagerank-{id(nxt)}")
        nxt = _checkpointed(nxt.observe(
            round_stats,
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("moved"),
            F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ))
        stats = round_stats.get
        state = nxt.drop("prev")
        dangling = stats["dangling"] or 0.0
        if stats["moved"] is not None and stats["moved"] < tolerance:
            return state.select(F.col("v").alias(node), "rank")
    raise RuntimeError(f"ranks still move after {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected connected components labelled by their smallest node: (node, component).

    Rounds of contraction. Each node moves onto the first, in a random order new in every round, of
    itself and its neighbours; edges follow, and those whose ends meet are dropped. A constant
    share of the nodes disappears each time whatever the graph's shape, so all rounds together
    shuffle a small multiple of the edges. ``edges`` must lie between listed nodes.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a != b")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moves: list[DataFrame] = []
    while not links.isEmpty():
        def place(column: str, turn: int = len(moves)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("turn"), F.col(column).alias("to"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        moved = stored(first.select("a", F.least(place("a"), F.col("first"))["to"].alias("to")))
        moves.append(moved)
        left, right = moved.withColumnRenamed("to", "x"), moved.select(F.col("a").alias("b"), F.col("to").alias("y"))
        ends = links.join(left, "a").join(right, "b").filter("x != y")
        links = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    every = nodes.select(F.col(node)).distinct()
    if not moves:
        return every.select(node, F.col(node).alias("component"))
    last = moves.pop()
    while moves:
        later = last.select(F.col("a").alias("to"), F.col("to").alias("end"))
        last = moves.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    last = stored(last)
    smallest = last.groupBy("to").agg(F.min("a").alias("component"))
    labels = last.join(smallest, "to").select(F.col("a").alias(node), "component")
    return every.join(labels, node, "left").select(node, F.coalesce("component", node).alias("component"))
