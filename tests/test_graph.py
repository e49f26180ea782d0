"""Graph operators against straightforward single-machine computations on small graphs."""

from __future__ import annotations

from collections import deque

import numpy as np

from litlake.operators.graph import connected_components, pagerank, transitive_closure
from litlake.plans.citations import citation_graph


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _nodes(spark, names):
    return spark.createDataFrame([(n,) for n in names], "node string")


def test_pagerank_matches_power_iteration(spark, sf001):
    nodes_df, edges_df = citation_graph(spark, sf001)
    nodes = sorted(r.node for r in nodes_df.collect())
    edges = [(r.src, r.dst) for r in edges_df.collect()]
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        inflow = np.zeros(n)
        for s, d in edges:
            inflow[index[d]] += rank[index[s]] / out[index[s]]
        nxt = 0.15 / n + 0.85 * (inflow + rank[out == 0].sum() / n)
        if np.max(np.abs(nxt - rank) / nxt) < 1e-12:
            rank = nxt
            break
        rank = nxt
    got = {r.node: r.rank for r in pagerank(nodes_df, edges_df).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    worst = max(abs(got[v] - rank[index[v]]) / rank[index[v]] for v in nodes)
    assert worst < 1e-3


def test_components_match_union_find(spark, sf001):
    nodes_df, edges_df = citation_graph(spark, sf001)
    parent = {r.node: r.node for r in nodes_df.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges_df.collect():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    got = {r.node: r.component for r in connected_components(nodes_df, edges_df).collect()}
    assert got == want


def test_components_on_a_long_chain_and_isolated_node(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    names = [f"n{i:03d}" for i in range(61)] + ["zz"]
    got = {r.node: r.component for r in connected_components(_nodes(spark, names), _edges(spark, chain)).collect()}
    assert got["n060"] == "n000" and got["zz"] == "zz"


def test_transitive_closure_matches_bfs_with_cycle(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "d"), ("x", "missing")]
    adj: dict[str, list[str]] = {}
    for s, d in pairs:
        adj.setdefault(s, []).append(d)
    want = set()
    for start in adj:
        seen = {}
        queue = deque([(start, 0)])
        while queue:
            v, depth = queue.popleft()
            for w in adj.get(v, []):
                if w not in seen:
                    seen[w] = depth + 1
                    queue.append((w, depth + 1))
        want |= {(start, w, d) for w, d in seen.items()}
    got = {(r.src, r.dst, r.depth) for r in transitive_closure(_edges(spark, pairs)).collect()}
    assert got == want
    assert ("a", "a", 3) in got
