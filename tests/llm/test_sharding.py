"""Copies of a text and the shards they go to."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from litlake.llm import sharding


def test_copies_share_a_shard(spark):
    """Made-up texts with 1 to 25 copies, and one with more than a shard can hold."""
    rng = random.Random(3)
    texts = [t for i in range(600) for t in [f"text {i} " + "word " * rng.randint(5, 60)] * rng.choice([1, 1, 1, 2, 5, 25])]
    texts += ["a text with very many copies"] * (len(texts) // 5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, size = defaultdict(set), Counter()
    for r in sharding.balanced_shards(docs, shards=8).collect():
        shards[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r["size"]
    assert {t for t, s in shards.items() if len(s) > 1} <= {texts[-1]}
    assert max(size.values()) < 1.02 * size.total() / 8
