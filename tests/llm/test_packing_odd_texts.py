"""Packing of texts with very long white space, and of many small partitions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from litlake.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_vocabulary()


@pytest.mark.parametrize("space", [" ", "\t", "\n"])
def test_two_million_characters_of_white_space(vocabulary, space):
    from tokenizers import Tokenizer

    text = f"before{space * 2_000_000}after it"
    want = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.ByteTokenizer(vocabulary).ids(text), "<u4").tolist() == want


def test_small_partitions_leave_little_padding(spark, vocabulary):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["river", "valley", "walk", "green", "people"]) for _ in range(rng.randint(1, 900)))) for i in range(1500)]
    pieces = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string").repartition(50), vocabulary)
    used = [r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert 1 - sum(used) / (len(used) * packing.SEQUENCE_TOKENS) < 0.01
