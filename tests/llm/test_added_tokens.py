"""Strings of added tokens in a text."""

from __future__ import annotations

import os

import numpy as np
import pytest

from litlake.llm import packing


@pytest.mark.parametrize("text", ["<|endoftext|> x", "a <|endoftext|>b  c", "a  <|endoftext|><|endoftext|>\n", "<|endoftext| >"])
def test_added_tokens_get_their_own_ids(text):
    """Made-up texts that hold the end token's string."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.ByteTokenizer(packing.default_vocabulary()).ids(text)
    assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
