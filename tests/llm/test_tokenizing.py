"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from __future__ import annotations

import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from foresift.llm.queries import WORD_VOCABULARY
from foresift.llm.tokenizing import DocumentEncoder, resolve_vocabulary_path
from tests.llm.built import reference_token_ids

TEXT_FRAGMENTS = [
    *string.punctuation,
    *string.whitespace,
    *"aZé1İß漢\u0338\u0301 \x1c\x85😀Σ  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_punctuation_accents_and_special_tokens_match_reference_tokenizer(vocabulary):
    rng = random.Random(0)
    encoder = DocumentEncoder(
        Path(resolve_vocabulary_path(vocabulary)).read_text("utf-8"), 1
    )
    for batch_size in (1, 3_000, 3_000):
        texts = [
            "",
            *(
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
                for _ in range(batch_size - 1)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, vocabulary)
