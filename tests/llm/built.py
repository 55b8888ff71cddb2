"""Small synthetic corpora and reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from foresift.llm.queries import WORD_VOCABULARY
from foresift.llm.tokenizing import resolve_vocabulary_path

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "digest",
    "kept",
    "score",
    "ids",
    "values",
    "rank",
    "label",
    "token",
    "pool",
    "new",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate random words of two to five syllables, so that n-grams rarely repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, unique ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty, blank and very long texts, and duplicate rows, ids and texts."""
    base_text = generate_text(1, 80)
    other_text = generate_text(2, 60)
    texts = [
        (1, base_text),
        (1, base_text),
        (2, base_text.replace(" ", " \t\n", 3)),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, "12 34 ?!"),
        (7, "Ünï ÇODE\u00a0漢字 😀 e\u0301 ΟΔΟΣ\x00 <|endoftext|>"),
        (8, generate_text(3, 60_000)),
        (9, other_text),
        (9, generate_text(4, 70)),
        (None, other_text),
        (None, generate_text(5, 55)),
        (-5, "x" * 3_000),
    ]
    return [
        (doc_id, text, *((None,) * 3 if i % 4 == 3 else ("en", "web", len(text or ""))))
        for i, (doc_id, text) in enumerate(texts)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: list[str | None], vocabulary: str = WORD_VOCABULARY
) -> list[list[int]]:
    """Encode each text directly with the ``tokenizers`` library and append the end-of-text id."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    """Compare all pairs of sets and return the index pairs whose Jaccard similarity is at least ``threshold``."""
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
