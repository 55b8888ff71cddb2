"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters by descending count, breaking ties by code point.
Each text is assigned the language with the smallest out-of-place distance to its profile. Training takes one pass and
a shuffle of n-gram counts; prediction takes one pass without a shuffle.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.batches import as_list, slice_batches, value_counts
from foresift.llm.corpus import doc_id, text_or_empty
from foresift.operators.ordering import top_k

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_SPACE = ord(" ")
_CODE_BITS = 21
_CHARS_AT_ONCE = 1 << 19


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _SPACE
    ).astype(np.int64)


def count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded n-grams of the lowercased, space-padded alphabetic words, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    partials = []
    for start in range(0, max(len(code_points) - 2, 1), _CHARS_AT_ONCE):
        chunk = letter_table[code_points[start : start + _CHARS_AT_ONCE + 2]]
        positions = np.flatnonzero(chunk[1:-1] != _SPACE)
        before = chunk[positions]
        letter = chunk[positions + 1]
        after = chunk[positions + 2]
        bigrams = letter << _CODE_BITS | after
        prefixes = _SPACE << _CODE_BITS | letter[before == _SPACE]
        partials.append(
            value_counts(
                np.concatenate(
                    [letter, prefixes, bigrams, before << 2 * _CODE_BITS | bigrams]
                )
            )
        )
    if len(partials) == 1:
        return partials[0]
    ngrams, counts = map(np.concatenate, zip(*partials))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """The ranked n-grams of all ``languages``, stored as three parallel arrays sorted by ``grams``.

    An n-gram that is not in a language's top ``size`` gets the maximum out-of-place penalty, ``size``.
    """

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Compute the out-of-place distance from a document's ``profile`` to each language."""
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        indices = (
            np.arange(len(doc_ranks))
            + (starts - np.cumsum(match_counts) + match_counts)[doc_ranks]
        )
        rank_similarity = np.maximum(
            self.size - np.abs(self.ranks[indices] - doc_ranks), 0
        )
        return len(profile) * self.size - np.bincount(
            self.owners[indices], rank_similarity, len(self.languages)
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in slice_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(as_list(batch["lang"]), as_list(batch["text"])):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts), letter_table)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def fit_profiles(docs: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Rank the top ``size`` n-grams of each ``lang`` over the full text of all rows, including duplicates.

    Rows with a null language or no letters are ignored. Raises ``ValueError`` above ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = (
        top_k(totals, [F.desc("count"), "gram"], size, by=["lang"])
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    ranked = ranked.sort_by("gram")
    langs, lang_ids = np.unique(ranked["lang"].to_numpy(), return_inverse=True)
    if len(langs) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        langs.tolist(),
        size,
        ranked["gram"].to_numpy(),
        lang_ids,
        ranked["place"].to_numpy() - 1,
    )


def _predict(
    profiles: LanguageProfiles, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()

    def predict_language(text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text, letter_table)
        if not len(ngrams) or not profiles.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        distances = profiles.distances(profile)
        return profiles.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * profiles.size
        )

    for batch in slice_batches(batches):
        languages, scores = zip(*map(predict_language, as_list(batch["text"])))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": languages,
                "score": np.array(scores, float),
            }
        )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, size: int = 300
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, based on the top ``size`` n-grams of its full text.

    The score ranges from 0 (no n-gram is in the language's profile) to 1 (all ranks match). Ties go to the language
    that sorts first. The result is ``und`` with score 0 if the text is null or has no letters, or if ``profiles``
    contains no languages.
    """
    predict = partial(_predict, profiles, size)
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )
