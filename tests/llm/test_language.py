"""Test language identification against a reference rank-order distance and on held-out documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from foresift.llm import language
from foresift.llm.corpus import load_documents
from foresift.llm.language import fit_profiles, identify_languages
from foresift.llm.queries import document_languages
from tests.llm.built import TEXT_SCHEMA, make_edge_case_documents, generate_text
from tests.support import sample_folder

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"
SYLLABLES = {"aa": "ka lo mi ne", "bb": "sch ür ß en", "cc": "да но ми ка"}


def reference_ngram_profile(text: str, size: int) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded = [f" {word} " for word in words]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predictions_match_reference_rank_order_distance(table):
    rows = [
        (seed, generate_text(seed, 40, SYLLABLES[lang]), lang)
        for seed, lang in enumerate([*SYLLABLES] * 3)
    ]
    unseen_texts = [
        generate_text(50, 30, "ka sch да lo"),
        "KA-LO, mine!",
        generate_text(51, 5, SYLLABLES["cc"]),
        "zzz",
    ]
    predictions = identify_languages(
        table(enumerate(unseen_texts), TEXT_SCHEMA),
        fit_profiles(table(rows, LABELLED_SCHEMA), size=40),
        size=25,
    )

    profiles = {
        lang: reference_ngram_profile(
            " ".join(row[1] for row in rows if row[2] == lang), 40
        )
        for lang in SYLLABLES
    }
    for row in predictions.collect():
        doc_profile = reference_ngram_profile(unseen_texts[row.doc_id], 25)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 40
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / (40 * len(doc_profile))),
        )


def test_chunking_does_not_change_ngram_counts(monkeypatch):
    text = generate_text(1, 500) + " xyz"
    letters = language._build_letter_table()
    expected = language.count_ngrams(text, letters)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    assert np.array_equal(language.count_ngrams(text, letters), expected)


def test_language_ties_are_broken_alphabetically(table):
    docs = table([(1, "same words", "yy"), (2, "same words", "xx")], LABELLED_SCHEMA)
    assert {
        tuple(row[1:]) for row in identify_languages(docs, fit_profiles(docs)).collect()
    } == {("xx", 1.0)}


def test_edge_case_rows_are_identified_or_undetermined(odd_docs):
    predictions = identify_languages(odd_docs, fit_profiles(odd_docs)).collect()
    expected = [
        (doc_id, "en" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert Counter((row.doc_id, row.lang_pred) for row in predictions) == Counter(
        expected
    )
    assert all(
        0 <= row.score <= 1 and (row.lang_pred != "und" or row.score == 0)
        for row in predictions
    )


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    profiles = fit_profiles(no_docs)
    assert identify_languages(no_docs, profiles).collect() == []
    assert {
        row.lang_pred for row in identify_languages(odd_docs, profiles).collect()
    } == {"und"}


def test_held_out_accuracy_meets_threshold(spark):
    folder = sample_folder("sf0.01")
    held_out_df = (
        document_languages(spark, folder)
        .join(load_documents(spark, folder), "doc_id")
        .filter("held_out")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 150 < count < 250 and accuracy >= 0.98
