"""Text normalization, tokenization and similarity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column, alphabet: str = "а-яa-z0-9") -> Column:
    """Lowercase, replace ё with е, collapse runs of characters outside ``alphabet`` to one space, and trim."""
    return F.trim(
        F.regexp_replace(
            F.replace(F.lower(text), F.lit("ё"), F.lit("е")), f"[^{alphabet}]+", " "
        )
    )


def char_ngrams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of size ``length``, padding the text with a space at each end.

    If the padded text is shorter than ``length``, it is returned as the only n-gram.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{length}}}|\A.+))"), 1)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    total_size = F.size(left) + F.size(right)
    return F.coalesce(
        F.try_divide(intersection_size, total_size - intersection_size),
        F.when(total_size == 0, 1.0),
    )


def terms(text: Column) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, digits or underscores, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def items_to_document(items: Column) -> Column:
    """Join an array into a string with one token per item. A null array yields an empty string."""
    return F.concat_ws(
        " ", F.transform(items, lambda item: F.replace(item, F.lit(" "), F.lit("_")))
    )


def cross_category(left: Column, right: Column) -> Column:
    """Build a feature cross of two categorical columns, encoding nulls as ``nan``."""
    null_label = F.lit("nan")
    return F.concat_ws(
        "__", F.coalesce(left, null_label), F.coalesce(right, null_label)
    )
