"""Parse prices and product attributes from free-text price lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ProductKeywords:
    """Keywords that identify attributes in a normalized product name."""

    dose_units: tuple[str, ...]
    pack_units: tuple[str, ...]
    packaging: tuple[str, ...]
    form_stems: tuple[str, ...]


# Keywords for Russian medicine names: dose units, pack size units, dosage form and container terms
# (which pharmacies abbreviate inconsistently), and the prefixes that identify a dosage form.
MEDICINE_KEYWORDS = ProductKeywords(
    dose_units=("мг", "мкг", "г", "мл"),
    pack_units=("шт", "таб", "капс", "доз", "пакетиков"),
    packaging=(
        "таб",
        "таблетки",
        "таблетка",
        "капс",
        "капсулы",
        "капсула",
        "спрей",
        "капли",
        "мазь",
        "крем",
        "гель",
        "раствор",
        "сироп",
        "суспензия",
        "порошок",
        "аэрозоль",
        "ампулы",
        "ампула",
        "флакон",
        "пакет",
        "пакетик",
        "доза",
        "доз",
        "штук",
        "шт",
        "пастилки",
        "саше",
        "пластырь",
        "эмульсия",
        "лиофилизат",
    ),
    form_stems=(
        "таб",
        "капс",
        "капл",
        "спрей",
        "мазь",
        "крем",
        "гель",
        "раствор",
        "сироп",
    ),
)


def parse_price(text: Column, *, grouping: bool = True) -> Column:
    """Extract the first number from a price such as ``1 052,75 руб.``, or null if there is none.

    With ``grouping``, a single space between digits is a thousands separator rather than the end of the number.
    """
    if grouping:
        text = F.regexp_replace(text, "(?<=[0-9])[ \u00a0\u202f](?=[0-9])", "")
    number = F.regexp_extract(text, "[0-9]+(?:[.,][0-9]+)?", 0)
    return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")


def _sort_and_join(tokens: Column) -> Column:
    return F.array_join(F.sort_array(tokens), " ")


def _extract_quantities(name: Column, pattern: str) -> Column:
    matches = F.regexp_extract_all(name, F.lit(pattern), 0)
    return _sort_and_join(
        F.split(F.replace(F.array_join(matches, ","), F.lit(" ")), ",")
    )


def parse_product_name(
    name: Column, words: ProductKeywords = MEDICINE_KEYWORDS
) -> dict[str, Column]:
    """Split a normalized name into ``base_words``, ``doses`` and ``counts``.

    Each is sorted so that word order does not matter. ``counts`` includes every number, even those in doses.
    """
    dose_pattern = f"(?<![0-9])[0-9]++ *(?:{'|'.join(words.dose_units)})"
    count_pattern = f"[0-9]+ *(?:{'|'.join(words.pack_units)})?"
    base_word_pattern = (
        f"(?<![^ ])(?!(?:{'|'.join(words.packaging)})(?![^ ]))[^ ]{{2,}}"
    )
    remainder = F.regexp_replace(
        F.regexp_replace(name, dose_pattern, " "), count_pattern, " "
    )
    return {
        "base_words": _sort_and_join(
            F.regexp_extract_all(remainder, F.lit(base_word_pattern), 0)
        ),
        "doses": _extract_quantities(name, dose_pattern),
        "counts": _extract_quantities(name, count_pattern),
    }


def product_key(name: Column, words: ProductKeywords = MEDICINE_KEYWORDS) -> Column:
    """Build a canonical key for matching variants of a normalized product name. An empty name yields null."""
    return F.when(
        name != "",
        F.trim(F.concat_ws(" | ", *parse_product_name(name, words).values())),
    )


def dosage_form(name: Column, words: ProductKeywords = MEDICINE_KEYWORDS) -> Column:
    """Extract the first dosage form stem from a normalized name, or an empty string if there is none."""
    return F.regexp_extract(name, f"(?:^| )({'|'.join(words.form_stems)})", 1)
