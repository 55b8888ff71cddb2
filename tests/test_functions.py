"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from foresift.functions import arrays, dates, numeric, products, scores, text


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that applies a column function to the given values and collects the results."""

    def evaluate(function, data_type, values):
        df = table(([value] for value in values), f"x {data_type}")
        return [row[0] for row in df.select(function(F.col("x"))).collect()]

    return evaluate


def test_parse_price_handles_separators_and_surrounding_text(apply):
    expected = {
        "787 ₽": 787,
        "285,80 руб": 285.8,
        "1 834 ₽": 1834,
        "1\u00a0052,75 руб.": 1052.75,
        "1\u202f2 3": 123,
        "1  834": 1,
        "от 120-150 руб": 120,
        "-5.": 5,
        "по запросу": None,
        "": None,
        None: None,
    }
    assert apply(products.parse_price, "string", expected) == list(expected.values())
    assert apply(
        lambda x: products.parse_price(x, grouping=False), "string", ["1 834 ₽"]
    ) == [1]


def test_product_name_variants_share_a_key(apply):
    # The brand names are made up for the test.
    expected = {
        "Вёлкор таб. п/о 10мг №30": "велкор | 10мг | 10 30",
        "ВЕЛКОР, таблетки, №30, 10 мг": "велкор | 10мг | 10 30",
        "Тирзамол сироп 0,5мг/мл флакон 60мл": "мл тирзамол | 5мг 60мл | 0 5 60",
        "Норва норва 20 таблеток": "леток норва норва |  | 20таб",
        "крем": "|  |",
        " ?! ": None,
        None: None,
    }
    assert apply(
        lambda x: products.product_key(text.normalize_text(x)), "string", expected
    ) == list(expected.values())


def test_dosage_form_returns_stem_of_first_matching_word(apply):
    names = ["велкор капсулы гель", "нитаб 5мг", "капли велкор"]
    assert apply(products.dosage_form, "string", names) == ["капс", "", "капл"]


def test_char_ngrams_are_padded_and_short_text_yields_one_ngram(apply):
    assert apply(lambda x: text.char_ngrams(x, 2), "string", ["ab", "яяя", None]) == [
        [" a", "ab", "b "],
        [" я", "яя", "я "],
        None,
    ]
    assert apply(lambda x: text.char_ngrams(x, 5), "string", ["ab", "abc"]) == [
        [" ab "],
        [" abc "],
    ]


def test_jaccard(apply):
    pairs = [
        [[" a", "ab", "b "], [" a", "ac", "c "]],
        [[], []],
        [["a"], []],
        [["a"], None],
    ]
    assert apply(lambda x: text.jaccard(x[0], x[1]), "array<array<string>>", pairs) == [
        0.2,
        1.0,
        0.0,
        None,
    ]


def test_items_to_document_and_tokenization(apply):
    item_lists = [["Kora Vel", None, "", "ñu-Да x"], [], None]
    assert apply(text.items_to_document, "array<string>", item_lists) == [
        "Kora_Vel  ñu-Да_x",
        "",
        "",
    ]
    assert apply(text.terms, "string", ["Kora_Vel ñu-Да x 42 42"]) == [
        ["kora_vel", "ñu", "да", "42", "42"]
    ]


def test_parse_day_first_returns_null_for_invalid_dates(apply):
    invalid_dates = [
        "31.02.2024",
        "1.2.2024",
        "2024-02-01",
        "01.02.2024\n",
        "01.13.2024",
        "01.01.0000",
        "",
        None,
    ]
    assert (
        apply(dates.parse_day_first, "string", [" 29.02.2024 ", *invalid_dates])
        == [date(2024, 2, 29)] + [None] * 8
    )


def test_elapsed_time_ignores_dst_in_session_time_zone(spark, table):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        timestamps = datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 30, 4, 0, 0, 1)
        df = table([timestamps], "a timestamp_ntz, b timestamp_ntz")
        assert (
            df.select(
                dates.interval_to_units(F.col("b") - F.col("a"), dates.HOUR)
            ).first()[0]
            == 5400.000001 / 3600
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_band_includes_upper_bound_and_preserves_null(apply):
    banded = apply(
        lambda x: scores.band(x, (2.5, 3.8), ("low", "mid", "high")),
        "double",
        [2.5, 2.55, 3.8, 3.81, None],
    )
    assert banded == ["low", "mid", "mid", "high", None]


def test_rounded_mean_rounds_half_to_even(table):
    groups = {
        1: [0.01, 0.02],
        2: [0.02, 0.03],
        3: [-0.01, -0.02],
        4: [2.675],
        5: [1.0, 1.0, 2.0, None],
        6: [None],
    }
    df = table(
        ((key, value) for key, values in groups.items() for value in values),
        "key int, x double",
    )
    means = dict(df.groupBy("key").agg(numeric.rounded_mean("x")).collect())
    assert means == {1: 0.02, 2: 0.02, 3: -0.02, 4: 2.68, 5: 1.33, 6: None}


@pytest.mark.parametrize("power", [-1.5, 0.0, 0.001, 2.0])
def test_boxcox_round_trip(apply, power):
    values = [0.02, 1.0, 350.0]
    restored = apply(
        lambda x: numeric.inverse_boxcox(numeric.boxcox(x, F.lit(power)), F.lit(power)),
        "double",
        values,
    )
    assert restored == pytest.approx(values, rel=1e-9)


def test_inverse_boxcox_returns_null_when_out_of_range(apply):
    assert (
        apply(
            lambda x: numeric.inverse_boxcox(x, F.lit(0.5)),
            "double",
            [-2.0, -3.0, 1e300],
        )
        == [None] * 3
    )


@pytest.mark.parametrize("freedom", [1, 2, 3, 4, 9, 46, 347])
def test_two_sided_t_pvalue_matches_numerical_integration(apply, freedom):
    statistics = [0.0, -0.7, 2.1]
    normalizer = math.exp(
        math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)
    ) / math.sqrt(freedom * math.pi)
    grids = [np.linspace(0, abs(statistic), 20_001) for statistic in statistics]
    expected = [
        1
        - 2
        * np.trapezoid(normalizer * (1 + x * x / freedom) ** (-(freedom + 1) / 2), x)
        for x in grids
    ]
    actual = apply(
        lambda x: numeric.two_sided_t_pvalue(x, F.lit(freedom)),
        "double",
        [*statistics, None],
    )
    assert actual == pytest.approx([*expected, None], abs=1e-8)


def test_array_helpers(apply):
    distributions = [[0.25, 0.5, 0.25], [0.5, 0.5, 0.0]]
    assert apply(arrays.dominant, "array<double>", distributions) == [1, 0]
    assert apply(arrays.array_entropy, "array<double>", distributions) == pytest.approx(
        [1.5 * math.log(2), math.log(2)]
    )
    assert apply(
        lambda x: arrays.let(F.array_max(x), lambda value: value + value),
        "array<double>",
        distributions,
    ) == [2 * max(row) for row in distributions]
    assert apply(arrays.running_totals, "array<int>", [[], [4], [1, 2, 3, 4, 5]]) == [
        [],
        [4],
        [1, 3, 6, 10, 15],
    ]


def test_sql_string_literal_preserves_special_characters(spark):
    raw_text = "it's `${x}` \\ Мебель\n"
    assert (
        spark.sql(f"SELECT {arrays.sql_string_literal(raw_text)}").first()[0]
        == raw_text
    )
