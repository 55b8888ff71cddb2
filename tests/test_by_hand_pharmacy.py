"""Tests for price comparison and product matching against hand-computed results."""

from __future__ import annotations

import pytest

from foresift.operators.overlap import filter_shared_values, source_overlap
from foresift.plans.pharmacy.comparison import PriceComparison
from foresift.plans.pharmacy.matching import ProductMatching
from foresift.plans.pharmacy.price_levels import PriceLevels
from foresift.sources.files import to_ddl
from foresift.sources.tables import PHARMACY_OFFERS
from tests.support import collect_by_key

OFFERS = {
    "a": [
        ("alfa", "10"),
        ("alfa", "30"),
        ("beta", "5"),
        ("gamma", "0"),
        ("delta", "7"),
        ("solo", "1"),
    ],
    "b": [("ALFA", "20"), ("beta", None), ("gamma", "8"), ("delta", None), (None, "3")],
}
SHEET = [(1, "c", "alfa", 40.0, 60.0), (2, "c", "beta", 4.0, None)]


@pytest.fixture(scope="module")
def lists(table):
    def make_price_lists(offers=OFFERS, sheet=SHEET):
        rows = [
            (pharmacy, *offer, None)
            for pharmacy, pharmacy_offers in offers.items()
            for offer in pharmacy_offers
        ]
        return (
            table(
                ((row_id, *row) for row_id, row in enumerate(rows)),
                to_ddl(PHARMACY_OFFERS.columns),
            ),
            table(
                sheet,
                "row_id bigint, pharmacy string, product_name string, store_3 double, store_4 double",
            ),
        )

    return make_price_lists


@pytest.fixture(scope="module")
def comparison(lists):
    return PriceComparison(*lists())


def test_spreads_handle_tied_zero_and_single_prices(comparison):
    spreads_df = comparison.spreads.selectExpr(
        "split(product_key, ' ')[0] AS name", "*"
    )
    columns = "listing_pharmacies priced_pharmacies min_price max_price spread spread_percent cheapest_pharmacy"
    assert collect_by_key(spreads_df, "name", columns) == {
        "alfa": (3, 3, 20, 50, 30, 150, "a"),
        "beta": (3, 2, 4, 5, 1, 25, "c"),
        "gamma": (2, 2, 0, 8, 8, None, "a"),
        "delta": (2, 1, 7, 7, 0, 0, "a"),
    }
    assert collect_by_key(comparison.widest_spreads, "place", "spread_percent") == {
        1: 150,
        2: 25,
        3: 0,
    }


def test_leaderboard_counts_only_shared_products(comparison):
    assert sorted(comparison.leaderboard.collect()) == [
        ("a", 4, 3, 8),
        ("b", 2, 0, 14),
        ("c", 2, 1, 27),
    ]


def test_comparable_basket_includes_only_products_priced_by_all_pharmacies(comparison):
    expected = [("a", 2, 2, 25, 1, 20), ("b", 2, 1, 20, 1, 20), ("c", 2, 2, 54, 1, 50)]
    assert sorted(comparison.basket.collect()) == expected


def test_overlap_and_regions_include_unpriced_products_and_exclude_null_names(lists):
    matching = ProductMatching(*lists())
    overlap = collect_by_key(
        matching.overlap.filter("basis = 'key'"),
        "pharmacy_a pharmacy_b",
        "size_a size_b shared_count",
    )
    assert overlap == {
        ("a", "b"): (5, 4, 4),
        ("a", "c"): (5, 2, 2),
        ("b", "c"): (4, 2, 2),
    }
    assert sorted(matching.regions.collect()) == [
        ("a", 1, 1),
        ("a,b", 2, 2),
        ("a,b,c", 3, 2),
    ]


def test_shared_values_exclude_nulls_and_single_source_duplicates(table):
    df = table(
        zip(["x", "x", None, None, "y", "y", "y"], "aaabbcc"), "v string, s string"
    )
    assert sorted(filter_shared_values(df, "v", "s", 2).collect()) == [
        ("y", "b"),
        ("y", "c"),
        ("y", "c"),
    ]
    overlap = sorted(source_overlap(df, "v", "s", "abc").collect())
    assert overlap == [
        ("a", "b", 1, 1, 0, 0),
        ("a", "c", 1, 1, 0, 0),
        ("b", "c", 1, 1, 1, 0),
    ]


def test_assortment_counts_include_unpriced_products(lists):
    assert collect_by_key(
        PriceLevels(*lists()).assortment, "pharmacy store", "name_count name_share"
    ) == {
        ("a", "*"): (5, 0.454545),
        ("b", "*"): (4, 0.363636),
        ("c", "*"): (2, 0.181818),
        ("a", "a"): (5, 0.384615),
        ("b", "b"): (4, 0.307692),
        ("c", "store_3"): (2, 0.153846),
        ("c", "store_4"): (2, 0.153846),
    }


def test_matching_merges_typos_transitively_and_separates_strengths(lists):
    correct, typo, higher_strength = (
        f"мирогаптенол{suffix} мг 20" for suffix in (" таб 50", "л таб 50", " таб 500")
    )
    reordered = "20 50 мг таб мирогаптенолл"
    offers = {
        "a": [(correct, "30"), (correct, "10")],
        "b": [
            (typo, "50"),
            (reordered, "0"),
            (reordered, "20"),
            (higher_strength, None),
        ],
    }
    matching = ProductMatching(*lists(offers, []))
    # The two names have 25 and 26 trigrams, of which they share 24.
    matches_df = matching.confirmed_matches.filter(f"name_b != '{reordered}'")
    assert matches_df.select(
        "name_a", "name_b", "similarity", "same_key"
    ).collect() == [(correct, typo, 24 / 27, False)]
    columns = (
        "master_name listing_count pharmacy_count key_count min_price cheapest_pharmacy"
    )
    assert collect_by_key(matching.master_catalog, "normalized_name", columns) == {
        **dict.fromkeys((correct, typo, reordered), (reordered, 3, 2, 2, 20, "a")),
        higher_strength: (higher_strength, 1, 1, 1, None, None),
    }
