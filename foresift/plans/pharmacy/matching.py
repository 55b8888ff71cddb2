"""Match products across pharmacies by exact name, product key and name similarity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.products import dosage_form, product_key, parse_product_name
from foresift.operators.components import connected_components, relabel
from foresift.operators.distributions import MEDIAN, Distribution
from foresift.operators.joins import join_group_aggregates, join_balanced
from foresift.operators.match_tuning import sweep_thresholds
from foresift.operators.ordering import dedupe_first
from foresift.operators.overlap import source_overlap, venn_regions
from foresift.operators.reshape import union_tagged
from foresift.operators.similarity import (
    cross_source_matches,
    find_similar_texts,
    find_similar_texts_approx,
)
from foresift.plans.job import output
from foresift.plans.pharmacy.catalog import Catalog
from foresift.runtime import materialize

_LISTING_KEYS = ["pharmacy", "normalized_name"]
_PAIR_KEYS = ["pharmacy_a", "name_a", "pharmacy_b", "name_b"]
_MATCH_ATTRIBUTES = ["doses", "counts", "form"]


@dataclass
class ProductMatching(Catalog):
    """Match listings across pharmacies. A listing is a distinct pair of pharmacy and non-empty normalized name.

    The minimum name similarity is ``threshold`` for name-only matches, and ``confirmed_threshold`` when dose,
    pack size and dosage form also match.
    """

    gram_length: int = 3
    threshold: Fraction = Fraction(4, 5)
    confirmed_threshold: Fraction = Fraction(7, 10)

    @cached_property
    def _listings(self) -> DataFrame:
        return materialize(
            self.lines.selectExpr("pharmacy", "normalized_name AS name").distinct()
        ).filter("name != ''")

    @output
    def overlap(self) -> DataFrame:
        """Individual and shared product counts per pharmacy pair, by ``name`` and by ``key``."""
        keyed_listings = self._listings.withColumn("key", product_key(F.col("name")))
        overlaps = {
            basis: source_overlap(keyed_listings, basis, "pharmacy", self.pharmacies)
            for basis in ("name", "key")
        }
        return union_tagged(overlaps, "basis").withColumnsRenamed(
            {"source_a": "pharmacy_a", "source_b": "pharmacy_b"}
        )

    @output
    def regions(self) -> DataFrame:
        """Product key counts, grouped by the exact set of pharmacies that list each key."""
        keyed_listings = self._listings.withColumn("key", product_key(F.col("name")))
        return venn_regions(keyed_listings, "key", "pharmacy").selectExpr(
            "array_join(sources, ',') AS pharmacies",
            "size(sources) AS pharmacy_count",
            "value_count AS product_count",
        )

    @output
    def similar_names(self) -> DataFrame:
        """All cross-pharmacy listing pairs with a name similarity of at least ``threshold``."""
        pairs = find_similar_texts(
            self._listings, "name", self.gram_length, self.threshold
        )
        return cross_source_matches(pairs, self._listings, "pharmacy", "name")

    @output
    def similar_names_approx(self) -> DataFrame:
        """Hash-based approximation of :attr:`similar_names`, which may miss a few pairs."""
        pairs = find_similar_texts_approx(
            self._listings, "name", self.gram_length, self.threshold
        )
        return cross_source_matches(pairs, self._listings, "pharmacy", "name")

    @output
    def confirmed_matches(self) -> DataFrame:
        """Fuzzy name matches with the same dose, pack size and dosage form, so different strengths do not match."""
        name = F.col("name")
        attributes = parse_product_name(name) | {
            "form": dosage_form(name),
            "key": product_key(name),
        }
        listings = materialize(
            self._listings.withColumns(attributes).drop("base_words")
        )
        pairs = find_similar_texts(
            listings,
            "name",
            self.gram_length,
            self.confirmed_threshold,
            _MATCH_ATTRIBUTES,
        )
        return cross_source_matches(pairs, listings, "pharmacy", "name").selectExpr(
            *_PAIR_KEYS,
            *(f"{attr}_a AS {attr}" for attr in _MATCH_ATTRIBUTES),
            "similarity",
            "key_a = key_b AS same_key",
        )

    @output
    def master_catalog(self) -> DataFrame:
        """Listings mapped to master products, the connected components of equal keys and confirmed matches.

        The master name is the product's lexicographically smallest normalized name. A pharmacy's price for a
        product is the median of all its prices for that product.
        """
        edge_columns = (product_key(F.col(f"name_{side}")).alias(side) for side in "ab")
        components = connected_components(
            self.confirmed_matches.filter("NOT same_key").select(*edge_columns)
        )
        keyed_listings = self._listings.withColumns(
            dict.fromkeys(("key", "product"), product_key(F.col("name")))
        )
        listings = materialize(
            relabel(keyed_listings, "product", components).withColumnRenamed(
                "name", "normalized_name"
            )
        )
        products = listings.groupBy("product").agg(
            F.min("normalized_name").alias("master_name"),
            F.count("*").alias("listing_count"),
            F.count_distinct("pharmacy").alias("pharmacy_count"),
            F.count_distinct("key").alias("key_count"),
        )
        prices = join_balanced(
            self.cells.select(*_LISTING_KEYS, "price"),
            listings.drop("key"),
            _LISTING_KEYS,
        )
        medians = Distribution.of(prices, "price", ["product", "pharmacy"]).quantiles(
            MEDIAN
        )
        offer_expr = (
            "struct(round(median, 4) AS min_price, pharmacy AS cheapest_pharmacy)"
        )
        cheapest_offers = (
            medians.groupBy("product")
            .agg(F.expr(f"min({offer_expr}) AS best"))
            .select("product", "best.*")
        )
        product_stats = products.join(cheapest_offers, "product", "left")
        return join_group_aggregates(listings, product_stats, ["product"]).drop(
            "key", "product"
        )

    @output
    def tuning(self) -> DataFrame:
        """Match quality per n-gram length and threshold, using product key equality as the ground truth.

        Rows are deduplicated to the first per pharmacy and product key, preferring price sheets over offers.
        """
        deduplicated = dedupe_first(
            self.lines, ["pharmacy", "product_key"], [F.desc("layout"), "row_id"]
        )
        labeled_names = deduplicated.select(
            "pharmacy", "product_key", "normalized_name"
        ).filter("normalized_name != ''")
        return sweep_thresholds(
            labeled_names,
            "pharmacy",
            "product_key",
            "normalized_name",
            range(1, 6),
            range(10, 100, 5),
        )


def pharmacy_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared products per pharmacy pair. Matching by key finds far more than matching by name."""
    return ProductMatching.load(spark, folder).overlap


def pharmacy_venn_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products in each region of the pharmacies' Venn diagram."""
    return ProductMatching.load(spark, folder).regions


def similar_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all cross-pharmacy name pairs with a trigram Jaccard similarity of at least 0.8."""
    return ProductMatching.load(spark, folder).similar_names


def similar_name_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar name pairs using a fixed number of hash signatures per name. May miss a few pairs."""
    return ProductMatching.load(spark, folder).similar_names_approx


def hybrid_product_match(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match product names, requiring an exact match on dose, pack size and dosage form."""
    return ProductMatching.load(spark, folder).confirmed_matches


def product_master_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve all listings to master products and find the cheapest pharmacy for each product."""
    return ProductMatching.load(spark, folder).master_catalog


def match_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run a grid search for the n-gram length and similarity threshold that best reproduce matching by key."""
    return ProductMatching.load(spark, folder).tuning
