"""Compare product prices across pharmacies.

Products are matched on product key. A pharmacy's price for a product is the median across all its stores and
catalog rows, which is robust to outliers such as a price mistyped by a factor of ten.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresift.operators.distributions import MEDIAN, Distribution
from foresift.operators.ordering import top_k
from foresift.operators.overlap import filter_shared_values
from foresift.operators.reshape import pivot_values
from foresift.plans.job import output
from foresift.plans.pharmacy.catalog import Catalog
from foresift.runtime import materialize, small_table

_TOP_SPREADS = 15
_SPREAD_BINS = 25


class PriceComparison(Catalog):
    """Compare pharmacy prices for shared products, i.e. those listed by at least two pharmacies."""

    @cached_property
    def _listings(self) -> DataFrame:
        """Median ``price`` (nullable) per product and pharmacy, with counts of pharmacies listing and pricing it."""
        keys = ["product_key", "pharmacy"]
        counts = self.cells.groupBy(*keys, F.col("price").alias("value")).agg(
            F.count("*").alias("copies")
        )
        counts = materialize(counts).dropna(subset=["product_key"])
        medians = Distribution(counts.dropna(subset=["value"]), keys).quantiles(MEDIAN)
        listings = counts.select(keys).distinct().join(medians, keys, "left")
        # Each product key now has at most one row per pharmacy, so the window partitions are small.
        product_window = Window.partitionBy("product_key")
        return listings.select(
            *keys,
            F.round("median", 4).alias("price"),
            F.count("*").over(product_window).alias("listing_pharmacies"),
            F.count("median").over(product_window).alias("priced_pharmacies"),
        )

    @property
    def _shared_prices(self) -> DataFrame:
        return self._listings.filter("listing_pharmacies >= 2 AND price IS NOT NULL")

    @output
    def spreads(self) -> DataFrame:
        """Price range and cheapest pharmacy per shared product, with ties broken by pharmacy name."""
        return self._shared_prices.groupBy(
            "product_key", "listing_pharmacies", "priced_pharmacies"
        ).agg(
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("max(price) - min(price) AS spread"),
            F.expr(
                "try_divide(100 * (max(price) - min(price)), min(price)) AS spread_percent"
            ),
            F.expr("min_by(pharmacy, struct(price, pharmacy)) AS cheapest_pharmacy"),
        )

    @output
    def widest_spreads(self) -> DataFrame:
        """Products with the largest percentage price spread."""
        valid_spreads = self.spreads.dropna(subset=["spread_percent"])
        return top_k(
            valid_spreads, [F.desc("spread_percent"), "product_key"], _TOP_SPREADS
        )

    @output
    def spread_histogram(self) -> DataFrame:
        """Histogram of products by percentage price spread."""
        bins = Distribution.of(self.spreads, "spread_percent").histogram(_SPREAD_BINS)
        return bins.withColumnRenamed("value_count", "product_count")

    @output
    def shared_price_boxes(self) -> DataFrame:
        """Box plot statistics of shared product prices per pharmacy."""
        box_stats = Distribution.of(
            self._shared_prices, "price", ["pharmacy"]
        ).box_stats()
        return box_stats.withColumnRenamed("value_count", "priced_products")

    @output
    def common_offers(self) -> DataFrame:
        """Store-level offers for products listed by every pharmacy, for manual review of the matches."""
        lines = filter_shared_values(
            materialize(self.lines), "product_key", "pharmacy", len(self.pharmacies)
        )
        return lines.select(
            "product_key",
            "pharmacy",
            "layout",
            "row_id",
            "product_name",
            F.inline("cells"),
        )

    @output
    def median_prices(self) -> DataFrame:
        """Median prices of shared products, pivoted to one column per pharmacy."""
        return pivot_values(
            materialize(self._shared_prices), ["product_key"], "pharmacy", "price"
        )

    @output
    def leaderboard(self) -> DataFrame:
        """Number of shared products priced, times ranked cheapest and mean price per pharmacy."""
        price_rank = F.row_number().over(
            Window.partitionBy("product_key").orderBy("price", "pharmacy")
        )
        return (
            self._shared_prices.withColumn("place", price_rank)
            .groupBy("pharmacy")
            .agg(
                F.expr("count(*) AS priced_products"),
                F.expr("count_if(place = 1) AS times_cheapest"),
                F.expr("avg(price) AS mean_price"),
            )
        )

    @output
    def basket(self) -> DataFrame:
        """Basket totals per pharmacy, for products listed by all pharmacies and for the subset priced by all."""
        pharmacy_count = len(self.pharmacies)
        is_comparable = f"priced_pharmacies = {pharmacy_count}"
        totals = (
            self._listings.filter(F.col("listing_pharmacies") == pharmacy_count)
            .groupBy("pharmacy")
            .agg(
                F.expr("count(*) AS basket_size"),
                F.expr("count(price) AS priced_products"),
                F.expr("round(sum(price), 4) AS priced_total"),
                F.expr(f"count_if({is_comparable}) AS comparable_products"),
                F.expr(
                    f"round(sum(price) FILTER (WHERE {is_comparable}), 4) AS comparable_total"
                ),
            )
        )
        pharmacies = small_table(
            self.spark, ([name] for name in self.pharmacies), "pharmacy string"
        )
        return pharmacies.join(totals, "pharmacy", "left").fillna(0)


def pharmacy_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price range and cheapest pharmacy for each product listed by multiple pharmacies."""
    return PriceComparison.load(spark, folder).spreads


def widest_price_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 products by price spread as a percentage of the lowest price."""
    return PriceComparison.load(spark, folder).widest_spreads


def pharmacy_median_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the median prices of shared products to one column per pharmacy."""
    return PriceComparison.load(spark, folder).median_prices


def cheapest_pharmacy_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each pharmacy is the cheapest and report its mean price."""
    return PriceComparison.load(spark, folder).leaderboard


def basket_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pharmacy's total for the basket of products listed by all pharmacies."""
    return PriceComparison.load(spark, folder).basket


def price_spread_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 25-bin histogram of shared products by percentage price spread."""
    return PriceComparison.load(spark, folder).spread_histogram


def shared_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price box plot statistics per pharmacy, using only shared products to reduce assortment bias."""
    return PriceComparison.load(spark, folder).shared_price_boxes


def common_product_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all offers for products listed by every pharmacy, with their original product names."""
    return PriceComparison.load(spark, folder).common_offers
