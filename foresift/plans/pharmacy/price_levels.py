"""Price distribution and assortment statistics for charts. Duplicate rows and zero prices are included."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.distributions import MEDIAN, Distribution
from foresift.operators.joins import cross_join_single_row
from foresift.operators.ordering import with_centred_moving_average, with_row_number
from foresift.operators.profiling import keep_top_categories, with_share
from foresift.plans.job import output
from foresift.plans.pharmacy.catalog import ROLLUP_LABEL, Catalog
from foresift.runtime import materialize

_BINS = 35
_GRID_POINTS = 200
_TOP_MAKERS = 15
_SMOOTHING_REACH = 2


def _with_rollup_rows(df: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to the rollup label ``*``."""
    return df.withColumn(column, F.explode(F.array(column, F.lit(ROLLUP_LABEL))))


class PriceLevels(Catalog):
    """Summarize price distributions by pharmacy, store and manufacturer."""

    @cached_property
    def _by_pharmacy(self) -> Distribution:
        return Distribution.of(self.cells, "price", ["pharmacy"])

    @output
    def histogram(self) -> DataFrame:
        """Price histogram per pharmacy over shared bins, with the overall mean and median."""
        pooled = self._by_pharmacy.pooled()
        bins = self._by_pharmacy.histogram(_BINS).withColumnRenamed(
            "value_count", "price_count"
        )
        with_mean = cross_join_single_row(
            bins,
            pooled.counts.selectExpr(
                "sum(value * copies) / sum(copies) AS overall_mean"
            ),
        )
        return cross_join_single_row(
            with_mean, pooled.quantiles(MEDIAN).selectExpr("median AS overall_median")
        )

    @output
    def boxes(self) -> DataFrame:
        """Box plot statistics per store, with a rollup row per pharmacy."""
        distribution = Distribution.of(
            _with_rollup_rows(self.cells, "store"), "price", ["pharmacy", "store"]
        )
        return distribution.box_stats().withColumnRenamed("value_count", "price_count")

    @output
    def top_makers(self) -> DataFrame:
        """Price quartiles of the manufacturers with the most priced offers."""
        offers = keep_top_categories(
            self.prices.dropna(subset=["price"]), "maker", _TOP_MAKERS
        )
        return (
            Distribution.of(offers, "price", ["maker", "place"])
            .quantiles()
            .withColumnsRenamed(
                {
                    "value_count": "offer_count",
                    "min_value": "min_price",
                    "max_value": "max_price",
                }
            )
        )

    @output
    def density(self) -> DataFrame:
        """Kernel density estimate of prices per pharmacy, evaluated on a shared grid."""
        return self._by_pharmacy.density(_GRID_POINTS).withColumnRenamed(
            "grid_value", "grid_price"
        )

    @output
    def store_density(self) -> DataFrame:
        """Kernel density estimate of prices per store, evaluated on the same grid as :attr:`density`."""
        distribution = Distribution.of(self.cells, "price", ["pharmacy", "store"])
        return distribution.density(_GRID_POINTS).withColumnRenamed(
            "grid_value", "grid_price"
        )

    @output
    def curve(self) -> DataFrame:
        """Prices ranked in ascending order, overall and per pharmacy, with a centred five-point moving average."""
        tiebreaker = F.xxhash64("layout", "row_id", "store").alias("origin")
        parsed_prices = materialize(self.cells.select("pharmacy", "price", tiebreaker))
        prices = _with_rollup_rows(parsed_prices.dropna(subset=["price"]), "pharmacy")
        ranked_prices = with_row_number(
            prices, ["pharmacy"], ["price", "origin"], "place"
        ).select("pharmacy", "place", "price")
        return with_centred_moving_average(
            ranked_prices,
            ["pharmacy"],
            "place",
            "price",
            _SMOOTHING_REACH,
            "smoothed_price",
        )

    @output
    def assortment(self) -> DataFrame:
        """Distinct product name counts per store and per pharmacy, with their share within each aggregation level."""
        distinct_listings = self.lines.select(
            "pharmacy", F.col("cells.store").alias("stores"), "product_name"
        ).distinct()
        store_listings = distinct_listings.withColumn(
            "store", F.explode(F.array_append("stores", ROLLUP_LABEL))
        )
        counts = store_listings.groupBy("pharmacy", "store").agg(
            F.count_distinct("product_name").alias("name_count")
        )
        with_rollup_flag = counts.withColumn("is_whole", F.col("store") == ROLLUP_LABEL)
        return with_share(
            with_rollup_flag, ["is_whole"], "name_count", "name_share"
        ).drop("is_whole")


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a price histogram per pharmacy over 35 shared bins."""
    return PriceLevels.load(spark, folder).histogram


def store_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact price quartiles, whiskers and outlier counts per pharmacy and per store."""
    return PriceLevels.load(spark, folder).boxes


def top_maker_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the price ranges of the top 15 manufacturers by number of priced offers."""
    return PriceLevels.load(spark, folder).top_makers


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each pharmacy's price density at 200 grid points."""
    return PriceLevels.load(spark, folder).density


def store_price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's price density to compare pricing across a pharmacy's stores."""
    return PriceLevels.load(spark, folder).store_density


def smoothed_price_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a moving average of sorted prices, overall and per pharmacy."""
    return PriceLevels.load(spark, folder).curve


def assortment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compare distinct product name counts across pharmacies and stores."""
    return PriceLevels.load(spark, folder).assortment
