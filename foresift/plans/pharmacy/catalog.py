"""Build a unified catalog from long-format offers with text prices and wide-format sheets with a column per store."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.products import parse_price, product_key, parse_product_name
from foresift.functions.text import normalize_text
from foresift.operators.reshape import distinct_values, union_tagged
from foresift.plans.job import Job, output
from foresift.sources.tables import PHARMACY_OFFERS, STORE_PRICE_SHEETS

# Labels the rollup rows (all pharmacies, or all stores of one pharmacy) in reports that also have detail rows.
ROLLUP_LABEL = "*"

_PRICE_ROW_COLUMNS = ["row_id", "pharmacy", "product_name"]


@dataclass
class Catalog(Job):
    """Unify the price lists and derive the join keys for product matching."""

    inputs = (PHARMACY_OFFERS, STORE_PRICE_SHEETS)
    offers: DataFrame
    sheets: DataFrame

    @cached_property
    def lines(self) -> DataFrame:
        """Input rows with ``normalized_name``, ``product_key`` and a ``cells`` array of (store, price) structs.

        Names are parsed here, once per input row, before sheet rows are exploded into one row per store.
        """
        offer_price = F.struct(
            F.col("pharmacy").alias("store"),
            parse_price(F.col("price_text")).alias("price"),
        )
        store_prices = (
            F.struct(
                F.lit(store).alias("store"),
                F.col(f"`{store}`").cast("double").alias("price"),
            )
            for store in self.sheets.drop(*_PRICE_ROW_COLUMNS).columns
        )
        layouts = {
            "offer": self.offers.select(
                *_PRICE_ROW_COLUMNS, "maker", F.array(offer_price).alias("cells")
            ),
            "sheet": self.sheets.select(
                *_PRICE_ROW_COLUMNS, F.array(*store_prices).alias("cells")
            ),
        }
        unified = union_tagged(layouts, "layout").withColumn(
            "normalized_name", normalize_text(F.col("product_name"))
        )
        return unified.withColumn("product_key", product_key(F.col("normalized_name")))

    @cached_property
    def cells(self) -> DataFrame:
        """:attr:`lines` exploded into one row per ``store``, with that store's ``price``."""
        return self.lines.select("*", F.inline("cells")).drop("cells")

    @cached_property
    def pharmacies(self) -> list[str]:
        return distinct_values(self.lines, "pharmacy")

    @output
    def prices(self) -> DataFrame:
        """One row per input row and store. Keeps duplicates and missing names or prices; prices are never imputed."""
        return self.cells.select(
            "layout", "row_id", "store", "pharmacy", "product_name", "maker", "price"
        )

    @output
    def coverage(self) -> DataFrame:
        """Total row count and non-null price count of :attr:`prices`."""
        return self.cells.selectExpr(
            "count(*) AS all_rows", "count(price) AS priced_rows"
        )

    @output
    def keys(self) -> DataFrame:
        """Each distinct product name with its normalized form, parsed attributes and product key."""
        product_names = self.lines.select("product_name").dropna().distinct()
        name_col = F.col("normalized_name")
        normalized = product_names.withColumn(
            "normalized_name", normalize_text(F.col("product_name"))
        )
        return normalized.withColumns(
            {**parse_product_name(name_col), "product_key": product_key(name_col)}
        )


def catalog_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all price lists into one long-format table with numeric prices."""
    return Catalog.load(spark, data_dir).prices


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a canonical key from each product name's base words, doses and counts, so spelling variants match."""
    return Catalog.load(spark, data_dir).keys
