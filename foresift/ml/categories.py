"""One-hot encoding for string columns of any cardinality, implemented as a join against a vocabulary table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresift.operators.joins import join_balanced, estimate_table_bytes
from foresift.operators.ordering import with_row_number
from foresift.runtime import materialize


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column from ascending ``indices`` and their ``values``."""
    # Spark has no function that builds a sparse vector, but it can parse one from its serialized form.
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    serialized = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(serialized.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


@dataclass(frozen=True)
class Vocabulary:
    """Materialized ``entries`` mapping each ``source`` column and ``value`` to a ``feature`` name and 0-based ``slot``.

    Nulls are imputed with the column's most frequent value, with ties broken by ascending sort order.
    """

    entries: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        counts_df = materialize(
            train_df.unpivot([], list(columns), "source", "value")
            .groupBy("source", "value")
            .count()
        )
        indexed_df = with_row_number(
            counts_df.dropna(), [], ["source", "value"]
        ).selectExpr(
            "source",
            "value",
            "concat(source, '=', value) AS feature",
            "int(position - 1) AS slot",
            "count",
        )
        modes_df = indexed_df.groupBy("source").agg(
            F.expr("min(struct(-count, slot, feature)) AS fill")
        )
        null_entries_df = modes_df.selectExpr(
            "source", "string(NULL) AS value", "fill.feature", "fill.slot"
        )
        return cls(materialize(indexed_df.drop("count").unionByName(null_entries_df)))

    @cached_property
    def size(self) -> int:
        """The number of one-hot slots."""
        return self.entries.filter("value IS NOT NULL").count()

    @cached_property
    def _bytes(self) -> int:
        return estimate_table_bytes(self.entries)

    def _join(
        self, df: DataFrame, source: Column, value: Column, lookup_col: Column, how: str
    ) -> DataFrame:
        # A struct join key is null-safe, so null values match the vocabulary's null entry.
        lookup_df = self.entries.select(
            F.struct("source", "value").alias("_entry"), lookup_col
        )
        keyed_df = df.withColumn(
            "_entry", F.struct(source.alias("source"), value.alias("value"))
        )
        return join_balanced(
            keyed_df, lookup_df, ["_entry"], how, lookup_bytes=self._bytes
        ).drop("_entry")

    def look_up(
        self, df: DataFrame, columns: Sequence[str], field: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: an array with the ``field`` of each vocabulary entry matching a row's ``columns``."""
        temp_cols = [f"_found_{i}" for i in range(len(columns))]
        for column, temp_col in zip(columns, temp_cols):
            df = self._join(
                df, F.lit(column), F.col(column), F.col(field).alias(temp_col), "left"
            )
        return df.withColumn(output_col, F.array_compact(F.array(*temp_cols))).drop(
            *temp_cols
        )

    def with_features(
        self,
        df: DataFrame,
        columns: Sequence[str],
        numeric_values: Column,
        num_numeric: int,
    ) -> DataFrame:
        """Add ``features``: a sparse vector of the ``numeric_values`` array followed by the one-hot indicators."""
        one_hot_indices = F.transform(
            F.sort_array("_slots"), lambda slot: slot + num_numeric
        )
        indices = F.concat(
            F.slice(F.sequence(F.lit(0), F.lit(num_numeric)), 1, num_numeric),
            one_hot_indices,
        )
        values = F.concat(numeric_values, F.array_repeat(F.lit(1.0), F.size("_slots")))
        indexed_df = self.look_up(df, columns, "slot", "_slots")
        return indexed_df.withColumn(
            "features", sparse_vector(num_numeric + self.size, indices, values)
        ).drop("_slots")

    def long_form(
        self, df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per nonzero indicator, with ``id_cols``, ``feature`` and ``feature_value``."""
        unpivoted_df = df.unpivot(list(id_cols), list(columns), "source", "value")
        matched_df = self._join(
            unpivoted_df, F.col("source"), F.col("value"), F.col("feature"), "inner"
        )
        return matched_df.select(*id_cols, "feature", F.lit(1.0).alias("feature_value"))

    def summary(self) -> DataFrame:
        """Return one row per indicator, with its ``source`` column and the ``fill_text`` used to impute its nulls."""
        fill_text_expr = "substr(feature, length(source) + 2) AS fill_text"
        fill_values_df = self.entries.filter("value IS NULL").selectExpr(
            "source", fill_text_expr
        )
        indicators_df = self.entries.filter("value IS NOT NULL").join(
            F.broadcast(fill_values_df), "source"
        )
        return indicators_df.selectExpr(
            "feature", "source", "fill_text", "0D AS centre", "1D AS scale"
        )
