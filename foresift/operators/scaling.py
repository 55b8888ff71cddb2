"""Column scaling based on per-group statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.operators.joins import join_group_aggregates


def min_max_scale(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add columns scaled to [0, 1] within each group, or null where the source is constant in the group.

    ``columns`` maps each output name to its source column.
    """
    ranges = df.groupBy(*by).agg(
        *(
            F.expr(f"double(min(`{column}`)) AS `_low_{name}`")
            for name, column in columns.items()
        ),
        *(
            F.expr(f"double(max(`{column}`)) AS `_high_{name}`")
            for name, column in columns.items()
        ),
    )
    scaled = (
        F.expr(
            f"try_divide(`{column}` - `_low_{name}`, `_high_{name}` - `_low_{name}`) AS `{name}`"
        )
        for name, column in columns.items()
    )
    return join_group_aggregates(df, ranges, by).select(*df.columns, *scaled)
