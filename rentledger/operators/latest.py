"""Deduplication by key using aggregation, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, plus any aggregates named in ``totals``."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_latest"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return grouped.select(
        *(name if name in keys else f"_latest.{name}" for name in rows.columns), *totals
    )
