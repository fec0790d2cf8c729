"""Grouping sets for statistics that require multiple aggregations, such as the exact median."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row once per grouping set, named in ``level``, nulling the grouping columns not in that set.

    Pre-aggregate to the finest grain to avoid replicating raw rows.
    """
    levels_by_column: dict[str, list[str]] = {}
    for level, columns in grouping_sets.items():
        for column in columns:
            levels_by_column.setdefault(column, []).append(level)
    return df.withColumn("level", F.explode(F.lit(list(grouping_sets)))).withColumns(
        {
            column: F.when(F.col("level").isin(levels), F.col(column))
            for column, levels in levels_by_column.items()
        }
    )
