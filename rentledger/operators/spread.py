"""Repartitioning of a scan before a high-cardinality aggregation, with about as many groups as rows."""

from pyspark.sql import DataFrame

TASKS_PER_SPLIT = 8


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys``, scaling the partition count with the number of input splits.

    Spark partially aggregates each split before the shuffle. With nearly unique keys, this saves nothing and holds the
    whole split in memory at many times its on-disk size. Grouping by these keys or a superset needs no further shuffle.
    """
    return df.repartition(TASKS_PER_SPLIT * max(df.rdd.getNumPartitions(), 1), *keys)
