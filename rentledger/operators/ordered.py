"""Running aggregates over groups of any size.

A window function sorts each group in a single task. ``OrderedGroups`` instead range-partitions the rows into
partitions of similar size, regardless of group boundaries. Windows run within each partition, and for groups that
span several partitions, the result is combined with the aggregate of the preceding ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.sources.workspace import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition the rows. Boundaries are sampled, so a checkpoint keeps them stable for later steps."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def with_previous(
        self, name: str, columns: Sequence[str], where: Column | None = None
    ) -> Self:
        """Add a struct of the ordering columns and ``columns`` from the group's last preceding row matching ``where``."""
        row = F.struct(*self.order, *columns)
        return self._with_earlier(
            name, row if where is None else F.when(where, row), F.max, F.coalesce
        )

    def with_count_before(self, name: str, where: Column | None = None) -> Self:
        """Add the count of the group's preceding rows that match ``where``."""
        return self.with_total_before(
            name, F.lit(1) if where is None else F.when(where, 1)
        )

    def with_total_before(self, name: str, value: Column) -> Self:
        """Add the sum of ``value`` over the group's preceding rows, or zero if there are none."""
        return self._with_earlier(
            name,
            value,
            F.sum,
            lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset),
        )

    def _with_earlier(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        partition_keys = [*self.keys, "_slice"]
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
        prefix_aggregates = (
            self.sliced.groupBy(*partition_keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *partition_keys,
                aggregate(F.col("_total")).over(prefix_window).alias("_carried")
            )
            .where(F.col("_carried").isNotNull())
        )
        result = (
            self.sliced.withColumn("_own", aggregate(value).over(local_window))
            .join(F.broadcast(prefix_aggregates), partition_keys, "left")
            .withColumn(name, combine(F.col("_own"), F.col("_carried")))
            .drop("_own", "_carried")
        )
        return replace(self, sliced=result)
