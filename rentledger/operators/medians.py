"""Exact medians without shuffling all of a group's rows to a single task.

Spark's ``median`` holds all of a group's distinct values in one buffer. This module counts equal values before
the shuffle, then finds the middle ranks with a cumulative sum that can spill to disk. Prices have low cardinality
regardless of row count. Ratios and residuals do not, so ``median_of_measure`` buckets them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket is about 0.4% wide, so fewer than 400,000 buckets cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 256


def mean_and_median(
    rows: DataFrame, keys: Sequence[str], value: Column, weight: str | None = None
) -> DataFrame:
    """Return each group's row count (``rows``), non-null count (``known``), ``mean`` and exact ``median``.

    Null values are ignored, and an all-null group is kept with a null mean and median. Keys may be null.
    ``weight`` names a frequency column holding the number of rows that each input row represents.
    """
    return (
        _flag_median_entries(_build_histogram(rows, keys, value, weight), keys)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum(_non_null_count()).alias("known"),
            F.try_divide(
                F.sum(F.col("_value") * F.col("_rows")), F.sum(_non_null_count())
            ).alias("mean"),
            F.avg(F.when(F.col("_is_middle"), F.col("_value"))).alias("median"),
        )
    )


def median_of_measure(
    rows: DataFrame, keys: Sequence[str], value: Column, weight: str | None = None
) -> DataFrame:
    """Compute ``mean_and_median`` for a high-cardinality value.

    Values are aggregated into narrow buckets. Only a group's one or two median buckets keep their individual
    values. Every other bucket is replaced by its mean, which preserves both the group's mean and its median.
    """
    bucket = F.floor(
        F.signum("_value") * F.log1p(F.abs("_value")) * _BUCKETS_PER_LOG_UNIT
    )
    histogram = _build_histogram(rows, keys, value, weight).withColumn(
        "_band", F.struct(*keys, bucket.alias("_number"))
    )
    mean = F.try_divide(F.sum(F.col("_value") * F.col("_rows")), F.sum("_rows"))
    # Clamp the mean so that rounding error cannot push it outside the bucket's value range.
    mean = F.least(F.greatest(mean, F.min("_value")), F.max("_value"))
    bucket_stats = histogram.groupBy(*keys, "_band").agg(
        mean.alias("_value"), F.sum("_rows").alias("_rows")
    )
    buckets = _flag_median_entries(bucket_stats, keys)
    median_entries = histogram.join(
        buckets.where("_is_middle").select("_band"), "_band", "semi"
    )
    compacted = (
        buckets.where(~F.col("_is_middle"))
        .drop("_is_middle")
        .unionByName(median_entries)
    )
    return mean_and_median(compacted, keys, F.col("_value"), "_rows")


def overall_median(rows: DataFrame, value: Column) -> DataFrame:
    """Compute ``median_of_measure`` over all rows as a single group. Empty input returns no rows."""
    return median_of_measure(
        rows.withColumn("_all", F.lit("all")), ["_all"], value
    ).drop("_all")


def _build_histogram(
    rows: DataFrame, keys: Sequence[str], value: Column, weight: str | None
) -> DataFrame:
    return rows.groupBy(*keys, value.alias("_value")).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_rows")
    )


def _non_null_count() -> Column:
    return F.when(F.isnull("_value"), 0).otherwise(F.col("_rows"))


def _flag_median_entries(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag the one or two histogram entries per group whose rank range contains a median rank."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_count = F.sum(_non_null_count()).over(window)
    total = F.sum(_non_null_count()).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumn(
        "_is_middle",
        total.between(2 * (running_count - _non_null_count()), 2 * running_count),
    )
