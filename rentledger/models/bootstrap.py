"""Bootstrap confidence intervals for mean rents.

Each group is hash-partitioned into blocks of bounded size, and each block is resampled independently. The sum of
a resample is the sum over its blocks, so no task has to hold an entire large group in memory.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rentledger.functions.measures import known_rent
from rentledger.operators.joins import salted_join

RESAMPLES = 1000
BLOCK_ROWS = 2000
_BLOCKS_PER_BATCH = 256


@F.arrow_udf(ArrayType(DoubleType()))
def _compute_bootstrap_sums(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """For each block and seed, yield the sums of ``RESAMPLES`` block-sized samples drawn with replacement.

    The output for a small block is far larger than its input, so results are yielded in small batches.
    """
    for blocks, seeds in batches:
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            batch_slice = slice(start, start + _BLOCKS_PER_BATCH)
            sums = [
                np.random.default_rng(seed)
                .choice(rents.values.to_numpy(), (RESAMPLES, len(rents)))
                .sum(axis=1)
                for rents, seed in zip(
                    blocks[batch_slice], seeds[batch_slice].to_numpy().view(np.uint64)
                )
            ]
            yield pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * RESAMPLES, np.concatenate(sums)
            )


def _sum_elementwise(array_col: str) -> Column:
    """Sum a group's arrays element-wise, sorting them first so that the result does not depend on row order."""

    def add_arrays(acc: Column, values: Column) -> Column:
        return F.coalesce(
            F.zip_with(acc, values, lambda left, right: left + right), values
        )

    return F.aggregate(
        F.sort_array(F.collect_list(array_col)),
        F.lit(None).cast("array<double>"),
        add_arrays,
    )


def _quantile(sorted_col: str, quantile: float) -> Column:
    lower_idx, weight = divmod(quantile * (RESAMPLES - 1), 1)
    return (
        F.get(sorted_col, int(lower_idx)) * (1 - weight)
        + F.get(sorted_col, int(lower_idx) + 1) * weight
    )


def bootstrap_mean_rent_intervals(
    listings: DataFrame,
    keys: Sequence[str],
    confidence_level: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each group's count ``n`` of known rents, mean rent and percentile interval (null if ``n`` is 1)."""
    known_rents = listings.select(*keys, "id", known_rent().alias("rent")).where(
        F.isnotnull("rent")
    )
    group_stats = known_rents.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("rent").alias("mean"),
        F.min("rent").alias("least"),
        F.max("rent").alias("most"),
    )
    blocks = (
        salted_join(known_rents, group_stats.select(*keys, "n"), keys, ["id"])
        .groupBy(
            *keys,
            "n",
            F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block_rows)).alias("block"),
        )
        .agg(F.sort_array(F.collect_list("rent")).alias("rents"))
    )
    # Aggregate the block sums in two stages so that a task holds only about sqrt(number of blocks) arrays.
    salt = F.col("block") % F.ceil(F.sqrt(F.col("n") / block_rows))
    tail_prob = (1 - confidence_level) / 2
    intervals = (
        blocks.where(F.col("n") > 1)
        .select(
            *keys,
            salt.alias("bundle"),
            _compute_bootstrap_sums("rents", F.xxhash64(*keys, "block")).alias("sums"),
        )
        .groupBy(*keys, "bundle")
        .agg(_sum_elementwise("sums").alias("sums"))
        .groupBy(*keys)
        .agg(F.sort_array(_sum_elementwise("sums")).alias("sums"))
        .select(
            *keys,
            _quantile("sums", tail_prob).alias("ci_low"),
            _quantile("sums", 1 - tail_prob).alias("ci_high"),
        )
    )

    def clamp_to_observed_range(mean: Column) -> Column:
        return (
            F.when(mean < F.col("least"), F.col("least"))
            .when(mean > F.col("most"), F.col("most"))
            .otherwise(mean)
        )

    return group_stats.join(intervals, list(keys), "left").select(
        *keys,
        "n",
        clamp_to_observed_range(F.col("mean")).alias("mean_rent"),
        *(
            clamp_to_observed_range(F.col(name) / F.col("n")).alias(name)
            for name in ("ci_low", "ci_high")
        ),
    )
