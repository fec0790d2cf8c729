"""Mergeable sketches for estimating distinct units per day, week and month without rescanning the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import with_capture_day
from rentledger.functions.measures import UNIT_KEYS

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def build_daily_unit_sketches(history: DataFrame) -> DataFrame:
    """Compute the exact listing count and a HyperLogLog sketch of units for each day and bed count."""
    sketch = F.hll_sketch_agg(F.xxhash64(*UNIT_KEYS), _REGISTER_BITS)
    return (
        with_capture_day(history)
        .groupBy("day", "beds")
        .agg(F.count("*").alias("listings"), sketch.alias("sketch"))
    )


def estimate_distinct_units(sketches: DataFrame) -> DataFrame:
    """Estimate distinct units per day, week and month, by bed count and overall (null ``beds``)."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    period_keys = ["grain", "period_start"]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupingSets([period_keys, [*period_keys, "beds"]], *period_keys, "beds")
        .agg(
            F.sum("listings").alias("listings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_units"),
        )
    )
