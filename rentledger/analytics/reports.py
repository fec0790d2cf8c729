"""Metrics for the daily, weekly and monthly agent reports and the market overview."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.analytics.rents import LEVEL_KEYS, MARKET_LEVELS, compute_rent_stats
from rentledger.analytics.snapshots import with_capture_day, deduplicate_unit_days
from rentledger.functions.measures import (
    UNIT_KEYS,
    available_within,
    filter_captured_between,
    filter_captured_on,
    rent_per_sqft,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.levels import expand_grouping_sets
from rentledger.sources.workspace import materialize

Period = Literal["week", "month"]

_REPORT_LEVELS = {"apartment": ("apartment",), "all": ()}


def build_daily_report(history: DataFrame, as_of: date) -> DataFrame:
    """Report supply, median rent and changes since the previous capture day for each building captured on ``as_of``."""
    is_today = F.col("day") == as_of
    building_days = materialize(
        with_capture_day(filter_captured_between(history, last=as_of))
        .groupBy("apartment")
        .agg(
            F.bool_or(is_today).alias("collected"),
            F.max(F.when(~is_today, F.col("day"))).alias("previous_day"),
        )
        .where("collected")
        .select(
            "apartment",
            "previous_day",
            F.explode(F.array(F.lit(as_of), "previous_day")).alias("day"),
        )
    )
    # Previous captures fall on a few recent days, so filter to those days to avoid joining the full history.
    days = [day for (day,) in building_days.select("day").dropna().distinct().collect()]
    recent_listings = salted_join(
        with_capture_day(filter_captured_on(history, *days)),
        building_days,
        ["apartment", "day"],
        ["id"],
    )
    units = materialize(
        deduplicate_unit_days(recent_listings, "previous_day", "rent", "available_date")
        .groupBy(*UNIT_KEYS, "previous_day")
        .agg(
            F.bool_or(is_today).alias("listed"),
            F.bool_or(~is_today).alias("was_listed"),
            F.bool_or(is_today & available_within(F.col("day"))).alias("soon"),
            F.max(F.when(is_today, F.col("rent"))).alias("rent"),
            F.max(F.when(~is_today, F.col("rent"))).alias("previous_rent"),
        )
    )
    counts = units.groupBy("apartment", "previous_day").agg(
        F.count_if("listed").alias("units"),
        F.count_if("soon").alias("soon_units"),
        F.count_if(~F.col("was_listed")).alias("new_units"),
        F.count_if(~F.col("listed")).alias("gone_units"),
        F.count_if(F.col("rent") < F.col("previous_rent")).alias("price_cuts"),
    )
    return counts.join(
        compute_rent_stats(units, ["apartment"]).select("apartment", "median_rent"),
        "apartment",
    )


def build_period_report(
    history: DataFrame, period: Period, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Report supply and rents by week (starting Monday) or month, per building and overall (null ``apartment``).

    ``extra_keys`` adds grouping columns. ``previous_median`` comes from the immediately preceding calendar period.
    """
    start_column = f"{period}_start"
    keys = [start_column, "apartment", *extra_keys]
    listings = with_capture_day(history).withColumn(
        start_column, F.trunc("day", period)
    )

    # Use a bitmap with one bit per day of the period, so distinct days roll up across units and buildings with OR.
    day_bit = F.expr(f"shiftleft(1L, datediff(day, {start_column}))")
    unit_stats = listings.groupBy(*keys, "unit").agg(
        F.bit_or(day_bit).alias("day_bits"),
        F.sum(rent_per_sqft()).alias("ratio_sum"),
        F.count(rent_per_sqft()).alias("ratios"),
    )
    supply = (
        expand_grouping_sets(unit_stats, _REPORT_LEVELS)
        .groupBy(*(F.col(key).alias(f"supply_{key}") for key in keys))
        .agg(
            F.count("*").alias("units"),
            F.bit_count(F.bit_or("day_bits")).cast("bigint").alias("days"),
            F.try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias(
                "mean_rent_per_sqft"
            ),
        )
    )
    rent_counts = listings.groupBy(*keys, "rent").agg(F.count("*").alias("copies"))
    rent_stats = compute_rent_stats(
        expand_grouping_sets(rent_counts, _REPORT_LEVELS), keys, "copies"
    )

    period_window = Window.partitionBy("apartment", *extra_keys).orderBy(start_column)
    is_consecutive = F.lag(start_column).over(period_window) == F.trunc(
        F.date_sub(start_column, 1), period
    )
    return rent_stats.join(
        supply, [F.col(key).eqNullSafe(F.col(f"supply_{key}")) for key in keys]
    ).select(
        *keys,
        "listings",
        "units",
        "days",
        "mean_rent",
        "median_rent",
        "mean_rent_per_sqft",
        F.when(is_consecutive, F.lag("median_rent").over(period_window)).alias(
            "previous_median"
        ),
    )


def aggregate_market_counts(
    history: DataFrame, as_of: date, **aggregates: Column
) -> DataFrame:
    """Compute counts and any extra ``aggregates`` by day and by (building, bed count, rent) in one scan."""
    is_today = F.col("day") == as_of
    return materialize(
        with_capture_day(history)
        .withColumns(
            {
                "today": is_today,
                "soon": is_today & available_within(F.lit(as_of)),
                "ratio": rent_per_sqft(),
            }
        )
        .groupingSets(
            [["day"], ["apartment", "beds", "rent"]], "day", "apartment", "beds", "rent"
        )
        .agg(
            F.count("*").alias("copies"),
            F.count_if("today").alias("today"),
            F.count_if("soon").alias("soon"),
            F.sum("ratio").alias("ratio_sum"),
            F.count("ratio").alias("ratios"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def build_market_overview(
    history: DataFrame, as_of: date, counts: DataFrame | None = None
) -> DataFrame:
    """Return all summary metrics in long format: ``metric``, ``day``, ``apartment``, ``beds`` and ``value``.

    Supply is reported over time, for ``as_of``, and for that day's units that are available soon. Rent and rent
    per square foot cover the full history. Grouping columns that do not apply to a metric are null.
    The history is scanned once, or not at all if ``counts`` is the ``aggregate_market_counts`` result for ``as_of``.
    """
    building_keys = ["apartment"]
    beds_keys = ["beds"]
    group_keys = ["apartment", "beds"]
    if counts is None:
        counts = aggregate_market_counts(history, as_of)
    rent_counts = counts.where(F.isnull("day"))
    today_columns = {
        "rent_today": F.expr("rent * today"),
        "priced_today": F.when(F.isnotnull("rent"), F.col("today")),
    }
    aggregates = [
        F.sum(name).alias(name)
        for name in ("today", "soon", "ratio_sum", "ratios", *today_columns)
    ]
    group_totals = (
        rent_counts.withColumns(today_columns).groupBy(*group_keys).agg(*aggregates)
    )
    has_building = F.isnotnull("apartment")
    has_beds = F.isnotnull("beds")
    today_count = F.col("today")
    always_true = F.lit(True)
    has_single_key = has_building != has_beds
    metric_dfs = [
        _unpivot_metrics(counts, units=(F.isnotnull("day"), F.col("copies"))),
        _unpivot_metrics(
            group_totals.groupingSets(
                [building_keys, beds_keys, group_keys], *group_keys
            ).agg(*aggregates),
            units_today=(has_building & (today_count > 0), today_count),
            units_soon=(has_single_key & (F.col("soon") > 0), F.col("soon")),
            mean_rent_today=(
                ~has_single_key & (today_count > 0),
                F.try_divide("rent_today", "priced_today"),
            ),
            mean_rent_per_sqft=(has_single_key, F.try_divide("ratio_sum", "ratios")),
        ),
        _unpivot_metrics(
            compute_rent_stats(
                expand_grouping_sets(rent_counts, MARKET_LEVELS), LEVEL_KEYS, "copies"
            ),
            mean_rent=(always_true, F.col("mean_rent")),
            median_rent=(always_true, F.col("median_rent")),
        ),
    ]
    all_metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return all_metrics.select("metric", "day", *group_keys, "value")


def _unpivot_metrics(df: DataFrame, **metrics: tuple[Column, Column]) -> DataFrame:
    """Unpivot ``(condition, value)`` metrics into one row per group and metric where the condition is true."""
    keys = [name for name in df.columns if name in ("day", "apartment", "beds")]
    metric_structs = (
        F.when(
            condition,
            F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")),
        )
        for name, (condition, value) in metrics.items()
    )
    return df.select(*keys, F.inline(F.array(*metric_structs))).where(
        F.isnotnull("metric")
    )
