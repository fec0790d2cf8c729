"""Supply metrics: available unit counts by day, building and bedroom count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import with_capture_day, last_day
from rentledger.functions.measures import UNIT_KEYS
from rentledger.sources.workspace import materialize

DEFAULT_PIVOT_BEDS = (0, 1, 1.5, 2, 3, 4)


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count ``listings`` per group. Rows are not deduplicated, so duplicates from reruns are included."""
    return df.groupBy(*keys).agg(F.count("*").alias("listings"))


def pivot_listings_by_beds(
    df: DataFrame, beds: Sequence[float] = DEFAULT_PIVOT_BEDS
) -> DataFrame:
    """Count listings per building, with one column per value in ``beds`` plus ``beds_other`` and ``total``."""
    return df.groupBy("apartment").agg(
        *(
            F.count_if(F.col("beds") == value).alias(
                f"beds_{value:g}".replace(".", "_")
            )
            for value in beds
        ),
        F.count_if(~F.col("beds").isin(*beds)).alias("beds_other"),
        F.count("*").alias("total"),
    )


def _aggregate_daily_supply(history: DataFrame, *keys: str) -> DataFrame:
    counts = F.count("*").alias("listings"), F.count_distinct(*UNIT_KEYS).alias("units")
    return with_capture_day(history).groupBy(*keys, "day").agg(*counts)


def count_daily_supply_by_building(history: DataFrame) -> DataFrame:
    """Count listings and distinct units per building and day, with the unit ``change`` since the prior capture day."""
    window = Window.partitionBy("apartment").orderBy("day")
    return _aggregate_daily_supply(history, "apartment").withColumn(
        "change", F.col("units") - F.lag("units").over(window)
    )


def count_daily_supply_by_beds(history: DataFrame) -> DataFrame:
    """Return listing count, distinct units and market ``share`` per capture day and bedroom count, zero-filled."""
    counts = materialize(_aggregate_daily_supply(history, "beds"))
    day_totals = counts.groupBy("day").agg(F.sum("listings").alias("day_listings"))
    calendar = day_totals.agg(F.collect_list(F.struct("day", "day_listings"))).scalar()
    grid = (
        counts.select("beds")
        .distinct()
        .withColumn("calendar", calendar)
        .select("beds", F.inline("calendar"))
    )
    return (
        grid.join(counts, ["day", "beds"], "left")
        .fillna(0, ["listings", "units"])
        .select(
            "day",
            "beds",
            "listings",
            "units",
            (F.col("listings") / F.col("day_listings")).alias("share"),
        )
    )


def find_collection_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges with no rows between each building's first capture day and the last day in the history."""
    listings = with_capture_day(history)
    next_day = F.lead("day").over(Window.partitionBy("apartment").orderBy("day"))
    return (
        listings.select("apartment", "day")
        .distinct()
        .withColumn("next_day", next_day)
        .withColumn(
            "gap_end", F.coalesce(F.date_sub("next_day", 1), last_day(listings))
        )
        .select(
            "apartment",
            F.date_add("day", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "day").alias("days"),
            F.isnull("next_day").alias("ongoing"),
        )
        .where(F.col("days") > 0)
    )
