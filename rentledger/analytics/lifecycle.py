"""Listing lifecycle analytics: churn, time on market, price changes and version history.

Each job first aggregates the history to one row per unit and day, or per building and day. This bounds each
unit or building window partition by the number of calendar days, regardless of the input row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import (
    LOAD_ORDER,
    with_capture_day,
    deduplicate_history_scan,
)
from rentledger.functions.measures import UNIT_KEYS
from rentledger.operators.joins import salted_join
from rentledger.operators.spread import TASKS_PER_SPLIT

VERSIONED_COLUMNS = ("plan", "beds", "baths", "sqft", "rent")


def _unit_window(order: str = "day") -> WindowSpec:
    return Window.partitionBy(*UNIT_KEYS).orderBy(order)


def _collect_listed_days(history: DataFrame) -> DataFrame:
    """Collect the dates on which each unit was listed into a sorted ``days`` array."""
    return (
        with_capture_day(history)
        .groupBy(*UNIT_KEYS)
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
    )


def frequency(history: DataFrame) -> DataFrame:
    """Compute the mean fraction of capture days a unit is listed, per building. Low values mean fast turnover."""
    listings = with_capture_day(history)
    unit_stats = (
        listings.groupBy(*UNIT_KEYS)
        .agg(F.count_distinct("day").alias("listed_days"))
        .groupBy("apartment")
        .agg(
            F.count("*").alias("units"),
            F.avg("listed_days").alias("mean_listed_days"),
            # The built-in median keeps a count per distinct value, and cardinality is bounded by the number of days.
            F.median("listed_days").alias("median_listed_days"),
        )
    )
    capture_stats = listings.groupBy("apartment").agg(
        F.count_distinct("day").alias("collected_days"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    )
    return unit_stats.join(capture_stats, "apartment").select(
        "apartment",
        "units",
        "collected_days",
        "first_seen",
        "last_seen",
        "mean_listed_days",
        "median_listed_days",
        (F.col("mean_listed_days") / F.col("collected_days")).alias("frequency"),
    )


def compute_churn(history: DataFrame) -> DataFrame:
    """Count the units added and removed in each building since its previous capture day.

    Each day's units are grouped by the date they were last seen. Only the latest of those dates can be the
    building's previous capture day, in which case its count is the number of retained units. This avoids a join.
    """
    daily_counts = (
        _collect_listed_days(history)
        .select("apartment", "days", F.posexplode("days").alias("index", "day"))
        .groupBy(
            "apartment", "day", F.get("days", F.col("index") - 1).alias("seen_before")
        )
        .agg(F.count("*").alias("count"))
        .groupBy("apartment", "day")
        .agg(
            F.sum("count").alias("units"),
            F.max("seen_before").alias("seen_before"),
            F.max_by("count", "seen_before").alias("seen_again"),
        )
    )
    window = Window.partitionBy("apartment").orderBy("day")
    previous_day = F.lag("day").over(window)
    retained_units = F.when(
        F.col("seen_before") == previous_day, F.col("seen_again")
    ).otherwise(0)
    return daily_counts.select(
        "apartment",
        "day",
        previous_day.alias("previous_day"),
        "units",
        (F.col("units") - retained_units).alias("new_units"),
        (F.lag("units", default=0).over(window) - retained_units).alias("gone_units"),
    )


def _with_load_order(column: str) -> Column:
    """Wrap a value in a struct sorted by load order, so ``min`` and ``max`` pick the first and last non-null values."""
    return F.when(
        F.isnotnull(column), F.struct(*LOAD_ORDER, F.col(column).alias("value"))
    )


def _span_merge_aggregates(start_col: str, end_col: str) -> list[Column]:
    """Return the aggregate expressions that merge non-overlapping date ranges into one."""

    def start_if_not_null(column: str) -> Column:
        return F.when(F.isnotnull(column), F.col(start_col))

    return [
        F.min(start_col).alias("first_day"),
        F.max(end_col).alias("last_day"),
        F.min_by("first_rent", start_if_not_null("first_rent")).alias("first_rent"),
        F.max_by("last_rent", start_if_not_null("last_rent")).alias("last_rent"),
        F.min_by("beds", start_if_not_null("beds")).alias("beds"),
    ]


def _find_listing_streaks(listings: DataFrame) -> DataFrame:
    """Find each unit's streaks of consecutive calendar days (gaps and islands), with first and last non-null values."""
    # Load order only matters within a day, so it is dropped after this aggregation.
    daily = listings.groupBy(*UNIT_KEYS, "day").agg(
        F.min(_with_load_order("rent"))["value"].alias("first_rent"),
        F.max(_with_load_order("rent"))["value"].alias("last_rent"),
        F.min(_with_load_order("beds"))["value"].alias("beds"),
    )
    # Keep partitions small, since buildings that are not captured daily produce one streak per row.
    return (
        daily.repartition(
            TASKS_PER_SPLIT * max(listings.rdd.getNumPartitions(), 1), *UNIT_KEYS
        )
        .withColumn("streak", F.unix_date("day") - F.row_number().over(_unit_window()))
        .groupBy(*UNIT_KEYS, "streak")
        .agg(*_span_merge_aggregates("day", "day"))
        .drop("streak")
    )


def compute_listing_spells(history: DataFrame) -> DataFrame:
    """Compute each unit's spells (continuous periods on the market). A missed building capture does not end a spell.

    Consecutive calendar days always belong to the same spell, so they are collapsed into streaks before the
    join to the building's capture days.
    """
    listings = with_capture_day(history)
    window = Window.partitionBy("apartment").orderBy("day")
    capture_days = (
        listings.select("apartment", "day")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(window),
                "is_last": F.isnull(F.lead("day").over(window)),
            }
        )
        .withColumnRenamed("day", "last_day")
    )
    duration_days = F.datediff("last_day", "first_day") + 1
    return (
        salted_join(
            _find_listing_streaks(listings),
            capture_days,
            ["apartment", "last_day"],
            ["unit"],
            salts=1,
        )
        .withColumn(
            "days_absent",
            F.col("day_no") - F.sum(duration_days).over(_unit_window("first_day")),
        )
        .groupBy(*UNIT_KEYS, "days_absent")
        .agg(
            *_span_merge_aggregates("first_day", "last_day"),
            (~F.bool_or("is_last")).alias("ended"),
        )
        .select(
            *UNIT_KEYS,
            F.row_number().over(_unit_window("days_absent")).alias("spell_no"),
            "first_day",
            "last_day",
            duration_days.alias("days_on_market"),
            "first_rent",
            "last_rent",
            "ended",
            "beds",
            (F.col("days_absent") > 0).alias("start_seen"),
        )
    )


def compute_survival_curve(history: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of units ``still_listed`` by days on market and bedroom count.

    Spells already active on a building's first capture day are excluded because their start date is unknown.
    """
    duration_counts = (
        compute_listing_spells(history)
        .where("start_seen")
        .groupBy("beds", F.col("days_on_market").alias("days"))
        .agg(F.count("*").alias("spells"), F.count_if("ended").alias("ended"))
    )
    duration_window = Window.partitionBy("beds").orderBy("days")
    at_risk = F.sum("spells").over(Window.partitionBy("beds").orderBy(F.desc("days")))
    return (
        duration_counts.select("beds", "days", at_risk.alias("at_risk"), "ended")
        .where(F.col("ended") > 0)
        .withColumn(
            "still_listed",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(duration_window),
        )
    )


def find_price_changes(history: DataFrame) -> DataFrame:
    """Find the days on which a unit's rent differs from its previous non-null daily rent."""
    daily_rents = deduplicate_history_scan(
        with_capture_day(history).where(F.isnotnull("rent")), "rent"
    )
    change = F.col("rent") - F.col("previous_rent")
    return (
        daily_rents.select(
            *UNIT_KEYS,
            "day",
            "rent",
            F.lag("day").over(_unit_window()).alias("previous_day"),
            F.lag("rent").over(_unit_window()).alias("previous_rent"),
        )
        .where(F.col("rent") != F.col("previous_rent"))
        .withColumns(
            {
                "change": change,
                "change_pct": F.try_divide(100 * change, "previous_rent"),
            }
        )
    )


def build_scd2_versions(history: DataFrame) -> DataFrame:
    """Compact daily snapshots into SCD Type 2 unit versions. ``valid_from`` is inclusive, ``valid_to`` exclusive."""
    state = F.struct(*VERSIONED_COLUMNS)
    has_changed = ~state.eqNullSafe(F.lag(state).over(_unit_window()))
    return (
        deduplicate_history_scan(with_capture_day(history), *VERSIONED_COLUMNS)
        .withColumn("changed_on", F.when(has_changed, F.col("day")))
        .withColumn("valid_from", F.max("changed_on").over(_unit_window()))
        .groupBy(*UNIT_KEYS, "valid_from", *VERSIONED_COLUMNS)
        .agg(F.max("day").alias("last_seen"), F.count("*").alias("days_seen"))
        .withColumn("valid_to", F.lead("valid_from").over(_unit_window("valid_from")))
        .select(
            *UNIT_KEYS,
            "valid_from",
            "valid_to",
            "last_seen",
            "days_seen",
            *VERSIONED_COLUMNS,
        )
    )
