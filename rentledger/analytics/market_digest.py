"""Market-wide daily, week-to-date and month-to-date digests for the marketing team."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.digests import (
    get_comparison_days,
    format_or_na,
    markdown,
    format_percent_change,
    get_period_to_date_days,
    size_label,
)
from rentledger.analytics.rents import compute_rent_stats
from rentledger.analytics.snapshots import LOAD_ORDER, with_capture_day
from rentledger.functions.measures import (
    UNIT_KEYS,
    filter_captured_between,
    filter_captured_on,
    rent_per_sqft,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.operators.levels import expand_grouping_sets
from rentledger.sources.history import get_capture_dates
from rentledger.sources.workspace import materialize

METRIC_COLUMNS = (
    "units",
    "median_rent",
    "mean_rent_per_sqft",
    "matched_units",
    "matched_median",
    "previous_units",
    "previous_median",
)
_HEADINGS = (
    "Size",
    "Units",
    "Median rent",
    "Rent per sq ft",
    "Change in units",
    "Change in median",
)
_COMPARISON_NOTE = "Changes compare the buildings collected in both this span and an equally long one before it."
_LEVELS = {"beds": ("beds",), "all": ()}


def compute_market_metrics(history: DataFrame, as_of: date) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` per ``grain`` and bedroom count. Every grain has a total row with null ``beds``.

    Units are deduplicated to their latest row in each period. The comparison period is as long as the current one
    and ends on the last capture day before it. Matched and previous metrics cover only buildings with rows in both.
    """
    days_by_grain = get_period_to_date_days(as_of)
    capture_days = get_capture_dates(filter_captured_between(history, last=as_of))
    periods = [(grain, True, days) for grain, days in days_by_grain.items()]
    for grain, days in days_by_grain.items():
        if prior_days := [day for day in capture_days if day < days[0]]:
            periods.append((grain, False, get_comparison_days(days, max(prior_days))))

    def tag_period(grain: str, is_current: bool, days: list[date]) -> Column:
        return F.when(
            F.col("day").isin(days),
            F.struct(F.lit(grain).alias("grain"), F.lit(is_current).alias("now")),
        )

    listings = with_capture_day(
        filter_captured_on(history, *{day for *_, days in periods for day in days})
    )
    tagged = listings.select(
        *UNIT_KEYS,
        *LOAD_ORDER,
        "beds",
        "rent",
        "sqft",
        F.inline(F.array(*(tag_period(*p) for p in periods))),
    )
    units = materialize(
        latest_per_key(
            tagged.where(F.isnotnull("now")), ["grain", "now", *UNIT_KEYS], LOAD_ORDER
        )
    )

    is_current = F.col("now")
    is_matched = F.col("matched")
    buildings = units.groupBy("grain", "apartment").agg(
        (F.bool_or(is_current) & F.bool_or(~is_current)).alias("matched")
    )
    # Current units in matched buildings get two rows: one for the market totals and one for the comparison.
    comparison_role = F.when(is_matched & is_current, "matched").when(
        is_matched, "previous"
    )
    roles = F.array_compact(
        F.array(F.when(is_current, "market").otherwise("earlier"), comparison_role)
    )
    unit_roles = salted_join(
        units, buildings, ["grain", "apartment"], ["unit"]
    ).withColumn("role", F.explode(roles))
    medians = compute_rent_stats(
        expand_grouping_sets(unit_roles, _LEVELS), ["grain", "beds", "role"]
    )
    ratios = (
        expand_grouping_sets(units.where(is_current), _LEVELS)
        .groupBy("grain", "beds")
        .agg(F.avg(rent_per_sqft()).alias("ratio"))
    )
    grains = history.sparkSession.range(1).select(
        F.explode(F.lit(list(days_by_grain))).alias("grain")
    )

    def get_metric(role: str, metric: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(metric)))

    period_starts = F.create_map(
        *(
            F.lit(value)
            for grain, days in days_by_grain.items()
            for value in (grain, days[0])
        )
    )
    return (
        medians.unionByName(ratios, allowMissingColumns=True)
        .unionByName(grains, allowMissingColumns=True)
        .groupBy("grain", "beds", period_starts[F.col("grain")].alias("period_start"))
        .agg(
            F.zeroifnull(get_metric("market", "listings")).alias("units"),
            get_metric("market", "median_rent").alias("median_rent"),
            F.max("ratio").alias("mean_rent_per_sqft"),
            F.zeroifnull(get_metric("matched", "listings")).alias("matched_units"),
            get_metric("matched", "median_rent").alias("matched_median"),
            F.zeroifnull(get_metric("previous", "listings")).alias("previous_units"),
            get_metric("previous", "median_rent").alias("previous_median"),
        )
    )


def render_market_digests(metrics: DataFrame, as_of: date) -> DataFrame:
    """Render a ``subject`` line and Markdown ``digest`` per ``grain`` from the output of ``compute_market_metrics``."""
    has_baseline = F.exists("rows", lambda row: row["previous_units"] > 0)

    def format_cells(row: Column) -> Column:
        return F.array(
            size_label(row["beds"]),
            format_or_na("%,d", row["units"]),
            format_or_na("$%,.0f", row["median_rent"]),
            format_or_na("$%,.2f", row["mean_rent_per_sqft"]),
            format_or_na(
                "%+,d",
                F.when(has_baseline, row["matched_units"] - row["previous_units"]),
            ),
            format_percent_change(row["matched_median"], row["previous_median"]),
        )

    subject = F.format_string(f"Rental market: the %s up to {as_of}", "grain")
    body = F.concat(
        markdown(subject, _HEADINGS, F.transform("rows", format_cells)),
        F.lit(f"\n{_COMPARISON_NOTE}\n"),
    )
    return (
        metrics.groupBy("grain")
        .agg(
            F.sort_array(F.collect_list(F.struct("beds", *METRIC_COLUMNS))).alias(
                "rows"
            )
        )
        .select("grain", subject.alias("subject"), body.alias("digest"))
    )
