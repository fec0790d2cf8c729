"""Daily, weekly and monthly building digests for agents, each with a subject line and Markdown and HTML bodies."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.rents import CUBE_LEVELS, compute_rent_stats
from rentledger.analytics.snapshots import LOAD_ORDER, with_capture_day
from rentledger.functions.measures import (
    UNIT_KEYS,
    filter_captured_between,
    filter_captured_on,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.operators.levels import expand_grouping_sets
from rentledger.sources.workspace import materialize

_CADENCES = {"day": "daily", "week": "weekly", "month": "monthly"}
_HEADINGS = ("Size", "Units", "Change", "Median rent", "Change", "Market median")
_NO_VALUE = "n/a"
_NO_LISTINGS_MESSAGE = "No listings were collected in this period."


def get_period_to_date_days(as_of: date) -> dict[str, list[date]]:
    """Map each grain (day, week, month) to its dates from the period start through ``as_of``. Weeks start on Monday."""
    lengths = {"day": 1, "week": as_of.isoweekday(), "month": as_of.day}
    return {
        grain: [as_of - timedelta(days=offset) for offset in reversed(range(n))]
        for grain, n in lengths.items()
    }


def get_comparison_days(period_days: list[date], end_date: date) -> list[date]:
    """Shift ``period_days`` to a comparison period of equal length ending on ``end_date``."""
    return [day + (end_date - period_days[-1]) for day in period_days]


def _get_building_periods(history: DataFrame, as_of: date) -> DataFrame:
    """Return each building's periods as of ``as_of``, with the last capture day before each as ``previous_end``."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.lit(_CADENCES[grain]).alias("cadence"),
            F.lit(days[0]).alias("period_start"),
            F.max(F.when(F.col("day") < days[0], F.col("day"))).alias("previous_end"),
        )
        for grain, days in get_period_to_date_days(as_of).items()
    )
    buildings = with_capture_day(filter_captured_between(history, last=as_of)).groupBy(
        "apartment"
    )
    return buildings.agg(F.array(*periods).alias("periods")).select(
        "apartment", F.inline("periods")
    )


def _compute_digest_metrics(
    history: DataFrame, periods: DataFrame, as_of: date
) -> DataFrame:
    """Compute current and previous unit counts and median rents per cadence, building and ``size``.

    Each row also has the current market median. The comparison period is as long as the current one and ends on
    the building's ``previous_end``, so missed captures and partial periods do not show up as changes. Units are
    deduplicated to their latest row in each period.
    """
    days_by_grain = get_period_to_date_days(as_of)
    previous_ends = (
        periods.select("grain", "previous_end").dropna().distinct().collect()
    )
    days = set().union(
        *days_by_grain.values(),
        *(
            get_comparison_days(days_by_grain[grain], end)
            for grain, end in previous_ends
        ),
    )
    is_current = F.col("day") >= F.col("period_start")
    is_previous = F.datediff("previous_end", "day").between(
        0, F.datediff(F.lit(as_of), "period_start")
    )
    tagged = (
        salted_join(
            with_capture_day(filter_captured_on(history, *days)),
            periods,
            ["apartment"],
            ["id"],
        )
        .where(is_current | is_previous)
        .select(
            *UNIT_KEYS, *LOAD_ORDER, "beds", "rent", "cadence", is_current.alias("now")
        )
    )
    units = expand_grouping_sets(
        latest_per_key(tagged, ["cadence", "now", *UNIT_KEYS], LOAD_ORDER), CUBE_LEVELS
    )

    is_current = F.col("now")
    metrics = materialize(
        compute_rent_stats(units, ["cadence", "now", "apartment", "beds"])
        .groupBy("cadence", "apartment", "beds")
        .agg(
            F.max(F.when(is_current, F.col("listings")).otherwise(0)).alias("units"),
            F.max(F.when(~is_current, F.col("listings")).otherwise(0)).alias(
                "previous_units"
            ),
            F.max(F.when(is_current, F.col("median_rent"))).alias("median_rent"),
            F.max(F.when(~is_current, F.col("median_rent"))).alias("previous_median"),
        )
        .withColumn("size", size_label(F.col("beds")))
    )
    market = metrics.where(F.isnull("apartment")).select(
        "cadence", "size", F.col("median_rent").alias("market_median")
    )
    return salted_join(
        metrics.where(F.isnotnull("apartment")),
        market,
        ["cadence", "size"],
        ["apartment"],
    )


def size_label(beds: Column) -> Column:
    """Format a bedroom count as a display label. Null means all sizes."""
    bed_label = F.concat(
        F.regexp_replace(beds.cast("string"), r"\.0$", ""), F.lit(" bed")
    )
    return (
        F.when(beds.isNull(), "All sizes")
        .when(beds == 0, "Studio")
        .otherwise(bed_label)
    )


def format_or_na(pattern: str, value: Column) -> Column:
    """Format ``value`` with a ``printf`` pattern, or return ``n/a`` if it is null."""
    return F.when(value.isNotNull(), F.format_string(pattern, value)).otherwise(
        _NO_VALUE
    )


def format_percent_change(value: Column, previous: Column) -> Column:
    """Format the signed percent change, or return ``n/a`` if it is undefined."""
    return format_or_na("%+.1f%%", 100 * (F.try_divide(value, previous) - 1))


def _format_table_cells() -> Column:
    return F.array(
        "size",
        format_or_na("%,d", F.col("units")),
        format_or_na(
            "%+,d",
            F.when(
                F.isnotnull("previous_end"), F.col("units") - F.col("previous_units")
            ),
        ),
        format_or_na("$%,.0f", F.col("median_rent")),
        format_percent_change(F.col("median_rent"), F.col("previous_median")),
        format_or_na("$%,.0f", F.col("market_median")),
    )


def markdown(title: Column, headings: Sequence[str], table: Column) -> Column:
    """Render a Markdown page from a title and an array of rows of cells. A null table renders a no-listings message."""
    header = f"| {' | '.join(headings)} |\n| --- |{' ---: |' * (len(headings) - 1)}\n"
    rows = F.transform(
        table, lambda cells: F.format_string("| %s |", F.array_join(cells, " | "))
    )
    body = F.coalesce(
        F.concat(F.lit(header), F.array_join(rows, "\n")), F.lit(_NO_LISTINGS_MESSAGE)
    )
    return F.format_string(
        "# %s\n\n%s\n", F.regexp_replace(title, r"[\\`*_\[\]<>#|&~]", r"\\$0"), body
    )


def _render_html(title: Column, table: Column) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        title = F.replace(title, F.lit(character), F.lit(entity))
    header = f"<table><tr><th>{'</th><th>'.join(_HEADINGS)}</th></tr>"
    rows = F.transform(
        table,
        lambda cells: F.format_string(
            "<tr><td>%s</td></tr>", F.array_join(cells, "</td><td>")
        ),
    )
    body = F.concat(F.lit(header), F.array_join(rows, ""), F.lit("</table>"))
    template = '<!DOCTYPE html><html><head><meta charset="utf-8"></head><body><h1>%s</h1>%s</body></html>'
    return F.format_string(
        template, title, F.coalesce(body, F.lit(f"<p>{_NO_LISTINGS_MESSAGE}</p>"))
    )


def render_digests(history: DataFrame, as_of: date) -> DataFrame:
    """Render daily, week-to-date and month-to-date digests for every building captured on or before ``as_of``."""
    periods = materialize(_get_building_periods(history, as_of))
    table_rows = F.sort_array(
        F.collect_list(F.struct("beds", _format_table_cells().alias("cells")))
    )["cells"]
    start = F.col("period_start")
    period = F.when(start == as_of, str(as_of)).otherwise(
        F.concat(start.cast("string"), F.lit(f" to {as_of}"))
    )
    subject = F.format_string(
        "%s: %s digest, %s",
        F.regexp_replace("apartment", r"\s+", " "),
        "cadence",
        period,
    )
    return (
        periods.join(
            _compute_digest_metrics(history, periods, as_of),
            ["apartment", "cadence"],
            "left",
        )
        .groupBy("apartment", "cadence", "period_start")
        .agg(F.when(F.max("units") > 0, table_rows).alias("table"))
        .select(
            "apartment",
            "cadence",
            "period_start",
            F.lit(as_of).alias("period_end"),
            subject.alias("subject"),
            markdown(subject, _HEADINGS, F.col("table")).alias("markdown"),
            _render_html(subject, F.col("table")).alias("html"),
        )
    )
