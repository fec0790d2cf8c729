"""Jobs that write analysis results: the market overview, report tables and incremental summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.analytics.digests import render_digests
from rentledger.analytics.lifecycle import build_scd2_versions
from rentledger.analytics.market_digest import (
    render_market_digests,
    compute_market_metrics,
)
from rentledger.analytics.rents import compute_rent_stats
from rentledger.analytics.reports import (
    Period,
    build_daily_report,
    build_market_overview,
    build_period_report,
)
from rentledger.analytics.sketches import build_daily_unit_sketches
from rentledger.analytics.snapshots import with_capture_day, profile_columns
from rentledger.functions.measures import filter_captured_on
from rentledger.plans.export import export_history
from rentledger.sources.history import History, get_capture_dates, read_history
from rentledger.sources.inputs import LISTING_COLUMNS
from rentledger.sources.stored import FileFormat, StoredTable, store
from rentledger.sources.workspace import materialize

_REPORT_BREAKDOWNS = {"week": (), "month": ("beds",)}


def write_analysis(history: DataFrame, as_of: date, output: str) -> DataFrame:
    """Write the history CSV, column profile and market overview in three scans, and return the overview."""
    export_history(history, output)
    store(
        profile_columns(history.select("id", *LISTING_COLUMNS)),
        f"{output}/history_profile",
    )
    return write_overview(history, as_of, output)


def write_overview(
    history: DataFrame, as_of: date, output: str, counts: DataFrame | None = None
) -> DataFrame:
    """Write and return the market overview metrics, overwriting the previous results.

    See ``build_market_overview`` for the ``counts`` argument.
    """
    return store(
        build_market_overview(history, as_of, counts), f"{output}/market_overview"
    )


def write_daily_report(history: DataFrame, as_of: date, output: str) -> DataFrame:
    """Write and return the report for ``as_of``, overwriting that day's partition."""
    report = build_daily_report(history, as_of).withColumn("day", F.lit(as_of))
    table = StoredTable(
        history.sparkSession, f"{output}/daily_report", report.schema, "day"
    )
    table.replace_partitions(report, covering=[as_of])
    return table.read([as_of]).drop("day")


def write_period_report(history: DataFrame, period: Period, output: str) -> DataFrame:
    """Overwrite the report partitions for the weeks or months in ``history`` and return the full table."""
    report = build_period_report(history, period, _REPORT_BREAKDOWNS[period])
    table = StoredTable(
        history.sparkSession,
        f"{output}/{period}ly_report",
        report.schema,
        f"{period}_start",
    )
    table.replace_partitions(report)
    return table.read()


def write_digests(history: DataFrame, as_of: date, output: str) -> DataFrame:
    """Write and return the digests for ``as_of``. The table is an outbox for a downstream email sender."""
    digests = render_digests(history, as_of)
    table = StoredTable(
        history.sparkSession, f"{output}/digests", digests.schema, "period_end"
    )
    table.replace_partitions(digests, covering=[as_of])
    return table.read([as_of])


def write_market_digest(history: DataFrame, as_of: date, output: str) -> DataFrame:
    """Overwrite the day's three email drafts as text files and return the metrics with the digest text."""
    metrics = materialize(compute_market_metrics(history, as_of))
    drafts = render_market_digests(metrics, as_of)
    schema = "mail string, day date, grain string"
    table = StoredTable(
        history.sparkSession,
        f"{output}/market_digest",
        schema,
        "day",
        "grain",
        FileFormat("text"),
    )
    email_text = F.format_string("Subject: %s\n\n%s", "subject", "digest")
    table.replace_partitions(
        drafts.withColumns({"mail": email_text, "day": F.lit(as_of)})
    )
    digest = F.when(F.isnull("beds"), F.col("digest"))
    return metrics.join(drafts, "grain").select(
        *metrics.columns, digest.alias("digest")
    )


def write_versions(history: DataFrame, output: str) -> DataFrame:
    """Write and return each unit's SCD Type 2 versions with their validity intervals."""
    return store(build_scd2_versions(history), f"{output}/listing_versions")


def write_unit_sketches(history: DataFrame, output: str) -> DataFrame:
    """Replace the sketches for the days in ``history``, preserving other days, and return the full table.

    The table has only one row per day and bedroom count, so it is rewritten in full.
    """
    sketches = build_daily_unit_sketches(history)
    table = StoredTable(
        history.sparkSession, f"{output}/unit_sketches", sketches.schema
    )
    table.replace(sketches.unionByName(table.read().join(sketches, "day", "anti")))
    return table.read()


class DailySummary:
    """Supply and rent statistics by day and bedroom count, stored in ``<output>/daily_summary``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "day date, beds double, listings bigint, priced bigint, mean_rent double, median_rent double, "
            "refreshed boolean"
        )
        self.table = StoredTable(spark, f"{output}/daily_summary", schema, "day")

    def read(self) -> DataFrame:
        """Return the summary. ``refreshed`` flags the days that had staged rows when they were last computed."""
        return self.table.read()

    def refresh(self, history_folder: str, staged_listings: DataFrame) -> None:
        """Refresh the summary from the history, including any valid ``staged_listings`` not yet loaded into it.

        After the initial build, only days that have changed or have staged rows are read and overwritten.
        Medians cannot be merged incrementally, so those days are recomputed from all of their rows.
        """
        history = read_history(self.table.spark, history_folder)
        history_table = History(self.table.spark, history_folder)
        version = history_table.version()
        staged_days = get_capture_dates(staged_listings)
        if not self.table.exists():
            self.table.replace(self._summarise(history, []), history_version=version)
        affected_days = {
            *staged_days,
            *history_table.days_changed_since(self.table.notes()["history_version"]),
        }
        listings = filter_captured_on(history, *affected_days).unionByName(
            history_table.lacking(staged_listings, staged_days),
            allowMissingColumns=True,
        )
        self.table.replace_partitions(
            self._summarise(listings, staged_days),
            affected_days,
            history_version=version,
        )

    @staticmethod
    def _summarise(listings: DataFrame, staged_days: list[date]) -> DataFrame:
        return compute_rent_stats(
            with_capture_day(listings), ["day", "beds"]
        ).withColumn("refreshed", F.col("day").isin(staged_days))
