"""Entry points for end-to-end jobs over the source tables in ``sf_dir``.

Each job writes under ``output`` and returns its main result as persisted there. If ``output`` is omitted, it uses
an empty folder under ``spark.checkpoint.dir``. Rerunning with the same ``output`` resumes the job.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.analytics.reports import aggregate_market_counts
from rentledger.analytics.sketches import estimate_distinct_units
from rentledger.cleaning.rules import RULES
from rentledger.cleaning.validation import get_valid_listings, get_rejected_listings
from rentledger.defaults import AS_OF, COLLECTED_AS_OF
from rentledger.functions.measures import capture_day
from rentledger.plans import export, reporting, website
from rentledger.plans.collect import LOADED_LAYOUTS, collect_sites, site_report
from rentledger.sources.history import (
    STAGED,
    History,
    Quarantine,
    read_legacy_listings,
    read_history,
)
from rentledger.sources.inputs import (
    LISTING_COLUMNS,
    read_catalog,
    read_pages,
    read_table,
)
from rentledger.sources.workspace import materialize, resolve_output_folder


def _read_captures(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    site_pages = read_pages(spark, sf_dir, "site_pages")
    lease_pages = read_pages(spark, sf_dir, "lease_pages")
    return read_catalog(spark, sf_dir), site_pages, lease_pages


def _collect_listings(
    spark: SparkSession, sf_dir: str, output: str | None, layouts: Collection[str]
) -> DataFrame:
    history = History(spark, resolve_output_folder(spark, output), sf_dir)
    collect_sites(*_read_captures(spark, sf_dir), history, layouts)
    return history.read().select(*LISTING_COLUMNS)


def _init_history(spark: SparkSession, sf_dir: str, output: str | None) -> History:
    """Open the history under ``output``, importing the input folder's history unless it was already imported."""
    history = History(spark, resolve_output_folder(spark, output), sf_dir)
    input_table = History(spark, sf_dir).table
    has_separate_input_history = (
        input_table.root.path != history.table.root.path and input_table.exists()
    )
    initial_listings = (
        read_history(spark, sf_dir)
        if has_separate_input_history
        else read_legacy_listings(spark, sf_dir)
    )
    if initial_listings is not None:
        history.start_from(initial_listings)
    return history


def ingest_price_table_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with a single price table."""
    return _collect_listings(spark, sf_dir, output, ["price_table"])


def ingest_link_table_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with a single table that links to lease pages."""
    return _collect_listings(spark, sf_dir, output, ["link_table"])


def ingest_unit_block_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with unit blocks under plan headings."""
    return _collect_listings(spark, sf_dir, output, ["unit_blocks"])


def ingest_plan_section_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with one table per plan section."""
    return _collect_listings(spark, sf_dir, output, ["plan_sections"])


def ingest_plan_index_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with a plan index, following each site's own plan links and then the lease links."""
    return _collect_listings(spark, sf_dir, output, ["plan_index"])


def ingest_plan_button_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with plan buttons, following all non-contact links and then the lease links."""
    return _collect_listings(spark, sf_dir, output, ["plan_buttons"])


def ingest_unit_card_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites with one card per unit."""
    return _collect_listings(spark, sf_dir, output, ["unit_cards"])


def collect_all_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sites for all seven default layouts into one history table. This is the daily entry point."""
    return _collect_listings(spark, sf_dir, output, LOADED_LAYOUTS)


def site_collection_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest any new pages and return the found, skipped, quarantined and loaded listing counts per start page."""
    output = resolve_output_folder(spark, output)
    collect_all_sites(spark, sf_dir, output)
    return site_report(spark, output).read().drop("day", "run_pages")


def collect_and_analyze(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    as_of: date = COLLECTED_AS_OF,
) -> DataFrame:
    """Run the daily pipeline: ingest captured pages, then refresh the website listings and market metrics."""
    history = _init_history(spark, sf_dir, output)
    collect_sites(*_read_captures(spark, sf_dir), history)
    listings = history.read()
    # Compute each building's latest capture day in the same scan as the metrics; the website refresh needs it.
    counts = aggregate_market_counts(listings, as_of, last_day=F.max(capture_day()))
    latest_capture_days = counts.where(F.isnull("day")).select(
        "apartment", F.col("last_day").alias("day")
    )
    website.CurrentListings(spark, history.output).follow(
        history.output, latest_capture_days
    )
    return reporting.write_overview(listings, as_of, history.output, counts)


def export_plan_modal_sites(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export raw listings from sites with plan modals as CSV, without loading them into the history."""
    table = export.export_dialog_sites(
        *_read_captures(spark, sf_dir), resolve_output_folder(spark, output)
    )
    return table.read().drop("day", "building")


def export_aggregator_feed(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the units on each catalogued building's aggregator page as CSV."""
    feed_pages = read_pages(spark, sf_dir, "feed_pages")
    return (
        export.export_feed(
            read_catalog(spark, sf_dir),
            feed_pages,
            resolve_output_folder(spark, output),
        )
        .read()
        .drop("feed")
    )


def export_history_csv(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full history as CSV that round-trips without data loss."""
    return export.export_history(
        read_history(spark, sf_dir), resolve_output_folder(spark, output)
    ).read()


def export_site_day_csv(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export one CSV file per building for ``as_of``, keeping only that day's latest capture."""
    table = export.export_day(
        read_history(spark, sf_dir, as_of), as_of, resolve_output_folder(spark, output)
    )
    return table.read([as_of]).select(*LISTING_COLUMNS)


def rebuild_history_table(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    table: str = "listing_history",
) -> DataFrame:
    """Rebuild the history table from ``availabilities``, register it as a read-only SQL view and return its rows."""
    History(spark, resolve_output_folder(spark, output)).rebuild(
        read_table(spark, sf_dir, "availabilities"), view=table
    )
    return spark.table(table)


def publish_building_listings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one JSON document per catalogued building with its current units."""
    history = read_history(spark, sf_dir)
    catalog = read_catalog(spark, sf_dir)
    return website.publish_documents(
        history, catalog, resolve_output_folder(spark, output)
    )


def analyze_history(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the full analysis and return the market overview's availability, rent and rent-per-square-foot metrics."""
    return reporting.write_analysis(
        read_history(spark, sf_dir), as_of, resolve_output_folder(spark, output)
    )


def report_daily(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the daily report of supply, new and delisted units, price cuts and median rent per building."""
    return reporting.write_daily_report(
        read_history(spark, sf_dir), as_of, resolve_output_folder(spark, output)
    )


def report_weekly(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weekly supply and rent report, per building and market-wide."""
    return reporting.write_period_report(
        read_history(spark, sf_dir), "week", resolve_output_folder(spark, output)
    )


def report_monthly(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly supply and rent report by bedroom count, per building and market-wide."""
    return reporting.write_period_report(
        read_history(spark, sf_dir), "month", resolve_output_folder(spark, output)
    )


def render_marketing_digests(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Render daily, weekly and monthly supply and rent digests for each building as Markdown and HTML."""
    return reporting.write_digests(
        read_history(spark, sf_dir), as_of, resolve_output_folder(spark, output)
    )


def render_market_digest(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Render the marketing team's daily, weekly and monthly market-wide emails, with like-for-like changes."""
    return reporting.write_market_digest(
        read_history(spark, sf_dir), as_of, resolve_output_folder(spark, output)
    )


def listing_versions(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the daily snapshots into an SCD Type 2 table of unit versions."""
    return reporting.write_versions(
        read_history(spark, sf_dir), resolve_output_folder(spark, output)
    )


def approx_distinct_units(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct listed units per day, week and month using only the stored daily sketches."""
    return estimate_distinct_units(
        reporting.write_unit_sketches(
            read_history(spark, sf_dir), resolve_output_folder(spark, output)
        )
    )
