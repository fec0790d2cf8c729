"""Daily ingestion of captured pages into the history table, quarantine table, CSV files and per-site report."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.cleaning.rules import RULES, SELF_CONTAINED_LAYOUTS, clean
from rentledger.cleaning.validation import (
    get_valid_listings,
    is_loadable,
    get_rejected_listings,
    validate,
)
from rentledger.extraction.layouts import LAYOUTS, PAGE_COLUMNS, read_listings
from rentledger.extraction.leases import with_lease_pages
from rentledger.extraction.pages import (
    materialize_parsed,
    filter_sites_by_layout,
    start_pages,
)
from rentledger.functions.measures import capture_day
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.sources.csv_files import daily_files, with_daily_folders
from rentledger.sources.history import PAGE, History, Quarantine, with_origin
from rentledger.sources.stored import StoredTable
from rentledger.sources.workspace import materialize

LOADED_LAYOUTS = tuple(name for name in LAYOUTS if name != "plan_modals")
"""Layouts ingested by default. Sites with plan modals are export-only because their lease dates are unusable."""

_START_PAGE_KEYS = ["apartment", "page_id"]


def site_report(spark: SparkSession, output: str) -> StoredTable:
    """Return the report table of listing counts by outcome, with one row per building and processed start page.

    ``run_pages`` is the number of candidate linked pages that had landed when the start page was processed.
    """
    schema = (
        "apartment string, layout string, page_id bigint, run_id bigint, retrieved timestamp_ntz, "
        "found bigint, skipped bigint, quarantined bigint, loaded bigint, run_pages bigint, day date"
    )

    def deduplicate_report(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*_START_PAGE_KEYS, "day"], ["run_pages"])

    return StoredTable(
        spark, f"{output}/site_report", schema, "day", resolve=deduplicate_report
    )


def extract_validated_listings(
    pages: DataFrame,
    layouts: Collection[str],
    site_pages: DataFrame,
    lease_pages: DataFrame | None = None,
) -> DataFrame:
    """Extract listings from start pages, enrich them from linked pages, then clean and validate them."""
    listings = read_listings(pages, site_pages, layouts)
    if _needs_linked_pages(layouts):
        listings = with_lease_pages(listings, lease_pages)
    validated = validate(clean(listings, {layout: RULES[layout] for layout in layouts}))
    return with_origin(validated, PAGE, "page_id", "run_id").withColumn(
        "source", F.col("layout")
    )


def collect_sites(
    catalog: DataFrame,
    site_pages: DataFrame,
    lease_pages: DataFrame,
    history: History,
    layouts: Collection[str] = LOADED_LAYOUTS,
) -> None:
    """Incrementally load listings from start pages that are new or whose run has received more pages.

    Pages may land in any order: a late-arriving plan or lease page causes its run to be reprocessed, and the new
    rows replace the old ones. Malformed pages and invalid listings do not raise errors or affect other rows.

    Listings are committed to the history in a single write, so a run is never partially visible. The report is
    written last and marks pages as processed. The earlier steps are idempotent and rerun after an interruption.
    """
    spark = site_pages.sparkSession
    output = history.output
    report = site_report(spark, output)
    pending_pages = materialize(
        _find_pending_pages(
            filter_sites_by_layout(catalog, layouts),
            site_pages,
            lease_pages,
            layouts,
            report,
        )
    )
    days, min_run_id, max_run_id = pending_pages.agg(
        F.collect_set("day"), F.min("run_id"), F.max("run_id")
    ).first()
    if not days:
        return

    # Filter on the run ID range so the scans can skip files from earlier captures.
    in_run_range = F.col("run_id").between(min_run_id, max_run_id)
    site_pages = site_pages.where(in_run_range)
    lease_pages = lease_pages.where(in_run_range)
    pages = site_pages.join(
        pending_pages.select(*_START_PAGE_KEYS, "layout"), "page_id"
    )
    validated = materialize_parsed(
        extract_validated_listings(pages, layouts, site_pages, lease_pages)
    )

    listings = validated.where(~F.col("skipped"))
    origins = with_origin(pending_pages, PAGE, "page_id")
    history.supersede(get_valid_listings(listings), origins, days)
    Quarantine(spark, output).supersede(get_rejected_listings(listings), origins, days)
    page_listings = with_daily_folders(
        history.read(days).where(F.col("origin") == PAGE)
    )
    daily_files(spark, f"{output}/listings_csv").replace_partitions(page_listings, days)
    report.append(_summarise_page_outcomes(pending_pages, validated))


def _needs_linked_pages(layouts: Collection[str]) -> bool:
    return not set(layouts) <= set(SELF_CONTAINED_LAYOUTS)


def _find_pending_pages(
    sites: DataFrame,
    site_pages: DataFrame,
    lease_pages: DataFrame,
    layouts: Collection[str],
    report: StoredTable,
) -> DataFrame:
    """Return the start pages to process, with their ``run_pages`` counts, without reading any HTML."""
    pages = start_pages(site_pages, sites).select(
        *PAGE_COLUMNS, capture_day().alias("day")
    )
    run_pages = F.lit(0)
    if _needs_linked_pages(layouts):
        run_page_counts = (
            site_pages.select("run_id")
            .union(lease_pages.select("run_id"))
            .groupBy("run_id")
            .count()
        )
        pages = salted_join(pages, run_page_counts, ["run_id"], ["page_id"])
        run_pages = F.when(F.col("layout").isin(*SELF_CONTAINED_LAYOUTS), 0).otherwise(
            F.col("count")
        )
    processed_pages = report.read().select(
        *_START_PAGE_KEYS, F.col("run_pages").alias("read_with")
    )
    return (
        pages.withColumn("run_pages", run_pages)
        .join(processed_pages, _START_PAGE_KEYS, "left")
        .where(F.isnull("read_with") | (F.col("run_pages") > F.col("read_with")))
    )


def _summarise_page_outcomes(pages: DataFrame, listings: DataFrame) -> DataFrame:
    count_exprs = {
        "found": F.count("*"),
        "skipped": F.count_if("skipped"),
        "quarantined": F.count_if(~F.col("skipped") & ~is_loadable()),
        "loaded": F.count_if(~F.col("skipped") & is_loadable()),
    }
    counts_by_page = listings.groupBy(*_START_PAGE_KEYS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return pages.join(counts_by_page, _START_PAGE_KEYS, "left").fillna(
        0, list(count_exprs)
    )
