"""CSV exports.

Each job returns a ``StoredTable`` whose ``read`` method returns the exported rows with their schema applied. For
external readers, the ``_CURRENT`` manifest in each export folder lists the active files.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import get_snapshot
from rentledger.extraction.feed import (
    FEED_COLUMNS,
    get_latest_valid_pages,
    read_feed_pages,
    explode_units,
)
from rentledger.extraction.layouts import read_listings
from rentledger.extraction.leases import with_lease_pages
from rentledger.extraction.pages import (
    materialize_parsed,
    filter_sites_by_layout,
    start_pages,
)
from rentledger.functions.measures import known_rent
from rentledger.functions.text import folder_name, strip_literals
from rentledger.plans.load import last_captures
from rentledger.sources.csv_files import CSV, daily_files, with_daily_folders
from rentledger.sources.inputs import SCHEMAS, has_fewer_splits_than_cores
from rentledger.sources.stored import StoredTable, store

_DIALOG_SCHEMA = (
    "apartment string, retrieved timestamp_ntz, unit string, listed_rent string, date_available string, "
    "plan string, bedrooms string, baths string, sqft string, href string, lease_rent string"
)


def export_history(history: DataFrame, output: str) -> StoredTable:
    """Export the full history, overwriting any previous export. Null, NaN and empty strings become empty fields."""
    table = StoredTable(
        history.sparkSession,
        f"{output}/history_csv",
        SCHEMAS["availabilities"],
        file_format=CSV,
    )
    if has_fewer_splits_than_cores(history):
        history = history.hint("rebalance")
    table.replace(history.withColumn("rent", known_rent()))
    return table


def export_day(history: DataFrame, day: date, output: str) -> StoredTable:
    """Export each building's latest capture on ``day``, overwriting that day's partition."""
    table = daily_files(history.sparkSession, f"{output}/site_day_csv")
    table.replace_partitions(
        with_daily_folders(last_captures(get_snapshot(history, day))), covering=[day]
    )
    return table


def export_dialog_sites(
    catalog: DataFrame, site_pages: DataFrame, lease_pages: DataFrame, output: str
) -> StoredTable:
    """Export unvalidated listings from sites with plan modals, with their 12-month rents as quoted."""
    layouts = ["plan_modals"]
    pages = start_pages(site_pages, filter_sites_by_layout(catalog, layouts))
    listings = (
        with_lease_pages(read_listings(pages, site_pages, layouts), lease_pages)
        .withColumnsRenamed({"rent": "listed_rent", "available": "date_available"})
        .withColumns(
            {
                "bedrooms": strip_literals("bedrooms", "Bed"),
                "baths": strip_literals("baths", "Bath"),
            }
        )
    )
    table = daily_files(
        catalog.sparkSession, f"{output}/plan_modals_csv", _DIALOG_SCHEMA
    )
    table.replace_partitions(with_daily_folders(listings))
    return table


def export_feed(catalog: DataFrame, feed_pages: DataFrame, output: str) -> StoredTable:
    """Export the units from each building's latest valid aggregator page, with one folder per feed name.

    A building whose pages are missing or all failed retains its units from the previous export. Failed
    pages are recorded in ``<output>/failed_feed_pages``.
    """
    pages = materialize_parsed(read_feed_pages(catalog, feed_pages))
    store(
        pages.where(F.isnotnull("failure")).drop("units"), f"{output}/failed_feed_pages"
    )

    schema = ", ".join(
        f"{name} string" for name in ("feed_name", *FEED_COLUMNS, "feed")
    )
    table = StoredTable(
        catalog.sparkSession,
        f"{output}/feed_csv",
        schema,
        subfolder="feed",
        file_format=CSV,
    )
    latest_pages = get_latest_valid_pages(pages, ["feed_name"])
    retained_units = table.read().drop("feed").join(latest_pages, "feed_name", "anti")
    table.replace(
        explode_units(latest_pages, "feed_name")
        .unionByName(retained_units)
        .withColumn("feed", folder_name("feed_name"))
    )
    return table
