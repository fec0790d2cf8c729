"""Predefined extraction queries over the source tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.extraction.feed import read_feed_pages
from rentledger.extraction.health import (
    build_floor_plan_index,
    header_drift,
    check_start_page_health,
)
from rentledger.extraction.layouts import LAYOUTS, read_listings
from rentledger.extraction.leases import lease_details
from rentledger.extraction.pages import (
    filter_sites_by_layout,
    start_pages,
    with_buildings,
)
from rentledger.extraction.structure import class_blocks, extract_links, table_cells
from rentledger.sources.inputs import read_catalog, read_pages, read_table


def attach_property(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join captured pages to their buildings in the catalog, keeping unmatched pages."""
    site_pages = read_table(spark, sf_dir, "site_pages")
    feed_pages = read_table(spark, sf_dir, "feed_pages")
    return with_buildings(read_catalog(spark, sf_dir), site_pages, feed_pages)


def extract_table_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every HTML table cell and its column header from the captured site pages."""
    return table_cells(read_pages(spark, sf_dir, "site_pages"))


def extract_class_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract repeated HTML blocks and their text lines from the captured site pages."""
    return class_blocks(read_pages(spark, sf_dir, "site_pages"))


def extract_page_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all links from site pages and general web pages, with positions from the start and end of the page."""
    site_links, web_links = (
        extract_links(read_pages(spark, sf_dir, table)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, table in (("site", "site_pages"), ("web", "pages"))
    )
    return site_links.unionByName(web_links)


def extract_floor_plan_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract floor plans from index pages, flagging which links to follow and which have been captured."""
    return build_floor_plan_index(
        read_catalog(spark, sf_dir), read_pages(spark, sf_dir, "site_pages")
    )


def extract_lease_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract one move-in date and 12-month rent per run and lease link."""
    return lease_details(read_pages(spark, sf_dir, "lease_pages"))


def extract_site_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract raw listings for all layouts, so that incorrect values can be traced to their source page."""
    site_pages = read_pages(spark, sf_dir, "site_pages")
    pages = start_pages(
        site_pages, filter_sites_by_layout(read_catalog(spark, sf_dir), LAYOUTS)
    )
    return read_listings(pages, site_pages, LAYOUTS)


def capture_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each start page's block count and status to detect failed, empty and missing captures."""
    return check_start_page_health(
        read_catalog(spark, sf_dir), read_pages(spark, sf_dir, "site_pages")
    )


def feed_capture_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each captured aggregator page's unit count and failure reason, if any."""
    pages = read_feed_pages(
        read_catalog(spark, sf_dir), read_pages(spark, sf_dir, "feed_pages")
    )
    return pages.select(
        "feed_name", "page_id", "retrieved", F.size("units").alias("units"), "failure"
    )


def detect_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listing tables whose headers no longer match their layout."""
    return header_drift(
        read_catalog(spark, sf_dir), read_pages(spark, sf_dir, "site_pages")
    )
