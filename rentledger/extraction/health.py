"""Start page health checks that detect capture failures and site redesigns before the load runs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.cleaning.quotes import join_by_link
from rentledger.extraction.layouts import (
    LAYOUTS,
    PLAN_PAGE_LAYOUTS,
    Layout,
    extract_plan_cards,
)
from rentledger.extraction.pages import parse_pages, filter_sites_by_layout, start_pages
from rentledger.functions.markup import is_present, table_headers
from rentledger.operators.joins import salted_join


def _by_layout(
    layouts: Mapping[str, Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("layout") == name, build_expr(layout))
            for name, layout in layouts.items()
        )
    )


def check_start_page_health(catalog: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return each start page's block count and ``status``, plus one row for each site with no captures."""
    sites = filter_sites_by_layout(catalog, LAYOUTS)
    block_count = _by_layout(LAYOUTS, lambda layout: F.size(layout.blocks("page")))
    captured = (
        parse_pages(start_pages(site_pages, sites))
        .withColumn("found", block_count.cast("bigint"))
        .withColumn(
            "status",
            F.when(~F.col("has_html"), "no_html")
            .when(F.col("found") == 0, "empty")
            .otherwise("ok"),
        )
        .select("apartment", "layout", "page_id", "retrieved", "found", "status")
    )
    captured_urls = site_pages.select(F.col("url").alias("site_url")).distinct()
    never_captured = salted_join(
        sites, captured_urls, ["site_url"], ["apartment"], "anti", salts=1
    ).select(
        "apartment",
        "layout",
        F.lit(0).alias("found"),
        F.lit("not_captured").alias("status"),
    )
    return captured.unionByName(never_captured, allowMissingColumns=True)


def header_drift(catalog: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return the listing tables with ``missing`` or ``unexpected`` headers for their layout."""
    layouts = {name: layout for name, layout in LAYOUTS.items() if layout.headers}
    tables = F.filter(
        _by_layout(
            layouts, lambda layout: F.transform(layout.groups("page"), layout.table)
        ),
        is_present,
    )
    headers = F.transform(tables, lambda table: F.array_compact(table_headers(table)))
    expected = _by_layout(layouts, lambda layout: F.lit(list(layout.headers)))
    return (
        parse_pages(start_pages(site_pages, filter_sites_by_layout(catalog, layouts)))
        .select(
            "apartment",
            "layout",
            "page_id",
            F.posexplode(headers).alias("index", "headers"),
        )
        .select(
            "apartment",
            "layout",
            "page_id",
            (F.col("index") + 1).alias("table_pos"),
            F.sort_array(F.array_except(expected, "headers")).alias("missing"),
            F.sort_array(F.array_except("headers", expected)).alias("unexpected"),
        )
        .where(F.size("missing") + F.size("unexpected") > 0)
    )


def build_floor_plan_index(catalog: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return the plan cards on index pages, flagging whether to ``follow`` each link and if it was ``captured``."""
    cards = extract_plan_cards(
        parse_pages(
            start_pages(site_pages, filter_sites_by_layout(catalog, PLAN_PAGE_LAYOUTS))
        )
    )
    captured_urls = (
        site_pages.select("run_id", F.col("url").alias("href"))
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    return join_by_link(cards, captured_urls, ["page_id", "card_pos"]).select(
        "apartment",
        "page_id",
        "card_pos",
        *(
            F.get("header", index).alias(name)
            for index, name in enumerate(("plan", "bedrooms", "baths", "sqft"))
        ),
        F.col("href").alias("link"),
        "follow",
        F.isnotnull("seen").alias("captured"),
    )
