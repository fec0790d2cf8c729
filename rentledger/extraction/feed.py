"""Extract units from the aggregator feed, a site that lists many buildings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.extraction.pages import PAGE_RECENCY_COLUMNS, parse_pages
from rentledger.functions.markup import attribute, each, first, is_present, text
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key

# Feed column -> source attribute on the unit's <li> element.
_ATTRIBUTES = {
    "model": "data-model",
    "unit_number": "data-unit",
    "price": "data-maxrent",
    "beds": "data-beds",
    "baths": "data-baths",
}

FEED_COLUMNS = (*_ATTRIBUTES, "sq_ft", "availability")


def _parse_unit(item: Column) -> Column:
    sqft = F.get(each(first(item, "div", cls="sqftColumn"), "span"), 1)
    availability = first(item, "span", cls="dateAvailable")
    return F.struct(
        *(
            attribute(item, attr_name).alias(name)
            for name, attr_name in _ATTRIBUTES.items()
        ),
        text(sqft).alias("sq_ft"),
        text(availability).alias("availability"),
        (is_present(sqft) & is_present(availability)).alias("complete"),
    )


def read_feed_pages(
    catalog: DataFrame, feed_pages: DataFrame, name_col: str = "feed_name"
) -> DataFrame:
    """Return one row per catalog ``name_col`` value and captured page, with its ``units`` and any ``failure``.

    Only unit grids in the main tab are parsed, since the other tabs contain duplicates.
    """
    items = F.flatten(
        F.transform(
            each("tab", cls="hasUnitGrid"),
            lambda grid: each(grid, "li", cls="unitContainer"),
        )
    )
    incomplete = F.exists("units", lambda unit: ~unit["complete"])
    failure = F.when(~is_present("tab"), "no_main_tab").when(
        incomplete, "incomplete_item"
    )
    pages = (
        parse_pages(feed_pages)
        .withColumn("tab", first("page", "div", data_tab_content_id="all"))
        .withColumn("units", F.transform(items, _parse_unit))
        .select("page_id", "url", "retrieved", "units", failure.alias("failure"))
    )
    name_lookup = (
        catalog.select(name_col, F.col("feed_url").alias("url")).dropna().distinct()
    )
    return salted_join(pages, name_lookup, ["url"], ["page_id"])


def get_latest_valid_pages(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest successfully parsed page per key from the output of ``read_feed_pages``."""
    return latest_per_key(
        pages.where(F.col("failure").isNull()), keys, PAGE_RECENCY_COLUMNS
    )


def explode_units(pages: DataFrame, *page_cols: str) -> DataFrame:
    """Explode pages into one row per unit, with ``page_cols`` followed by the unit's fields."""
    return pages.select(*page_cols, F.inline("units")).drop("complete")
