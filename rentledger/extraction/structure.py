"""Layout-independent extraction of tables, blocks and links, used when writing rules for a new layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.extraction.pages import parse_pages
from rentledger.functions.markup import (
    anchors,
    attribute,
    data_rows,
    each,
    lines,
    table_headers,
    text,
)
from rentledger.functions.urls import absolute_link

# CSS classes of the blocks that the known layouts repeat for each plan or unit.
BLOCK_CLASSES = (
    "availabilities-list__item",
    "units-list",
    "unit-item",
    "floorplan-section",
    "fp-container",
    "availability-mdl",
)


def table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per table data cell, with its column header. Positions are 1-based."""
    return (
        parse_pages(pages)
        .select(
            "page_id", F.posexplode(each("page", "table")).alias("table_pos", "table")
        )
        .withColumn("headers", table_headers("table"))
        .select("*", F.posexplode(data_rows("table")).alias("row_pos", "cells"))
        .select("*", F.posexplode("cells").alias("col_pos", "cell"))
        .select(
            "page_id",
            *(
                (F.col(name) + 1).alias(name)
                for name in ("table_pos", "row_pos", "col_pos")
            ),
            F.get("headers", "col_pos").alias("header"),
            text("cell").alias("value"),
        )
    )


def class_blocks(pages: DataFrame, classes: Sequence[str] = BLOCK_CLASSES) -> DataFrame:
    """Return one row per element matching one of the CSS ``classes``, with its text lines and anchor count."""

    def find_blocks(class_name: str) -> Column:
        # A page has few of the classes, and a substring search rules out the rest five times faster.
        blocks = F.when(
            F.col("page").contains(class_name), each("page", cls=class_name)
        )
        return F.struct(F.lit(class_name).alias("class_name"), blocks.alias("blocks"))

    return (
        parse_pages(pages)
        .select("page_id", F.inline(F.array(*map(find_blocks, classes))))
        .select("page_id", "class_name", F.posexplode("blocks").alias("index", "block"))
        .select(
            "page_id",
            "class_name",
            (F.col("index") + 1).alias("pos"),
            lines("block").alias("lines"),
            F.size(anchors("block")).alias("anchors"),
        )
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor, with its absolute URL, text and positions from the start and end of the page."""
    return (
        parse_pages(pages)
        .select("page_id", "url", F.explode(F.array(anchors("page"))).alias("anchors"))
        .withColumn("total", F.size("anchors"))
        .select(
            "page_id", "url", "total", F.posexplode("anchors").alias("index", "anchor")
        )
        .select(
            "page_id",
            (F.col("index") + 1).alias("pos"),
            (F.col("total") - F.col("index")).alias("pos_from_end"),
            absolute_link(attribute("anchor", "href"), "url").alias("link"),
            text("anchor").alias("text"),
        )
    )
