"""Parse captured pages, match them to buildings and resolve links to captures."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.functions.tidy import tidy, tidy_pieces
from rentledger.functions.urls import host
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.session import SETTINGS, overridden
from rentledger.sources.workspace import materialize

PAGE_RECENCY_COLUMNS = ("retrieved", "page_id")
"""Ordering columns used to select the latest capture of a URL."""

LONG_PAGE_BYTES = 1 << 20
"""Pages larger than this are sent to Python workers in chunks."""

_CHUNK_PATTERN = r"(?s).{1,1024}+"
_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_PARSING_SETTINGS = {
    # Parsing or cleaning all layouts at once generates a method too large for the JVM to JIT-compile.
    _METHOD_LIMIT_KEY: SETTINGS[_METHOD_LIMIT_KEY],
    # Limit memory use: a Python worker holds several copies of each batch, and batches otherwise grow to 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``page`` node for the ``markup`` functions and add a ``has_html`` flag."""
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    small_pages = pages.where(size <= LONG_PAGE_BYTES).withColumns(
        {"page": tidy("html"), "has_html": size > 0}
    )
    return _parse_pages_in_chunks(pages.where(size > LONG_PAGE_BYTES)).unionByName(
        small_pages.drop("html")
    )


def _parse_pages_in_chunks(pages: DataFrame) -> DataFrame:
    """Parse non-empty pages in chunks. No unique key is needed: duplicates are reassembled once, then replicated."""
    metadata_cols = [name for name in pages.columns if name != "html"]
    group_keys = [*metadata_cols, "_digest"]
    chunk_index = F.col("_at")
    sorted_chunks = F.sort_array(F.collect_set(F.struct(chunk_index, "_piece")))[
        "_piece"
    ]
    chunks = (
        pages.withColumns(
            {
                "_digest": F.xxhash64("html"),
                "_cut": F.regexp_extract_all("html", F.lit(_CHUNK_PATTERN), 0),
            }
        )
        .withColumn("_last", F.size("_cut") - 1)
        .select(*group_keys, "_last", F.posexplode("_cut").alias("_at", "_piece"))
        .select(
            *group_keys,
            chunk_index,
            "_piece",
            (chunk_index == F.col("_last")).alias("_is_last")
        )
    )
    return (
        chunks.mapInArrow(tidy_pieces, chunks.schema.toNullable())
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            F.array_join(sorted_chunks, "").alias("page"),
            F.count_if(chunk_index == 0).cast("int").alias("_copies"),
        )
        .select(
            *metadata_cols,
            "page",
            F.explode(F.array_repeat(F.lit(True), "_copies")).alias("has_html")
        )
    )


def materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from ``parse_pages``, temporarily applying parsing settings to its session."""
    with overridden(df.sparkSession, _PARSING_SETTINGS):
        return materialize(df)


def filter_sites_by_layout(catalog: DataFrame, layouts: Collection[str]) -> DataFrame:
    """Return the buildings whose website uses one of ``layouts``."""
    return catalog.where(F.col("layout").isin(*layouts)).select(
        "apartment", "layout", "site_url"
    )


def start_pages(site_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the captures of each site's catalog URL, with its ``apartment`` and ``layout``."""
    site_urls = sites.select("apartment", "layout", F.col("site_url").alias("url"))
    return salted_join(site_pages, site_urls, ["url"], ["page_id"])


def get_latest_link_targets(pages: DataFrame) -> DataFrame:
    """Return the latest capture per run and ``href``, even if that capture is invalid."""
    return latest_per_key(
        pages.withColumnRenamed("url", "href"), ["run_id", "href"], PAGE_RECENCY_COLUMNS
    )


def get_linked_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pages referenced by ``links``. Matching on run and URL alone avoids parsing any other pages."""
    join_keys = ["run_id", "href"]
    targets = get_latest_link_targets(pages.drop("html")).join(
        links.select(*join_keys).distinct(), join_keys, "semi"
    )
    return pages.join(targets, "page_id", "semi")


def with_buildings(
    catalog: DataFrame, site_pages: DataFrame, feed_pages: DataFrame
) -> DataFrame:
    """Left join pages to their buildings, keeping one row for each unmatched page.

    Site pages join on host. Aggregator pages all share one host, so they join on the full URL.
    """

    def join_buildings(
        source: str, pages: DataFrame, page_key: Column, building_key: Column
    ) -> DataFrame:
        keyed_pages = pages.select("page_id", "url", page_key.alias("address"))
        buildings = catalog.select("apartment", "layout", building_key.alias("address"))
        joined = salted_join(keyed_pages, buildings, ["address"], ["page_id"], "left")
        return joined.select(
            F.lit(source).alias("source"), "page_id", "url", "apartment", "layout"
        )

    sites = join_buildings("site", site_pages, host("url"), host("site_url"))
    return sites.unionByName(
        join_buildings("feed", feed_pages, F.col("url"), F.col("feed_url"))
    )
