"""Entry points that run the streaming jobs on the source tables in ``sf_dir``.

Each job processes the available files, stops, and returns its stored result. Without ``output`` it starts from
an empty folder under ``spark.checkpoint.dir``; rerunning with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.sources.history import History
from rentledger.sources.inputs import (
    LISTING_COLUMNS,
    read_catalog,
    read_table,
    stream_table,
)
from rentledger.sources.workspace import resolve_output_folder
from rentledger.streaming.ingest import daily_history, ingest_pages, ingest_raw_listings
from rentledger.streaming.lease_matches import LeaseMatches, match_quotes
from rentledger.streaming.rent_drops import RentDrops, watch_rent_drops
from rentledger.streaming.totals import (
    daily_figures,
    track_daily_figures,
    track_unit_states,
    unit_states,
    with_on_offer,
)


def stream_ingest_raw_listings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally clean and validate raw listing files, deduplicating to one history row per unit and day."""
    output = resolve_output_folder(spark, output)
    raw_listings = stream_table(spark, sf_dir, "raw_listings")
    quotes = read_table(spark, sf_dir, "lease_quotes")
    ingest_raw_listings(raw_listings, quotes, output).awaitTermination()
    return daily_history(spark, output).read()


def stream_ingest_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally parse history rows from captured pages that do not depend on a linked page."""
    output = resolve_output_folder(spark, output)
    pages = stream_table(spark, sf_dir, "site_pages")
    catalog = read_catalog(spark, sf_dir)
    ingest_pages(pages, catalog, output, inputs=sf_dir).awaitTermination()
    return (
        History(spark, output)
        .read()
        .select(F.col("origin_id").alias("page_id"), *LISTING_COLUMNS)
    )


def stream_daily_available(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running daily counts of available units and their mean rent."""
    output = resolve_output_folder(spark, output)
    track_daily_figures(
        stream_table(spark, sf_dir, "availabilities"), output
    ).awaitTermination()
    return daily_figures(spark, output).read()


def stream_current_listings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest state of each unit and whether it is still listed."""
    output = resolve_output_folder(spark, output)
    track_unit_states(
        stream_table(spark, sf_dir, "availabilities"), output
    ).awaitTermination()
    return with_on_offer(unit_states(spark, output).read())


def stream_lease_enrichment(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Join raw listings to their subsequent lease quotes, retaining listings with no matching quote."""
    output = resolve_output_folder(spark, output)
    raw_listings = stream_table(spark, sf_dir, "raw_listings")
    quotes = stream_table(spark, sf_dir, "lease_quotes")
    match_quotes(raw_listings, quotes, output).awaitTermination()
    return LeaseMatches(spark, output).read()


def stream_rent_drops(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return an alert for each drop of at least two percent in a unit's rent."""
    output = resolve_output_folder(spark, output)
    watch_rent_drops(
        stream_table(spark, sf_dir, "availabilities"), output
    ).awaitTermination()
    return RentDrops(spark, output).read()
