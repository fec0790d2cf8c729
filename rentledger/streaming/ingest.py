"""Streaming ingestion of new files into the listing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentledger.cleaning.normalize import normalize_raw
from rentledger.cleaning.rules import SELF_CONTAINED_LAYOUTS
from rentledger.cleaning.validation import get_valid_listings, get_rejected_listings
from rentledger.extraction.pages import (
    materialize_parsed,
    filter_sites_by_layout,
    start_pages,
)
from rentledger.functions.measures import UNIT_KEYS, capture_day
from rentledger.operators.latest import latest_per_key
from rentledger.plans.collect import extract_validated_listings
from rentledger.sources.history import History, Quarantine
from rentledger.sources.inputs import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    repartition_small_scan,
)
from rentledger.sources.stored import StoredTable
from rentledger.sources.workspace import materialize
from rentledger.streaming.runner import start


def daily_history(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of the latest listing per unit and day, by capture time and then highest ``row_id``."""

    def get_latest_daily_records(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*UNIT_KEYS, "day"], ["retrieved", "row_id"])

    schema = f"row_id bigint, {LISTING_SCHEMA}, day date"
    return StoredTable(
        spark,
        f"{output}/daily_history",
        schema,
        "day",
        resolve=get_latest_daily_records,
    )


def ingest_raw_listings(
    raw: DataFrame, quotes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw listings, upsert the valid ones into ``daily_history`` and quarantine the rejected ones.

    Each micro-batch writes only its own deduplicated rows. Arrival order and batch boundaries do not affect the result.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Only quotes from this batch's runs can match, and a range filter lets the scan skip the other files.
        min_run, max_run = batch_df.agg(F.min("run_id"), F.max("run_id")).first()
        validated_df = materialize(
            normalize_raw(
                batch_df, quotes.where(F.col("run_id").between(min_run, max_run))
            )
        )
        listings = get_valid_listings(validated_df).select(
            "row_id", *LISTING_COLUMNS, capture_day().alias("day")
        )
        daily_history(batch_df.sparkSession, output).append(listings, label)
        Quarantine(batch_df.sparkSession, output).add(
            get_rejected_listings(validated_df)
        )

    return start(raw, process_batch, f"{output}/checkpoints/raw_listings", interval)


def ingest_pages(
    site_pages: DataFrame,
    catalog: DataFrame,
    output: str,
    interval: str | None = None,
    inputs: str | None = None,
) -> StreamingQuery:
    """Extract listings from streamed pages with self-contained layouts and append them to the history exactly once.

    See ``History`` for ``inputs``.
    """
    sites = filter_sites_by_layout(catalog, SELF_CONTAINED_LAYOUTS)

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        pages = start_pages(repartition_small_scan(batch_df), sites)
        validated_df = materialize_parsed(
            extract_validated_listings(pages, SELF_CONTAINED_LAYOUTS, batch_df)
        )
        History(batch_df.sparkSession, output, inputs).append(
            get_valid_listings(validated_df)
        )
        Quarantine(batch_df.sparkSession, output).add(
            get_rejected_listings(validated_df)
        )

    return start(
        site_pages, process_batch, f"{output}/checkpoints/site_pages", interval
    )
