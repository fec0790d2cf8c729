"""Stream-stream join of raw listings to their subsequent lease quotes.

Spark's built-in stream-stream outer join requires a watermark, which drops late rows and withholds the last unmatched
listings. Instead, both sides are appended to tables partitioned by day. Each micro-batch joins only its own and
adjacent days, and each partition has a bounded number of directories, so its cost does not grow with table age.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentledger.cleaning.quotes import LINK_JOIN_KEYS
from rentledger.functions.measures import capture_day
from rentledger.sources.history import get_capture_dates
from rentledger.sources.stored import StoredTable
from rentledger.streaming.runner import start

QUOTE_DELAY = timedelta(hours=12)
"""Join window: a quote matches a listing if it was fetched at the same time or at most this much later."""

_QUOTE_SCHEMA = "quote_id bigint, lease_availability string, lease_rent string, quoted_at timestamp_ntz"


class LeaseMatches:
    """Join state under ``<output>/lease_matches``: the listings with links, quotes and matches seen so far."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        def get_table(name: str, schema: str) -> StoredTable:
            return StoredTable(
                spark, f"{output}/lease_matches/{name}", f"{schema}, day date", "day"
            )

        key_ddl = "run_id bigint, href string"
        self.listings = get_table(
            "listings",
            f"{key_ddl}, row_id bigint, apartment string, retrieved timestamp_ntz",
        )
        self.quotes = get_table("quotes", f"{key_ddl}, {_QUOTE_SCHEMA}")
        self.matches = get_table("matches", f"row_id bigint, {_QUOTE_SCHEMA}")

    def read(self) -> DataFrame:
        """Return one row per listing and matching quote. Unmatched listings have null quote columns."""
        joined = self.listings.read().join(self.matches.read(), "row_id", "left")
        return joined.select(
            "row_id",
            "quote_id",
            "apartment",
            "href",
            "lease_availability",
            "lease_rent",
            "quoted_at",
        )

    def add(self, events: DataFrame, label: str) -> None:
        """Append a batch of listings and quotes, along with the matches in which at least one side is new.

        Matches are written first, while the listings and quotes tables do not yet contain the batch.
        """
        window_days = QUOTE_DELAY.days + 1
        join_dates = {
            day + timedelta(days=offset)
            for day in get_capture_dates(events)
            for offset in range(-window_days, window_days + 1)
        }
        listings = events.where(F.isnotnull("row_id")).select(
            *self.listings.schema.names
        )
        quotes = events.where(F.isnotnull("quote_id")).select(*self.quotes.schema.names)

        new_listing_matches = _join_listings_to_quotes(
            listings, quotes.unionByName(self.quotes.read(join_dates))
        )
        existing_listing_matches = _join_listings_to_quotes(
            self.listings.read(join_dates), quotes
        )
        self.matches.append(
            new_listing_matches.unionByName(existing_listing_matches), label
        )
        self.listings.append(listings, label)
        self.quotes.append(quotes, label)


def _join_listings_to_quotes(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    within_window = F.col("quoted_at").between(
        F.col("retrieved"), F.col("retrieved") + F.lit(QUOTE_DELAY)
    )
    return listings.join(quotes.drop("day"), list(LINK_JOIN_KEYS)).where(within_window)


def match_quotes(
    raw: DataFrame, quotes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``LeaseMatches`` from both streams, regardless of which side arrives first."""
    listing_events = raw.select(*LINK_JOIN_KEYS, "retrieved", "row_id", "apartment")
    quote_events = quotes.withColumn(
        "quoted_at", F.col("retrieved")
    ).withColumnsRenamed({"availability": "lease_availability", "rent": "lease_rent"})
    events = listing_events.unionByName(quote_events, allowMissingColumns=True).where(
        F.isnotnull("href")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        LeaseMatches(batch_df.sparkSession, output).add(batch_df, label)

    return start(
        events.withColumn("day", capture_day()),
        process_batch,
        f"{output}/checkpoints/lease_matches",
        interval,
    )
