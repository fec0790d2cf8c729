"""Join raw listings to the quotes scraped from their lease pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.functions.text import dollar_amount
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key

LINK_JOIN_KEYS = ("run_id", "href")
"""Join keys for links. An ``href`` identifies a page only within a single scrape run of a site."""


def join_by_link(
    listings: DataFrame,
    link_lookup: DataFrame,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join listings to a lookup table with one row per link.

    There are about as many links as listings, so the lookup table is not replicated; adaptive query execution
    handles skewed links. Listings without a link are distributed across partitions by ``salt_columns``.
    """
    return salted_join(
        listings, link_lookup, LINK_JOIN_KEYS, salt_columns, how, salts=1
    )


def with_quotes(raw_listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left-join each listing to its latest quote and the number of ``quotes`` for its link, keeping all listings."""
    linked_quotes = quotes.where(F.col("href").isNotNull()).withColumnsRenamed(
        {"availability": "lease_availability", "rent": "lease_rent"}
    )
    latest_quotes = latest_per_key(
        linked_quotes, LINK_JOIN_KEYS, ["retrieved", "quote_id"], quotes=F.count("*")
    ).drop("retrieved")
    return join_by_link(raw_listings, latest_quotes, ["row_id"]).withColumn(
        "quotes", F.coalesce("quotes", F.lit(0))
    )


def compare_advertised_to_lease(
    raw_listings: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compare advertised starting prices with quoted 12-month rents for each building."""
    advertised_rent = F.col("advertised")
    lease_rent = F.col("lease")
    return (
        with_quotes(raw_listings, quotes)
        .select(
            "apartment",
            dollar_amount("rent").alias("advertised"),
            dollar_amount("lease_rent").alias("lease"),
        )
        .dropna()
        .groupBy("apartment")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(advertised_rent).alias("mean_advertised"),
            F.avg(lease_rent).alias("mean_lease"),
            F.count_if(lease_rent > advertised_rent).alias("dearer"),
            F.max(lease_rent - advertised_rent).alias("max_gap"),
        )
    )
