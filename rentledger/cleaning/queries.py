"""Predefined cleaning queries over the source tables in the ``sf_dir`` directory."""

from pyspark.sql import DataFrame, SparkSession
from rentledger.cleaning.quotes import compare_advertised_to_lease, with_quotes
from rentledger.cleaning.validation import to_typed_listings
from rentledger.sources.inputs import LISTING_COLUMNS, read_catalog, read_table


def _read_listings_and_quotes(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "raw_listings"), read_table(
        spark, sf_dir, "lease_quotes"
    )


def enrich_with_lease(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every raw listing with the move-in date and 12-month rent from its lease page."""
    return with_quotes(*_read_listings_and_quotes(spark, sf_dir)).select(
        "row_id",
        "apartment",
        "unit",
        "href",
        "quotes",
        "quote_id",
        "lease_availability",
        "lease_rent",
    )


def advertised_vs_lease_rent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far each building's advertised starting prices fall below its quoted 12-month rents."""
    return compare_advertised_to_lease(*_read_listings_and_quotes(spark, sf_dir))
