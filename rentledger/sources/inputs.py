"""Schemas and readers for the input tables. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = (
    "apartment string, plan string, unit string, bedrooms string, beds double, baths double, sqft double, "
    "rent double, available_date date, retrieved timestamp_ntz"
)
LISTING_TEXT_SCHEMA = (
    "apartment string, plan string, unit string, bedrooms string, beds string, baths string, sqft string, "
    "rent string, available_date string, retrieved timestamp_ntz"
)
LISTING_COLUMNS = tuple(column.split()[0] for column in LISTING_SCHEMA.split(","))

_RUN_PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, url string, html string, retrieved timestamp_ntz"
)

SCHEMAS = {
    "property_catalog": "apartment string, layout string, site_url string, feed_name string, feed_url string",
    "availabilities": f"id bigint, {LISTING_SCHEMA}",
    "staged_listings": f"row_id bigint, batch_id bigint, {LISTING_TEXT_SCHEMA}",
    "raw_listings": (
        "row_id bigint, run_id bigint, apartment string, layout string, unit string, plan string, "
        "bedrooms string, baths string, sqft string, rent string, available string, href string, "
        "retrieved timestamp_ntz"
    ),
    "lease_quotes": (
        "quote_id bigint, run_id bigint, href string, availability string, rent string, retrieved timestamp_ntz"
    ),
    "feed_units": (
        "feed_name string, model string, unit_number string, price string, beds string, baths string, "
        "sq_ft string, availability string, retrieved timestamp_ntz"
    ),
    "site_pages": _RUN_PAGE_SCHEMA,
    "lease_pages": _RUN_PAGE_SCHEMA,
    "feed_pages": "page_id bigint, url string, html string, retrieved timestamp_ntz",
    "pages": "page_id bigint, url string, html string",
    "listing_repairs": "repair_id bigint, staged_row_id bigint, raw_row_id bigint, field string, value string",
    "rule_repairs": "rule_id bigint, layout string, apartment string, field string, old_text string, new_text string",
}


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{input_dir}/{table}.parquet")


def read_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the property catalog: one row per building, with its site, site layout and aggregator page."""
    return read_table(spark, input_dir, "property_catalog")


def read_pages(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table of captured pages, repartitioning if needed to parse them in parallel."""
    return repartition_small_scan(read_table(spark, input_dir, table))


def has_fewer_splits_than_cores(df: DataFrame) -> bool:
    """Return whether a scan has fewer input splits than there are cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(pages: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. Large scans are not shuffled.

    HTML compresses so well that a single split can take minutes to parse.
    """
    if not has_fewer_splits_than_cores(pages):
        return pages
    return pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "page_id"
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if the path is a glob, hence the braces.
    return reader.parquet(f"{input_dir}/{{{table}}}.parquet")
