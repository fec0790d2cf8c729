"""CSV readers and table definitions that round-trip data losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.measures import capture_day
from rentledger.functions.text import folder_name
from rentledger.operators.joins import salted_join
from rentledger.operators.levels import expand_grouping_sets
from rentledger.sources.inputs import LISTING_COLUMNS, LISTING_SCHEMA, SCHEMAS
from rentledger.sources.stored import FileFormat, StoredTable

# Header of the CSV files written by site scrapers. Its columns map to the listing columns by position.
SITE_FILE_HEADER = (
    "Apartment,Plan,Unit,Bedrooms,Beds,Baths,Sq_ft,Rent,Availability,Retrieved".split(
        ","
    )
)

# Follow RFC 4180: double embedded quotes and preserve whitespace. Spark defaults to backslash escapes and trimming.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "emptyValue": "",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Multiline CSV is not splittable, so cap each file at a size that a single task can read.
        "maxRecordsPerFile": "1000000",
        # Disable the hidden checksum files that Hadoop writes on the local filesystem.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    },
    read_options={
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": "true",
        "mode": "FAILFAST",
    },
)

MAX_NAMED_FILES = 2000
"""Maximum number of files to include or exclude with a scan filter, which prunes files without opening them."""


def daily_files(
    spark: SparkSession, path: str, schema: str = LISTING_SCHEMA
) -> StoredTable:
    """Return a CSV table partitioned by day and building. Prepare its rows with ``with_daily_folders``."""
    return StoredTable(
        spark, path, f"{schema}, day date, building string", "day", "building", CSV
    )


def with_daily_folders(listings: DataFrame) -> DataFrame:
    """Add the ``day`` and ``building`` partition columns. ``apartment`` retains the exact building name."""
    return listings.withColumns(
        {"day": capture_day(), "building": folder_name("apartment")}
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a history CSV exported by a database or DataFrame library. Expects a header, id and the listing columns."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    return spark.read.schema(SCHEMAS["availabilities"]).options(**options).csv(path)


def read_site_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files under ``path``, flagging non-blank records as ``is_header`` or ``is_listing``.

    Each record has its ``file``, a ``file_hash`` and its raw string fields, with empty strings as null. Only
    ``retrieved`` is cast, and is null if it is not a valid timestamp. Use ``split_by_header`` to drop unrelated files.
    """
    columns = [*LISTING_COLUMNS, "surplus"]
    options = {
        **_CSV_OPTIONS,
        "header": "false",
        "lineSep": "\n",
        "multiLine": "true",
        "recursiveFileLookup": "true",
    }
    # Normalizing line endings would alter quoted values, so the last field may have a trailing carriage return.
    first = F.ltrim("apartment", F.lit("\N{BYTE ORDER MARK}"))
    last = F.rtrim("retrieved", F.lit("\r"))
    fields = F.array(first, *LISTING_COLUMNS[1:-1], last)
    records = (
        spark.read.schema(", ".join(f"{name} string" for name in columns))
        .options(**options)
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            fields.alias("fields"),
            "surplus",
        )
        .withColumn(
            "is_header",
            (F.col("fields") == F.lit(SITE_FILE_HEADER)) & F.isnull("surplus"),
        )
    )
    raw_columns = (
        F.nullif(F.get("fields", i), F.lit("")).alias(name)
        for i, name in enumerate(LISTING_COLUMNS)
    )
    is_listing = ~F.col("is_header") & F.concat_ws("", "fields").rlike(r"\S")
    ts = F.regexp_extract(
        "retrieved", r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z", 0
    ).try_cast("timestamp_ntz")
    records = records.select(
        "file", *raw_columns, "is_header", is_listing.alias("is_listing")
    )
    return records.withColumns({"retrieved": ts, "file_hash": F.xxhash64("file")})


def index_site_files(records: DataFrame) -> DataFrame:
    """Index the output of ``read_site_files`` in a single pass.

    Returns one row per file and capture, with ``file_hash``, ``apartment`` and ``retrieved``. Listings without a
    timestamp collapse into one row per file, with a null apartment. Each ``file`` that is missing the header also
    gets a row with its record count in ``records``.
    """
    capture_keys = ("file_hash", "apartment", "retrieved")
    has_timestamp = F.isnotnull("retrieved")
    entries = records.withColumns(
        {
            # Each file is read sequentially by a single task, so its first record gets the lowest number.
            "number": F.monotonically_increasing_id(),
            "file_hash": F.when(
                has_timestamp | F.col("is_listing"), F.col("file_hash")
            ),
            # Limit cardinality: in an unrelated file, the first field may be different in every record.
            "apartment": F.when(has_timestamp, F.col("apartment")),
        }
    )
    return (
        expand_grouping_sets(
            entries, {"file": ("file", "number", "is_header"), "capture": capture_keys}
        )
        .groupBy("file", *capture_keys)
        .agg(
            F.min_by("is_header", "number").alias("has_header"),
            F.count("number").alias("records"),
        )
        .where(F.isnotnull("file_hash") | ~F.col("has_header"))
        .drop("has_header")
    )


def split_by_header(
    records: DataFrame, index: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the listings and captures from files that start with ``SITE_FILE_HEADER``, plus the skipped files.

    ``index`` is the materialized result of ``index_site_files(records)``.
    """
    skipped_files = index.where(F.isnotnull("file")).select("file", "records")
    hashes_df = skipped_files.select(F.xxhash64("file").alias("file_hash"))
    skipped_hashes = [
        file_hash
        for (file_hash,) in hashes_df.sort("file_hash").take(MAX_NAMED_FILES + 1)
    ]

    def exclude_skipped_files(df: DataFrame) -> DataFrame:
        if len(skipped_hashes) <= MAX_NAMED_FILES:
            return df.where(~F.col("file_hash").isin(skipped_hashes))
        return salted_join(df, hashes_df, ["file_hash"], df.columns, "anti")

    listings = records.where("is_listing").drop("is_header", "is_listing")
    captures = index.where(F.isnull("file")).drop("file", "records")
    return (
        exclude_skipped_files(listings),
        exclude_skipped_files(captures),
        skipped_files,
    )
