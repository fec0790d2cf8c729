"""The listing history table and the quarantine table for rejected listings."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.measures import capture_day, filter_captured_on, known_rent
from rentledger.sources.folders import Folder
from rentledger.sources.inputs import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    LISTING_TEXT_SCHEMA,
    read_table,
)
from rentledger.sources.stored import StoredTable
from rentledger.sources.workspace import materialize

# History table constraints: maximum string lengths in characters, and the only nullable columns.
MAX_LENGTHS = {"apartment": 100, "plan": 50, "unit": 50, "bedrooms": 100}
OPTIONAL_COLUMNS = ("plan", "rent")
_REQUIRED_COLUMNS = (
    "id",
    *(name for name in LISTING_COLUMNS if name not in OPTIONAL_COLUMNS),
)

HISTORY_COLUMNS = ("id", *LISTING_COLUMNS, "retrieved_date")

# Lineage columns: the source type, the source page or row id, and the run or batch id. These are
# stored on each row, so a restarted load can determine exactly what has already been written.
_LINEAGE_SCHEMA = "origin string, origin_id bigint, batch_id bigint"
IMPORT = "import"
PAGE = "page"
FEED = "feed"
RAW = "raw"
STAGED = "staged"
CSV_FILE = "csv"


def origin_key() -> Column:
    """Return the idempotency key for loads: the source row, or the page and building, as buildings can share a page."""
    building = F.when(F.col("origin").isin(PAGE, FEED), F.col("apartment"))
    return F.struct("origin", "origin_id", building.alias("apartment"))


def with_origin(
    df: DataFrame,
    origin: str,
    id_column: str | None = None,
    batch_column: str | None = None,
) -> DataFrame:
    """Add the lineage columns. ``origin_id`` and ``batch_id`` are null unless their source columns are given."""
    ids = {"origin_id": id_column, "batch_id": batch_column}
    ids = {
        name: F.col(source) if source else F.lit(None).cast("bigint")
        for name, source in ids.items()
    }
    return df.withColumns({"origin": F.lit(origin), **ids})


def get_capture_dates(listings: DataFrame) -> list[date]:
    """Return the distinct capture dates of the listings."""
    return [day for (day,) in listings.select(capture_day()).distinct().collect()]


class History:
    """Typed listings from every capture, partitioned by day and stored in ``<output>/history``.

    If any row violates a constraint, the whole write fails and the table is unchanged. If the ``inputs`` directory
    has an ``availabilities`` table, a new history reserves its id range so that it can be imported later.
    """

    def __init__(
        self, spark: SparkSession, output: str, inputs: str | None = None
    ) -> None:
        schema = f"id bigint, {LISTING_SCHEMA}, {_LINEAGE_SCHEMA}, retrieved_date date"
        self.table = StoredTable(spark, f"{output}/history", schema, "retrieved_date")
        self.output = output
        self._inputs = inputs or output

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the history. If ``days`` is given, other partitions are pruned before their files are listed."""
        return self.table.read(days)

    def is_imported(self) -> bool:
        """Return whether the legacy listings have been imported."""
        return self.table.notes().get("imported", False)

    def version(self) -> list[str]:
        """Return the current table version, for later use with ``days_changed_since``."""
        return self.table.current_folders()

    def days_changed_since(self, version: Sequence[str]) -> list[date]:
        """Return the partition dates that may have changed since ``version``."""
        changed_paths = set(version).symmetric_difference(self.version())
        return sorted(
            {date.fromisoformat(path.rpartition("=")[2]) for path in changed_paths}
        )

    def lacking(
        self, listings: DataFrame, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Return listings whose origin key is not stored yet. Passing their ``days`` avoids an extra scan."""
        return self.table.not_yet_stored(
            _with_retrieved_date(listings), origin_key(), days
        )

    def start_from(self, listings: DataFrame) -> None:
        """Import legacy listings with their original ``id``, unless already imported. Existing rows are preserved."""
        metadata = self.table.notes()
        if metadata.get("imported"):
            return
        max_id, clustered = _get_max_id_and_clustering(listings)
        if max_id > metadata.get("free_to_id", max_id):
            raise ValueError(
                "The history has given out ids that the rows to import use. Import into a new folder."
            )
        last_id = metadata.get("last_id", max_id)
        self.table.append(
            _prepare_import(listings),
            clustered=clustered,
            imported=True,
            last_id=last_id,
        )

    def rebuild(self, listings: DataFrame, view: str | None = None) -> None:
        """Overwrite the history with listings that already have an ``id``.

        ``view`` names a read-only SQL view of the ``HISTORY_COLUMNS``, which every later load refreshes.
        """
        metadata = self.table.notes()
        max_id, clustered = _get_max_id_and_clustering(listings)
        last_id = max(max_id, metadata.get("last_id", 0))
        view = view or metadata.get("view")
        self.table.replace(
            _prepare_import(listings),
            clustered=clustered,
            imported=True,
            last_id=last_id,
            view=view,
        )
        self._refresh_view()

    def append(self, listings: DataFrame, days: Iterable[date] | None = None) -> None:
        """Append listings whose origin key is not stored yet, assigning new ids."""
        df, metadata = self._numbered(self.lacking(listings, days))
        self.table.append(df, **metadata)
        self._refresh_view()

    def supersede(
        self, listings: DataFrame, origins: DataFrame, days: Sequence[date]
    ) -> None:
        """Insert listings with new ids, replacing any rows previously loaded from ``origins``."""
        df, metadata = self._numbered(_with_retrieved_date(listings))
        self.table.supersede(df, origins, origin_key(), days, **metadata)
        self._refresh_view()

    def merge(
        self, listings: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge new listings into their daily partitions, keeping only the rows that ``resolve`` returns."""
        df, metadata = self._numbered(self.lacking(listings))
        days = get_capture_dates(df)
        self.table.replace_partitions(
            resolve(self.read(days).unionByName(df)), days, **metadata
        )
        self._refresh_view()

    def _numbered(self, listings: DataFrame) -> tuple[DataFrame, dict]:
        """Assign new ids, and return the listings along with metadata recording the last id assigned.

        Ids depend on row position, so they are checkpointed before any shuffle whose tasks may be retried.
        """
        metadata = self.table.notes()
        if not metadata:
            legacy_df = read_legacy_listings(self.table.spark, self._inputs)
            metadata = dict.fromkeys(
                ("free_to_id", "last_id"),
                0 if legacy_df is None else _get_max_id(legacy_df),
            )
        listings_with_ids = listings.withColumn(
            "id", F.monotonically_increasing_id() + (metadata["last_id"] + 1)
        )
        df = materialize(
            _enforce_constraints(listings_with_ids).select(*self.table.schema.names)
        )
        return df, metadata | {"last_id": max(metadata["last_id"], _get_max_id(df))}

    def _refresh_view(self) -> None:
        view_name = self.table.notes().get("view")
        root = self.table.root
        if not view_name:
            return
        paths = self.table.current_folders()
        if any(any(root.matching(f"{path}/part-*")) for path in paths):
            path_glob = f"{root.path}/{{{','.join(paths)}}}".replace("`", "``")
            base_path = root.path.replace("\\", "\\\\").replace("'", "\\'")
            query = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM parquet.`{path_glob}` WITH (basePath = '{base_path}')"
        else:
            dtypes = (
                self.table.schema[column].dataType.simpleString()
                for column in HISTORY_COLUMNS
            )
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in zip(HISTORY_COLUMNS, dtypes)
            )
            query = f"SELECT {', '.join(null_columns)} WHERE false"
        quoted_name = ".".join(
            f"`{part.replace('`', '``')}`" for part in view_name.split(".")
        )
        self.table.spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS {query}")


class Quarantine:
    """Rejected listings with their raw values, ``source`` and ``reasons``, stored in ``<output>/quarantine``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = f"source string, {_LINEAGE_SCHEMA}, {LISTING_TEXT_SCHEMA}, reasons array<string>, retrieved_date date"
        self.table = StoredTable(
            spark, f"{output}/quarantine", schema, "retrieved_date"
        )

    def read(self) -> DataFrame:
        """Read the quarantined rows."""
        return self.table.read()

    def add(self, rejected_df: DataFrame) -> None:
        """Append rejected listings whose origin key is not stored yet."""
        self.table.append(
            self.table.not_yet_stored(_with_retrieved_date(rejected_df), origin_key())
        )

    def supersede(
        self, rejected_df: DataFrame, origins: DataFrame, days: Sequence[date]
    ) -> None:
        """Insert rejected listings, replacing any rows previously loaded from ``origins``."""
        self.table.supersede(
            _with_retrieved_date(rejected_df), origins, origin_key(), days
        )

    def replace(self, rejected_df: DataFrame) -> None:
        """Overwrite the quarantine table with the rejected listings."""
        self.table.replace(_with_retrieved_date(rejected_df))


def read_legacy_listings(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the ``availabilities`` table under ``path``, or return None if it does not exist."""
    return (
        read_table(spark, path, "availabilities")
        if Folder(spark, path).has("availabilities.parquet")
        else None
    )


def read_history(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """Read the history under ``path``, optionally for one day. Includes ``availabilities`` if not yet imported."""
    history = History(spark, path)
    if not history.table.exists():
        df = read_table(spark, path, "availabilities")
    else:
        df = history.read(None if day is None else [day]).select(*HISTORY_COLUMNS)
        legacy_df = None if history.is_imported() else read_legacy_listings(spark, path)
        df = (
            df if legacy_df is None else df.unionByName(_with_retrieved_date(legacy_df))
        )
    return df if day is None else filter_captured_on(df, day)


def _get_max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def _get_max_id_and_clustering(listings: DataFrame) -> tuple[int, bool]:
    """Return the maximum id, and whether a write without a shuffle would use most cores and yield few files per day."""
    df = listings.select(
        "id", F.spark_partition_id().alias("task"), capture_day().alias("day")
    )
    max_id, num_files, num_tasks, num_days = (
        df.groupBy("task", "day")
        .agg(F.max("id").alias("id"))
        .agg(
            F.max("id"), F.count("*"), F.count_distinct("task"), F.count_distinct("day")
        )
        .first()
    )
    num_cores = listings.sparkSession.sparkContext.defaultParallelism
    return max_id or 0, 2 * num_tasks > num_cores and num_files <= 4 * (
        num_tasks + num_days
    )


def _with_retrieved_date(df: DataFrame) -> DataFrame:
    return df.withColumn("retrieved_date", capture_day())


def _prepare_import(listings: DataFrame) -> DataFrame:
    return _enforce_constraints(_with_retrieved_date(with_origin(listings, IMPORT)))


def _enforce_constraints(df: DataFrame) -> DataFrame:
    """Convert NaN rents to null. Evaluating a row that violates a constraint raises, since Parquet enforces none."""
    violation = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"{name} is null")
            for name in _REQUIRED_COLUMNS
        ),
        *(
            F.when(F.length(name) > max_length, f"{name} is too long")
            for name, max_length in MAX_LENGTHS.items()
        ),
    )
    error = F.raise_error(
        F.concat(F.lit("The history refuses a row whose "), violation)
    )
    return df.withColumn(
        "rent", F.when(violation.isNull(), known_rent()).otherwise(error)
    )
