"""Serving layer for the listings website: a current listings table and one document per building."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import (
    with_capture_day,
    get_current_units,
    filter_latest_day,
)
from rentledger.functions.measures import UNIT_KEYS, filter_captured_on
from rentledger.operators.latest import latest_per_key
from rentledger.sources.history import History, read_legacy_listings, read_history
from rentledger.sources.inputs import LISTING_COLUMNS, LISTING_SCHEMA
from rentledger.sources.stored import FileFormat, StoredTable, store

_DOCUMENT_FIELDS = ("unit", "beds", "baths", "sqft", "rent", "available_date")
_JSON_LINES = FileFormat(
    "json",
    write_options={"ignoreNullFields": "false"},
    read_options={"mode": "FAILFAST"},
)


class CurrentListings:
    """One row per unit listed on its building's latest capture day, stored in ``<output>/current_listings``.

    Each row stores its deduplication precedence (capture time, staged over history rows, then ID), which makes
    merges order-independent and idempotent. A merge writes only its own deduplicated rows.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = f"{LISTING_SCHEMA}, staged boolean, origin_id bigint"
        self.table = StoredTable(
            spark, f"{output}/current_listings", schema, resolve=self._current
        )

    def read(self) -> DataFrame:
        """Return the current listings."""
        return self.table.read().select(*LISTING_COLUMNS)

    def follow(
        self, history_folder: str, stored_capture_days: DataFrame | None = None
    ) -> None:
        """Sync with the history in ``history_folder``, reading only the days changed since the last sync.

        The table is fully rebuilt on the first sync and whenever one of its rows has been deleted from the history.
        Passing ``stored_capture_days`` (the stored history's building and day pairs, as accepted by
        ``filter_latest_day``) reduces a rebuild from two scans to one.
        """
        spark = self.table.spark
        history = read_history(spark, history_folder)
        history_table = History(spark, history_folder)
        version = history_table.version()
        last_synced_version = self.table.notes().get("history_version")
        if last_synced_version is not None:
            changed_days = history_table.days_changed_since(last_synced_version)
            if not changed_days:
                return
            updates = self._ranked(
                filter_captured_on(history, *changed_days), "id", staged=False
            )
            existing_listings = filter_captured_on(
                self.table.read(), *changed_days
            ).where(~F.col("staged"))
            if existing_listings.join(
                updates, ["origin_id", *UNIT_KEYS, "retrieved"], "anti"
            ).isEmpty():
                self.table.append(updates, history_version=version)
                return
        staged_listings = (
            self.table.read().where("staged").select(*self.table.schema.names)
        )
        capture_days = None
        # Legacy listings awaiting import must also be considered, but the stored capture days do not cover them.
        if stored_capture_days is not None and (
            history_table.is_imported()
            or read_legacy_listings(spark, history_folder) is None
        ):
            capture_days = stored_capture_days.unionByName(
                with_capture_day(staged_listings).select("apartment", "day")
            )
        current_listings = self._current(
            self._ranked(history, "id", staged=False).unionByName(staged_listings),
            capture_days,
        )
        # Open the table without ``resolve`` to avoid deduplicating twice.
        StoredTable(spark, self.table.root.path, self.table.schema).replace(
            current_listings, history_version=version
        )

    def merge(self, listings: DataFrame) -> None:
        """Upsert incoming listings and remove delisted units. ``listings`` must be typed and have a ``row_id``."""
        self.table.append(self._ranked(listings, "row_id", staged=True))

    @staticmethod
    def _ranked(listings: DataFrame, id_column: str, staged: bool) -> DataFrame:
        return listings.select(
            *LISTING_COLUMNS,
            F.lit(staged).alias("staged"),
            F.col(id_column).alias("origin_id"),
        )

    @staticmethod
    def _current(
        listings: DataFrame, capture_days: DataFrame | None = None
    ) -> DataFrame:
        latest_day_listings = filter_latest_day(
            with_capture_day(listings), "origin_id", capture_days
        )
        return latest_per_key(
            latest_day_listings, UNIT_KEYS, ["retrieved", "staged", "origin_id"]
        )


def building_documents(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per catalogued building with an array of its current units, sorted by beds and unit name.

    The array is the document payload. It is limited to one day's distinct units, not the building's full history.
    """
    unit_struct = F.struct("beds", "unit", F.struct(*_DOCUMENT_FIELDS).alias("fields"))
    buildings = (
        get_current_units(history, *_DOCUMENT_FIELDS)
        .groupBy("apartment", "day")
        .agg(
            F.min("rent").alias("min_rent"),
            F.max("rent").alias("max_rent"),
            F.sort_array(F.collect_list(unit_struct))["fields"].alias("units"),
        )
    )
    return (
        catalog.join(buildings, "apartment", "left")
        .withColumn("units", F.coalesce("units", F.array()))
        .select(
            "apartment",
            "site_url",
            "day",
            F.size("units").alias("unit_count"),
            "min_rent",
            "max_rent",
            "units",
        )
    )


def publish_documents(history: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Write the building documents as JSON Lines, overwriting the previous output, and read them back."""
    return store(
        building_documents(history, catalog),
        f"{output}/building_documents",
        _JSON_LINES,
    )
