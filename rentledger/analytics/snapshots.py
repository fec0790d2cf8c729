"""Views of the listing history: daily snapshots, deduplication by unit and day, current state and completeness."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rentledger.functions.measures import (
    SOON_DAYS,
    UNIT_KEYS,
    available_within,
    capture_day,
    filter_captured_on,
    known_rent,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.operators.ordered import OrderedGroups
from rentledger.operators.spread import repartition_by_input_size

LOAD_ORDER = ("retrieved", "id")
"""Columns that sort a unit's rows chronologically. Deduplication keeps the last row per day in this order."""

_BUILDING_GROUPS = 1 << 16


def with_capture_day(history: DataFrame) -> DataFrame:
    """Add the capture ``day`` column and replace NaN rents with null."""
    return history.withColumns({"day": capture_day(), "rent": known_rent()})


def get_snapshot(history: DataFrame, as_of: date) -> DataFrame:
    """Return all rows captured on ``as_of``."""
    return with_capture_day(filter_captured_on(history, as_of))


def filter_available_soon(
    history: DataFrame, as_of: date, days: int = SOON_DAYS
) -> DataFrame:
    """Return rows captured on ``as_of`` with a move-in date at most ``days`` days later, adding ``days_until``."""
    return (
        get_snapshot(history, as_of)
        .where(available_within(F.lit(as_of), days))
        .withColumn("days_until", F.datediff("available_date", F.lit(as_of)))
    )


def deduplicate_unit_days(
    rows: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return ``columns`` from the latest row per unit and day, dropping reruns and duplicate listings."""
    selected_columns = dict.fromkeys((*UNIT_KEYS, "day", *LOAD_ORDER, *columns))
    return latest_per_key(
        rows.select(*selected_columns), [*UNIT_KEYS, "day"], LOAD_ORDER, **aggregates
    )


def deduplicate_history_scan(
    history: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Apply ``deduplicate_unit_days`` to a full history scan, repartitioning first to keep task size bounded."""
    return deduplicate_unit_days(
        repartition_by_input_size(history, *UNIT_KEYS, "day"), *columns, **aggregates
    )


def last_day(rows: DataFrame) -> Column:
    """Return the latest ``day`` across all rows as a scalar subquery."""
    return rows.agg(F.max("day")).scalar()


def filter_latest_day(
    rows: DataFrame, id_column: str = "id", visits: DataFrame | None = None
) -> DataFrame:
    """Return the rows from each building's latest ``day``, regardless of age.

    Pass ``visits`` to avoid an extra scan of ``rows``. It can be any subset of their (``apartment``, ``day``)
    pairs that includes each building's latest day.
    """
    latest_days = (
        (rows if visits is None else visits)
        .groupBy("apartment")
        .agg(F.max("day").alias("day"))
    )
    if visits is not None:
        rows = _prefilter_latest_day(rows, latest_days)
    return salted_join(rows, latest_days, ["apartment", "day"], [id_column], "semi")


def _prefilter_latest_day(rows: DataFrame, latest_days: DataFrame) -> DataFrame:
    """Drop rows older than the latest day of every building in their hash bucket, without shuffling ``rows``.

    The bucket count is fixed, so the cutoff dates can be broadcast regardless of the number of buildings.
    """
    bucket = F.xxhash64("apartment").bitwiseAND(_BUILDING_GROUPS - 1)
    cutoffs = (
        latest_days.where(F.isnotnull("apartment"))
        .groupBy(bucket.alias("_group"))
        .agg(F.min("day").alias("_from"))
    )
    return rows.join(
        F.broadcast(cutoffs),
        (bucket == F.col("_group")) & (F.col("day") >= F.col("_from")),
        "semi",
    )


def get_current_units(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each unit listed on its building's latest capture day."""
    return deduplicate_unit_days(filter_latest_day(with_capture_day(history)), *columns)


def forward_fill_rents(history: DataFrame) -> DataFrame:
    """Return rows missing a rent, with their unit's last known rent: ``filled_rent``, ``source_id``, ``age_days``."""
    rows = history.select(*UNIT_KEYS, *LOAD_ORDER, known_rent().alias("rent"))
    return (
        OrderedGroups.of(rows, UNIT_KEYS, LOAD_ORDER)
        .with_previous("source", ["rent"], where=F.isnotnull("rent"))
        .rows.where(F.isnull("rent"))
        .select(
            "id",
            *UNIT_KEYS,
            "retrieved",
            F.col("source.rent").alias("filled_rent"),
            F.col("source.id").alias("source_id"),
            F.datediff(capture_day(), F.col("source.retrieved").cast("date")).alias(
                "age_days"
            ),
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's data type and counts of populated and missing (null or NaN) values, in one pass."""

    def build_column_profile(position: int, name: str) -> Column:
        data_type = rows.schema[name].dataType
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if isinstance(data_type, (DoubleType, FloatType))
            else F.isnull(name)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type.simpleString()).alias("data_type"),
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count_if(is_missing)).alias("filled"),
            F.count_if(is_missing).alias("missing"),
        )

    profiles = F.array(
        *(
            build_column_profile(position, name)
            for position, name in enumerate(rows.columns, 1)
        )
    )
    return rows.agg(profiles.alias("columns")).select(F.inline("columns"))
