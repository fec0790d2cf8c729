"""Running aggregates per day and per unit, held in Spark's state store and mirrored in stored tables.

Each micro-batch emits updated totals rather than increments, so the writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentledger.analytics.snapshots import LOAD_ORDER, with_capture_day
from rentledger.functions.measures import UNIT_KEYS, available_within
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.session import overridden
from rentledger.sources.stored import StoredTable
from rentledger.sources.workspace import materialize
from rentledger.streaming.runner import start


def daily_figures(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of daily metrics: listing count, count of listings available soon, and mean rent."""
    schema = "day date, listings bigint, soon_listings bigint, mean_rent double"
    return StoredTable(spark, f"{output}/daily_figures", schema)


def track_daily_figures(
    history: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``daily_figures`` up to date with a stream of history rows. The state is one row per day."""
    metrics_df = (
        with_capture_day(history)
        .groupBy("day")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(available_within(F.col("day"))).alias("soon_listings"),
            F.avg("rent").alias("mean_rent"),
        )
    )

    def apply_batch(batch_df: DataFrame, _batch_label: str) -> None:
        daily_figures(batch_df.sparkSession, output).replace(batch_df)

    # Each shuffle partition commits a state store on every batch, and one row per day needs only a few partitions.
    with overridden(history.sparkSession, {"spark.sql.shuffle.partitions": "4"}):
        return start(
            metrics_df,
            apply_batch,
            f"{output}/checkpoints/daily_figures",
            trigger_interval,
            "complete",
        )


def unit_states(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of per-unit state: first and last seen times, observation count, and latest values."""
    schema = (
        "apartment string, unit string, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint, "
        "id bigint, beds double, rent double, available_date date"
    )

    def get_latest_states(states_df: DataFrame) -> DataFrame:
        return latest_per_key(states_df, UNIT_KEYS, ["sightings"])

    return StoredTable(
        spark, f"{output}/unit_states", schema, resolve=get_latest_states
    )


def with_on_offer(states_df: DataFrame) -> DataFrame:
    """Add an ``on_offer`` flag for units that were listed on their building's latest capture day."""
    last_seen_date = F.col("last_seen").cast("date")
    buildings_df = states_df.groupBy("apartment").agg(
        F.max(last_seen_date).alias("building_day")
    )
    joined_df = salted_join(states_df, buildings_df, ["apartment"], ["unit"])
    return joined_df.select(
        *states_df.columns, (last_seen_date == F.col("building_day")).alias("on_offer")
    )


def track_unit_states(
    history: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``unit_states`` up to date with a stream of history rows. The state is one row per unit."""
    states_df = (
        with_capture_day(history)
        .groupBy(*UNIT_KEYS)
        .agg(
            F.min("retrieved").alias("first_seen"),
            F.count("*").alias("sightings"),
            F.max(F.struct(*LOAD_ORDER, "beds", "rent", "available_date")).alias(
                "latest"
            ),
        )
        .select(*UNIT_KEYS, "first_seen", "sightings", "latest.*")
        .withColumnRenamed("retrieved", "last_seen")
    )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Materialize because the state store commits only if the batch is evaluated, which a replayed write skips.
        unit_states(batch_df.sparkSession, output).append(
            materialize(batch_df), batch_label
        )

    return start(
        states_df,
        apply_batch,
        f"{output}/checkpoints/unit_states",
        trigger_interval,
        "update",
    )
