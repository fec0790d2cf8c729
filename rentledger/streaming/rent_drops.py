"""Rent drop alerts, corrected in event-time order when late data arrives.

A late row changes the predecessor of the row after it, so all priced rows must be retained. That is too much
data for a state store. They are stored in a table partitioned by week, each with a pointer to its predecessor,
and a second table holds each unit's latest row. A batch then reads only from its earliest date onwards: a new
row's stored predecessor is either its unit's latest row or is referenced by a later row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentledger.analytics.snapshots import LOAD_ORDER
from rentledger.functions.measures import UNIT_KEYS, capture_day, has_positive_rent
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.operators.ordered import OrderedGroups
from rentledger.sources.history import get_capture_dates
from rentledger.sources.stored import StoredTable
from rentledger.sources.workspace import materialize
from rentledger.streaming.runner import start

DROP_PERCENT = 2

_OBSERVATION_COLUMNS = (*UNIT_KEYS, *LOAD_ORDER, "rent")
_OBSERVATION_SCHEMA = (
    "id bigint, apartment string, unit string, retrieved timestamp_ntz, rent double"
)


class RentDrops:
    """Rent drop alerts and the tables needed to correct them, stored under ``<output>/rent_drops``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        def make_table(name: str, extra_columns: str = "", **options) -> StoredTable:
            return StoredTable(
                spark,
                f"{output}/rent_drops/{name}",
                _OBSERVATION_SCHEMA + extra_columns,
                **options,
            )

        previous_ddl = (
            "previous struct<retrieved: timestamp_ntz, id: bigint, rent: double>"
        )
        self.alerts = make_table(
            "alerts",
            ", previous_id bigint, previous_rent double, week date",
            partition="week",
        )
        self.sightings = make_table(
            "sightings", f", {previous_ddl}, week date", partition="week"
        )
        self.newest = make_table(
            "newest", resolve=lambda df: latest_per_key(df, UNIT_KEYS, LOAD_ORDER)
        )

    def read(self) -> DataFrame:
        """Return one row per observation whose rent dropped at least ``DROP_PERCENT`` percent from the previous one."""
        return self.alerts.read().drop("week")

    def add(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply a micro-batch of priced rows. All three table writes are idempotent."""
        if batch_df.isEmpty():
            return
        linked_df = _with_previous_observation(self._with_neighbours(batch_df))
        changed_df = linked_df.where(F.col("is_new") | F.col("previous.is_new"))
        changed_df = changed_df.withColumn(
            "previous", F.col("previous").dropFields("is_new")
        )
        self.sightings.append(changed_df, batch_label, clustered=True)
        self._correct_alerts(changed_df)
        self.newest.append(
            linked_df.where(F.col("is_new") & F.col("ends_week")).select(
                *_OBSERVATION_COLUMNS
            ),
            batch_label,
        )

    def _with_neighbours(self, batch_df: DataFrame) -> DataFrame:
        """Union the batch with the stored rows that may directly precede or follow one of its rows."""
        new_df = batch_df.withColumn("is_new", F.lit(True))
        if not self.sightings.exists():
            return new_df
        min_date = F.lit(min(get_capture_dates(batch_df)))
        recent_df = self.sightings.read().where(
            (F.col("week") >= F.trunc(min_date, "week")) & (capture_day() >= min_date)
        )
        stored_df = (
            recent_df.select(*_OBSERVATION_COLUMNS)
            .unionByName(
                recent_df.where(F.isnotnull("previous")).select(
                    *UNIT_KEYS, "previous.*"
                )
            )
            .unionByName(self.newest.read().select(*_OBSERVATION_COLUMNS))
        )
        matched_df = salted_join(
            stored_df,
            batch_df.select(*UNIT_KEYS).distinct(),
            UNIT_KEYS,
            ["id"],
            "semi",
            salts=1,
        )
        combined_df = new_df.unionByName(matched_df.withColumn("is_new", F.lit(False)))
        return combined_df.groupBy(*_OBSERVATION_COLUMNS).agg(
            F.bool_or("is_new").alias("is_new")
        )

    def _correct_alerts(self, changed_df: DataFrame) -> None:
        """Delete and recompute the alerts for rows with a new predecessor."""
        affected_weeks = self.alerts.partitions_of(changed_df)
        unaffected_alerts = self.alerts.read(affected_weeks).join(
            changed_df, "id", "anti"
        )
        new_alerts = changed_df.where(
            100 * F.col("rent") <= (100 - DROP_PERCENT) * F.col("previous.rent")
        ).select(
            *_OBSERVATION_COLUMNS,
            "week",
            F.col("previous.id").alias("previous_id"),
            F.col("previous.rent").alias("previous_rent"),
        )
        self.alerts.replace_partitions(
            unaffected_alerts.unionByName(new_alerts), covering=affected_weeks
        )


def _with_previous_observation(df: DataFrame) -> DataFrame:
    """Cluster by ``week``, adding ``previous`` (the unit's prior row) and ``ends_week`` (flags its last row that week).

    A single shuffle links rows within each week. Only one row per unit and week is then ordered across weeks.
    """
    observation = F.struct(*LOAD_ORDER, "rent", "is_new")
    week_window = Window.partitionBy("week", *UNIT_KEYS).orderBy(*LOAD_ORDER)
    running_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_in_week = F.lead("is_new").over(week_window).isNull()
    window_columns = {
        "previous": F.lag("own").over(week_window),
        "ends_week": is_last_in_week,
        "first": F.when(is_last_in_week, F.first("own").over(running_window)),
    }
    df = df.withColumn("week", F.trunc(capture_day(), "week")).repartitionByRange(
        "week", *UNIT_KEYS
    )
    df = materialize(
        df.withColumn("own", observation).withColumns(window_columns).drop("own")
    )

    is_only_in_week = F.isnull("previous").alias("ends_week")
    weekly_df = df.where("ends_week").select(
        *UNIT_KEYS, "week", "first", observation.alias("last"), is_only_in_week
    )
    first_in_week_df = (
        OrderedGroups.of(weekly_df, UNIT_KEYS, ["week"])
        .with_previous("earlier", ["last"])
        .rows.select(
            *UNIT_KEYS,
            "week",
            "first.*",
            "ends_week",
            F.col("earlier.last").alias("previous"),
        )
    )
    first_in_week_df = materialize(first_in_week_df.hint("rebalance", F.col("week")))
    return df.where(F.isnotnull("previous")).drop("first").unionByName(first_in_week_df)


def watch_rent_drops(
    history: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``RentDrops`` up to date with a stream of history rows. Rows without a positive rent are ignored."""

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        RentDrops(batch_df.sparkSession, output).add(batch_df, batch_label)

    priced_df = history.where(has_positive_rent()).select(*_OBSERVATION_COLUMNS)
    return start(
        priced_df, apply_batch, f"{output}/checkpoints/rent_drops", trigger_interval
    )
