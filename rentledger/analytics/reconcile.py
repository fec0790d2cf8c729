"""Reconcile the aggregator feed with listings from each building's own website."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import with_capture_day, deduplicate_unit_days
from rentledger.cleaning.normalize import with_feed_buildings
from rentledger.functions.measures import capture_day, filter_captured_on
from rentledger.functions.text import to_number, remove_literals
from rentledger.operators.joins import salted_join
from rentledger.sources.history import get_capture_dates
from rentledger.sources.workspace import materialize

_BUILDING_DAY_KEYS = ("apartment", "day")


def reconcile_feed_rents(
    feed_units: DataFrame, catalog: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each unit's site rent, feed rent and match ``status`` for building-days captured in both sources."""
    feed = materialize(
        with_feed_buildings(
            feed_units.where(F.isnotnull("unit_number")), catalog, "inner"
        )
        .groupBy(
            "apartment", capture_day().alias("day"), F.col("unit_number").alias("unit")
        )
        .agg(
            F.max(to_number(remove_literals("price", "$", ","))).alias("feed_rent"),
            F.lit(True).alias("in_feed"),
        )
    )
    listings_on_feed_days = with_capture_day(
        filter_captured_on(history, *get_capture_dates(feed_units))
    )
    sites = materialize(
        deduplicate_unit_days(listings_on_feed_days, "rent").select(
            *_BUILDING_DAY_KEYS,
            "unit",
            F.col("rent").alias("site_rent"),
            F.lit(True).alias("on_site")
        )
    )
    common_building_days = (
        feed.select(*_BUILDING_DAY_KEYS)
        .distinct()
        .join(sites.select(*_BUILDING_DAY_KEYS).distinct(), list(_BUILDING_DAY_KEYS))
    )
    units = salted_join(
        sites.join(feed, [*_BUILDING_DAY_KEYS, "unit"], "full"),
        common_building_days,
        _BUILDING_DAY_KEYS,
        ["unit"],
        "semi",
    )

    site_rent = F.col("site_rent")
    feed_rent = F.col("feed_rent")
    status = (
        F.when(F.isnull("in_feed"), "site_only")
        .when(F.isnull("on_site"), "feed_only")
        .when(feed_rent == site_rent, "same")
        .when(feed_rent > site_rent, "feed_higher")
        .when(feed_rent < site_rent, "feed_lower")
        .otherwise("unpriced")
    )
    return units.select(
        *_BUILDING_DAY_KEYS, "unit", site_rent, feed_rent, status.alias("status")
    )
