"""Predefined analytics queries over the listing history in the source table directory ``sf_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.analytics import availability, lifecycle, offers, rents, snapshots
from rentledger.analytics.reconcile import reconcile_feed_rents
from rentledger.defaults import AS_OF, TREND_ORIGIN
from rentledger.sources.history import read_history
from rentledger.sources.inputs import LISTING_COLUMNS, read_catalog, read_table


def profile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's data type and its counts of populated and missing values."""
    return snapshots.profile_columns(
        read_history(spark, sf_dir).select("id", *LISTING_COLUMNS)
    )


def dedupe_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per unit and day, with the original row count in ``copies``."""
    listings = snapshots.with_capture_day(read_history(spark, sf_dir))
    daily = snapshots.deduplicate_history_scan(
        listings, *LISTING_COLUMNS, copies=F.count("*")
    )
    return daily.select("id", *LISTING_COLUMNS, "day", "copies")


def fill_missing_rents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill rents left missing by a failed lease lookup with the unit's last known rent."""
    return snapshots.forward_fill_rents(read_history(spark, sf_dir))


def snapshot_today(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return all listings captured on ``as_of``."""
    return snapshots.get_snapshot(read_history(spark, sf_dir, as_of), as_of).select(
        "id", *LISTING_COLUMNS
    )


def available_soon(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return listings captured on ``as_of`` that are available for move-in within five days."""
    available = snapshots.filter_available_soon(
        read_history(spark, sf_dir, as_of), as_of
    )
    return available.select("id", *LISTING_COLUMNS, "days_until")


def current_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current listings for display on a website, with the days since each building's last capture."""
    history = read_history(spark, sf_dir)
    age = F.datediff(snapshots.last_day(snapshots.with_capture_day(history)), "day")
    return snapshots.get_current_units(history, *LISTING_COLUMNS).select(
        "id", *LISTING_COLUMNS, age.alias("age_days")
    )


def daily_available(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listings per capture day."""
    return availability.count_by(
        snapshots.with_capture_day(read_history(spark, sf_dir)), "day"
    )


def available_today_by_apartment(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count listings per building on ``as_of``."""
    return availability.count_by(snapshot_today(spark, sf_dir, as_of), "apartment")


def available_by_apartment_beds(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count listings per building and bedroom count on ``as_of``."""
    return availability.count_by(
        snapshot_today(spark, sf_dir, as_of), "apartment", "beds"
    )


def available_soon_by_apartment(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count listings available for move-in within five days, per building."""
    return availability.count_by(available_soon(spark, sf_dir, as_of), "apartment")


def available_soon_by_beds(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count listings available for move-in within five days, per bedroom count."""
    return availability.count_by(available_soon(spark, sf_dir, as_of), "beds")


def availability_matrix(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot listing counts on ``as_of`` into a matrix of buildings by bedroom count."""
    return availability.pivot_listings_by_beds(snapshot_today(spark, sf_dir, as_of))


def daily_available_by_apartment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count available units per building and day."""
    return availability.count_daily_supply_by_building(read_history(spark, sf_dir))


def daily_available_by_beds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return available unit counts and market share per bedroom count and day."""
    return availability.count_daily_supply_by_beds(read_history(spark, sf_dir))


def capture_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges where a building has no rows, so failed captures are not mistaken for market changes."""
    return availability.find_collection_gaps(read_history(spark, sf_dir))


def listing_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how long each building's units stay listed, as a proxy for demand."""
    return lifecycle.frequency(read_history(spark, sf_dir))


def listing_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the units added and removed in each building between consecutive capture days."""
    return lifecycle.compute_churn(read_history(spark, sf_dir))


def listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit's continuous periods on the market, with their duration and first and last rents."""
    return lifecycle.compute_listing_spells(read_history(spark, sf_dir)).drop(
        "beds", "start_seen"
    )


def time_on_market_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the share of units still listed by days on market, accounting for right-censored spells."""
    return lifecycle.compute_survival_curve(read_history(spark, sf_dir))


def rent_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rent changes between each unit's consecutive snapshots."""
    return lifecycle.find_price_changes(read_history(spark, sf_dir))


def mean_rent_apartment_beds(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute mean rent per building and bedroom count on ``as_of``."""
    return rents.mean_rent(snapshot_today(spark, sf_dir, as_of), ["apartment", "beds"])


def mean_rent_selected_beds(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute mean rent per building on ``as_of`` for each common bedroom count, from studios to two bedrooms."""
    return mean_rent_apartment_beds(spark, sf_dir, as_of).where(
        F.col("beds").isin(*rents.COMMON_BEDS)
    )


def rent_stats_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean and median rent over the entire history."""
    return rents.compute_rent_stats_by_level(
        read_history(spark, sf_dir), {"all": ()}
    ).drop("level")


def rent_stats_by_apartment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean and median rent per building."""
    return rents.compute_rent_stats(read_history(spark, sf_dir), ["apartment"])


def rent_stats_by_beds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean and median rent per bedroom count."""
    return rents.compute_rent_stats(read_history(spark, sf_dir), ["beds"])


def rent_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean and median rent overall, by building, by bedroom count and by both, in one table."""
    return rents.compute_rent_stats_by_level(read_history(spark, sf_dir))


def rent_trend_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily mean and median rent overall, by bedroom count and by building."""
    return rents.compute_daily_trend(read_history(spark, sf_dir))


def approx_rent_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate rent quantiles overall, by bedroom count and by building."""
    return rents.compute_approx_quantiles(read_history(spark, sf_dir))


def rent_slope(
    spark: SparkSession, sf_dir: str, origin: date = TREND_ORIGIN
) -> DataFrame:
    """Fit a linear rent trend per building and bedroom count."""
    return rents.fit_trend_lines(read_history(spark, sf_dir), origin)


def rent_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rents that are outliers for their building and are likely capture errors."""
    return rents.find_outliers(read_history(spark, sf_dir))


def rent_per_sqft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each listing's rent per square foot with the market for the same day and bedroom count."""
    return rents.compare_rents_to_market(read_history(spark, sf_dir))


def psf_by_apartment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean rent per square foot for each building."""
    return rents.mean_rent_per_sqft(read_history(spark, sf_dir), ["apartment"])


def psf_by_beds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean rent per square foot for each bedroom count."""
    return rents.mean_rent_per_sqft(read_history(spark, sf_dir), ["beds"])


def psf_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank buildings by ascending rent per square foot within each bedroom count."""
    return rents.rank_by_rent_per_sqft(read_history(spark, sf_dir))


def best_value_listings(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten soon-available units with the lowest rent per square foot for each bedroom count."""
    return offers.find_best_value_offers(read_history(spark, sf_dir, as_of), as_of)


def comparable_units(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the five most similar units in other buildings for each offer."""
    return offers.find_comparables(read_history(spark, sf_dir, as_of), as_of)


def reconcile_feed_with_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the aggregator feed's units and rents with the building websites, on days both were captured."""
    feed_units = read_table(spark, sf_dir, "feed_units")
    return reconcile_feed_rents(
        feed_units, read_catalog(spark, sf_dir), read_history(spark, sf_dir)
    )
