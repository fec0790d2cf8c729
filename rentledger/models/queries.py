"""Entry points that run each model on the source tables in ``sf_dir``.

Predictive models write their predictions and holdout metrics under ``output``, which defaults to an empty
directory under ``spark.checkpoint.dir``.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.analytics.rents import COMMON_BEDS
from rentledger.analytics.snapshots import get_snapshot
from rentledger.defaults import AS_OF, FORECAST_CUTOFF, PRICING_CUTOFF
from rentledger.models.bootstrap import bootstrap_mean_rent_intervals
from rentledger.models.fair_rent import price_new_units, pricing_errors
from rentledger.models.forecast import (
    availability_forecast,
    forecast_errors,
    median_rent_forecast,
)
from rentledger.models.lease_up import predict_lease_up, ranking_quality
from rentledger.models.rent_index import compute_same_unit_index
from rentledger.models.robust_trend import fit_robust_trends
from rentledger.models.segments import assign_market_segments
from rentledger.models.unconfigured_sites import infer_listings
from rentledger.sources.history import read_history
from rentledger.sources.inputs import read_catalog, read_pages
from rentledger.sources.stored import store
from rentledger.sources.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def _store_with_metrics(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
    name: str,
) -> DataFrame:
    output_dir = f"{resolve_output_folder(predictions.sparkSession, output)}/{name}"
    stored_predictions = store(predictions, f"{output_dir}/predictions")
    metrics = store(evaluate(stored_predictions), f"{output_dir}/accuracy")
    if _log.isEnabledFor(logging.INFO):
        _log.info("Accuracy of %s: %s", name, metrics.first())
    return stored_predictions


def bootstrap_mean_ci(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the mean rent on ``as_of`` per building and common bedroom count, with a 95% bootstrap interval."""
    listings = get_snapshot(read_history(spark, sf_dir, as_of), as_of).where(
        F.col("beds").isin(*COMMON_BEDS)
    )
    return bootstrap_mean_rent_intervals(listings, ["apartment", "beds"])


def same_unit_rent_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a weekly market rent index that controls for the mix of listed units."""
    return compute_same_unit_index(read_history(spark, sf_dir))


def robust_rent_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an outlier-robust market rent trend for each bedroom count."""
    return fit_robust_trends(read_history(spark, sf_dir))


def segment_buildings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster buildings into four market segments by price level, unit size and days on market."""
    return assign_market_segments(read_history(spark, sf_dir))


def extract_unconfigured_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract listings from catalogued sites without layout rules, using a model trained on configured sites."""
    return infer_listings(
        read_catalog(spark, sf_dir), read_pages(spark, sf_dir, "site_pages")
    )


def forecast_median_rent(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Return two-week-ahead forecasts and actuals of the daily median rent per bedroom count."""
    forecasts = median_rent_forecast(read_history(spark, sf_dir), cutoff)
    return _store_with_metrics(
        forecasts, forecast_errors, output, "median_rent_forecast"
    )


def forecast_building_availability(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Return two-week-ahead forecasts and actuals of the available unit count per building."""
    forecasts = availability_forecast(read_history(spark, sf_dir), cutoff)
    return _store_with_metrics(
        forecasts, forecast_errors, output, "availability_forecast"
    )


def fair_rent_model(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    cutoff: date = PRICING_CUTOFF,
) -> DataFrame:
    """Predict the rent of newly listed units from their building, room counts and size."""
    predictions = price_new_units(read_history(spark, sf_dir), cutoff)
    return _store_with_metrics(predictions, pricing_errors, output, "fair_rent")


def lease_up_probability(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Predict the probability that each listed unit goes off the market within two weeks."""
    predictions = predict_lease_up(read_history(spark, sf_dir), cutoff)
    return _store_with_metrics(predictions, ranking_quality, output, "lease_up")
