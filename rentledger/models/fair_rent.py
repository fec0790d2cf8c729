"""Estimate a unit's fair rent from its building, room counts and size.

The model is log rent = building fixed effect + a linear function of log size, beds and baths. The coefficients are
fitted on within-building variation, so the model needs no per-building features and scales to any number of
buildings. A building's effect is its median residual; unseen buildings fall back to the median effect.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import LOAD_ORDER
from rentledger.functions.measures import (
    UNIT_KEYS,
    filter_captured_between,
    clamp,
    is_offer,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.medians import (
    mean_and_median,
    median_of_measure,
    overall_median,
)
from rentledger.sources.workspace import materialize

_UNIT_ATTRIBUTES = ("beds", "baths", "sqft")
_FEATURES = ("log_sqft", "beds", "baths")
_RIDGE_PENALTY = 1e-4
# Keeps the prediction finite and positive for units with extreme room counts.
_MAX_LOG_RENT = 700


def _with_features(units: DataFrame) -> DataFrame:
    return units.withColumn("log_sqft", F.log("sqft"))


def _fit_unit_value(training: DataFrame) -> Column:
    """Fit the regression and return an expression for the part of log rent explained by size and room counts."""
    columns = ("log_rent", *_FEATURES)
    building_means = training.groupBy("apartment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in columns)
    )
    # Round so that floating-point error in the mean is not fitted as variation when a building's units are identical.
    centred = salted_join(training, building_means, ["apartment"], ["unit"]).select(
        *(
            F.round(F.col(name) - F.col(f"mean_{name}"), 9).alias(name)
            for name in columns
        )
    )
    regression = LinearRegression(
        labelCol="log_rent",
        regParam=_RIDGE_PENALTY,
        solver="normal",
        standardization=False,
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
            centred
        )
    )
    return sum(
        F.col(name) * round(float(coef), 6)
        for name, coef in zip(_FEATURES, model.coefficients.toArray())
    )


def predict_rents(training_listings: DataFrame, units: DataFrame) -> DataFrame:
    """Train on the listings and add ``predicted_rent`` to ``units`` (null if there is no training data).

    Training uses one row per unit with its median rent, which limits the effect of mistyped rents and avoids
    overweighting long-running listings.
    """
    medians = mean_and_median(
        training_listings.where(is_offer()),
        [*UNIT_KEYS, *_UNIT_ATTRIBUTES],
        F.col("rent"),
    )
    training = materialize(
        _with_features(medians).select(
            *UNIT_KEYS, *_FEATURES, F.log("median").alias("log_rent")
        )
    )
    if training.isEmpty():
        return units.withColumn("predicted_rent", F.lit(None).cast("double"))

    unit_effect = _fit_unit_value(training)
    residuals = median_of_measure(
        training, ["apartment"], F.col("log_rent") - unit_effect
    )
    fixed_effects = materialize(
        residuals.select("apartment", F.col("median").alias("building_level"))
    )
    building_effect = F.coalesce(
        "building_level",
        overall_median(fixed_effects, F.col("building_level"))
        .select("median")
        .scalar(),
    )
    return salted_join(
        _with_features(units), fixed_effects, ["apartment"], ["unit"], "left"
    ).select(
        *units.columns,
        F.exp(
            clamp(building_effect + unit_effect, -_MAX_LOG_RENT, _MAX_LOG_RENT)
        ).alias("predicted_rent"),
    )


def price_new_units(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the first asking rent and predicted rent of each unit first seen on or after the cutoff.

    The model is trained only on rows captured before the cutoff.
    """
    first_offer = F.min(F.struct(*LOAD_ORDER, *_UNIT_ATTRIBUTES, "rent"))
    training_listings = filter_captured_between(
        history, last=cutoff - timedelta(days=1)
    )
    new_units = (
        filter_captured_between(history, first=cutoff)
        .where(is_offer())
        .groupBy(*UNIT_KEYS)
        .agg(first_offer.alias("offer"))
        .join(training_listings.select(*UNIT_KEYS).distinct(), list(UNIT_KEYS), "anti")
        .select(*UNIT_KEYS, "offer.*")
        .drop(*LOAD_ORDER)
    )
    return predict_rents(training_listings, new_units)


def pricing_errors(priced: DataFrame) -> DataFrame:
    """Return the mean and median absolute prediction error as a fraction of the asking rent."""
    errors = overall_median(priced, F.abs(F.col("predicted_rent") / F.col("rent") - 1))
    return errors.select("known", "mean", "median").toDF(
        "units", "mean_error", "median_error"
    )
