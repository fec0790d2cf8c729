"""Predict the probability that a listed unit goes off the market within two weeks, as a proxy for demand.

A unit listed on a given day is labelled ``gone`` if its building is captured in the second week after that day but
no longer lists the unit. A logistic regression is trained on all days whose label window ended by the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.analytics.lifecycle import compute_churn
from rentledger.analytics.snapshots import with_capture_day, deduplicate_unit_days
from rentledger.functions.measures import (
    UNIT_KEYS,
    filter_captured_between,
    clamp,
    is_offer,
    rent_per_sqft,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.medians import median_of_measure
from rentledger.operators.spread import repartition_by_input_size
from rentledger.sources.workspace import materialize

SECOND_WEEK = (8, 14)
"""Inclusive label window, in days after the listing day. A unit absent throughout it is labelled ``gone``."""

_RIDGE_PENALTY = 1e-3
# Smooth the turnover rate with a prior of 3 departures per 90 unit-days to stabilise it for small buildings.
_PRIOR_DEPARTURES, _PRIOR_UNIT_DAYS = 3, 90
_SCORE_DECIMALS = 5


def _count_days(days_col: str, start_offset: int, end_offset: int) -> Column:
    return F.size(
        F.filter(
            days_col,
            lambda other_day: F.datediff(other_day, "day").between(
                start_offset, end_offset
            ),
        )
    )


def _build_features() -> Column:
    """Build the feature array for a unit-day. Values are clamped so that a capture error cannot dominate the fit."""
    days_until_available = clamp(F.datediff("available_date", "day"), -30, 60)
    premium = clamp(
        F.log(F.when(is_offer(), rent_per_sqft() / F.col("usual_price"))), -0.3, 0.3
    )
    sqft = clamp(F.col("sqft"), 300, 5000)
    beds = clamp(F.col("beds"), 0, 6)
    return F.array(
        days_until_available,
        F.log1p("days_listed"),
        F.log("turnover"),
        premium,
        F.log(sqft),
        beds,
    )


def _build_daily_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest row per unit and day, with ``days_listed`` in the prior 60 days and a ``relisted`` flag."""

    def count_listed_days(start: int, end: int) -> Column:
        return F.count("*").over(
            Window.partitionBy(*UNIT_KEYS)
            .orderBy(F.unix_date("day"))
            .rangeBetween(start, end)
        )

    listings = repartition_by_input_size(
        with_capture_day(history).dropna(subset=[*UNIT_KEYS, "day"]), *UNIT_KEYS
    )
    snapshots = deduplicate_unit_days(
        listings, "beds", "sqft", "rent", "available_date"
    )
    return snapshots.withColumns(
        {
            "days_listed": count_listed_days(-60, -1),
            "relisted": count_listed_days(*SECOND_WEEK) > 0,
        }
    )


def _build_examples(history: DataFrame, cutoff: date) -> DataFrame:
    """Build ``features`` and the ``gone`` label for each unit on every training day and on the cutoff day."""
    history_to_cutoff = with_capture_day(filter_captured_between(history, last=cutoff))
    is_example_day = (F.col("day") == cutoff) | (
        F.col("day") <= cutoff - timedelta(days=SECOND_WEEK[1])
    )
    capture_days = with_capture_day(history).select("apartment", "day").distinct()
    buildings = capture_days.groupBy("apartment").agg(
        F.collect_set("day").alias("collected_days")
    )

    cumulative_window = Window.partitionBy("apartment").orderBy("day")
    turnover = (F.sum("gone_units").over(cumulative_window) + _PRIOR_DEPARTURES) / (
        F.sum("units").over(cumulative_window) + _PRIOR_UNIT_DAYS
    )
    building_stats = (
        compute_churn(history_to_cutoff)
        .withColumn("turnover", turnover)
        .where(is_example_day)
        .join(buildings, "apartment")
        .select(
            "apartment",
            "day",
            "turnover",
            (_count_days("collected_days", *SECOND_WEEK) > 0).alias("revisited"),
        )
    )
    price_stats = median_of_measure(
        history_to_cutoff.where(is_offer()), ["apartment", "beds"], rent_per_sqft()
    )
    median_prices = price_stats.select(
        "apartment", "beds", F.col("median").alias("usual_price")
    )

    examples = salted_join(
        _build_daily_snapshots(history).where(is_example_day),
        building_stats,
        ["apartment", "day"],
        ["unit"],
        salts=1,
    )
    examples = salted_join(
        examples, median_prices, ["apartment", "beds"], ["unit"], "left"
    )
    label = F.when(F.col("revisited"), ~F.col("relisted"))
    return examples.select(
        *UNIT_KEYS, "day", label.alias("gone"), _build_features().alias("features")
    )


def predict_lease_up(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the lease-up ``probability`` of each unit listed on the cutoff day, with its ``gone`` label if known."""
    examples = materialize(_build_examples(history, cutoff))
    current_units = examples.where(F.col("day") == cutoff)
    training = examples.where((F.col("day") < cutoff) & F.isnotnull("gone"))

    num_labelled, num_positive = training.agg(F.count("*"), F.count_if("gone")).first()
    if num_positive in (0, num_labelled):
        return current_units.select(
            *UNIT_KEYS,
            "gone",
            F.lit((num_positive + 1) / (num_labelled + 2)).alias("probability")
        )
    labelled = training.withColumns(
        {"label": F.col("gone").cast("int"), "features": array_to_vector("features")}
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(labelled)
    # Round the coefficients for reproducibility, as their last digits depend on task completion order.
    intercept, *coefs = (
        round(float(value), 5)
        for value in (model.intercept, *model.coefficients.toArray())
    )
    log_odds = intercept + sum(
        F.col("features")[index] * coef for index, coef in enumerate(coefs)
    )
    return current_units.select(
        *UNIT_KEYS,
        "gone",
        F.round(1 / (1 + F.exp(-log_odds)), _SCORE_DECIMALS).alias("probability")
    )


def ranking_quality(chances: DataFrame) -> DataFrame:
    """Compute the ROC AUC, Brier score, and predicted and observed lease-up rates over units with a known outcome."""
    # Group tied scores; rounding leaves at most 100,001 distinct values to sort.
    score_counts = (
        chances.where(F.isnotnull("gone"))
        .groupBy(F.round("probability", _SCORE_DECIMALS).alias("score"))
        .agg(
            F.count_if("gone").alias("gone"), F.count_if(~F.col("gone")).alias("stayed")
        )
    )
    score = F.col("score")
    positives = F.col("gone")
    negatives = F.col("stayed")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(F.isnotnull(score)).orderBy(score))
        - negatives / 2
    )
    num_units = F.sum(positives + negatives)
    return score_counts.withColumn("outranked", negatives_below).agg(
        num_units.alias("units"),
        F.try_divide(
            F.sum(positives * F.col("outranked")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("roc_auc"),
        (
            F.sum(positives * (1 - score) ** 2 + negatives * score**2) / num_units
        ).alias("brier_score"),
        (F.sum((positives + negatives) * score) / num_units).alias("mean_probability"),
        (F.sum(positives) / num_units).alias("share_gone"),
    )
