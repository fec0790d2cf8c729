"""Short-term forecasting of many daily time series in parallel.

A forecast starts from the series' last value and optionally adds a damped trend or partial reversion to the recent
mean. These candidates are backtested on each series, and the one with the lowest error is selected. The computation
uses window functions over one row per day, with a single shuffle by series key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.analytics.rents import compute_rent_stats
from rentledger.analytics.snapshots import with_capture_day
from rentledger.sources.workspace import materialize

HORIZON_DAYS = 14
MIN_OBSERVATIONS = 28

_RECENT_OBSERVATIONS = 28
_DAILY_DECAY = 0.9
_BACKTEST_LEADS = (1, 4, 7, 10, 14)

# Candidate (trend, mean reversion) weights. The first is the naive baseline, which repeats the last value.
_CANDIDATE_PARAMS = ((0.0, 0.0), (0.5, 0.0), (1.0, 0.0), (0.0, 0.5), (0.0, 1.0))


def _project_value(
    trend_weight: Column | float, reversion_weight: Column | float, target_x: Column
) -> Column:
    """Forecast the value on day ``target_x``, using the row's day ``x`` as the forecast origin."""
    cumulative_decay = 1 - F.pow(F.lit(_DAILY_DECAY), target_x - F.col("x"))
    trend = F.col("slope") * cumulative_decay / (1 - _DAILY_DECAY)
    mean_reversion = (F.col("recent_mean") - F.col("actual")) * cumulative_decay
    return F.col("actual") + trend * trend_weight + mean_reversion * reversion_weight


def forecast_series(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    margin: float = 0.05,
) -> DataFrame:
    """Forecast ``actual`` per ``day`` for each series with enough observations, using data up to the cutoff.

    Returns one row per forecast day with the ``forecast``, the last value as a ``baseline``, and the observed value.
    Small backtest gains are mostly noise, so a candidate must beat the baseline by ``margin`` to be selected.
    """
    series = materialize(series)
    series_window = Window.partitionBy(*keys).orderBy("x")
    rolling_window = series_window.rowsBetween(1 - _RECENT_OBSERVATIONS, 0)
    training = (
        series.where(F.col("day") <= cutoff)
        .withColumn("x", F.datediff("day", F.lit(cutoff)))
        .select(
            "*",
            F.zeroifnull(F.regr_slope("actual", "x").over(rolling_window)).alias(
                "slope"
            ),
            F.avg("actual").over(rolling_window).alias("recent_mean"),
            F.array(
                *(
                    F.lead(F.struct("x", "actual"), lead).over(series_window)
                    for lead in _BACKTEST_LEADS
                )
            ).alias("later"),
        )
    )

    def backtest(trend_weight: float, reversion_weight: float) -> Column:
        targets = (F.col("later")[index] for index in range(len(_BACKTEST_LEADS)))
        residuals = (
            _project_value(trend_weight, reversion_weight, target["x"])
            - target["actual"]
            for target in targets
        )
        error = F.sum(sum(F.zeroifnull(F.abs(residual)) for residual in residuals))
        return F.struct(
            (error * (1 + margin if trend_weight or reversion_weight else 1)).alias(
                "error"
            ),
            F.lit(trend_weight).alias("trend_share"),
            F.lit(reversion_weight).alias("mean_share"),
        )

    fitted = (
        training.groupBy(*keys)
        .agg(
            F.count("*").alias("observations"),
            F.max(F.struct("x", "actual", "slope", "recent_mean")).alias("last"),
            F.least(*(backtest(*params) for params in _CANDIDATE_PARAMS)).alias("best"),
        )
        .where(F.col("observations") >= MIN_OBSERVATIONS)
        .select(
            *keys,
            "last.*",
            "best.*",
            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead"),
        )
    )
    projected = _project_value(F.col("trend_share"), F.col("mean_share"), F.col("lead"))
    forecasts = fitted.select(
        *keys,
        F.date_add(F.lit(cutoff), "lead").alias("day"),
        F.col("actual").alias("baseline"),
        F.greatest(projected, F.lit(0.0)).alias("forecast"),
    )
    actuals = series.where(F.col("day") > cutoff)
    return forecasts.join(actuals, [*keys, "day"], "left").select(
        *keys, "day", "actual", "baseline", "forecast"
    )


def median_rent_forecast(history: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the daily median rent by bedroom count, two weeks ahead."""
    medians = compute_rent_stats(with_capture_day(history), ["beds", "day"]).select(
        "beds", "day", F.col("median_rent").alias("actual")
    )
    return forecast_series(medians.where(F.isnotnull("actual")), ["beds"], cutoff)


def availability_forecast(history: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each building's distinct listed unit count, two weeks ahead. Days without rows are missing, not zero."""
    unit_counts = (
        with_capture_day(history)
        .groupBy("apartment", "day")
        .agg(F.count_distinct("unit").alias("actual"))
    )
    # Use a wider margin because most counts are small and rarely change, which makes their backtests noisy.
    return forecast_series(unit_counts, ["apartment"], cutoff, margin=0.15)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecast and the baseline over the days with an observed value."""
    return forecasts.agg(
        F.count("actual").alias("outcomes"),
        F.avg("actual").alias("mean_actual"),
        *(
            F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        ),
    )
