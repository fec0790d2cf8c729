"""A weekly rent index based on within-unit changes, which controls for the mix of listed units.

The fixed-effects model is log rent = unit effect + week effect, fitted by least squares. Demeaning each unit's
observations eliminates its effect exactly and leaves one normal equation per week. Each task computes partial
sums for its own units; only the aggregated weeks-by-weeks system is collected and solved on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.functions.measures import UNIT_KEYS, capture_day, has_positive_rent
from rentledger.operators.medians import mean_and_median

_TERM_SCHEMA = "week int, other_week int, weight double, target double, units bigint"


def _compute_normal_equation_terms(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield the normal equation terms for each batch of units. ``target`` and ``units`` are stored on the diagonal."""
    for batch in batches:
        weeks_per_unit = batch["week"].map(len).to_numpy()
        unit_idx = np.repeat(np.arange(len(batch)), weeks_per_unit)
        weeks, week_idx = np.unique(
            np.concatenate(batch["week"].to_list()), return_inverse=True
        )
        log_rents = np.concatenate(batch["log_rent"].to_list())
        demeaned = (
            log_rents - (np.bincount(unit_idx, log_rents) / weeks_per_unit)[unit_idx]
        )

        incidence = np.zeros((len(batch), len(weeks)))
        incidence[unit_idx, week_idx] = 1
        units_per_week = np.bincount(week_idx)
        cooccurrence = incidence.T @ (incidence / weeks_per_unit[:, None])
        rows, columns = np.nonzero(cooccurrence)
        yield pd.DataFrame(
            {
                "week": weeks[rows],
                "other_week": weeks[columns],
                "weight": (np.diag(units_per_week) - cooccurrence)[rows, columns],
                "target": np.diag(np.bincount(week_idx, demeaned))[rows, columns],
                "units": np.diag(units_per_week)[rows, columns],
            }
        )


def _solve_week_effects(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve for week effects relative to the first week. Weeks not connected to it through shared units get NaN."""
    connected = np.arange(len(targets)) == 0
    while (frontier := (weights[connected] != 0).any(axis=0) & ~connected).any():
        connected |= frontier
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        weights[np.ix_(free_idx, free_idx)], targets[free_idx]
    )
    return effects


def compute_same_unit_index(history: DataFrame) -> DataFrame:
    """Return the count of priced ``units`` and the ``rent_index`` (base 100) for each week starting on Monday."""
    priced = history.where(has_positive_rent()).withColumn(
        "week", F.unix_date(F.trunc(capture_day(), "week"))
    )
    terms = (
        mean_and_median(priced, [*UNIT_KEYS, "week"], F.col("rent"))
        .groupBy(*UNIT_KEYS)
        .agg(
            F.collect_list(F.struct("week", F.log("median").alias("log_rent"))).alias(
                "observations"
            )
        )
        .select("observations.week", "observations.log_rent")
        .mapInPandas(_compute_normal_equation_terms, _TERM_SCHEMA)
        .groupBy("week", "other_week")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "target", "units")))
        .collect()
    )
    diagonal = sorted(term for term in terms if term.week == term.other_week)
    week_to_idx = {term.week: i for i, term in enumerate(diagonal)}
    weights = np.zeros((len(diagonal), len(diagonal)))
    for term in terms:
        weights[week_to_idx[term.week], week_to_idx[term.other_week]] = term.weight
    effects = _solve_week_effects(weights, np.array([term.target for term in diagonal]))

    effects_table = pa.table(
        {
            "week": list(week_to_idx),
            "units": [term.units for term in diagonal],
            "effect": effects,
        }
    )
    return history.sparkSession.createDataFrame(
        effects_table, "week int, units bigint, effect double"
    ).select(
        F.date_from_unix_date("week").alias("week_start"),
        "units",
        F.when(~F.isnan("effect"), 100 * F.exp("effect")).alias("rent_index"),
    )
