"""A linear rent trend per bedroom count that is robust to outliers such as typos and luxury rents.

The fit minimises the pseudo-Huber loss, the sum of sqrt(residual ** 2 + scale ** 2). Each iteration is a
single aggregation that evaluates a few candidate lines for all bedroom counts at once. The candidates come from
Newton steps of several sizes, which converge in a few iterations, and from the iteratively reweighted least
squares (IRLS) step, which never increases the loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import with_capture_day
from rentledger.operators.joins import salted_join
from rentledger.sources.workspace import materialize

SCALE = 500.0
"""The residual, in dollars, around which the loss transitions from quadratic to linear."""

_TOLERANCE = 1e-2
_MAX_PASSES = 200
_NEWTON_STEP_SIZES = (1.0, 0.25)
_IRLS_STEP_SIZES = (1.0, 8.0, 64.0)


def _step(method: str) -> tuple[Column, Column]:
    """Solve the 2 x 2 system of weighted sums for ``method`` and return the updates to the line's endpoints."""
    diag_start, off_diag, diag_end = (F.col(f"{method}_{power}") for power in range(3))
    rhs_start = F.col("pull_start")
    rhs_end = F.col("pull_end")
    determinant = diag_start * diag_end - off_diag * off_diag
    return (
        F.try_divide(diag_end * rhs_start - off_diag * rhs_end, determinant),
        F.try_divide(diag_start * rhs_end - off_diag * rhs_start, determinant),
    )


def _apply_step(step: tuple[Column, Column], step_size: float) -> Column:
    return F.struct(
        *(
            (F.col(name) + step_size * delta).alias(name)
            for name, delta in zip(("start", "end"), step)
        )
    )


def _select_best_candidates(
    points: DataFrame, fits: DataFrame, scale: float
) -> DataFrame:
    """Return the lowest-loss candidate per bedroom count, with the sums needed for its gradient and Hessian."""
    t = F.datediff("day", "first_day") / F.datediff("last_day", "first_day")
    residual = F.col("rent") - (F.col("start") * (1 - t) + F.col("end") * t)
    point_loss = F.sqrt(residual * residual + scale**2)
    weight = F.col("copies") / point_loss
    weights = {
        "reweighted": weight,
        "newton": weight * scale**2 / (point_loss * point_loss),
    }
    moments = ((1 - t) * (1 - t), (1 - t) * t, t * t)
    scored = (
        salted_join(points, fits, ["beds"], ["day", "rent"])
        .select("*", F.inline(F.array_distinct("trials")))
        .groupBy("beds", "points", "first_day", "last_day", "start", "end")
        .agg(
            F.sum(F.col("copies") * point_loss).alias("loss"),
            F.sum(weight * residual * (1 - t)).alias("pull_start"),
            F.sum(weight * residual * t).alias("pull_end"),
            *(
                F.sum(method_weight * moment).alias(f"{method}_{power}")
                for method, method_weight in weights.items()
                for power, moment in enumerate(moments)
            ),
        )
    )
    return (
        scored.groupBy("beds")
        .agg(F.min_by(F.struct(*scored.columns), "loss").alias("best"))
        .select("best.*")
    )


def fit_robust_trends(history: DataFrame, scale: float = SCALE) -> DataFrame:
    """Return the fitted ``start_rent`` and ``end_rent`` on each bedroom count's first and last day with a rent.

    Both are null if all rents were observed on the same day.
    """
    points = materialize(
        with_capture_day(history)
        .where(F.isnotnull("rent"))
        .groupBy("beds", "day", "rent")
        .agg(F.count("*").alias("copies"))
    )
    mean = F.when(
        F.min("day") < F.max("day"),
        F.sum(F.col("rent") * F.col("copies")) / F.sum("copies"),
    )
    fits = materialize(
        points.groupBy("beds").agg(
            F.sum("copies").alias("points"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.array(F.struct(mean.alias("start"), mean.alias("end"))).alias("trials"),
            F.isnull(mean).alias("settled"),
        )
    )
    newton_step = _step("newton")
    irls_step = _step("reweighted")
    updates = {
        "trials": F.array(
            *(_apply_step(newton_step, step_size) for step_size in _NEWTON_STEP_SIZES),
            *(_apply_step(irls_step, step_size) for step_size in _IRLS_STEP_SIZES),
        ),
        # On convergence, take the full Newton step without checking the loss: the remaining error is about its square.
        "settled": F.coalesce(
            F.abs(newton_step[0]) + F.abs(newton_step[1]) < _TOLERANCE, F.lit(False)
        ),
    }
    for _ in range(_MAX_PASSES):
        unconverged = fits.where(~F.col("settled"))
        if unconverged.isEmpty():
            endpoints = (
                F.get("trials", 0)[name].alias(f"{name}_rent")
                for name in ("start", "end")
            )
            return fits.select("beds", "points", "first_day", "last_day", *endpoints)
        updated_fits = (
            _select_best_candidates(points, unconverged, scale)
            .withColumns(updates)
            .select(*fits.columns)
        )
        fits = materialize(fits.where("settled").unionByName(updated_fits))
    raise ArithmeticError(f"The robust trend did not converge in {_MAX_PASSES} passes.")
