"""Deterministic k-means whose result is independent of input partitioning.

Spark's built-in k-means samples initial centres by row position. This version samples by a hash of each point's key.
All runs are updated together, so each iteration is one aggregation over the distributed points, and only centres
are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3
# Floating-point sums depend on summation order, so round them for reproducibility.
_DECIMALS = 8


def k_means(points: DataFrame, key: str, k: int, num_runs: int = 8) -> Centres:
    """Return the centres from the best of ``num_runs`` runs. Rows need a unique ``key`` and a ``point`` array.

    Returns fewer than ``k`` centres only if there are fewer than ``k`` distinct points.
    """
    runs, cost = _init_k_means_plus_plus(points, key, k, num_runs), np.inf
    means = F.array(
        *(
            F.round(F.avg(F.get("point", dim)), _DECIMALS)
            for dim in range(len(runs[0][0]))
        )
    )
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            _assign_clusters(points, runs)
            .groupBy("start", "nearest.centre")
            .agg(means, F.sum("nearest.distance"))
        )
        updated_runs, costs = [[] for _ in runs], np.zeros(num_runs)
        for run_idx, _, mean, cluster_cost in sorted(clusters.collect()):
            updated_runs[run_idx].append(mean)
            costs[run_idx] += cluster_cost
        costs = costs.astype(np.float32)
        best = min(
            range(num_runs),
            key=lambda run_idx: (-len(updated_runs[run_idx]), costs[run_idx]),
        )
        if costs[best] >= (1 - _CONVERGENCE_TOLERANCE) * cost and len(
            updated_runs[best]
        ) == len(runs[best]):
            break
        runs, cost = updated_runs, costs[best]
    return runs[best]


def nearest_centre(centres: Centres) -> Column:
    """Return the index of the centre nearest to each row's ``point``."""
    return _find_nearest(_centres_literal([centres])[0])["centre"]


def _init_k_means_plus_plus(
    points: DataFrame, key: str, k: int, num_runs: int
) -> list[Centres]:
    """Sample initial centres with k-means++, weighting points by squared distance to the nearest chosen centre."""
    runs = [[] for _ in range(num_runs)]
    exp_sample = -F.log(
        (F.shiftrightunsigned(F.xxhash64(key, "start", "turn"), 12) + 0.5) / 2**52
    )
    weight = F.coalesce("nearest.distance", F.lit(1.0))
    for centre_idx in range(k):
        candidates = (
            _assign_clusters(points, runs)
            .withColumn("turn", F.lit(centre_idx))
            .where(weight > 0)
        )
        for run_idx, point in (
            candidates.groupBy("start")
            .agg(F.min_by("point", exp_sample / weight))
            .collect()
        ):
            runs[run_idx].append(point)
    return runs


def _assign_clusters(points: DataFrame, runs: list[Centres]) -> DataFrame:
    return points.select(
        "*",
        F.posexplode(F.transform(_centres_literal(runs), _find_nearest)).alias(
            "start", "nearest"
        ),
    )


def _find_nearest(centres: Column) -> Column:
    def score_centre(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("point", centre, lambda x, y: (x - y) * (x - y))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("distance"), index.alias("centre"))

    return F.array_min(F.transform(centres, score_centre))


def _centres_literal(runs: list[Centres]) -> Column:
    return F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
