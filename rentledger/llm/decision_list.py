"""Decision lists learned by sequential covering, based on IREP* (Cohen, 1995), for samples that fit in memory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentledger.llm.boosting import split_points

Table = dict[str, np.ndarray]
"""Feature columns keyed by name."""

_MAX_THRESHOLDS = 256
_MIN_COVERAGE = 2


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features):
        """Evaluate the condition on a dict of NumPy columns or a Spark struct."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, features):
        """Evaluate the rule on a dict of NumPy columns or a Spark struct."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. Rows that match no rule are negative."""

    rules: Sequence[Rule]

    @classmethod
    def fit(
        cls, features: Table, labels: np.ndarray, max_rules: int, max_conditions: int
    ) -> Self:
        """Learn rules for the positive rows one at a time, removing the rows that each new rule covers.

        Each rule is grown on two thirds of the remaining rows and pruned on the other third. Training stops at the
        first rule that has a precision of 50% or less, or that is supported by only one row.
        """
        rules, remaining = [], np.ones(len(labels), bool)
        while len(rules) < max_rules and (remaining & labels).any():
            rank_in_class = np.where(
                labels, np.cumsum(remaining & labels), np.cumsum(remaining & ~labels)
            )
            prune_mask = remaining & (rank_in_class % 3 == 0)
            conditions = _grow_rule(
                features, labels, remaining & ~prune_mask, max_conditions
            )
            if not conditions:
                break
            rule = _prune_rule(conditions, features, labels, prune_mask)
            covered = remaining & rule.holds(features)
            if (covered & labels).sum() < max(
                _MIN_COVERAGE, (covered & ~labels).sum() + 1
            ):
                break
            rules.append(rule)
            remaining &= ~covered
        return cls(rules)

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE WHEN`` over a feature struct that returns the first matching rule as text, or null."""
        match = F.when(F.lit(False), "")
        for rule in self.rules:
            match = match.when(rule.holds(features), str(rule))
        return match


def _grow_rule(
    features: Table, labels: np.ndarray, mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until only positive rows are covered."""
    conditions = []
    while len(conditions) < max_conditions and (mask & ~labels).any():
        candidates = [
            candidate
            for name in features
            for candidate in _candidate_conditions(
                name, features[name][mask], labels[mask]
            )
        ]
        score, best = max(
            candidates, key=lambda candidate: candidate[0], default=((0, 0), None)
        )
        if score[0] <= 0:
            break
        conditions.append(best)
        mask = mask & best.holds(features)
    return conditions


def _candidate_conditions(name: str, values: np.ndarray, labels: np.ndarray):
    """Yield a feature's best condition in each direction, with its score. The widest gap breaks ties in gain."""
    thresholds = split_points(values, _MAX_THRESHOLDS)
    sorted_values = np.sort(values)
    if not len(thresholds):
        return
    num_below = np.searchsorted(sorted_values, thresholds)
    positives_below = np.searchsorted(np.sort(values[labels]), thresholds)
    gaps = (sorted_values[num_below] - sorted_values[num_below - 1]) / (
        sorted_values[-1] - sorted_values[0]
    )
    directions = (False, num_below, positives_below), (
        True,
        len(values) - num_below,
        labels.sum() - positives_below,
    )
    for above, num_covered, true_positives in directions:
        gains = true_positives * np.log(
            np.maximum(true_positives, 1) / np.maximum(num_covered, 1) / labels.mean()
        )
        best = np.lexsort((gaps, gains))[-1]
        yield (gains[best], gaps[best]), Condition(name, above, float(thresholds[best]))


def _prune_rule(
    conditions: list[Condition], features: Table, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Keep the shortest prefix of ``conditions`` that maximises smoothed precision on the pruning set."""

    def smoothed_precision(rule: Rule) -> float:
        covered = mask & rule.holds(features)
        return ((covered & labels).sum() + 1) / (covered.sum() + 2)

    return max(
        (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))),
        key=smoothed_precision,
    )
