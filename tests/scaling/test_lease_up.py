"""Tests that training examples carry two aggregates of a unit's other listed days instead of the full array."""

import math
from datetime import date, timedelta

from rentledger.models.lease_up import _build_examples
from rentledger.sources.history import read_history
from tests.helpers import assert_same_rows, append_source_file, make_listing
from tests.scaling.plans import get_executed_plan


def test_listed_days_are_aggregated_before_joins(spark, inputs):
    cutoff = date(2025, 2, 14)
    offsets = {"a": (-61, -60, -1, -1, 0, 7, 15), "b": (0, 8), "c": (0, 14)}
    observations = [
        (unit, cutoff + timedelta(days=offset))
        for unit in offsets
        for offset in offsets[unit]
    ]
    append_source_file(
        inputs,
        "availabilities",
        [make_listing(i, day, unit=unit) for i, (unit, day) in enumerate(observations)],
    )
    examples_df = _build_examples(read_history(spark, inputs), cutoff)
    assert "listed_days" not in get_executed_plan(examples_df)
    current_df = examples_df.where(examples_df.day == cutoff).select(
        "unit", "gone", examples_df.features[1]
    )
    assert_same_rows(
        current_df, [("a", True, math.log(3)), ("b", False, 0.0), ("c", False, 0.0)]
    )
