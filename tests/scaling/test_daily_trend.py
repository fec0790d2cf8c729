"""Tests that no task aggregates a whole input split's rents by building and day."""

from rentledger.analytics.queries import rent_trend_daily
from tests.helpers import assert_same_rows, append_source_file, make_listing
from tests.scaling.plans import get_executed_plan


def test_repartitions_before_aggregating_rents_by_building(spark, inputs):
    append_source_file(
        inputs,
        "availabilities",
        [
            make_listing(1),
            make_listing(2, rent=1000.0),
            make_listing(3, apartment=None, rent=900.0),
        ],
    )
    trend_df = rent_trend_daily(spark, inputs)
    scan_stages = [
        part.rpartition("Exchange")[2]
        for part in get_executed_plan(trend_df).split("FileScan")[:-1]
    ]
    operators = [operator for stage in scan_stages for operator in stage.splitlines()]
    assert operators and not any(
        "Aggregate" in operator and "apartment" in operator for operator in operators
    )
    expected = [
        ("all", 3, 1000.0),
        ("beds", 3, 1000.0),
        ("apartment", 2, 1500.0),
        ("apartment", 1, 900.0),
    ]
    assert_same_rows(trend_df.select("level", "priced", "median_rent"), expected)
