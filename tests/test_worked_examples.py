"""Test cleaning rules, listing lifecycles and reports against hand-computed results. All inputs are synthetic."""

from datetime import date

import pytest

from rentledger.cli import get_jobs
from tests.helpers import assert_same_rows, append_source_file, make_listing

TODAY = date(2025, 3, 5)
LEASE_DAY = date(2025, 4, 1)
OWN_DAY = date(2025, 3, 9)


JAN_31 = date(2025, 1, 31)
FEB_24 = date(2025, 2, 24)
FEB_26 = date(2025, 2, 26)
FEB_28 = date(2025, 2, 28)

# Rent by collection date and unit for a single building. Each unit is 1,000 square feet.
RENTS = {
    JAN_31: {"a": 1000.0, "b": 2000.0},
    FEB_24: {"a": 1000.0, "c": 3000.0},
    FEB_26: {"a": 1100.0, "c": 3000.0},
    FEB_28: {"a": 900.0, "b": 2000.0, "d": None},
}

EXPECTED_METRICS = {
    "listing_frequency": (
        "units collected_days mean_listed_days median_listed_days frequency",
        [(4, 4, 2.25, 2.0, 0.5625)],
    ),
    "listing_churn": (
        "day previous_day units new_units gone_units",
        [
            (JAN_31, None, 2, 2, 0),
            (FEB_24, JAN_31, 2, 1, 1),
            (FEB_26, FEB_24, 2, 0, 0),
            (FEB_28, FEB_26, 3, 2, 1),
        ],
    ),
    "listing_spells": (
        "unit spell_no first_day days_on_market first_rent last_rent ended",
        [
            ("a", 1, JAN_31, 29, 1000.0, 900.0, False),
            ("b", 1, JAN_31, 1, 2000.0, 2000.0, True),
            ("b", 2, FEB_28, 1, 2000.0, 2000.0, False),
            ("c", 1, FEB_24, 3, 3000.0, 3000.0, True),
            ("d", 1, FEB_28, 1, None, None, False),
        ],
    ),
    "time_on_market_curve": ("days at_risk ended still_listed", [(3, 1, 1, 0.0)]),
    "rent_changes": (
        "unit day previous_rent change",
        [("a", FEB_26, 1000.0, 100.0), ("a", FEB_28, 1100.0, -200.0)],
    ),
    "listing_versions": (
        "unit valid_from valid_to days_seen",
        [
            ("a", JAN_31, FEB_26, 2),
            ("a", FEB_26, FEB_28, 1),
            ("a", FEB_28, None, 1),
            ("b", JAN_31, None, 2),
            ("c", FEB_24, None, 2),
            ("d", FEB_28, None, 1),
        ],
    ),
    "current_listings": (
        "unit rent age_days",
        [("a", 900.0, 0), ("b", 2000.0, 0), ("d", None, 0)],
    ),
    "report_daily": (
        "previous_day units new_units gone_units price_cuts median_rent",
        [(FEB_26, 3, 2, 1, 1, 1450.0)],
    ),
    "report_weekly": (
        "week_start listings units days median_rent previous_median",
        2
        * [(date(2025, 1, 27), 2, 2, 1, 1500.0, None), (FEB_24, 7, 4, 3, 1550.0, None)],
    ),
    "report_monthly": (
        "month_start listings units mean_rent median_rent previous_median",
        2
        * [
            (date(2025, 1, 1), 2, 2, 1500.0, 1500.0, None),
            (date(2025, 2, 1), 7, 4, 11000 / 6, 1550.0, 1500.0),
        ],
    ),
    "analyze_history": (
        "metric value",
        [("units", 3.0), ("mean_rent_today", 1450.0)]
        + 2 * [("units_today", 3.0), ("units_soon", 3.0), ("mean_rent_per_sqft", 1.75)]
        + 3 * [("units", 2.0), ("mean_rent", 1750.0), ("median_rent", 1550.0)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_METRICS)
def test_single_building_metrics_match_expected(spark, inputs, name):
    observations = enumerate(
        (day, unit, rent)
        for day, rents in RENTS.items()
        for unit, rent in rents.items()
    )
    rows = [
        make_listing(listing_id, day, unit=unit, rent=rent, sqft=1000.0)
        for listing_id, (day, unit, rent) in observations
    ]
    append_source_file(inputs, "availabilities", rows)
    columns, expected = EXPECTED_METRICS[name]
    assert_same_rows(get_jobs()[name](spark, inputs).select(columns.split()), expected)
