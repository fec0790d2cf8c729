"""Default dates for the predefined queries.

No job reads the wall clock, so reruns for a past date are reproducible. Every function that
depends on a date takes it as an argument.
"""

from datetime import date

AS_OF = date(2025, 2, 28)
"""As-of date for current-day metrics."""

COLLECTED_AS_OF = date(2025, 3, 11)
"""As-of date for metrics computed after the captured pages have been ingested."""

TREND_ORIGIN = date(2024, 11, 1)
"""Time origin (day zero) for rent trend regressions."""

FORECAST_CUTOFF = date(2025, 2, 14)
"""Inclusive end of the training period for forecasts."""

PRICING_CUTOFF = date(2025, 2, 1)
"""Exclusive end of the training period for the fair-rent model."""
