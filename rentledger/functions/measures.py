"""Column expressions and filters shared by all listing metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_KEYS = ("apartment", "unit")
"""Composite key of a unit: its building and unit name, both matched exactly."""

SOON_DAYS = 5
"""Maximum number of days until move-in for a unit to count as available soon."""


def capture_day() -> Column:
    """Return the capture date. ``retrieved`` has no time zone, so the session time zone has no effect."""
    return F.col("retrieved").cast("date")


def filter_captured_between(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter to an inclusive range of capture dates, with partition pruning on stored history."""
    column, dtype = (
        ("retrieved_date", "date")
        if "retrieved_date" in df.columns
        else ("retrieved", "timestamp_ntz")
    )
    if first:
        df = df.where(F.col(column) >= F.lit(str(first)).cast(dtype))
    if last:
        df = df.where(F.col(column) < F.lit(str(last + timedelta(days=1))).cast(dtype))
    return df


def filter_captured_on(df: DataFrame, *days: date) -> DataFrame:
    """Filter to the given capture dates. Stored history is partition-pruned; other scans get a range predicate."""
    if not days:
        return df.where(F.lit(False))
    capture_date = (
        F.col("retrieved_date") if "retrieved_date" in df.columns else capture_day()
    )
    return filter_captured_between(df, min(days), max(days)).where(
        capture_date.isin(*days)
    )


def known_rent() -> Column:
    """Return the rent with NaN replaced by null so that aggregates skip it."""
    return F.when(~F.isnan("rent"), F.col("rent"))


def has_positive_rent() -> Column:
    """Check whether rent is positive. Spark orders NaN above all numbers, so ``rent > 0`` alone would include it."""
    return (F.col("rent") > 0) & ~F.isnan("rent")


def is_offer() -> Column:
    """Check whether rent and size are both positive, so the row can be priced per square foot."""
    return has_positive_rent() & (F.col("sqft") > 0)


def rent_per_sqft() -> Column:
    """Return rent per square foot, or null if the rent is missing or the size is 0."""
    return F.try_divide(known_rent(), "sqft")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, treating null as 0."""
    return F.greatest(F.least(F.zeroifnull(value), F.lit(high)), F.lit(low))


def available_within(as_of_date: Column, days: int = SOON_DAYS) -> Column:
    """Check whether the move-in date is at most ``days`` after ``as_of_date``, including past dates."""
    return F.col("available_date") <= F.date_add(as_of_date, days)
