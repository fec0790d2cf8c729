"""Test that every query with a SQL equivalent matches its reference SQL on tables with edge-case rows."""

import pytest

from rentledger.analytics import sql as analytics_sql
from rentledger.cleaning import sql as cleaning_sql
from rentledger.cli import get_jobs
from rentledger.plans import sql as plans_sql
from rentledger.streaming import sql as streaming_sql
from tests.helpers import assert_matches_sql, assert_same_rows

STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in get_jobs()
    for module in (analytics_sql, cleaning_sql, plans_sql, streaming_sql)
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, odd_tables, name):
    assert_matches_sql(
        get_jobs()[name](spark, odd_tables), odd_tables, STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 2.001)],
        [(1, 2)],
        [(1, None)],
        [(1, float("nan"))],
        [(1, 2.0), (1, 2.0)],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
