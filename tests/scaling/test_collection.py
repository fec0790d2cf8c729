"""Tests that collection jobs write one CSV file per building and day without Spark's per-file overhead."""

import pytest

from rentledger.cli import get_jobs
from rentledger.sources.history import History
from tests.helpers import list_current_files
from tests.scaling.plans import saved_plans


@pytest.mark.parametrize("name", ["site_collection_report", "collect_all_sites"])
def test_tasks_write_daily_csv_files_directly(spark, odd_tables, output, name):
    with saved_plans() as writes:
        get_jobs()[name](spark, odd_tables, output)
    assert {file_format for file_format, _ in writes} == {"parquet"}
    building_days_df = (
        History(spark, output).read().select("apartment", "retrieved_date").distinct()
    )
    assert (
        len(list_current_files(f"{output}/listings_csv"))
        == building_days_df.count()
        > 0
    )
