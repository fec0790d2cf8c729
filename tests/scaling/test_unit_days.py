"""Tests that no task sorts a whole input split to deduplicate by unit and day."""

import pytest

from rentledger.analytics.lifecycle import build_scd2_versions
from rentledger.analytics.queries import dedupe_daily, rent_changes
from rentledger.sources.history import read_history
from tests.helpers import append_source_file, make_listing
from tests.scaling.plans import get_executed_plan


def unit_versions(spark, folder):
    return build_scd2_versions(read_history(spark, folder))


@pytest.mark.parametrize("job", [dedupe_daily, rent_changes, unit_versions])
def test_repartitions_before_sorting(spark, inputs, job):
    append_source_file(inputs, "availabilities", [make_listing(1), make_listing(2)])
    scan_stage = get_executed_plan(job(spark, inputs)).rpartition("Exchange")[2]
    assert "REPARTITION_BY_NUM" in scan_stage and "Sort" not in scan_stage
