"""Tests that importing historical listings shuffles only when that avoids writing many small files."""

import pytest
from pyspark.sql import functions as F

from rentledger.sources.history import History
from tests.helpers import make_listing
from tests.scaling.plans import saved_plans


@pytest.mark.parametrize(("day", "shuffled"), [("id div 40", False), ("id % 40", True)])
def test_shuffles_only_when_days_are_spread_across_partitions(
    spark, output, day, shuffled
):
    columns = {
        name: F.lit(value) for name, value in make_listing(0).items() if name != "id"
    }
    columns["retrieved"] = F.expr(
        f"timestampadd(DAY, {day}, TIMESTAMP_NTZ '2025-01-01 08:00')"
    )
    history = History(spark, output)
    with saved_plans() as writes:
        history.start_from(spark.range(1600, numPartitions=8).withColumns(columns))
    assert ["Exchange" in plan for _, plan in writes] == [shuffled]
    assert len(history.read().inputFiles()) == 40
    assert sorted(row.id for row in history.read().collect()) == list(range(1600))
