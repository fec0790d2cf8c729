"""Tests that the website gets each building's latest day from the market counts. All rows are synthetic."""

from datetime import date

import pytest

from rentledger.analytics import snapshots
from rentledger.plans import queries
from rentledger.plans.website import CurrentListings
from rentledger.session import overridden
from rentledger.sources.inputs import read_table
from rentledger.sources.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    append_source_file,
    make_listing,
    make_staged_row,
)
from tests.scaling.plans import get_executed_plan, saved_plans


def get_building_days(history):
    return snapshots.with_capture_day(history.read()).select("apartment", "day")


def test_website_refresh_scans_once_and_filters_stale_rows_before_shuffle(
    spark, inputs, output
):
    for table in ("property_catalog", "site_pages", "lease_pages"):
        append_source_file(inputs, table, [])
    rows = [
        make_listing(1, "2025-02-01 08:00", unit="gone"),
        make_listing(2, rent=None),
    ]
    append_source_file(
        inputs,
        "availabilities",
        [*rows, make_listing(3, "2024-12-01 08:00", apartment="Birch")],
    )
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), saved_plans() as writes:
        queries.collect_and_analyze(spark, inputs, output)
    (plan,) = (plan for _, plan in writes if "staged" in plan)
    assert plan.count("FileScan") == 1
    assert (
        "BroadcastHashJoin" in plan.partition("FileScan")[0].rpartition("Exchange")[2]
    )
    current_df = (
        CurrentListings(spark, output).read().select("apartment", "unit", "rent")
    )
    assert_same_rows(current_df, [("Alder", "101", None), ("Birch", "101", 2000.0)])


@pytest.mark.parametrize("groups", [1, 1024])
def test_latest_day_matches_with_and_without_visits_for_any_group_count(
    spark, monkeypatch, groups
):
    monkeypatch.setattr(snapshots, "_BUILDING_GROUPS", groups)
    early, middle, late = (date(2025, 2, day) for day in (1, 2, 3))
    latest_rows = [
        (1, "Alder", late),
        (1, "Alder", late),
        (2, "alder", middle),
        (None, "", early),
    ]
    excluded_rows = [
        (3, "Alder", middle),
        (4, "alder", early),
        (5, None, late),
        (6, "Alder", None),
        (7, "Oak", None),
    ]
    df = spark.createDataFrame(
        latest_rows + excluded_rows, "id bigint, apartment string, day date"
    )
    for visits_df in (None, df.select("apartment", "day")):
        assert_same_rows(
            snapshots.filter_latest_day(df, visits=visits_df).select(*df.columns),
            latest_rows,
        )
    assert snapshots.filter_latest_day(df.limit(0), visits=df.limit(0)).isEmpty()


def test_visits_are_scanned_once(spark, inputs):
    append_source_file(inputs, "availabilities", [make_listing(1)])
    df = snapshots.with_capture_day(read_table(spark, inputs, "availabilities"))
    latest_df = snapshots.filter_latest_day(
        df, visits=materialize(df.select("apartment", "day"))
    )
    assert len(latest_df.collect()) == 1
    assert (
        get_executed_plan(latest_df).partition("Initial Plan")[0].count("ExistingRDD")
        == 1
    )
