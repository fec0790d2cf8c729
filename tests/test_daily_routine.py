"""Tests that jobs sharing a directory never lose or hide data when run daily and in any order."""

import csv

import pytest

from rentledger.cli import get_jobs
from rentledger.plans import queries
from rentledger.plans.collect import LOADED_LAYOUTS, site_report
from rentledger.plans.sql import ANALYZE_HISTORY_SQL
from rentledger.plans.website import CurrentListings
from rentledger.sources.history import History, Quarantine, read_history
from rentledger.sources.inputs import LISTING_COLUMNS
from tests.brute_force import Captures
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    list_current_files,
    append_source_file,
    make_listing,
    read_source_rows,
)
from tests.odd_rows import EDGE_CASE_ROWS


def read_csv_rows(directory):
    for path in list_current_files(directory):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def append_edge_case_rows(input_dir, *tables):
    for table in tables:
        append_source_file(input_dir, table, EDGE_CASE_ROWS[table])


def test_incremental_runs_with_out_of_order_pages_match_single_run(
    spark, odd_tables, inputs, tmp_path
):
    for table in ("property_catalog", "availabilities"):
        append_source_file(inputs, table, read_source_rows(odd_tables, table))
    pages = read_source_rows(odd_tables, "site_pages")
    leases = read_source_rows(odd_tables, "lease_pages")
    site_urls = {
        building["site_url"]
        for building in read_source_rows(odd_tables, "property_catalog")
    }
    start_pages, plan_pages = (
        [page for page in pages if (page["url"] in site_urls) == is_start_page]
        for is_start_page in (True, False)
    )
    for site_pages, lease_pages in (
        (start_pages, leases[::2]),
        (plan_pages, []),
        ([], leases[1::2]),
        ([], []),
    ):
        append_source_file(inputs, "site_pages", site_pages)
        append_source_file(inputs, "lease_pages", lease_pages)
        previous_version = History(spark, inputs).version()
        metrics_df = queries.collect_and_analyze(spark, inputs, inputs)
    assert History(spark, inputs).version() == previous_version

    existing_rows = read_source_rows(odd_tables, "availabilities")
    history_df = read_history(spark, inputs)
    new_rows = [
        dict(zip(("id", *LISTING_COLUMNS), row))
        for row in Captures(odd_tables).history_rows(*LOADED_LAYOUTS)
    ]
    ingested_df = history_df.where(
        history_df.id > max(row["id"] for row in existing_rows)
    )
    assert_same_rows(
        ingested_df.select(*LISTING_COLUMNS),
        [list(row.values())[1:] for row in new_rows],
    )
    assert (
        history_df.select("id").distinct().count()
        == history_df.count()
        == len(existing_rows + new_rows)
    )
    append_source_file(
        str(tmp_path / "grown"), "availabilities", existing_rows + new_rows
    )
    assert_matches_sql(
        metrics_df,
        str(tmp_path / "grown"),
        ANALYZE_HISTORY_SQL.replace("2025-02-28", "2025-03-11"),
    )
    current_df = get_jobs()["current_listings"](spark, inputs).select(*LISTING_COLUMNS)
    assert_same_rows(CurrentListings(spark, inputs).read(), current_df)
    report = site_report(spark, inputs).read().toPandas()
    assert (
        report.loaded.sum()
        == len(list(read_csv_rows(f"{inputs}/listings_csv")))
        == len(new_rows)
    )
    assert report.quarantined.sum() == Quarantine(spark, inputs).read().count()


def test_raw_listing_stream_does_not_modify_shared_history(spark, inputs):
    append_edge_case_rows(inputs, "raw_listings", "lease_quotes")
    append_source_file(
        inputs,
        "availabilities",
        [make_listing(hour, f"2025-03-09 0{hour}:00") for hour in range(3)],
    )
    queries.rebuild_history_table(spark, inputs, inputs)
    assert get_jobs()["stream_ingest_raw_listings"](spark, inputs, inputs).count() > 0
    assert read_history(spark, inputs).count() == 3


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("export_history_csv", "history_csv"),
        ("export_site_day_csv", "site_day_csv"),
        ("export_aggregator_feed", "feed_csv"),
        ("export_plan_modal_sites", "plan_modals_csv"),
        ("publish_building_listings", "building_documents"),
    ],
)
def test_external_reader_sees_no_duplicates_after_rerun(
    spark, odd_tables, output, name, folder
):
    for _ in range(2):
        exported_df = get_jobs()[name](spark, odd_tables, output)
    if folder.endswith("csv"):
        records = list(read_csv_rows(f"{output}/{folder}"))
    else:
        records = [
            line
            for path in list_current_files(f"{output}/{folder}")
            for line in path.read_bytes().splitlines()
        ]
    assert len(records) == exported_df.count() > 0
