"""Test the page-processing jobs against a brute-force reference parser."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from rentledger.cli import get_jobs
from rentledger.extraction import queries
from rentledger.extraction.structure import BLOCK_CLASSES
from rentledger.plans.collect import LOADED_LAYOUTS
from rentledger.plans.queries import (
    collect_all_sites,
    export_aggregator_feed,
    site_collection_report,
)
from rentledger.sources.csv_files import daily_files
from rentledger.sources.history import History, Quarantine
from tests.brute_force import Captures
from tests.helpers import assert_same_rows, append_source_file, read_source_rows
from tests.odd_rows import EDGE_CASE_NAMES, EDGE_CASE_ROWS, CAPTURE_TIME


def loaded(*layouts):
    return lambda captures: [row[1:] for row in captures.history_rows(*layouts)]


BRUTE_FORCE = {
    "extract_table_cells": Captures.table_cells,
    "extract_class_blocks": lambda captures: captures.class_blocks(BLOCK_CLASSES),
    "extract_page_links": Captures.links,
    "extract_floor_plan_index": Captures.floor_plans,
    "extract_lease_details": Captures.lease_details,
    "capture_health": Captures.health,
    "detect_header_drift": Captures.header_drift,
    "ingest_price_table_sites": loaded("price_table"),
    "ingest_link_table_sites": loaded("link_table"),
    "ingest_unit_block_sites": loaded("unit_blocks"),
    "ingest_plan_section_sites": loaded("plan_sections"),
    "ingest_plan_index_sites": loaded("plan_index"),
    "ingest_plan_button_sites": loaded("plan_buttons"),
    "ingest_unit_card_sites": loaded("unit_cards"),
    "export_plan_modal_sites": Captures.dialog_rows,
    "export_aggregator_feed": Captures.feed_rows,
}


@pytest.fixture(scope="module")
def captures(odd_tables):
    return Captures(odd_tables)


@pytest.fixture(scope="module")
def collected(spark, odd_tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("collected"))
    return output_dir, collect_all_sites(spark, odd_tables, output_dir).collect()


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(spark, odd_tables, captures, name):
    expected = list(BRUTE_FORCE[name](captures))
    assert expected
    assert_same_rows(get_jobs()[name](spark, odd_tables), expected)


def test_collection_includes_rows_from_all_loaded_layouts(collected, captures):
    assert_same_rows(collected[1], loaded(*LOADED_LAYOUTS)(captures))


def test_shared_page_is_parsed_with_each_building_layout(collected):
    row_counts = Counter(
        tuple(row[:-1]) for row in collected[1] if row.retrieved == CAPTURE_TIME
    )
    assert row_counts == {
        (
            EDGE_CASE_NAMES[2],
            None,
            "007",
            "Studio",
            0.0,
            1.0,
            1001.0,
            None,
            date(2025, 3, 9),
        ): 2,
        (
            EDGE_CASE_NAMES[3],
            None,
            "007",
            "Studio",
            0.0,
            1.0,
            1001.0,
            None,
            date(2025, 3, 9),
        ): 2,
        (
            EDGE_CASE_NAMES[4],
            None,
            "007",
            "Studio",
            0.0,
            1.0,
            1001.0,
            1234.5,
            date(2025, 4, 1),
        ): 2,
        (
            EDGE_CASE_NAMES[0],
            "",
            "1",
            "2  ",
            2.0,
            1.0,
            900.0,
            None,
            date(2025, 3, 9),
        ): 2,
    }


def test_collection_report_counts_reconcile(spark, odd_tables, collected, captures):
    output_dir, rows = collected
    report_pdf = site_collection_report(spark, odd_tables, output_dir).toPandas()
    extracted_pdf = (
        queries.extract_site_listings(spark, odd_tables)
        .where(F.col("layout").isin(*LOADED_LAYOUTS))
        .toPandas()
    )
    quarantined = Quarantine(spark, output_dir).read().collect()

    assert len(report_pdf) == len(list(captures.start_pages(*LOADED_LAYOUTS)))
    assert (
        report_pdf.found
        == report_pdf.skipped + report_pdf.quarantined + report_pdf.loaded
    ).all()
    assert (report_pdf.found.sum(), report_pdf.skipped.sum()) == (
        len(extracted_pdf),
        extracted_pdf.skipped.sum(),
    )
    assert report_pdf.quarantined.sum() == len(quarantined) > 0
    assert all(row.reasons for row in quarantined)
    assert (
        report_pdf.loaded.sum()
        == len(rows)
        == History(spark, output_dir).read().select("id").distinct().count()
    )


def test_collection_writes_one_csv_file_per_building_and_day(spark, collected):
    output_dir, rows = collected
    rows_per_file_df = (
        daily_files(spark, f"{output_dir}/listings_csv")
        .read()
        .groupBy(F.input_file_name())
        .count()
    )
    rows_per_building_day = Counter(
        (row.apartment, row.retrieved.date()) for row in rows
    )
    assert sorted(count for _, count in rows_per_file_df.collect()) == sorted(
        rows_per_building_day.values()
    )


def test_site_pages_join_on_host_and_feed_pages_on_full_url(spark, inputs):
    catalog = [
        {
            "apartment": "A",
            "site_url": "https://a.example/x",
            "feed_url": "https://f.example/a",
        },
        {"apartment": "B", "site_url": "http://A.EXAMPLE"},
        {"apartment": "C", "site_url": "x:///"},
    ]
    append_source_file(inputs, "property_catalog", catalog)
    site_urls = (
        "ftp://A.example:21/y",
        "https://www.a.example/x",
        "a.example",
        "file:///tmp",
    )
    append_source_file(
        inputs,
        "site_pages",
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(site_urls)],
    )
    feed_urls = ("https://f.example/a", "https://f.example/A")
    append_source_file(
        inputs,
        "feed_pages",
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(feed_urls)],
    )

    joined_df = queries.attach_property(spark, inputs).select(
        "source", "page_id", "apartment"
    )
    expected_site_rows = [
        ("site", 0, "A"),
        ("site", 0, "B"),
        ("site", 1, None),
        ("site", 2, None),
        ("site", 3, None),
    ]
    assert_same_rows(
        joined_df, [*expected_site_rows, ("feed", 0, "A"), ("feed", 1, None)]
    )


def test_failed_capture_preserves_feed_file_and_empty_capture_clears_it(
    spark, tmp_path, output
):
    valid_page, failed_page = EDGE_CASE_ROWS["feed_pages"]
    sold_out_page = {
        **valid_page,
        "html": "<div data-tab-content-id=all>Nothing free</div>",
    }
    outcomes = []
    for name, page in (
        ("good", valid_page),
        ("failed", failed_page),
        ("blank", {**valid_page, "html": None}),
        ("sold_out", sold_out_page),
    ):
        input_dir = str(tmp_path / name)
        append_source_file(
            input_dir, "property_catalog", EDGE_CASE_ROWS["property_catalog"]
        )
        append_source_file(input_dir, "feed_pages", [page])
        (health,) = queries.feed_capture_health(spark, input_dir).collect()
        outcomes.append(
            (health.failure, export_aggregator_feed(spark, input_dir, output).count())
        )
    assert outcomes == [
        (None, 1),
        ("incomplete_item", 1),
        ("no_main_tab", 1),
        (None, 0),
    ]


def test_incremental_ingestion_does_not_duplicate_captures(
    spark, odd_tables, inputs, output, captures
):
    for table in ("property_catalog", "lease_pages"):
        append_source_file(inputs, table, read_source_rows(odd_tables, table))
    run_ids = sorted({page["run_id"] for page in captures.site_pages})
    for batch_run_ids in (run_ids[::2], run_ids[1::2], []):
        append_source_file(
            inputs,
            "site_pages",
            [page for page in captures.site_pages if page["run_id"] in batch_run_ids],
        )
        history_df = get_jobs()["ingest_link_table_sites"](spark, inputs, output)
    assert_same_rows(history_df, loaded("link_table")(captures))
    assert (
        History(spark, output).read().select("id").distinct().count()
        == history_df.count()
    )
    assert (
        daily_files(spark, f"{output}/listings_csv").read().count()
        == history_df.count()
    )
