"""Test that batch and streaming jobs persist the same result regardless of input batching or crash point."""

import random
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from rentledger.cli import get_jobs
from rentledger.plans.collect import site_report
from rentledger.sources.csv_files import daily_files
from rentledger.sources.history import Quarantine
from rentledger.sources.inputs import read_table, stream_table
from rentledger.sources.stored import StoredTable
from rentledger.streaming.totals import daily_figures, track_daily_figures
from tests.brute_force import Captures
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    make_listing,
    read_source_rows,
)
from tests.test_sql_agreement import STATEMENTS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(writes: int):
    """Inject a crash after `writes` completed writes and assert that the enclosed job fails with it."""
    original_write = StoredTable._write
    completed_writes = []

    def write_then_crash(*args):
        completed_writes.append(original_write(*args))
        if len(completed_writes) == writes:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(StoredTable, "_write", write_then_crash)
        yield


def shuffle_and_split(rows, num_batches):
    rows = random.Random(3).sample(rows, len(rows))
    return [rows[start::num_batches] for start in range(num_batches)]


def test_collection_recovers_from_crash_after_each_write(spark, odd_tables, output):
    job = get_jobs()["ingest_price_table_sites"]
    for writes in (1, 2, 3, 4):
        with stopping_after(writes):
            job(spark, odd_tables, output)
    history_rows = job(spark, odd_tables, output).collect()

    assert_same_rows(
        history_rows,
        [row[1:] for row in Captures(odd_tables).history_rows("price_table")],
    )
    report_pdf = site_report(spark, output).read().toPandas()
    assert (
        report_pdf.loaded.sum()
        == daily_files(spark, f"{output}/listings_csv").read().count()
        == len(history_rows)
    )
    assert report_pdf.quarantined.sum() == Quarantine(spark, output).read().count()


@pytest.mark.parametrize(
    ("name", "streamed", "writes_per_batch"),
    [
        ("stream_daily_available", ["availabilities"], 1),
        ("stream_current_listings", ["availabilities"], 1),
        ("stream_rent_drops", ["availabilities"], 3),
        ("stream_lease_enrichment", ["raw_listings", "lease_quotes"], 3),
        ("stream_ingest_raw_listings", ["raw_listings"], 2),
        ("stream_ingest_pages", ["site_pages"], 2),
    ],
)
def test_streams_handle_late_rows_and_replayed_batches(
    spark, odd_tables, inputs, output, name, streamed, writes_per_batch
):
    for static_table in {"property_catalog", "lease_quotes"}.difference(streamed):
        append_source_file(
            inputs, static_table, read_source_rows(odd_tables, static_table)
        )
    batches = {
        table: shuffle_and_split(
            read_source_rows(odd_tables, table), writes_per_batch + 1
        )
        for table in streamed
    }
    for batch_index in range(writes_per_batch + 1):
        for table in streamed:
            append_source_file(inputs, table, batches[table][batch_index])
        if batch_index:
            with stopping_after(batch_index):
                get_jobs()[name](spark, inputs, output)
        result_df = get_jobs()[name](spark, inputs, output)

    if name == "stream_ingest_pages":
        assert_same_rows(
            result_df, Captures(odd_tables).history_rows("price_table", "unit_cards")
        )
    else:
        assert_matches_sql(result_df, inputs, STATEMENTS[name])


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_rent_drops", ["availabilities"]),
        ("stream_lease_enrichment", ["raw_listings", "lease_quotes"]),
    ],
)
def test_streams_with_date_pruning_match_reference_sql(
    spark, odd_tables, inputs, output, name, streamed
):
    """Rows arrive roughly in event-time order, with 20% delayed by days, so most stored dates are pruned."""
    rng = random.Random(5)

    def sample_arrival_time(row):
        return row["retrieved"] + timedelta(
            days=rng.choice((0, 0, 0, 0, rng.randint(1, 9)))
        )

    rows_by_table = {
        table: sorted(read_source_rows(odd_tables, table), key=sample_arrival_time)
        for table in streamed
    }
    for batch_index in range(5):
        for table, rows in rows_by_table.items():
            append_source_file(
                inputs,
                table,
                rows[batch_index * len(rows) // 5 : (batch_index + 1) * len(rows) // 5],
            )
        result_df = get_jobs()[name](spark, inputs, output)
    assert_matches_sql(result_df, inputs, STATEMENTS[name])


def test_late_rows_retract_and_update_alerts(spark, inputs, output):
    batches = [
        ([(1, "2025-01-01", 2000.0), (2, "2025-02-20", 1960.0)], {(2, 1)}),
        ([(3, "2025-02-10", 1980.0)], set()),
        ([(4, "2025-02-15", 2500.0), (5, "2025-03-20", 1000.0)], {(2, 4), (5, 2)}),
        ([(6, "2025-02-17", 1970.0), (7, "2025-04-01", 0.0)], {(6, 4), (5, 2)}),
        ([(8, "2025-05-01", 900.0)], {(6, 4), (5, 2), (8, 5)}),
    ]
    for rows, expected in batches:
        append_source_file(
            inputs,
            "availabilities",
            [make_listing(row_id, day, rent=rent) for row_id, day, rent in rows],
        )
        assert_same_rows(
            get_jobs()["stream_rent_drops"](spark, inputs, output).select(
                "id", "previous_id"
            ),
            expected,
        )


def test_processing_time_trigger_picks_up_new_files(spark, inputs, output):
    append_source_file(inputs, "availabilities", [make_listing(1)])
    query = track_daily_figures(
        stream_table(spark, inputs, "availabilities", files_per_batch=1),
        output,
        "1 second",
    )
    try:
        query.processAllAvailable()
        append_source_file(
            inputs,
            "availabilities",
            [make_listing(2, rent=None), make_listing(3, "2024-01-01")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        daily_figures(spark, output).read(),
        inputs,
        STATEMENTS["stream_daily_available"],
    )
