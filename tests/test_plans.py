"""Test the physical plan properties that jobs need to scale, and that every job handles empty input."""

from datetime import date
from pathlib import Path

import pytest

from rentledger.cli import get_jobs
from rentledger.functions.measures import filter_captured_between, filter_captured_on
from rentledger.plans.reporting import write_analysis
from rentledger.session import overridden
from rentledger.sources.history import read_history
from rentledger.sources.inputs import SCHEMAS
from tests.helpers import append_source_file, make_listing

EMPTY_INPUT_ROW_COUNTS = {
    "profile_history": 11,
    "render_market_digest": 3,
    "rent_cube": 1,
    "rent_stats_overall": 1,
}


@pytest.fixture
def plan_of(spark, odd_tables):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_jobs()[name](
            spark, odd_tables
        )._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        append_source_file(input_dir, table, [])
    Path(input_dir, "site_csv").mkdir()
    return input_dir


def test_scan_pushes_down_date_filter_and_prunes_columns(plan_of):
    plan = plan_of("availability_matrix")
    assert (
        "GreaterThanOrEqual(retrieved,2025-02-28T00:00), LessThan(retrieved,2025-03-01T00:00)"
        in plan
    )
    assert (
        "ReadSchema: struct<apartment:string,beds:double,retrieved:timestamp_ntz>"
        in plan
    )


def test_attach_property_prunes_html_column(plan_of):
    assert "html" not in plan_of("attach_property")


@pytest.mark.parametrize(
    "name", ["extract_table_cells", "extract_lease_details", "detect_header_drift"]
)
def test_page_parsing_uses_single_arrow_udf_pass(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("ArrowEvalPython"), plan.count("BatchEvalPython")) == (1, 0)


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "10, Partial" in plan_of("best_value_listings")


@pytest.mark.parametrize("name", get_jobs())
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    assert len(
        get_jobs()[name](spark, empty_tables).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def count_scanned_files(df):
    """Execute the DataFrame and return the number of files read by each Parquet scan."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return [
        metric.apply("numFiles").value()
        for metric in metrics
        if metric.contains("numFiles")
    ]


def test_date_filters_prune_history_partitions(spark, inputs):
    days = [date(2025, 2, day) for day in range(1, 11)]
    append_source_file(
        inputs, "availabilities", [make_listing(day.day, day) for day in days]
    )
    view_df = get_jobs()["rebuild_history_table"](spark, inputs, inputs, "ten_days")
    history_df = read_history(spark, inputs)
    assert count_scanned_files(history_df) == [10]
    assert count_scanned_files(filter_captured_on(history_df, days[0], days[9])) == [2]
    assert count_scanned_files(
        filter_captured_between(history_df, days[2], days[4])
    ) == [3]
    assert count_scanned_files(view_df.where(view_df.retrieved_date == days[0])) == [1]


def test_exact_medians_are_lazy_and_scan_once(spark, odd_tables):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building a plan", "")
    cube_df = get_jobs()["rent_cube"](spark, odd_tables)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(count_scanned_files(cube_df)) == 1
    assert tracker.getJobIdsForGroup("building a plan") == []


def test_write_analysis_scans_history_three_times(spark, odd_tables, output):
    history_df = read_history(spark, odd_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    write_analysis(
        history_df.mapInArrow(count_rows, history_df.schema), date(2025, 2, 28), output
    )
    assert rows_read.value == 3 * history_df.count()
