"""Tests for stored tables, history constraints and CSV import/export."""

import csv
import os
from datetime import date
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentledger.operators.latest import latest_per_key
from rentledger.plans import queries
from rentledger.plans.export import export_day, export_history
from rentledger.sources.csv_files import read_history_csv
from rentledger.sources.history import History
from rentledger.sources.inputs import SCHEMAS
from rentledger.sources.stored import MAX_FOLDERS, StoredTable
from rentledger.sources.workspace import new_scratch_path
from tests.helpers import assert_same_rows, append_source_file, make_listing


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, output, "name string, part int", "part")


def parts(spark, **partition_by_name):
    return spark.createDataFrame(
        list(partition_by_name.items()), "name string, part int"
    )


def make_history_df(spark, *rows):
    return spark.createDataFrame(pd.DataFrame(rows), SCHEMAS["availabilities"])


def test_append_and_overwrite(spark, table):
    assert table.read().collect() == []
    table.append(parts(spark, a=1, b=2, c=3))
    table.append(parts(spark, d=1))
    snapshot_df = table.read()
    table.replace_partitions(parts(spark, e=1), covering=[2])
    table.append(parts(spark, f=1))
    assert dict(table.read().collect()) == {"c": 3, "e": 1, "f": 1}
    assert dict(table.read([3]).collect()) == {"c": 3}
    table.replace(parts(spark, g=9))
    assert dict(table.read().collect()) == {"g": 9}
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 2, "c": 3, "d": 1}


def test_write_without_success_marker_is_ignored(spark, table, output):
    table.append(parts(spark, a=1))
    table.replace(parts(spark, b=1), label="batch-7")
    next(Path(output).glob("*batch-7/_SUCCESS")).unlink()
    assert dict(table.read().collect()) == {"a": 1}
    for name in ("c", "d"):
        table.append(parts(spark, **{name: 1}), label="batch-7")
    assert dict(table.read().collect()) == {"a": 1, "c": 1}


def test_compaction_preserves_rows_and_supersedes_old_folders(spark, table):
    table.append(parts(spark, a=1))
    table.append(parts(spark, b=1))
    assert table.superseded_folders() == []
    table.compact()
    assert dict(table.read().collect()) == {"a": 1, "b": 1}
    assert (len(table.read().inputFiles()), len(table.superseded_folders())) == (1, 2)


def test_upserts_write_only_deltas_and_keep_folder_count_bounded(spark, output):
    deduplicate = partial(latest_per_key, keys=["id"], order=["version"])
    table = StoredTable(spark, output, "id bigint, version int", resolve=deduplicate)
    table.replace(spark.range(100_000).withColumn("version", F.lit(0)))
    (base_folder,) = table.current_folders()
    for version in range(1, 2 * MAX_FOLDERS):
        table.append(
            spark.range(version, version + 2).withColumn("version", F.lit(version))
        )
        assert (
            base_folder in table.current_folders()
            and len(table.current_folders()) <= MAX_FOLDERS
        )
    assert table.root.size(".") < 1.5 * table.root.size(base_folder)
    updated_versions = dict(table.read().where("version > 0").collect())
    assert updated_versions == {key: min(key, version) for key in range(1, version + 2)}


def test_write_does_not_modify_session_config(spark, table):
    original_conf = spark.conf.getAll
    table.append(parts(spark, a=1))
    table.read()
    assert spark.conf.getAll == original_conf


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [({"unit": None}, "unit is null"), ({"plan": "p" * 51}, "plan is too long")],
)
def test_history_rejects_entire_write_on_constraint_violation(
    spark, output, change, message
):
    history = History(spark, output)
    history.rebuild(make_history_df(spark, make_listing(1)))
    with pytest.raises(PySparkException, match=message):
        history.rebuild(
            make_history_df(spark, make_listing(2), make_listing(3, **change))
        )
    assert [row.id for row in history.read().collect()] == [1]


def test_report_rerun_overwrites_only_weeks_in_input(spark, tmp_path, output):
    append_source_file(
        str(tmp_path / "first"),
        "availabilities",
        [make_listing(1, "2024-12-29 08:00"), make_listing(2, "2025-01-05 08:00")],
    )
    append_source_file(
        str(tmp_path / "second"),
        "availabilities",
        [make_listing(3, "2025-01-01 08:00", rent=900.0)],
    )
    queries.report_weekly(spark, str(tmp_path / "first"), output)
    report_df = queries.report_weekly(spark, str(tmp_path / "second"), output).where(
        F.isnull("apartment")
    )
    expected = [(date(2024, 12, 23), 2000.0), (date(2024, 12, 30), 900.0)]
    assert_same_rows(report_df.select("week_start", "median_rent"), expected)


def test_exported_csv_is_compatible_with_standard_reader(spark, output):
    export_history(
        make_history_df(
            spark,
            make_listing(7, apartment=' "A", b\n', plan="", unit="007", rent=None),
        ),
        output,
    )
    (path,) = Path(output).rglob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        header, row = csv.reader(file)
    assert header == list(make_listing(7))
    assert row[:5] == ["7", ' "A", b\n', "", "007", "1"]
    assert row[5:] == [
        "1.0",
        "1.0",
        "700.0",
        "",
        "2025-03-01",
        "2025-02-28 08:00:00.000000",
    ]


def test_export_day_rerun_overwrites_only_that_day(spark, output):
    initial_df = make_history_df(
        spark,
        make_listing(1, "2025-02-27 08:00"),
        make_listing(2),
        make_listing(3, apartment="Gone"),
    )
    for day in (27, 28):
        export_day(initial_df, date(2025, 2, day), output)
    files = export_day(
        make_history_df(spark, make_listing(4, unit="new")), date(2025, 2, 28), output
    )
    exported_df = files.read().select(F.dayofmonth("day"), "apartment", "unit")
    assert_same_rows(exported_df, [(27, "Alder", "101"), (28, "Alder", "new")])


def test_reads_history_csv_written_by_pandas(spark, tmp_path):
    rows = [
        make_listing(1, "2025-02-28 08:00:00.123456", apartment='A, "B"'),
        make_listing(2, plan=None, rent=None),
    ]
    pd.DataFrame(rows).to_csv(tmp_path / "dump.csv", index=False)
    assert_same_rows(read_history_csv(spark, str(tmp_path / "dump.csv")), rows)
