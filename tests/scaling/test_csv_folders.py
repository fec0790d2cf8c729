"""Tests that tasks write per-building CSV files directly and that the output matches Spark's CSV writer."""

from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext

from rentledger.sources import csv_folders
from rentledger.sources.csv_files import CSV, daily_files, with_daily_folders
from rentledger.sources.inputs import read_table
from tests.helpers import list_current_files, append_source_file, make_listing
from tests.scaling.plans import saved_plans


def test_partitioned_files_are_written_in_place_and_match_spark_output(
    spark, inputs, output, tmp_path
):
    # Synthetic edge-case names.
    names = ["A/b 100%", ' "É", x\n', "y\rz", "#1", "", None]
    rows = [
        make_listing(i, apartment=name, plan=name, rent=None)
        for i, name in enumerate(names)
    ]
    append_source_file(
        inputs, "availabilities", [*rows, make_listing(9) | {"retrieved": None}]
    )
    listings_df = with_daily_folders(
        read_table(spark, inputs, "availabilities").drop("id")
    )
    with saved_plans() as writes:
        daily_files(spark, f"{output}/a b").replace_partitions(listings_df)
    assert writes == []

    def read_by_partition(files):
        return sorted((path.parts[-3:-1], path.read_bytes()) for path in files)

    listings_df.write.partitionBy("day", "building").options(**CSV.write_options).csv(
        str(tmp_path / "plain")
    )
    assert read_by_partition(list_current_files(f"{output}/a b")) == read_by_partition(
        (tmp_path / "plain").rglob("*.csv")
    )


def test_task_retry_writes_no_duplicates_and_respects_max_records_per_file(
    spark, output, monkeypatch
):
    def fail_first_attempt(column, value):
        if value == 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("failed on purpose")
        return f"{column}={value}"

    monkeypatch.setattr(csv_folders, "partition_folder", fail_first_attempt)
    df = spark.createDataFrame(
        pa.table({"n": range(6), "part": [0, 0, 0, 0, 0, 1]})
    ).coalesce(1)
    csv_folders.write_csv_folders(df, output, ["part"], {"maxRecordsPerFile": "2"})
    file_contents = [path.read_text() for path in sorted(Path(output).rglob("part-*"))]
    assert file_contents == ["n\n0\n1\n", "n\n2\n3\n", "n\n4\n", "n\n5\n"]
