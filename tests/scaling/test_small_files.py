"""Tests that the number of read tasks does not grow with the number of small files."""

from datetime import date

from rentledger.plans.export import export_day
from rentledger.session import overridden
from rentledger.sources.history import read_history
from tests.helpers import append_source_file, make_listing


def test_per_building_files_are_read_with_bounded_tasks_per_core(spark, inputs, output):
    append_source_file(
        inputs,
        "availabilities",
        [make_listing(i, apartment=f"House {i}") for i in range(100)],
    )
    exported_files = export_day(read_history(spark, inputs), date(2025, 2, 28), output)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        df = exported_files.read()
        assert df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
        assert df.count() == 100
