"""Helpers for inspecting the physical plans of queries and writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def saved_plans() -> Iterator[list[tuple[str, str]]]:
    """Record the file format and physical plan of each `DataFrameWriter.save` call in the context."""
    original_save, writes = DataFrameWriter.save, []

    def spy_save(writer, path, file_format, *args, **options):
        writes.append((file_format, get_executed_plan(writer._df)))
        original_save(writer, path, file_format, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", spy_save)
        yield writes


@contextmanager
def settings_of_page_reads(key: str) -> Iterator[list[str]]:
    """Record the value of Spark config `key` at each checkpoint in the context that runs the `tidy` UDF."""
    original_checkpoint = ClassicDataFrame.checkpoint
    config_values = []

    def spy_checkpoint(df):
        if "tidy(" in get_executed_plan(df.select("*")):
            config_values.append(df.sparkSession.conf.get(key))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", spy_checkpoint)
        yield config_values
