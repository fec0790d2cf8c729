"""Fixtures for the edge-case and empty tables that every operator must handle."""

import pytest

from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls in every column, empty and very long texts, duplicate rows and ids, and extra columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def odd_labels(spark):
    rows = [
        (1, 0, 1),
        (2, None, None),
        (None, 1, 1),
        (5, 1, 0),
        (5, 0, 1),
        (5, 0, 1),
        (9, 0, 0),
        (404, 1, 0),
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, LABELS_SCHEMA))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], LABELS_SCHEMA)
