"""Helpers to write small source tables, query them with SQL, and compare results regardless of row order."""

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rentledger.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_source_file(folder: str, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a source table. Columns missing from a row are written as null."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    table_path = Path(folder, f"{table}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    # Write then rename so a running stream never reads a partial file. Spark ignores names with a leading underscore.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_path / "_landing")
    (table_path / "_landing").rename(table_path / f"{uuid.uuid4().hex}.parquet")


def read_source_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def list_current_files(folder: str) -> list[Path]:
    """List an output's files from its ``_CURRENT`` manifest, as an external reader would."""
    return [
        path
        for pattern in Path(folder, "_CURRENT").read_text().split()
        for path in Path(folder).glob(pattern)
    ]


def make_listing(
    row_id: int, retrieved: datetime | str = "2025-02-28 08:00", **values
) -> dict:
    """Build a history row from defaults, overridden by ``values``."""
    return {
        "id": row_id,
        "apartment": "Alder",
        "plan": "A1",
        "unit": "101",
        "bedrooms": "1",
        "beds": 1.0,
        "baths": 1.0,
        "sqft": 700.0,
        "rent": 2000.0,
        "available_date": date(2025, 3, 1),
        "retrieved": datetime.fromisoformat(str(retrieved)),
        **values,
    }


def make_staged_row(
    row_id: int, batch_id: int = 1, retrieved: str = "2025-03-01 08:00", **values
) -> dict:
    """Build a staged row from valid defaults, overridden by ``values``."""
    defaults = {
        name: str(value)
        for name, value in make_listing(row_id).items()
        if name not in ("id", "retrieved")
    }
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        **defaults,
        "retrieved": datetime.fromisoformat(retrieved),
        **values,
    }


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _normalise_value(value):
    if isinstance(value, Mapping):
        return tuple(map(_normalise_value, value.values()))
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance; NaN never matches."""
    actual, expected = (
        sorted(
            map(
                _normalise_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, folder: str, query: str) -> None:
    expected_columns, expected_rows = run_sql(folder, query)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)
