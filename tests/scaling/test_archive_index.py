"""Tests for indexing an archive's headers and captures in one pass. All files, valid or malformed, are synthetic."""

import pytest
from rentledger.sources import csv_files
from rentledger.sources.inputs import read_table

HEADER = ",".join(csv_files.SITE_FILE_HEADER)


def make_csv_line(unit, apartment="Alder", retrieved="2025-03-01 08:00:00"):
    return f"{apartment},A1,{unit},1,1,1,700,2000,2025-03-01,{retrieved}"


def write_archive(archive_dir, **files):
    archive_dir.mkdir()
    for name, lines in files.items():
        (archive_dir / name).write_text("\n".join(lines))
    return str(archive_dir)


def test_file_with_unexpected_schema_produces_two_index_rows(spark, tmp_path):
    archive = write_archive(
        tmp_path / "archive", other=["id,note", *(f"{i},x" for i in range(50))]
    )
    assert (
        csv_files.index_site_files(csv_files.read_site_files(spark, archive)).count()
        == 2
    )
