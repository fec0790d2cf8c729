"""Tests that consecutive observations are linked within each week, and across weeks via one row per unit and week."""

from datetime import date, timedelta

from rentledger.operators.ordered import OrderedGroups
from rentledger.sources.inputs import read_table
from rentledger.streaming.rent_drops import RentDrops
from tests.helpers import assert_same_rows, append_source_file, make_listing


def test_cross_week_sort_uses_one_row_per_unit_and_week(
    spark, inputs, output, monkeypatch
):
    monday = date(2025, 1, 6)
    offsets = [*range(14), 30, 42, 43]
    append_source_file(
        inputs,
        "availabilities",
        [
            make_listing(
                offset, monday + timedelta(days=offset), rent=9000 * 0.9**offset
            )
            for offset in offsets
        ],
    )
    original_of, row_counts = OrderedGroups.of, []

    def spy_of(df, *args):
        row_counts.append(df.count())
        return original_of(df, *args)

    monkeypatch.setattr(OrderedGroups, "of", spy_of)
    drops = RentDrops(spark, output)
    drops.add(
        read_table(spark, inputs, "availabilities").select(
            "apartment", "unit", "retrieved", "id", "rent"
        ),
        "a",
    )
    assert row_counts == [4]
    assert_same_rows(
        drops.read().select("id", "previous_id"), zip(offsets[1:], offsets)
    )
    assert [row.id for row in drops.newest.read().collect()] == [43]
