"""Tests for building listing spells from streaks of consecutive days. All rows are synthetic."""

from datetime import date

from rentledger.analytics.lifecycle import compute_listing_spells
from rentledger.sources.history import read_history
from tests.helpers import assert_same_rows, append_source_file, make_listing


def make_listing_on_day(day, row_id=1, hour=8, **overrides):
    return make_listing(row_id, f"2025-02-{day:02d} {hour:02d}:00", **overrides)


def make_spell(unit, spell_number, first_day, last_day, *other_fields):
    return (
        unit,
        spell_number,
        date(2025, 2, first_day),
        date(2025, 2, last_day),
        last_day - first_day + 1,
        *other_fields,
    )


def count_join_output_rows(node):
    """Return the total number of rows output by the joins in an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_join_output_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_join_output_rows(node.plan())
    join_row_count = (
        node.metrics().apply("numOutputRows").value() if "Join" in name else 0
    )
    return join_row_count + sum(
        count_join_output_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_each_streak_is_joined_as_one_row(spark, inputs):
    append_source_file(
        inputs,
        "availabilities",
        [make_listing_on_day(day, day) for day in range(1, 29) if day != 10],
    )
    spells_df = compute_listing_spells(read_history(spark, inputs))
    assert [row.days_on_market for row in spells_df.collect()] == [28]
    assert count_join_output_rows(spells_df._jdf.queryExecution().executedPlan()) == 2


def test_uses_first_and_last_known_values_across_streaks(spark, inputs):
    unpriced_rows = [
        make_listing_on_day(1, rent=None, beds=None),
        make_listing_on_day(2, rent=float("nan"), beds=2.0),
        make_listing_on_day(4, rent=None),
        make_listing_on_day(10, rent=None),
    ]
    rerun_rows = [
        make_listing_on_day(5, 3, rent=3.0),
        make_listing_on_day(5, 2, rent=9.0),
        make_listing_on_day(5, 1, 9, rent=1.0),
        make_listing_on_day(7, 5, 9, rent=4.0),
        make_listing_on_day(7, 6, rent=8.0),
    ]
    other_unit_rows = [
        make_listing_on_day(day, unit="B", rent=None) for day in (2, 4, 7)
    ]
    append_source_file(
        inputs,
        "availabilities",
        [
            *unpriced_rows,
            *rerun_rows,
            make_listing_on_day(8, rent=None),
            *other_unit_rows,
        ],
    )
    assert_same_rows(
        compute_listing_spells(read_history(spark, inputs)).drop("apartment"),
        [
            make_spell("101", 1, 1, 10, 9.0, 4.0, False, 2.0, False),
            make_spell("B", 1, 2, 4, None, None, True, 1.0, True),
            make_spell("B", 2, 7, 7, None, None, True, 1.0, True),
        ],
    )


def test_handles_null_keys_and_duplicate_ids(spark, inputs):
    tied_rows = [
        make_listing_on_day(1, rent=7.0),
        make_listing_on_day(1, rent=7.0),
        make_listing_on_day(1, rent=5.0),
        make_listing_on_day(3, None, rent=9.0),
        make_listing_on_day(3, rent=2.0),
    ]
    null_key_rows = [
        make_listing_on_day(2, unit=None),
        make_listing_on_day(4, apartment=None),
        make_listing_on_day(5) | {"retrieved": None},
        {},
    ]
    append_source_file(inputs, "availabilities", tied_rows + null_key_rows)
    assert_same_rows(
        compute_listing_spells(read_history(spark, inputs)).drop(
            "apartment", "beds", "start_seen"
        ),
        [
            make_spell("101", 1, 1, 1, 5.0, 7.0, True),
            make_spell("101", 2, 3, 3, 9.0, 2.0, False),
            make_spell(None, 1, 2, 2, 2000.0, 2000.0, True),
        ],
    )


def test_empty_history_has_no_spells(spark, inputs):
    append_source_file(inputs, "availabilities", [])
    assert compute_listing_spells(read_history(spark, inputs)).isEmpty()
