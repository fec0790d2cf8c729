"""Test digest rendering and the command-line interface."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from rentledger.cli import sort_for_display, get_jobs, main
from rentledger.plans.queries import render_market_digest, render_marketing_digests
from rentledger.plans.sql import MARKET_DIGEST_FIGURES_SQL
from tests.brute_force import parse_html
from tests.helpers import (
    assert_matches_sql,
    list_current_files,
    append_source_file,
    make_listing,
)

# Synthetic building name with HTML and Markdown characters that must be escaped.
NAME = "Oak & <b>Ash</b> *100%*"


def test_digests_compare_each_period_with_previous_period_and_market(spark, inputs):
    rows = [
        make_listing(1, "2025-02-27 08:00", apartment=NAME, rent=2000.0),
        make_listing(2, "2025-02-28 07:00", apartment=NAME, rent=9999.0),
        make_listing(3, "2025-02-28 08:00", apartment=NAME, rent=1900.0),
        make_listing(
            4, "2025-02-28 08:00", apartment=NAME, unit="S", beds=0.0, rent=None
        ),
        make_listing(5, "2025-02-28 08:00", apartment="Rival", rent=2500.0),
        make_listing(6, "2025-01-15 08:00", apartment="Quiet"),
        make_listing(7, "2025-03-01 08:00", apartment="Future"),
    ]
    append_source_file(inputs, "availabilities", rows)
    digests = {
        (row.apartment, row.cadence): row
        for row in render_marketing_digests(spark, inputs).collect()
    }

    assert set(digests) == set(
        product((NAME, "Rival", "Quiet"), ("daily", "weekly", "monthly"))
    )
    assert digests[NAME, "weekly"].period_start == date(2025, 2, 24)
    assert "No listings were collected" in digests["Quiet", "monthly"].markdown

    expected_table = [
        ["All sizes", "2", "+1", "$1,900", "-5.0%", "$2,200"],
        ["Studio", "1", "+1", "n/a", "n/a", "n/a"],
        ["1 bed", "1", "+0", "$1,900", "-5.0%", "$2,200"],
    ]
    daily_digest = digests[NAME, "daily"]
    title, _, _, _, *lines = daily_digest.markdown.splitlines()
    assert title == r"# Oak \& \<b\>Ash\</b\> \*100%\*: daily digest, 2025-02-28"
    assert lines == [f"| {' | '.join(cells)} |" for cells in expected_table]
    page = parse_html({"html": daily_digest.html})
    assert (
        page.first("h1").text
        == daily_digest.subject
        == f"{NAME}: daily digest, 2025-02-28"
    )
    assert [
        [cell.text for cell in row.cells] for row in page.first("table").data_rows
    ] == expected_table


def make_steady_market():
    """Build listings with constant inventory: Alder replaces one unit daily, Missed skips 2 February, New has one day."""
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(34)]
    captures = [("Alder", day) for day in days] + [("New", days[-1])]
    rows = [
        (name, day, str(day.toordinal() - age))
        for name, day in captures
        for age in (0, 1)
    ]
    rows += [
        ("Missed", day, unit)
        for day in days
        if day != date(2025, 2, 2)
        for unit in "abc"
    ]
    return [
        make_listing(i, day, apartment=name, unit=unit)
        for i, (name, day, unit) in enumerate(rows)
    ]


def test_missed_capture_and_partial_month_report_no_spurious_change(spark, inputs):
    append_source_file(inputs, "availabilities", make_steady_market())
    digests = render_marketing_digests(spark, inputs, as_of=date(2025, 2, 3)).collect()
    changes = Counter(
        (row.apartment, row.markdown.splitlines()[4].split(" | ")[2]) for row in digests
    )
    assert changes == {("Alder", "+0"): 3, ("Missed", "+0"): 3, ("New", "n/a"): 3}


def test_market_digest_metrics_match_reference_sql(spark, odd_tables):
    assert_matches_sql(
        render_market_digest(spark, odd_tables).drop("digest"),
        odd_tables,
        MARKET_DIGEST_FIGURES_SQL,
    )


def test_market_drafts_compare_like_for_like_and_are_overwritten_on_rerun(
    spark, inputs, output
):
    append_source_file(inputs, "availabilities", make_steady_market())
    for as_of in (date(2025, 1, 1), date(2025, 2, 3), date(2025, 2, 3)):
        metrics = render_market_digest(spark, inputs, output, as_of).collect()
    assert all((row.digest is None) == (row.beds is not None) for row in metrics)
    drafts = [
        path.read_text().splitlines()
        for path in list_current_files(f"{output}/market_digest")
    ]
    totals = {
        lines[0].removeprefix("Subject: Rental market: "): lines[6] for lines in drafts
    }
    assert len(drafts) == len(totals) == 6
    assert (
        totals["the month up to 2025-02-03"]
        == "| All sizes | 9 | $2,000 | $2.86 | +0 | +0.0% |"
    )
    assert (
        totals["the day up to 2025-01-01"]
        == "| All sizes | 5 | $2,000 | $2.86 | n/a | n/a |"
    )


def test_display_sorts_counts_descending_and_dates_ascending(spark, odd_tables):
    counts = sort_for_display(
        get_jobs()["available_today_by_apartment"](spark, odd_tables)
    ).collect()
    assert counts == sorted(counts, key=lambda row: (-row.listings, row.apartment))
    daily_rows = sort_for_display(
        get_jobs()["daily_available"](spark, odd_tables)
    ).collect()
    assert daily_rows == sorted(daily_rows)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())
