"""Tests that Python workers receive pages in small batches and that chunking long pages does not change results."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentledger.extraction.pages import parse_pages
from rentledger.extraction.queries import extract_site_listings
from rentledger.functions import tidy
from rentledger.plans.queries import export_aggregator_feed
from tests.helpers import append_source_file

# All HTML in this module is synthetic.
FRAGMENTS = [
    *"<>\"'= x\x02é\N{HOUSE BUILDING}",
    *(
        "</",
        "/>",
        "<p>",
        "</p>",
        "<b>",
        "</b>",
        "<div class=a>",
        "</div>",
        "<tr>",
        "<td>",
        "<br>",
        '<a href="',
    ),
    *(
        "<script",
        "</script>",
        "<style>",
        "</style",
        "<!--",
        "-->",
        "<!",
        "&amp;",
        "&am",
        "p;",
    ),
]


@pytest.fixture
def small_batches_only(monkeypatch):
    """Fail any task that produces more than 3 MB of repaired HTML in one batch."""
    original_strings = tidy._Writer.strings

    def strings_with_size_check(writer, arrow_type):
        repaired = original_strings(writer, arrow_type)
        if repaired.nbytes > 3 << 20:
            raise MemoryError(f"{repaired.nbytes} bytes at once")
        return repaired

    monkeypatch.setattr(
        tidy,
        "_Writer",
        type("CheckedWriter", (tidy._Writer,), {"strings": strings_with_size_check}),
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join), min_size=1),
    st.integers(1, 9),
)
@settings(max_examples=300, deadline=None, database=None)
def test_output_is_independent_of_chunk_boundaries(pages, size):
    chunks = [
        (page[i : i + size], i + size >= len(page))
        for page in pages
        for i in range(0, len(page), size)
    ]
    batches = pa.table(
        list(map(pa.array, zip(*chunks))), ["_piece", "_is_last"]
    ).to_batches(5)
    repaired = pa.Table.from_batches(tidy.tidy_pieces(batches))["_piece"].to_pylist()
    assert "".join(repaired) == "".join(map(tidy.tidy_page, pages))


def test_long_pages_do_not_require_unique_key(spark):
    long_html = "<p>Rooms \N{HOUSE BUILDING} &amp; <b>park" * 50_000
    rows = [
        (1, long_html),
        (1, long_html),
        (1, f"<script>{long_html}</script>x"),
        (None, long_html),
        (2, "<p>x"),
        (3, ""),
        (4, None),
    ]
    result = parse_pages(
        spark.createDataFrame(rows, "page_id bigint, html string")
    ).collect()
    expected = [
        (page_id, hash(tidy.tidy_page(html or "")), bool(html))
        for page_id, html in rows
    ]
    assert sorted(
        ((page_id, hash(page), has_html) for page_id, page, has_html in result),
        key=repr,
    ) == sorted(expected, key=repr)


def test_long_and_short_tables_are_parsed_in_small_batches(
    spark, inputs, small_batches_only
):
    def make_page(page_id, num_units):
        rows = "".join(
            f"<tr><td>{page_id}-{unit}<td>{'x' * 2000}" for unit in range(num_units)
        )
        html = f"<table id=availability-table><tr><th>Apt#{rows}"
        return {
            "page_id": page_id,
            "run_id": 1,
            "url": "https://alder.example",
            "html": html,
        }

    unit_counts = [2000] + [100] * 100
    append_source_file(
        inputs,
        "property_catalog",
        [
            {
                "apartment": "A",
                "layout": "price_table",
                "site_url": "https://alder.example",
            }
        ],
    )
    append_source_file(
        inputs,
        "site_pages",
        [make_page(*page_args) for page_args in enumerate(unit_counts)],
    )
    units = [
        row.unit
        for row in extract_site_listings(spark, inputs).select("unit").collect()
    ]
    assert sorted(units) == sorted(
        f"{page_id}-{unit}"
        for page_id, num_units in enumerate(unit_counts)
        for unit in range(num_units)
    )


def test_long_and_short_feed_pages_are_parsed_in_small_batches(
    spark, inputs, output, small_batches_only
):
    def make_page(page_id, num_units):
        cells = f"<div class=sqftColumn><span>{'x' * 2000}</span><span>700</span></div><span class=dateAvailable>Now"
        items = "".join(
            f"<li class=unitContainer data-unit={unit}>{cells}"
            for unit in range(num_units)
        )
        html = f"<div data-tab-content-id=all><ul class=hasUnitGrid>{items}"
        return {"page_id": page_id, "url": "https://feed.example/a", "html": html}

    append_source_file(
        inputs,
        "property_catalog",
        [{"apartment": "A", "feed_name": "a", "feed_url": "https://feed.example/a"}],
    )
    append_source_file(
        inputs,
        "feed_pages",
        [make_page(*page_args) for page_args in enumerate([100] * 100 + [2000])],
    )
    units = export_aggregator_feed(spark, inputs, output).collect()
    assert sorted(int(row.unit_number) for row in units) == list(range(2000))
