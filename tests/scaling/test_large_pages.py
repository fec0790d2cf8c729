"""Tests that peak memory during HTML repair stays within a small multiple of the input size."""

import tracemalloc

import pyarrow as pa
import pytest

from rentledger.functions.tidy import tidy, tidy_page

# Synthetic HTML.
BATCHES = {
    "one_long_table": [
        "<table>" + "<tr><td><b>Apt:</b> 12</td><td>$1,900</td></tr>" * 5000
    ],
    "many_pages": ["<p>" + "Bright rooms \N{HOUSE BUILDING} by the park. " * 50] * 500,
    "one_long_list": [
        "<ul>" + '<li data-unit="7"><div><span>839</span></div></li>' * 5000
    ],
}


@pytest.mark.parametrize("name", BATCHES)
def test_html_repair_has_bounded_peak_memory(name):
    pages = pa.array(BATCHES[name])
    tracemalloc.start()
    try:
        repaired = tidy.func(pages)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * pages.nbytes
    assert repaired.to_pylist() == [tidy_page(page) for page in BATCHES[name]]
