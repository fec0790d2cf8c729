"""Tests that repeated markup is parsed once and then served from a cache."""

import sys

import pyarrow as pa

from rentledger.functions import tidy


def count_python_calls(num_rows: int) -> int:
    # Synthetic HTML.
    pages = pa.array(
        [
            "<table>"
            + "".join(
                f"<tr><td><b>Apt:</b> {unit}<td>$1,900</td></tr>"
                for unit in range(num_rows)
            )
        ]
    )
    events, original_profiler = [], sys.getprofile()
    sys.setprofile(
        lambda frame, event, _: events.append((frame.f_code.co_filename, event))
    )
    try:
        tidy.tidy.func(pages)
    finally:
        sys.setprofile(original_profiler)
    return events.count((tidy.__file__, "call"))


def test_python_call_count_is_independent_of_table_size():
    assert count_python_calls(2000) == count_python_calls(10) > 0
