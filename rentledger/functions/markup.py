"""Column expressions for selecting elements from HTML normalized by ``tidy``.

A *node* is a string column holding one element from its opening to its closing tag. A missing element is
the empty string or null, and every function accepts both, so selectors can be chained without null checks.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentledger.functions.text import SPACE
from rentledger.functions.tidy import FIELD_END, LINE_BREAK, TAG_END, TAG_START
from rentledger.functions.urls import absolute_link

Node = Column | str

# Use regex escapes to keep raw control characters out of printed query plans.
_START, _END, _FIELD, _BREAK = (
    rf"\x{ord(char):02x}" for char in (TAG_START, TAG_END, FIELD_END, LINE_BREAK)
)

_ANY_NAME = f"[^{_FIELD}{_END}]++"
_ANY_TAG = f"{_START}[^{_END}]*+{_END}"
_ANY_VALUE = f"[^{_FIELD}]++"

# Depth markers encode a closing tag's depth as Unicode Private Use Area characters.
_DEPTH = "/0123456789"
_DEPTH_MARKS = "".join(chr(0xE000 + i) for i in range(len(_DEPTH)))


def _element_pattern(tag_pattern: str, attribute_patterns: Mapping[str, str]) -> str:
    """Build a regex whose group 1 captures a descendant element matching the tag and attribute patterns."""
    lookaheads = "".join(
        f"(?=[^{_END}]*?{_FIELD}{key}={value}{_FIELD})"
        for key, value in attribute_patterns.items()
    )
    opening_tag = rf"{_START}(?<!\A.){tag_pattern}{_FIELD}(\d++){lookaheads}"
    return rf"(?s)({opening_tag}.*?{_START}/\2{_END})"


def _selector(tag: str | None, cls: str | None, attributes: Mapping[str, str]) -> str:
    attribute_patterns = {
        key.replace("_", "-"): re.escape(value) for key, value in attributes.items()
    }
    if cls:
        attribute_patterns["class"] = (
            f"(?:[^{_FIELD}]* )?{re.escape(cls)}(?: [^{_FIELD}]*+)?"
        )
    return _element_pattern(tag or _ANY_NAME, attribute_patterns)


def _extract_matches(node: Node, pattern: str) -> Column:
    return F.regexp_extract_all(node, F.lit(pattern))


def first(
    node: Node, tag: str | None = None, cls: str | None = None, **attributes: str
) -> Column:
    """Return the first descendant with the given tag, CSS class and attribute values.

    Underscores in attribute names are converted to hyphens: ``first(page, "div", data_tab="all")``.
    """
    return F.regexp_extract(node, _selector(tag, cls, attributes), 1)


def each(
    node: Node, tag: str | None = None, cls: str | None = None, **attributes: str
) -> Column:
    """Return all matching descendants in document order, including nested matches."""
    return _extract_matches(node, f"(?={_selector(tag, cls, attributes)})")


def is_present(node: Node) -> Column:
    """Check whether the element exists, even if it has no content."""
    return F.coalesce(F.octet_length(node) > 0, F.lit(False))


def has_tag(node: Column, tag: str) -> Column:
    """Check whether the node itself has the given tag name."""
    return node.startswith(f"{TAG_START}{tag}{FIELD_END}")


def find_by_path(node: Node, path: Sequence[tuple[str, int | None]]) -> Column:
    """Return the first element at a child path. Each step is a tag and a 1-based position, or None for any."""

    def apply_step(nodes: Column, tag: str, position: int | None) -> Column:
        def select_children(parent: Column) -> Column:
            children = F.filter(
                _extract_matches(parent, _element_pattern(_ANY_NAME, {})),
                lambda child: has_tag(child, tag),
            )
            return F.slice(children, position, 1) if position else children

        return F.flatten(F.transform(nodes, select_children))

    matches = F.array(node)
    for tag, position in path:
        matches = apply_step(matches, tag, position)
    return F.get(matches, 0)


def attribute(node: Node, name: str) -> Column:
    """Return the value of an attribute on the node itself, or null if it is missing or empty."""
    return F.get(
        _extract_matches(node, rf"\A[^{_END}]*?{_FIELD}{name}=({_ANY_VALUE})"), 0
    )


def _split_text_lines(node: Node, whitespace: str) -> Column:
    """Split the node's text into trimmed, non-empty lines, collapsing each run of ``whitespace`` to one space."""
    content = F.regexp_replace(
        F.regexp_replace(node, _ANY_TAG, ""), f"[{whitespace}]+", " "
    )
    return _extract_matches(content, f"([^ {_BREAK}](?:[^{_BREAK}]*[^ {_BREAK}])?)")


def lines(node: Node) -> Column:
    """Return the node's visible text, split into lines as a browser would render it."""
    return _split_text_lines(node, SPACE)


def text(node: Node) -> Column:
    """Return the node's lines joined with spaces, or null if it has no text."""
    return F.get(_split_text_lines(node, SPACE + _BREAK), 0)


def text_with_depth_markers(node: Node) -> Column:
    """Return the node's ``text`` with a depth marker at each closing tag. See ``unmarked`` and ``min_marker_depth``."""

    def replace_tag(fragment: Column) -> Column:
        marker = F.translate(
            F.regexp_extract(fragment, r"\A(/\d++)", 1), _DEPTH, _DEPTH_MARKS
        )
        return F.concat(marker, F.substring_index(fragment, TAG_END, -1))

    return text(F.array_join(F.transform(F.split(node, _START), replace_tag), ""))


def unmarked(outlined: Column) -> Column:
    """Strip depth markers from the text and collapse repeated spaces."""
    return F.regexp_replace(F.translate(outlined, _DEPTH_MARKS, ""), " +", " ")


def min_marker_depth(outlined: Column) -> Column:
    """Return the depth of the outermost element closed in the text, or null if there are no depth markers."""
    markers = _extract_matches(outlined, f"([{_DEPTH_MARKS[1:]}]++)")
    return F.array_min(
        F.transform(
            markers,
            lambda marker: F.translate(marker, _DEPTH_MARKS, _DEPTH).try_cast("int"),
        )
    )


def anchors(node: Node) -> Column:
    """Return the descendant ``a`` elements that have a non-empty ``href``."""
    return _extract_matches(node, f"(?={_element_pattern('a', {'href': _ANY_VALUE})})")


def link(node: Node, position: int, page_url: Column | str) -> Column:
    """Return the absolute URL of the anchor at a 1-based position. Negative positions count from the end."""
    return absolute_link(
        attribute(F.try_element_at(anchors(node), F.lit(position)), "href"), page_url
    )


def _cells(row: Column) -> Column:
    return _extract_matches(row, _element_pattern("t[dh]", {}))


def table_headers(table: Node) -> Column:
    """Return the text of each cell in the table's first row."""
    return F.transform(_cells(first(table, "tr")), text)


def data_rows(table: Node) -> Column:
    """Return the cells of each row that has a ``td``, skipping the first row and rows of nested tables."""
    rows = F.transform(_extract_matches(table, _element_pattern("tr", {})), _cells)
    return F.filter(
        rows,
        lambda cells, index: (index > 0)
        & F.exists(cells, lambda cell: has_tag(cell, "td")),
    )
