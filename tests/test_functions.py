"""Tests for text, URL and markup column expressions. The malformed strings and pages are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentledger.functions import markup
from rentledger.functions.text import (
    WHITE_SPACE,
    dollar_amount,
    folder_name,
    strip_literals,
    to_date,
    to_number,
    trimmed,
)
from rentledger.functions.tidy import FIELD_END, TAG_END, TAG_START, tidy, tidy_page
from rentledger.functions.urls import absolute_link, host


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


def evaluate_on_page(spark, html, *expressions):
    pages_df = (
        spark.createDataFrame([(html,)], "html string")
        .coalesce(1)
        .select(tidy("html").alias("page"))
    )
    return list(pages_df.select(*expressions).first())


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            trimmed,
            {
                f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
                "\u200bà": "\u200bà",
                "": "",
                None: None,
            },
        ),
        (
            lambda text: strip_literals(text, "Beds:", "Bed", "."),
            {"Beds: 2 Beds": "2 s", "bed 1.5": "bed 15", None: None},
        ),
        (
            to_number,
            {"\t+1.50\n": 1.5, "-007": -7.0}
            | dict.fromkeys(("", "1,050", "640f", "NaN", "1.", ".5", "1e3")),
        ),
        (
            to_date,
            dict.fromkeys(
                ("2025-03-05", " 3/5/2025", "03/05/2025", "Mar 5, 2025"),
                date(2025, 3, 5),
            ),
        ),
        (
            to_date,
            dict.fromkeys(
                (
                    "Mar 5",
                    "2/29/2025",
                    "2025-3-5",
                    "3/5/25",
                    "March 5, 2025",
                    "0000-01-01",
                    "2025",
                )
            ),
        ),
        (
            dollar_amount,
            {
                "$808 - $1,003": 808.0,
                "$ 5 or $2,064.50/mo": 2064.5,
                "Call for pricing": None,
            },
        ),
        (
            host,
            {
                "https://WWW.É.example:80/x": "www.É.example",
                "x://a?b://c": "a",
                "about:blank": None,
                "x:///": None,
            },
        ),
        (
            lambda href: absolute_link(href, F.lit("https://A.example:81?next=/x")),
            {
                "/p": "https://A.example:81/p",
                "/": "https://A.example:81/",
                "//b/p": "//b/p",
                "p": "p",
                None: None,
            },
        ),
    ],
)
def test_expression(spark, expression, cases):
    assert evaluate(spark, expression, cases) == cases


def test_folder_names_are_safe_and_distinct(spark):
    names = ["A/B", "a/b", "A%2FB", "", "..", "é" * 100, "è" * 100]
    folders = set(evaluate(spark, folder_name, names).values())
    assert len(folders) == len(names)
    assert all(re.fullmatch("[a-z0-9-]{1,100}", folder) for folder in folders)


FRAGMENTS = (
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<td>",
    "<table>",
    "<br>",
    "<a href='",
    "'",
    "<!--",
    "-->",
    "<script>",
)


@given(
    st.lists(
        st.sampled_from((*FRAGMENTS, "</script>", "<", ">", "&#2;", TAG_START))
        | st.text(max_size=4)
    )
)
def test_tidy_page_balances_tags_for_any_input(fragments):
    tags = re.findall(
        f"{TAG_START}([^{TAG_END}]*){TAG_END}", tidy_page("".join(fragments))
    )
    depth = 0
    for tag in tags:
        if tag.startswith("/"):
            depth -= 1
            assert tag == f"/{depth}"
        else:
            assert tag.split(FIELD_END)[1] == str(depth)
            depth += 1
    assert depth == 0


def test_nested_elements_end_at_matching_closing_tag(spark):
    html = "<DIV CLASS='a\tb'>1<div>2</div><div class=b>3</div>4</div><div class='ab b-c B'>5</div>"
    (blocks,) = evaluate_on_page(
        spark, html, F.transform(markup.each("page", cls="b"), markup.lines)
    )
    assert blocks == [["1", "2", "3", "4"], ["3"]]


def test_selector_matches_only_descendants(spark):
    outer = markup.first("page", "div")
    inner = markup.first(outer, "div")
    missing = markup.first(outer, "p")
    assert evaluate_on_page(
        spark, "<div>a<div>b</div></div>", markup.text(inner), missing
    ) == ["b", ""]


def test_comments_scripts_and_styles_are_ignored(spark):
    html = "a<!-- <p>x</p> -->b<SCRIPT>'</p><p>y'</SCRIPT ><style>p>b{}</style>c &lt;p&gt; 1 < 2<!-- cut off <p>z"
    assert evaluate_on_page(
        spark, html, markup.lines("page"), markup.each("page", "p")
    ) == [["abc <p> 1 < 2"], []]


def test_omitted_closing_tags_are_implied_as_in_a_browser(spark):
    html = "<table><tr><th>A<th>B<tr><td>1<td><b>2<tr><td>3</table><ul><li>x<li>y</ul><p>p<p>q<a href=cut"
    texts = (F.transform(markup.each("page", tag), markup.text) for tag in ("li", "p"))
    rows = F.transform(
        markup.data_rows("page"), lambda cells: F.transform(cells, markup.text)
    )
    actual = evaluate_on_page(spark, html, markup.table_headers("page"), rows, *texts)
    assert actual == [["A", "B"], [["1", "2"], ["3"]], ["x", "y"], ["p", "q"]]


@pytest.mark.parametrize("tag", ["section", "span", "li"])
def test_unclosed_text_tags_do_not_truncate_nested_block(spark, tag):
    html = f"<p><b>intro<{tag} class=x><div>1</div></b><p>2<div>3</div></p>4</{tag}>outside"
    assert evaluate_on_page(
        spark, html, markup.lines(markup.first("page", cls="x"))
    ) == [["1", "2", "3", "4"]]


def test_attribute_values(spark):
    html = """<a data-href=no HREF = '/x?a=1&amp;b=">"&copy=2&region=3' href=second title="" id=a/>"""
    values = (
        markup.attribute(markup.first("page", "a"), name)
        for name in ("href", "title", "id", "rel")
    )
    assert evaluate_on_page(spark, html, *values) == [
        '/x?a=1&b=">"&copy=2&region=3',
        None,
        "a/",
        None,
    ]


def test_large_deeply_nested_pages_are_not_truncated(spark):
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(50_000))
    html = f"{'<div>' * 5000}<table><tr><th>n</th></tr>{rows}</table><p>{'word ' * 200_000}"
    last_cell = F.element_at(markup.data_rows(markup.first("page", "table")), -1)[0]
    actual = evaluate_on_page(
        spark,
        html,
        markup.text(last_cell),
        F.length(markup.text(markup.first("page", "p"))),
    )
    assert actual == ["49999", 999_999]
