"""Edge-case rows to append to the sample tables. All names, URLs and malformed strings are synthetic."""

from datetime import date, datetime, timedelta
from itertools import count

from tests.helpers import make_listing, make_staged_row

NAN = float("nan")
EDGE_CASE_NAMES = (
    "",
    " padded ",
    'A/B "100%"',
    "a/b '100%'",
    "Résidence 松\U0001f3e0",
    "two\nlines",
    "#1, N/A",
    "é" * 100,
)
CAPTURE_TIME = datetime(2025, 3, 9, 2, 30)

_TWIN_SITE = "https://Twin.example:8443"
_TWIN_FEED = "https://feed.example/twin"


def _make_history_rows():
    ids = count(10_000_000)
    rows = []
    for i, name in enumerate(EDGE_CASE_NAMES):
        for day in (date(2024, 12, 30), date(2025, 2, 20), date(2025, 2, 28)):
            for unit in ("5A", "5a", "05A", ""):
                rent = (None, NAN, 0.0, 1500.5, 99999.0, -10.0)[next(ids) % 6]
                overrides = {
                    "apartment": name,
                    "unit": unit,
                    "rent": rent,
                    "plan": name[:9],
                }
                rows.append(
                    make_listing(next(ids), f"{day} 23:59:59.999999", **overrides)
                )
            rows.append(
                make_listing(
                    next(ids),
                    f"{day} 00:00",
                    apartment=name,
                    beds=2.5,
                    sqft=i * 100.0,
                    plan=None,
                )
            )
    for rent in (2000.0, None, 1900.0, NAN, 1900.0, 1862.0):
        rows.append(
            make_listing(
                next(ids), apartment="Tied Times", rent=rent, beds=float(next(ids) % 4)
            )
        )
    rows.append(
        make_listing(
            next(ids),
            "2025-03-09 02:30",
            apartment="Tied Times",
            bedrooms="carriage\r\nreturn\\",
        )
    )
    rows.append(
        make_listing(
            next(ids), "2024-11-03 01:30", apartment="Never Priced", rent=None, beds=7.0
        )
    )
    return rows


def _make_staged_rows():
    numbers = ("+1", "-0.50", " 12\xa0", "1.", ".5", "1e3", "640f", "NaN", "Infinity")
    numbers += ("", "1,050", "\u0661", "1\n2", None)
    dates = (
        "3/5/2025",
        "03/05/2025",
        "\tMar 5, 2025 ",
        "Mar 5",
        "2/30/2025",
        "2025-3-5",
        "2025-03-05T00:00",
        "",
        None,
    )
    ids = count(10_000_000_000)
    rows = [make_staged_row(next(ids), 1, sqft=text, rent=text) for text in numbers]
    rows += [make_staged_row(next(ids), 2, available_date=text) for text in dates]
    rows += [
        make_staged_row(next(ids), 3, unit=unit)
        for unit in ("\U0001f3e0" * 50, "x" * 50 + " ", "", None)
    ]
    rows += [
        make_staged_row(
            next(ids), 4, "2025-02-28 23:59:59.999999", apartment=name, unit="5A"
        )
        for name in EDGE_CASE_NAMES
    ]
    return rows + rows[::5]


def _make_raw_listings():
    layouts = (
        "price_table",
        "link_table",
        "unit_blocks",
        "plan_sections",
        "plan_index",
        "plan_buttons",
    )
    floor_plans = (
        ("S (Studio)", "Junior Studio"),
        ("A ", "Studio + Den"),
        (None, None),
        ("2BR/x/1BA", "2"),
    )
    ids = count(10_000_000_000)
    return [
        {
            "row_id": next(ids),
            "run_id": 1,
            "apartment": "Alder",
            "layout": layout,
            "unit": "\u2003Apt #: Apartment: #7 ",
            "plan": plan,
            "bedrooms": bedrooms,
            "baths": "1",
            "sqft": "700",
            "rent": "Price: $1,000.50 - $2,000",
            "available": "Available Now",
            "href": href,
            "retrieved": CAPTURE_TIME,
        }
        for layout in (*layouts, "unit_cards", "plan_modals", "carousel")
        for plan, bedrooms in floor_plans
        for href in ("shared", "labelled", None)
    ]


def _make_quotes():
    ids = count(10_000_000_000)
    quote = {
        "run_id": 1,
        "href": "shared",
        "availability": "Available: 3/9/2025",
        "rent": "$1,100",
    }
    delays = (
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(hours=12),
        timedelta(hours=12, microseconds=1),
    )
    rows = [
        {**quote, "quote_id": next(ids), "retrieved": CAPTURE_TIME + delay}
        for delay in (*delays, delays[-1])
    ]
    overrides = (
        {"href": "labelled", "rent": "Price: $9"},
        {"href": None},
        {"run_id": 2},
    )
    return rows + [
        {**quote, "quote_id": next(ids), "retrieved": CAPTURE_TIME, **override}
        for override in overrides
    ]


def _make_catalog():
    shared_fields = {
        "site_url": f"{_TWIN_SITE}/homes",
        "feed_name": "twin",
        "feed_url": _TWIN_FEED,
    }
    return [
        {"apartment": EDGE_CASE_NAMES[2], "layout": "price_table", **shared_fields},
        {"apartment": EDGE_CASE_NAMES[3], "layout": "price_table", **shared_fields},
        {"apartment": EDGE_CASE_NAMES[4], "layout": "link_table", **shared_fields},
        {"apartment": EDGE_CASE_NAMES[0], "layout": "unit_cards", **shared_fields},
        {"apartment": "Never Visited", "layout": "unit_blocks"},
        {"apartment": "New Design", "layout": "carousel", "site_url": "nowhere"},
    ]


_MULTI_LAYOUT_PAGE = """<!-- <table id="availability-table"><tr><td>comment -->
<script>let row = "<div class='availabilities-list__item'></div>";</script>
<TABLE ID='availability-table'>
<tr><th>Size</th><th>Apt#</th><th>Beds</th><th>Baths</th><th>Available</th><th>Size</th></tr>
<tr><td>1,001 sf</td><td>Apt #:&nbsp;007</td><td>Beds: Studio</td><td>1 Bath</td><td>Now</td>
  <td><table><tr><th>Fee</th></tr><tr><td>9</td></tr></table>
  <a href="">x</a><a HREF=/lease?u=1&amp;v=2>Lease</a></td></tr>
<tr><th>only headers</th></tr><tr><td colspan=6>Short row</td></tr></TABLE>
<div class="availabilities-list__item-head"><div class="x availabilities-list__item"><i class=cell--unit>#1</i>
  <div class="cell--bet"><div>2 Beds</div>/1 Bath</div><b class="cell--size">900</b><img alt="a > b">
  <p class="cell--viewAvailability">IMMEDIATE</div></div><a href="//other.example/x"> </a>"""

_LEASE_PAGE = """<div id=divTermInfo><div id=DateDiv><input data-value="no" value="Available: %s"></div>
<div id=divPricingInfo>12 months<br>$1,234.50</div></div>"""

_FEED_ITEM = """<div data-tab-content-id='all'><ul class=hasUnitGrid><li class=unitContainer
data-unit="5A" data-model="" data-maxrent='1,"5"'>
<div class=sqftColumn><span>size</span><span></span></div>%s</li></ul></div>"""


def _make_pages(url, *html_pages):
    return [
        {
            "page_id": page_id,
            "run_id": 1,
            "url": url,
            "html": html,
            "retrieved": CAPTURE_TIME,
        }
        for page_id, html in enumerate(html_pages, 1)
    ]


EDGE_CASE_ROWS = {
    "availabilities": _make_history_rows(),
    "staged_listings": _make_staged_rows(),
    "raw_listings": _make_raw_listings(),
    "lease_quotes": _make_quotes(),
    "property_catalog": _make_catalog(),
    "feed_units": [
        {
            "feed_name": "twin",
            "unit_number": unit,
            "price": price,
            "beds": "1",
            "retrieved": datetime(2025, 2, 28),
        }
        for unit, price in (
            ("5A", "$1,500.5"),
            ("5A", "900"),
            ("5a", "soon"),
            ("5", "1"),
            (None, "1"),
        )
    ],
    "site_pages": _make_pages(
        f"{_TWIN_SITE}/homes",
        _MULTI_LAYOUT_PAGE,
        None,
        "",
        "<h1>502",
        _MULTI_LAYOUT_PAGE,
    ),
    "lease_pages": _make_pages(
        f"{_TWIN_SITE}/lease?u=1&v=2",
        _LEASE_PAGE % "1/1/2025",
        _LEASE_PAGE % "4/1/2025",
    ),
    "feed_pages": _make_pages(
        _TWIN_FEED, _FEED_ITEM % "<span class=dateAvailable>Now</span>", _FEED_ITEM % ""
    ),
    "listing_repairs": [
        {
            "repair_id": 0,
            "staged_row_id": 10_000_000_003,
            "field": "retrieved",
            "value": "never",
        }
    ],
    "rule_repairs": [
        {
            "rule_id": 0,
            "layout": "unit_cards",
            "field": "rent",
            "old_text": "",
            "new_text": None,
        }
    ],
    "pages": _make_pages(None, "<A Href='/relative'>no <b>host</A>"),
}
