"""Brute-force reference implementation of the page jobs, using the standard library HTML parser and plain loops.

It shares no code with the library under test, so it serves as an independent test oracle.
"""

import re
from datetime import datetime
from html.parser import HTMLParser

from tests.helpers import read_source_rows

LINE_BREAK_TAGS = {
    "br",
    "div",
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "tr",
    "th",
    "td",
}
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Element:
    """An HTML element. ``MISSING`` is a falsy sentinel for an element that was not found."""

    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content = []

    def __bool__(self):
        return self.tag is not None

    def children(self, *tags):
        return [
            node
            for node in self.content
            if isinstance(node, Element) and (not tags or node.tag in tags)
        ]

    def each(self, tag=None, cls=None, **attributes):
        matches = []
        for child in self.children():
            classes = (child.attributes.get("class") or "").split()
            if (
                tag in (None, child.tag)
                and cls in (None, *classes)
                and attributes.items() <= child.attributes.items()
            ):
                matches.append(child)
            matches += child.each(tag, cls, **attributes)
        return matches

    def first(self, tag=None, cls=None, **attributes):
        return get_or_default(self.each(tag, cls, **attributes), 0, MISSING)

    def _flat(self):
        inner_text = "".join(
            node if isinstance(node, str) else node._flat() for node in self.content
        )
        return f"\0{inner_text}\0" if self.tag in LINE_BREAK_TAGS else inner_text

    @property
    def lines(self):
        return [
            " ".join(line.split()) for line in self._flat().split("\0") if line.strip()
        ]

    @property
    def text(self):
        return " ".join(self.lines) or None

    @property
    def anchors(self):
        return [anchor for anchor in self.each("a") if anchor.attributes.get("href")]

    def link(self, index, base_url):
        return resolve_url(
            get_or_default(self.anchors, index, MISSING).attributes.get("href"),
            base_url,
        )

    @property
    def rows(self):
        return [
            row
            for child in self.children()
            for row in ([child] if child.tag == "tr" else child.rows)
        ]

    @property
    def cells(self):
        return self.children("td", "th")

    @property
    def headers(self):
        return [cell.text for cell in get_or_default(self.rows, 0, MISSING).cells]

    @property
    def data_rows(self):
        return [row for row in self.rows[1:] if row.children("td")]

    def records(self):
        """Yield each data row with a function that looks up its cell text by header."""
        headers = self.headers
        for row in self.data_rows:
            yield row, dict(
                reversed(
                    [(header, cell.text) for header, cell in zip(headers, row.cells)]
                )
            ).get


MISSING = Element(None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("root")

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs, self.current)
        self.current.content.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element is not None and element.tag != tag:
            element = element.parent
        if element is not None:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.content.append(data)


def parse_html(page):
    builder = TreeBuilder()
    builder.feed((page or {}).get("html") or "")
    builder.close()
    return builder.root


def get_or_default(items, index, default=None):
    return items[index] if -len(items) <= index < len(items) else default


def resolve_url(href, base_url):
    if (
        href
        and href.startswith("/")
        and not href.startswith("//")
        and "://" in (base_url or "")
    ):
        scheme, rest = base_url.split("://", 1)
        return f"{scheme}://{re.split('[/?#]', rest)[0]}{href}"
    return href


def remove(text, *literals):
    for literal in literals:
        text = None if text is None else text.replace(literal, "")
    return text


def remove_literals(text, *literals):
    return None if text is None else remove(text, *literals).strip()


def has(text, *substrings):
    return any(substring in (text or "") for substring in substrings)


def split_pair(text, separator):
    parts = (text or "").split(separator)
    return parts if len(parts) == 2 else (None, None)


def number(text):
    return (
        float(text.strip())
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", (text or "").strip())
        else None
    )


def day(text):
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%b %d, %Y"):
        try:
            return datetime.strptime((text or "").strip(), date_format).date()
        except ValueError:
            continue
    return None


def newest(pages):
    sorted_pages = sorted(pages, key=lambda page: (page["retrieved"], page["page_id"]))
    return {(page["run_id"], page["url"]): page for page in sorted_pages}


def parse_lease_terms(root):
    terms = root.first(id="divTermInfo")
    date_input = terms.first(id="DateDiv").first("input")
    pricing = terms.first(id="divPricingInfo")
    if not date_input or not pricing or len(pricing.lines) == 1:
        return None, None
    return date_input.attributes.get("value") or None, get_or_default(pricing.lines, 1)


def parse_card_rent(root):
    nodes = [root.first(id="CSFlipCard")]
    for tag, start, stop in (
        ("div", 0, None),
        ("div", 0, 1),
        ("div", 1, 2),
        ("div", 0, 1),
        ("div", 0, None),
    ):
        nodes = [child for node in nodes for child in node.children(tag)[start:stop]]
    return remove(
        get_or_default(
            [span for node in nodes for span in node.children("span")], 0, MISSING
        ).text,
        "$",
        ",",
    )


class Captures:
    """The property catalog and captured pages loaded from a folder of source tables."""

    def __init__(self, folder):
        self.folder = folder
        self.catalog = read_source_rows(folder, "property_catalog")
        self.site_pages = read_source_rows(folder, "site_pages")
        self.plan_pages = newest(self.site_pages)
        self.lease_pages = newest(read_source_rows(folder, "lease_pages"))

    def start_pages(self, *layouts):
        for building in self.catalog:
            if building["layout"] in layouts:
                for page in self.site_pages:
                    if page["url"] == building["site_url"]:
                        yield building, page, parse_html(page)

    def lease(self, page, href):
        return parse_html(self.lease_pages.get((page["run_id"], href)))

    def cards(self, building, page, root):
        for card in root.first(id="floorplans-container").each(cls="fp-container"):
            body = card.first(cls="card-body")
            if building["layout"] == "plan_index":
                href = body.link(-2, page["url"])
                yield card, href, has(href, building["site_url"] + "/")
            else:
                href = body.first(cls="my-2").link(0, page["url"])
                yield card, href, href is not None and "ContactModal" not in href

    def _single_table(self, building, page, root):
        for row, get_cell in root.first(id="availability-table").records():
            bedrooms = remove_literals(get_cell("Beds"), "Beds:", "Bed")
            beds = "0" if has(bedrooms, "Studio", "Convertible") else bedrooms
            if building["layout"] == "price_table":
                beds = "1.5" if has(bedrooms, "Den") else beds
                rent = remove_literals(get_cell("Starting at"), "Price:")
                available = get_cell("Available")
                available = (
                    str(page["retrieved"].date())
                    if has(available, "Now")
                    else available
                )
            else:
                available, rent = parse_lease_terms(
                    self.lease(page, row.cells[-1].link(-1, page["url"]))
                )
            plan_and_unit = remove_literals(
                get_cell("Plan"), "Floor Plan:"
            ), remove_literals(get_cell("Apt#"), "Apt #:")
            baths_and_sqft = remove_literals(
                get_cell("Baths"), "Baths:", "Bath"
            ), remove_literals(get_cell("Size"), "Size:", ",", "sf")
            yield *plan_and_unit, bedrooms, beds, *baths_and_sqft, remove_literals(
                rent, "$", ","
            ), remove_literals(available, "Available:")

    def _unit_blocks(self, building, page, root):
        for block in root.each(cls="units-list"):
            for item in block.first(cls="table-body").each(cls="unit-item"):
                plan = block.first("h3").text
                columns = item.each(cls="col-2")
                href = item.link(-1, page["url"])
                if not (
                    plan
                    and href
                    and len(columns) >= 4
                    and columns[0].first("span").text
                ):
                    continue
                rooms = remove(plan.split(" ")[-1], "(", ")").split("/")
                beds = remove_literals(rooms[0], "BR")
                baths = remove_literals(rooms[-1], "BA")
                room_counts = {"Studio": "0"}.get(beds, beds), {"Studio": "1"}.get(
                    baths, baths
                )
                available = (
                    str(page["retrieved"].date())
                    if has(columns[3].text, "Now")
                    else columns[3].text
                )
                rent = parse_card_rent(self.lease(page, href))
                yield plan, columns[0].first("span").text, rooms[
                    0
                ], *room_counts, columns[1].text, rent, available

    def _plan_row(self, layout, page, plan, rooms, get_cell, href):
        bedrooms = remove_literals(rooms[0], "Bedroom", "s")
        baths = remove_literals(rooms[1], "Bathroom", "s")
        is_studio = (
            has(bedrooms, "Studio")
            if layout == "plan_sections"
            else bedrooms == "Studio"
        )
        available, rent = parse_lease_terms(self.lease(page, href))
        available = (
            available
            if layout == "plan_buttons"
            else remove_literals(available, "Available:")
        )
        unit, sqft = remove_literals(
            get_cell("Apartment"), "Apartment: #"
        ), remove_literals(get_cell("Sq. Ft."), "Sq. Ft.:", ",")
        return (
            plan,
            unit,
            bedrooms,
            "0" if is_studio else bedrooms,
            baths,
            sqft,
            remove_literals(rent, "$", ","),
            available,
        )

    def _plan_sections(self, building, page, root):
        for section in root.each(cls="floorplan-section"):
            heading = section.first(cls="col-lg-8").lines
            for row, get_cell in section.first("table").records():
                rooms = split_pair(get_or_default(heading, -1), "|")
                yield self._plan_row(
                    "plan_sections",
                    page,
                    get_or_default(heading, 0),
                    rooms,
                    get_cell,
                    row.link(0, page["url"]),
                )

    def _plan_pages(self, building, page, root):
        for _, href, should_follow in self.cards(building, page, root):
            plan_page = (
                self.plan_pages.get((page["run_id"], href)) if should_follow else None
            )
            section = parse_html(plan_page).first(cls="floorplan-section")
            rooms = [
                get_or_default(section.each("span"), index, MISSING).text
                for index in (0, 1)
            ]
            for row, get_cell in (
                section.first(cls="table-responsive").first("table").records()
            ):
                lease_link = row.cells[-1].link(0, href)
                yield self._plan_row(
                    building["layout"],
                    page,
                    section.first("h2").text,
                    rooms,
                    get_cell,
                    lease_link,
                )

    def _unit_cards(self, building, page, root):
        for card in root.each("div", "availabilities-list__item"):
            cell_names = ("unit", "bet", "size", "minRent", "viewAvailability")
            unit, rooms, size, rent, available = (
                card.first(cls=f"cell--{name}").text for name in cell_names
            )
            bedrooms, baths = split_pair(rooms, "/")
            bedrooms = remove(bedrooms, "Bed", "s")
            available = (
                str(page["retrieved"].date())
                if has(available, "IMMEDIATE")
                else available
            )
            numeric_fields = (
                remove(baths, "Bath", "s"),
                remove(size, "SQ.Ft", ","),
                remove(rent, "$", "/mo", ","),
            )
            yield "", remove_literals(unit, "#"), bedrooms, (
                "0" if has(bedrooms, "Studio") else bedrooms
            ), *numeric_fields, available

    def history_rows(self, *layouts):
        """Yield the page id and the ten listing columns for each listing that passes validation."""
        parsers = {
            "price_table": self._single_table,
            "link_table": self._single_table,
            "unit_blocks": self._unit_blocks,
            "plan_sections": self._plan_sections,
            "plan_index": self._plan_pages,
            "plan_buttons": self._plan_pages,
            "unit_cards": self._unit_cards,
        }
        for building, page, root in self.start_pages(*layouts):
            for plan, unit, bedrooms, *numeric_fields, rent, available in parsers[
                building["layout"]
            ](building, page, root):
                required_values = (unit, bedrooms, *map(number, numeric_fields))
                if None in (*required_values, day(available)) or (
                    rent is not None and number(rent) is None
                ):
                    continue
                if (
                    max(len(building["apartment"]), len(bedrooms)) <= 100
                    and max(len(plan or ""), len(unit)) <= 50
                ):
                    listing = (
                        building["apartment"],
                        plan,
                        *required_values,
                        number(rent),
                        day(available),
                        page["retrieved"],
                    )
                    yield page["page_id"], *listing

    def dialog_rows(self):
        for building, page, root in self.start_pages("plan_modals"):
            for dialog in root.each("div", "availability-mdl"):
                header = dialog.first(cls="availability-mdl__header")
                bedrooms, baths, sqft = (
                    get_or_default(header.each("p"), index, MISSING).text
                    for index in range(3)
                )
                plan_fields = (
                    header.first("h5").text,
                    remove_literals(bedrooms, "Bed") or None,
                    remove_literals(baths, "Bath") or None,
                    sqft,
                )
                for row, get_cell in (
                    dialog.first(cls="availability-mdl__table").first("table").records()
                ):
                    href = row.link(0, page["url"])
                    cell_values = map(get_cell, ("Unit", "Rent", "Date Available"))
                    _, lease_rent = parse_lease_terms(self.lease(page, href))
                    yield building["apartment"], page[
                        "retrieved"
                    ], *cell_values, *plan_fields, href, lease_rent

    def feed_rows(self):
        units_by_feed = {}
        pages = read_source_rows(self.folder, "feed_pages")
        for page in sorted(
            pages, key=lambda page: (page["retrieved"], page["page_id"])
        ):
            tab = parse_html(page).first("div", **{"data-tab-content-id": "all"})
            items = [
                item
                for grid in tab.each(cls="hasUnitGrid")
                for item in grid.each("li", "unitContainer")
            ]
            units, is_complete = [], bool(tab)
            for item in items:
                size = get_or_default(
                    item.first("div", "sqftColumn").each("span"), 1, MISSING
                )
                available = item.first("span", "dateAvailable")
                is_complete = is_complete and size and available
                attribute_names = ("model", "unit", "maxrent", "beds", "baths")
                values = (
                    item.attributes.get(f"data-{name}") or None
                    for name in attribute_names
                )
                units.append((*values, size.text, available.text))
            for building in self.catalog:
                if (
                    is_complete
                    and building["feed_name"] is not None
                    and building["feed_url"] == page["url"]
                ):
                    units_by_feed[building["feed_name"]] = units
        return [
            (name, *unit) for name, units in units_by_feed.items() for unit in units
        ]

    def table_cells(self):
        for page in self.site_pages:
            for table_pos, table in enumerate(parse_html(page).each("table"), 1):
                headers = table.headers
                for row_pos, row in enumerate(table.data_rows, 1):
                    for index, cell in enumerate(row.cells):
                        yield page[
                            "page_id"
                        ], table_pos, row_pos, index + 1, get_or_default(
                            headers, index
                        ), cell.text

    def class_blocks(self, class_names):
        for page in self.site_pages:
            root = parse_html(page)
            for class_name in class_names:
                for position, block in enumerate(root.each(cls=class_name), 1):
                    yield page["page_id"], class_name, position, block.lines, len(
                        block.anchors
                    )

    def links(self):
        for source, pages in (
            ("site", self.site_pages),
            ("web", read_source_rows(self.folder, "pages")),
        ):
            for page in pages:
                anchors = parse_html(page).anchors
                for index, anchor in enumerate(anchors):
                    target_url = resolve_url(anchor.attributes["href"], page["url"])
                    yield source, page["page_id"], index + 1, len(
                        anchors
                    ) - index, target_url, anchor.text

    def floor_plans(self):
        for building, page, root in self.start_pages("plan_index", "plan_buttons"):
            for position, (card, href, should_follow) in enumerate(
                self.cards(building, page, root), 1
            ):
                header = [
                    get_or_default(card.first(cls="card-header").lines, index)
                    for index in range(4)
                ]
                is_captured = (page["run_id"], href) in self.plan_pages
                yield building["apartment"], page[
                    "page_id"
                ], position, *header, href, should_follow, is_captured

    def lease_details(self):
        for page_key, page in self.lease_pages.items():
            root = parse_html(page)
            if root.first(id="divTermInfo"):
                yield *page_key, page["page_id"], "terms", *parse_lease_terms(root)
            else:
                yield *page_key, page["page_id"], (
                    "card" if root.first(id="CSFlipCard") else "none"
                ), None, parse_card_rent(root)

    def health(self):
        selectors = {
            "price_table": lambda root: root.first(id="availability-table").data_rows,
            "unit_blocks": lambda root: root.each(cls="units-list"),
            "plan_sections": lambda root: root.each(cls="floorplan-section"),
            "plan_index": lambda root: root.first(id="floorplans-container").each(
                cls="fp-container"
            ),
            "unit_cards": lambda root: root.each("div", "availabilities-list__item"),
            "plan_modals": lambda root: root.each("div", "availability-mdl"),
        }
        selectors |= {
            "link_table": selectors["price_table"],
            "plan_buttons": selectors["plan_index"],
        }
        for building, page, root in self.start_pages(*selectors):
            block_count = len(selectors[building["layout"]](root))
            status = "no_html" if not page["html"] else "ok" if block_count else "empty"
            yield building["apartment"], building["layout"], page["page_id"], page[
                "retrieved"
            ], block_count, status
        captured_urls = {page["url"] for page in self.site_pages}
        for building in self.catalog:
            if (
                building["layout"] in selectors
                and building["site_url"] not in captured_urls
            ):
                yield building["apartment"], building[
                    "layout"
                ], None, None, 0, "not_captured"

    def header_drift(self):
        for building, page, root in self.start_pages(
            "price_table", "link_table", "plan_sections", "plan_modals"
        ):
            if building["layout"] == "plan_sections":
                expected = {"Apartment", "Sq. Ft.", "Rent", "Action"}
                tables = [
                    section.first("table")
                    for section in root.each(cls="floorplan-section")
                ]
            elif building["layout"] == "plan_modals":
                expected = {"Unit", "Rent", "Date Available", "View"}
                dialogs = root.each("div", "availability-mdl")
                tables = [
                    dialog.first(cls="availability-mdl__table").first("table")
                    for dialog in dialogs
                ]
            else:
                expected = {
                    "Apt#",
                    "Plan",
                    "Beds",
                    "Baths",
                    "Size",
                    "Starting at",
                    "Available",
                }
                tables = [root.first(id="availability-table")]
            for position, table in enumerate(filter(None, tables), 1):
                actual = set(filter(None, table.headers))
                if actual != expected:
                    differences = sorted(expected - actual), sorted(actual - expected)
                    yield building["apartment"], building["layout"], page[
                        "page_id"
                    ], position, *differences
