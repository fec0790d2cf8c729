"""Listing extraction rules for each site layout.

Every layout is parsed in the same three steps: split the page into groups, such as tables or floor plans; extract each
group's heading and items; then map the item cells and heading to listing fields. This allows all layouts to be parsed
in a single pass. The ids, classes and headers used here come from the sites' markup. To support a new layout, add it
to ``LAYOUTS`` and define a rule for it in ``cleaning.rules``.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.cleaning.quotes import join_by_link
from rentledger.extraction.pages import (
    get_linked_pages,
    materialize_parsed,
    parse_pages,
)
from rentledger.functions.markup import (
    Node,
    data_rows,
    each,
    first,
    lines,
    link,
    table_headers,
    text,
)

PAGE_COLUMNS = ("apartment", "layout", "page_id", "run_id", "retrieved")
TEXT_COLUMNS = (
    "unit",
    "plan",
    "bedrooms",
    "baths",
    "sqft",
    "rent",
    "available",
    "href",
)


class Layout:
    """Base class for the extraction rules of a site layout."""

    headers: tuple[str, ...] = ()
    """Expected table headers on this layout's start pages."""

    def groups(self, page: Node) -> Column:
        """Return the page sections whose listings share a heading."""
        raise NotImplementedError

    def blocks(self, page: Node) -> Column:
        """Return the page's repeated top-level blocks. A capture with no blocks is considered empty."""
        return self.groups(page)

    def heading(self, group: Node) -> Column | None:
        """Return the text values shared by all listings in a group."""
        return None

    def table(self, group: Node) -> Column | None:
        """Return the group's listing table, whose first row contains the column ``headers``."""
        return None

    def items(self, group: Node) -> Column:
        """Return the ``cells`` of each listing in a group. Defaults to the data rows of the group's table."""
        return data_rows("table")

    def texts(self) -> dict[str, Column]:
        """Return expressions for a listing's raw text fields. ``skipped`` flags items missing required fields."""
        raise NotImplementedError


def _cell(header: str) -> Column:
    return text(F.get("cells", F.array_position("headers", header).cast("int") - 1))


def _last_cell() -> Column:
    return F.element_at("cells", -1)


def _row_text() -> Column:
    return F.array_join("cells", "")


def _from_heading(*names: str) -> dict[str, Column]:
    return {name: F.get("heading", index) for index, name in enumerate(names)}


def _parse_rooms(line: Column, separator: str) -> dict[str, Column]:
    """Split a line into bedrooms and baths. Both are null unless there are exactly two parts."""
    parts = F.split(line, f"[{separator}]")
    return {
        name: F.when(F.size(parts) == 2, F.get(parts, index))
        for index, name in enumerate(("bedrooms", "baths"))
    }


class _SingleTable(Layout):
    headers = ("Apt#", "Plan", "Beds", "Baths", "Size", "Starting at", "Available")

    def groups(self, page: Node) -> Column:
        return F.array(first(page, id="availability-table"))

    def blocks(self, page: Node) -> Column:
        return data_rows(self.groups(page)[0])

    def table(self, group: Column) -> Column:
        return group

    def texts(self) -> dict[str, Column]:
        href = F.when(F.col("layout") == "link_table", link(_last_cell(), -1, "url"))
        return dict(zip(TEXT_COLUMNS, [*map(_cell, self.headers), href]))


class _UnitBlocks(Layout):
    def groups(self, page: Node) -> Column:
        return each(page, cls="units-list")

    def heading(self, group: Node) -> Column:
        return F.array(text(first(group, "h3")))

    def items(self, group: Node) -> Column:
        """Return one array per item, containing its link followed by its cells."""
        items = each(first(group, cls="table-body"), cls="unit-item")
        return F.transform(
            items,
            lambda item: F.concat(
                F.array(link(item, -1, "url")), each(item, cls="col-2")
            ),
        )

    def texts(self) -> dict[str, Column]:
        plan = F.get("heading", 0)
        href = F.get("cells", 0)
        unit = text(first(F.get("cells", 1), "span"))
        skipped = plan.isNull() | unit.isNull() | href.isNull() | (F.size("cells") < 5)
        other_cols = {
            name: text(F.get("cells", index))
            for index, name in enumerate(("sqft", "rent", "available"), 2)
        }
        return {
            "unit": unit,
            "plan": plan,
            "href": href,
            "skipped": skipped,
            **other_cols,
        }


class _PlanSections(Layout):
    headers = ("Apartment", "Sq. Ft.", "Rent", "Action")

    def groups(self, page: Node) -> Column:
        return each(page, cls="floorplan-section")

    def heading(self, group: Node) -> Column:
        return lines(first(group, cls="col-lg-8"))

    def table(self, group: Node) -> Column:
        return first(group, "table")

    def texts(self) -> dict[str, Column]:
        return {
            **_from_heading("plan"),
            **_parse_rooms(F.try_element_at("heading", F.lit(-1)), "|"),
            "unit": _cell("Apartment"),
            "sqft": _cell("Sq. Ft."),
            "rent": _cell("Rent"),
            "href": link(_row_text(), 1, "url"),
        }


class _UnitCards(Layout):
    def groups(self, page: Node) -> Column:
        return each(page, "div", cls="availabilities-list__item")

    def heading(self, group: Node) -> Column:
        return F.array(text(first(group, cls="cell--bet")))

    def items(self, group: Node) -> Column:
        return F.array(F.array(group))

    def texts(self) -> dict[str, Column]:
        class_suffixes = {
            "unit": "unit",
            "sqft": "size",
            "rent": "minRent",
            "available": "viewAvailability",
        }
        cells = {
            name: text(first(_last_cell(), cls=f"cell--{suffix}"))
            for name, suffix in class_suffixes.items()
        }
        return cells | _parse_rooms(F.get("heading", 0), "/")


class _PlanDialogs(Layout):
    headers = ("Unit", "Rent", "Date Available", "View")

    def groups(self, page: Node) -> Column:
        return each(page, "div", cls="availability-mdl")

    def heading(self, group: Node) -> Column:
        header = first(group, cls="availability-mdl__header")
        return F.transform(
            F.concat(F.array(first(header, "h5")), each(header, "p")), text
        )

    def table(self, group: Node) -> Column:
        return first(first(group, cls="availability-mdl__table"), "table")

    def texts(self) -> dict[str, Column]:
        return {
            **_from_heading("plan", "bedrooms", "baths", "sqft"),
            "unit": _cell("Unit"),
            "rent": _cell("Rent"),
            "available": _cell("Date Available"),
            "href": link(_row_text(), 1, "url"),
        }


class _PlanCards(Layout):
    """Floor plan index layout, whose items are links to plan pages rather than listings."""

    def groups(self, page: Node) -> Column:
        return each(first(page, id="floorplans-container"), cls="fp-container")

    def items(self, group: Node) -> Column:
        return F.array(F.array(self.plan_link(group)))

    def texts(self) -> dict[str, Column]:
        return {"href": F.when(self.follows(_last_cell()), _last_cell())}

    @staticmethod
    def plan_link(card: Node) -> Column:
        body = first(card, cls="card-body")
        button_link = link(first(body, cls="my-2"), 1, "url")
        return F.when(F.col("layout") == "plan_index", link(body, -2, "url")).otherwise(
            button_link
        )

    @staticmethod
    def follows(href: Column) -> Column:
        """Return whether to follow a link, excluding contact forms and links outside the site's plan pages."""
        is_subpage = href.contains(F.concat("url", F.lit("/")))
        return F.when(F.col("layout") == "plan_index", is_subpage).otherwise(
            ~href.contains("ContactModal")
        )


class _PlanPage(Layout):
    def groups(self, page: Node) -> Column:
        return F.array(first(page, cls="floorplan-section"))

    def heading(self, group: Node) -> Column:
        return F.transform(
            F.concat(F.array(first(group, "h2")), F.slice(each(group, "span"), 1, 2)),
            text,
        )

    def table(self, group: Node) -> Column:
        return first(first(group, cls="table-responsive"), "table")

    def texts(self) -> dict[str, Column]:
        return {
            **_from_heading("plan", "bedrooms", "baths"),
            "unit": _cell("Apartment"),
            "sqft": _cell("Sq. Ft."),
            "rent": _cell("Rent"),
            "available": _cell("Date Available"),
            "href": link(_last_cell(), 1, "url"),
        }


_SINGLE_TABLE = _SingleTable()
_PLAN_CARDS = _PlanCards()

LAYOUTS: Mapping[str, Layout] = {
    "price_table": _SINGLE_TABLE,
    "link_table": _SINGLE_TABLE,
    "unit_blocks": _UnitBlocks(),
    "plan_sections": _PlanSections(),
    "plan_index": _PLAN_CARDS,
    "plan_buttons": _PLAN_CARDS,
    "unit_cards": _UnitCards(),
    "plan_modals": _PlanDialogs(),
}

PLAN_PAGE_LAYOUTS = tuple(
    name for name, layout in LAYOUTS.items() if layout is _PLAN_CARDS
)


def extract_plan_cards(pages: DataFrame) -> DataFrame:
    """Return one row per plan card on parsed index pages, with its ``header`` lines, ``href`` and ``follow`` flag."""
    return (
        pages.select(
            *PAGE_COLUMNS,
            "url",
            F.posexplode(_PLAN_CARDS.groups("page")).alias("index", "card"),
        )
        .withColumn("href", _PLAN_CARDS.plan_link("card"))
        .select(
            *PAGE_COLUMNS,
            (F.col("index") + 1).alias("card_pos"),
            lines(first("card", cls="card-header")).alias("header"),
            "href",
            F.coalesce(_PLAN_CARDS.follows(F.col("href")), F.lit(False)).alias(
                "follow"
            ),
        )
    )


def read_listings(
    pages: DataFrame, site_pages: DataFrame, layouts: Collection[str]
) -> DataFrame:
    """Extract raw listings from start pages, each of which must use one of ``layouts``.

    Plan pages come from ``site_pages``. Each is parsed once and its listings are joined to every card linking to it.
    """
    rows = _read(pages, {name: LAYOUTS[name] for name in layouts}, PAGE_COLUMNS)
    if set(layouts).isdisjoint(PLAN_PAGE_LAYOUTS):
        return rows
    rows = materialize_parsed(rows)
    is_card = F.col("layout").isin(*PLAN_PAGE_LAYOUTS)
    cards = rows.where(is_card & F.isnotnull("href")).select(*PAGE_COLUMNS, "href")
    plan_listings = _read(
        get_linked_pages(site_pages, cards),
        {"plan_page": _PlanPage()},
        ["run_id", "url"],
    ).select(
        "run_id",
        F.col("url").alias("href"),
        F.struct(*TEXT_COLUMNS, "skipped").alias("listing"),
    )
    linked_listings = join_by_link(
        cards, materialize_parsed(plan_listings), ["page_id"], "inner"
    )
    return rows.where(~is_card).unionByName(
        linked_listings.select(*PAGE_COLUMNS, "listing.*")
    )


def _read(
    pages: DataFrame, layouts: Mapping[str, Layout], page_cols: Sequence[str]
) -> DataFrame:
    """Parse pages into one row per item, with ``page_cols``, ``TEXT_COLUMNS`` and the ``skipped`` flag."""
    layout_names: dict[Layout, list[str]] = {}
    for name, layout in layouts.items():
        layout_names.setdefault(layout, []).append(name)

    def by_layout(
        build_expr: Callable[[Layout], Column | None], data_type: str
    ) -> Column:
        result = F.lit(None).cast(data_type)
        for layout, names in layout_names.items():
            if (expr := build_expr(layout)) is not None:
                result = (
                    F.when(F.col("layout").isin(names), expr).otherwise(result)
                    if len(layout_names) > 1
                    else expr
                )
        return result

    group = F.col("group")
    fields = {layout: layout.texts() for layout in layout_names}
    skipped = by_layout(lambda layout: fields[layout].get("skipped"), "boolean")
    return (
        parse_pages(pages)
        .withColumn(
            "group",
            F.explode(by_layout(lambda layout: layout.groups("page"), "array<string>")),
        )
        .withColumn(
            "heading", by_layout(lambda layout: layout.heading(group), "array<string>")
        )
        .withColumn("table", by_layout(lambda layout: layout.table(group), "string"))
        .withColumn("headers", table_headers("table"))
        .withColumn(
            "cells",
            F.explode(
                by_layout(lambda layout: layout.items(group), "array<array<string>>")
            ),
        )
        .select(
            *page_cols,
            *(
                by_layout(lambda layout: fields[layout].get(name), "string").alias(name)
                for name in TEXT_COLUMNS
            ),
            F.coalesce(skipped, F.lit(False)).alias("skipped"),
        )
    )
