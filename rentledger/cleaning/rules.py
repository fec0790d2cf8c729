"""Text cleaning rules for each site layout.

A rule maps the raw string columns (``unit``, ``plan``, ``bedrooms``, ``baths``, ``sqft``, ``rent``, ``available``)
and the lease quote columns (``lease_rent``, ``lease_availability``) to cleaned strings for the listing columns.
Columns that a rule omits pass through unchanged. The literals are the labels and units that the sites display
around their values.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.functions.measures import capture_day
from rentledger.functions.text import strip_literals, remove_literals

Rule = Callable[[], dict[str, Column]]

_STUDIO_OR_CONVERTIBLE = "Studio|Convertible"


def today_if_contains(availability: Column, keyword: str) -> Column:
    """Return the capture day as a string if ``availability`` contains ``keyword``, otherwise the original text."""
    return F.when(
        availability.contains(keyword), capture_day().cast("string")
    ).otherwise(availability)


def _lease_rent() -> Column:
    return strip_literals("lease_rent", "$", ",")


def _clean_labelled_table() -> dict[str, Column]:
    bedrooms = strip_literals("bedrooms", "Beds:", "Bed")
    return {
        "unit": strip_literals("unit", "Apt #:"),
        "plan": strip_literals("plan", "Floor Plan:"),
        "bedrooms": bedrooms,
        "beds": F.when(bedrooms.rlike(_STUDIO_OR_CONVERTIBLE), "0").otherwise(bedrooms),
        "baths": strip_literals("baths", "Baths:", "Bath"),
        "sqft": strip_literals("sqft", "Size:", ",", "sf"),
    }


def _clean_price_table() -> dict[str, Column]:
    base_columns = _clean_labelled_table()
    return base_columns | {
        "beds": F.when(base_columns["bedrooms"].contains("Den"), "1.5").otherwise(
            base_columns["beds"]
        ),
        "rent": strip_literals("rent", "Price:", "$", ","),
        "available_date": today_if_contains(
            strip_literals("available", "Available:"), "Now"
        ),
    }


def _clean_link_table() -> dict[str, Column]:
    return _clean_labelled_table() | {
        "rent": strip_literals("lease_rent", "Price:", "$", ","),
        "available_date": strip_literals("lease_availability", "Available:"),
    }


def _unit_blocks() -> dict[str, Column]:
    """Parse beds and baths from the last token of the plan heading, e.g. ``Plan A1 (1BR/1BA)`` or ``Plan S (Studio)``."""
    rooms = remove_literals(F.substring_index("plan", " ", -1), "(", ")")
    bedrooms = F.substring_index(rooms, "/", 1)
    beds = strip_literals(bedrooms, "BR")
    baths = strip_literals(F.substring_index(rooms, "/", -1), "BA")
    return {
        "bedrooms": bedrooms,
        "beds": F.when(beds == "Studio", "0").otherwise(beds),
        "baths": F.when(baths == "Studio", "1").otherwise(baths),
        "rent": _lease_rent(),
        "available_date": today_if_contains(F.col("available"), "Now"),
    }


def _clean_plan_table(is_studio: Callable[[Column], Column]) -> dict[str, Column]:
    bedrooms = strip_literals("bedrooms", "Bedroom", "s")
    return {
        "unit": strip_literals("unit", "Apartment: #"),
        "bedrooms": bedrooms,
        "beds": F.when(is_studio(bedrooms), "0").otherwise(bedrooms),
        "baths": strip_literals("baths", "Bathroom", "s"),
        "sqft": strip_literals("sqft", "Sq. Ft.:", ","),
        "rent": _lease_rent(),
        "available_date": strip_literals("lease_availability", "Available:"),
    }


def _plan_sections() -> dict[str, Column]:
    return _clean_plan_table(lambda bedrooms: bedrooms.contains("Studio"))


def _clean_plan_index() -> dict[str, Column]:
    return _clean_plan_table(lambda bedrooms: bedrooms == "Studio")


def _clean_plan_buttons() -> dict[str, Column]:
    return _clean_plan_index() | {"available_date": F.col("lease_availability")}


def _unit_cards() -> dict[str, Column]:
    bedrooms = remove_literals("bedrooms", "Bed", "s")
    return {
        "unit": strip_literals("unit", "#"),
        "plan": F.lit(""),
        "bedrooms": bedrooms,
        "beds": F.when(bedrooms.contains("Studio"), "0").otherwise(bedrooms),
        "baths": remove_literals("baths", "Bath", "s"),
        "sqft": remove_literals("sqft", "SQ.Ft", ","),
        "rent": remove_literals("rent", "$", "/mo", ","),
        "available_date": today_if_contains(F.col("available"), "IMMEDIATE"),
    }


def _clean_plan_modals() -> dict[str, Column]:
    """Take the move-in date from the listing, because this layout's lease pages show the capture day instead."""
    bedrooms = strip_literals("bedrooms", "Bed")
    return {
        "bedrooms": bedrooms,
        "beds": F.when(bedrooms.rlike(_STUDIO_OR_CONVERTIBLE), "0").otherwise(bedrooms),
        "baths": strip_literals("baths", "Bath"),
        "sqft": strip_literals("sqft", "SF", ","),
        "rent": _lease_rent(),
        "available_date": strip_literals("available", "Available ", "Available:"),
    }


RULES: Mapping[str, Rule] = {
    "price_table": _clean_price_table,
    "link_table": _clean_link_table,
    "unit_blocks": _unit_blocks,
    "plan_sections": _plan_sections,
    "plan_index": _clean_plan_index,
    "plan_buttons": _clean_plan_buttons,
    "unit_cards": _unit_cards,
    "plan_modals": _clean_plan_modals,
}

SELF_CONTAINED_LAYOUTS = ("price_table", "unit_cards")
"""The layouts whose listings are complete without a lease page."""


def clean(raw_listings: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each row's ``layout`` rule in a single projection. Rows with no matching rule keep their raw values."""
    columns = {
        name: F.col(name)
        for name in ("unit", "plan", "bedrooms", "baths", "sqft", "rent")
    }
    columns |= {"beds": F.col("bedrooms"), "available_date": F.col("available")}
    for layout, rule in rules.items():
        matches_layout = F.col("layout") == layout
        for name, cleaned in rule().items():
            columns[name] = F.when(matches_layout, cleaned).otherwise(columns[name])
    return raw_listings.withColumns(columns)
