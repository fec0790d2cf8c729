"""Extract move-in dates and 12-month rents from the lease pages that listings link to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.cleaning.quotes import join_by_link
from rentledger.extraction.pages import (
    get_latest_link_targets,
    get_linked_pages,
    materialize_parsed,
    parse_pages,
)
from rentledger.functions.markup import (
    attribute,
    find_by_path,
    first,
    is_present,
    lines,
    text,
)
from rentledger.functions.text import remove_literals

# Path to the rent in a flip card, as (child tag, position) steps. The position is None when it is not fixed.
_CARD_RENT_PATH = (
    ("div", None),
    ("div", 1),
    ("div", 2),
    ("div", 1),
    ("div", None),
    ("span", 1),
)


def extract_lease_terms(lease_pages: DataFrame) -> DataFrame:
    """Extract ``terms_date`` and ``terms_rent``, or ``card_rent``, from each lease page.

    Both terms values are null if the form is incomplete or its pricing is a single line such as "Call us".
    """

    def find_form(form_id: str) -> Column:
        # A page has only one of the forms, and a substring search rules out the other much faster.
        return F.when(F.col("page").contains(form_id), first("page", id=form_id))

    elements = (
        parse_pages(lease_pages)
        .withColumns(
            {"terms": find_form("divTermInfo"), "card": find_form("CSFlipCard")}
        )
        .withColumn("date_input", first(first("terms", id="DateDiv"), "input"))
        .withColumn("pricing", first("terms", id="divPricingInfo"))
        .withColumn("pricing_lines", lines("pricing"))
    )
    is_complete = (
        is_present("date_input")
        & is_present("pricing")
        & (F.size("pricing_lines") != 1)
    )
    return elements.select(
        "run_id",
        "url",
        "retrieved",
        "page_id",
        F.when(is_present("terms"), "terms")
        .when(is_present("card"), "card")
        .otherwise("none")
        .alias("form"),
        F.when(is_complete, attribute("date_input", "value")).alias("terms_date"),
        F.when(is_complete, F.get("pricing_lines", 1)).alias("terms_rent"),
        remove_literals(text(find_by_path("card", _CARD_RENT_PATH)), "$", ",").alias(
            "card_rent"
        ),
    )


def lease_details(lease_pages: DataFrame) -> DataFrame:
    """Return the ``form``, ``availability`` and ``rent`` of the latest lease page per run and link."""
    return get_latest_link_targets(extract_lease_terms(lease_pages)).select(
        "run_id",
        "href",
        "page_id",
        "form",
        F.col("terms_date").alias("availability"),
        F.when(F.col("form") == "terms", F.col("terms_rent"))
        .otherwise(F.col("card_rent"))
        .alias("rent"),
    )


def with_lease_pages(listings: DataFrame, lease_pages: DataFrame) -> DataFrame:
    """Add ``lease_availability`` and ``lease_rent`` from each listing's lease page; null without one."""
    listings = materialize_parsed(listings)
    terms = extract_lease_terms(get_linked_pages(lease_pages, listings)).select(
        "run_id", F.col("url").alias("href"), "terms_date", "terms_rent", "card_rent"
    )
    rent = F.when(F.col("layout") == "unit_blocks", F.col("card_rent")).otherwise(
        F.col("terms_rent")
    )
    return (
        join_by_link(listings, terms, ["page_id", "unit"])
        .withColumns({"lease_availability": F.col("terms_date"), "lease_rent": rent})
        .drop("terms_date", "terms_rent", "card_rent")
    )
