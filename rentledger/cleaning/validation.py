"""Validate cleaned listings against the history table's constraints and cast them to their target types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.functions.text import to_date, to_number
from rentledger.sources.history import MAX_LENGTHS, OPTIONAL_COLUMNS
from rentledger.sources.inputs import LISTING_COLUMNS

# Column name -> (parser, error code to report if parsing fails).
_COLUMN_PARSERS = {
    "beds": (to_number, "not_number"),
    "baths": (to_number, "not_number"),
    "sqft": (to_number, "not_number"),
    "rent": (to_number, "not_number"),
    "available_date": (to_date, "not_date"),
}


def _validation_error(name: str) -> Column:
    """Return the column's validation error as ``column:error_code``, or null if the value is valid."""
    null_error = F.when(
        F.col(name).isNull(), None if name in OPTIONAL_COLUMNS else f"{name}:null"
    )
    if name in MAX_LENGTHS:
        return null_error.when(F.length(name) > MAX_LENGTHS[name], f"{name}:too_long")
    return null_error.when(
        F.col(f"typed_{name}").isNull(), f"{name}:{_COLUMN_PARSERS[name][1]}"
    )


def validate(listings: DataFrame) -> DataFrame:
    """Add parsed ``typed_*`` columns alongside the string columns, and a ``reasons`` array of validation errors."""
    errors = (
        _validation_error(name) for name in LISTING_COLUMNS if name != "retrieved"
    )
    typed_cols = {
        f"typed_{name}": parser(name) for name, (parser, _) in _COLUMN_PARSERS.items()
    }
    return listings.withColumns(typed_cols).withColumn(
        "reasons", F.array_compact(F.array(*errors))
    )


def is_loadable() -> Column:
    """Return a predicate matching listings with no validation errors."""
    return F.size("reasons") == 0


def to_typed_listings(validated: DataFrame) -> DataFrame:
    """Replace string columns with their typed values (null if unparseable) and add the ``loadable`` flag."""
    columns = {name: F.col(f"typed_{name}") for name in _COLUMN_PARSERS}
    return validated.withColumns({**columns, "loadable": is_loadable()}).drop(
        *(f"typed_{name}" for name in columns)
    )


def get_valid_listings(validated: DataFrame) -> DataFrame:
    """Return the listings that passed validation, with typed columns."""
    return to_typed_listings(validated).where("loadable").drop("loadable", "reasons")


def get_rejected_listings(validated: DataFrame) -> DataFrame:
    """Return the listings that failed validation, with their string values and rejection reasons."""
    return validated.where(~is_loadable())
