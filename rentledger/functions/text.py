"""Cleaning and strict parsing of scraped text: trimming, label removal, numbers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in ``trim`` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
"""Regex character class equivalent to ``WHITE_SPACE``."""

_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_YEAR = "(?!0000)[0-9]{4}"

# Supported date formats: Spark datetime pattern -> regex that the input must fully match.
_DATE_PATTERNS = {
    "yyyy-MM-dd": _YEAR + "-[0-9]{2}-[0-9]{2}",
    "M/d/yyyy": "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR,
    "MMM d, yyyy": "[A-Z][a-z]{2} [0-9]{1,2}, " + _YEAR,
}


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_literals(text: Column | str, literal: str, *extra_literals: str) -> Column:
    """Remove every occurrence of each literal, in the order given."""
    for substring in (literal, *extra_literals):
        text = F.replace(text, F.lit(substring))
    return text


def strip_literals(text: Column | str, *literals: str) -> Column:
    """Remove the literals and trim the result, e.g. to turn ``Size: 1,050 sf`` into ``1050``."""
    return trimmed(remove_literals(text, *literals))


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal as a double, or return null. Unlike a cast, this rejects ``NaN``, ``1e3`` and ``640f``."""
    return F.regexp_extract(
        text, rf"\A{SPACE}*+([+-]?{_DECIMAL}){SPACE}*+\z", 1
    ).try_cast("double")


def to_date(text: Column | str) -> Column:
    """Parse a date formatted like ``2025-03-05``, ``3/5/2025`` or ``Mar 5, 2025``, or return null if invalid."""
    stripped = trimmed(text)
    return F.coalesce(
        *(
            F.when(stripped.rlike(rf"\A{regex}\z"), F.try_to_date(stripped, fmt))
            for fmt, regex in _DATE_PATTERNS.items()
        )
    )


def dollar_amount(text: Column | str) -> Column:
    """Extract the first dollar amount (the lower bound of a price range), or null if there is none."""
    return F.regexp_extract(remove_literals(text, ","), rf"\$({_DECIMAL})", 1).try_cast(
        "double"
    )


def folder_name(name: Column | str) -> Column:
    """Build a folder name from an ASCII slug and a hash suffix, which disambiguates names with the same slug."""
    slug = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-")
    return F.concat_ws(
        "-", F.substring(slug, 1, 60), F.substring(F.sha2(name, 256), 1, 24)
    )
