"""URL column expressions. These use regexes because ``parse_url`` rejects the malformed URLs that sites serve."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased hostname without the port, or null if the URL has no host."""
    hostname = F.regexp_extract(url, "://([^/?#:]*)", 1)
    return F.nullif(F.translate(hostname, ascii_uppercase, ascii_lowercase), F.lit(""))


def absolute_link(href: Column, page_url: Column | str) -> Column:
    """Prefix root-relative links (a single leading ``/``) with the page's origin. Other links are unchanged."""
    origin = F.coalesce(
        F.regexp_extract(page_url, r"(?s)\A.*?://[^/?#]*", 0), F.lit("")
    )
    return F.concat(F.when(href.rlike(r"\A/(?!/)"), origin).otherwise(""), href)
