"""String parsing and normalization for edge lists and fetched pages."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(" \t\r"))


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, with no length limit."""
    return text.rlike(r"\A[+-]?[0-9]++\z")


def strip_fragment(href: Column) -> Column:
    """Remove the URL fragment, starting at the first '#'."""
    return F.substring_index(href, "#", 1)


def normalize_url(url: Column) -> Column:
    """Strip the fragment, surrounding spaces and trailing slashes, and lowercase ASCII letters."""
    stripped_url = F.rtrim(F.trim(strip_fragment(url)), F.lit("/"))
    return F.translate(stripped_url, string.ascii_uppercase, string.ascii_lowercase)


def normalize_anchor_text(anchor: Column) -> Column:
    """Lowercase anchor text, collapse runs of ASCII whitespace to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(anchor), r"\s+", " "))
