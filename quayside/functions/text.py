"""Text cleaning expressions used by the silver loads and the telemetry cleaner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces only (tabs and line breaks stay), as the silver loads do."""
    return F.trim(_col(c))


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, carriage returns and newlines."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def upper_trimmed(c: Column | str) -> Column:
    """Space-trimmed, Unicode-aware upper case, for city and state names."""
    return F.upper(trim_spaces(c))


def lower_trimmed(c: Column | str) -> Column:
    """Space-trimmed lower case, for category names."""
    return F.lower(trim_spaces(c))


def title_trimmed(c: Column | str) -> Column:
    """Space-trimmed text with each word's first letter upper case and the rest lower case."""
    return F.initcap(trim_spaces(c))


def last_chars(c: Column | str, n: int = 4) -> Column:
    """The last ``n`` characters (code points) of a text, the whole text when shorter."""
    return F.right(_col(c), F.lit(n))
