"""Text cleaning expressions for feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"
BLANK_LINE = r"^\s*$"


def strip_non_ascii(c: Column) -> Column:
    """Delete every character outside ASCII: 'jalapeño' -> 'jalapeo'."""
    return F.regexp_replace(c, NON_ASCII, "")


def flatten_lines(c: Column, sep: str = " ") -> Column:
    """Replace each LF by ``sep`` (a space, or '' to delete it); CR and tab stay."""
    return F.replace(c, F.lit("\n"), F.lit(sep))


def default_empty(c: Column, default: str = "-") -> Column:
    """An empty string becomes ``default``; white space is not empty."""
    return F.when(c == "", F.lit(default)).otherwise(c)


def clean_text(c: Column, multiline: bool = False, newline: str = " ") -> Column:
    """Clean one feed field: strip non-ASCII, flatten lines if multi-line, default '-'.

    Cleaning is idempotent: cleaning a cleaned value returns it unchanged.
    """
    out = strip_non_ascii(c)
    if multiline:
        out = flatten_lines(out, newline)
    return default_empty(out)


def truncate_text(c: Column, length: int = 500) -> Column:
    """Keep the first ``length`` characters."""
    return F.substring(c, 1, length)


def is_blank(c: Column) -> Column:
    """True for an empty or white-space-only line."""
    return c.rlike(BLANK_LINE)
