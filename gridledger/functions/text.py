"""Helpers for trimming the whitespace that source systems and spreadsheets leave around names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, rtrim, trim

from gridledger.functions.columns import ColumnOrName

# Spark's default trim only removes U+0020 but is much faster, so it is applied first. U+3000 is the
# highest whitespace code point in Unicode.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(trim(text), lit(WHITESPACE))


def rstrip_whitespace(text: ColumnOrName) -> Column:
    """Remove trailing Unicode whitespace."""
    return rtrim(rtrim(text), lit(WHITESPACE))


def has_text(text: ColumnOrName) -> Column:
    """Return whether ``text`` contains a non-whitespace character, or null for null input."""
    return strip(text) != ""
