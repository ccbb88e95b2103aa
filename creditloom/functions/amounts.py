"""Lenient parsing of amount strings from base units to token units."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

# Scoring assumes this number of decimals for every asset.
DEFAULT_DECIMALS = 18

_IGNORED_CHARACTERS = "[^0-9.]"
# Fast path for the common amount format: matching is cheaper than regexp_replace.
_PLAIN_NUMBER = r"\A[0-9.]*+\z"


def _extract_number(text: Column) -> Column:
    text = text.cast("string")
    cleaned = when(text.rlike(_PLAIN_NUMBER), text).otherwise(
        regexp_replace(text, _IGNORED_CHARACTERS, "")
    )
    return cleaned.try_cast("double")


def to_tokens(base_units: Column) -> Column:
    """Convert base units to token units, treating null as 0."""
    return coalesce(base_units, lit(0.0)) / float(10**DEFAULT_DECIMALS)


def parse_amount(text: Column) -> Column:
    """Parse the ASCII digits and dots in `text` as base units and convert them to token units.

    The result is never null or negative: unparseable text returns 0, and a value that overflows a
    double returns infinity.
    """
    return to_tokens(_extract_number(text))


def classify_amount_issue(text: Column) -> Column:
    """Classify the data quality issue in `text` that `parse_amount` silently tolerates; null if there is none."""
    number = _extract_number(text)
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(number.isNull(), "unreadable")
        .when(number == float("inf"), "overflow")
        .when(text.rlike(_IGNORED_CHARACTERS), "altered")
    )
