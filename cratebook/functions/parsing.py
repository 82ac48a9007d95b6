"""Parse numbers and dates from dirty text. These expressions never raise on malformed input."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratebook.functions.text import is_missing

_FRACTION = r"(?:\.[0-9]*+)?"
_NUMBER = rf"\s*+(?<sign>[+-]?)(?<digits>[0-9]++){_FRACTION}\s*+"
_ZERO = rf"\s*+[+-]?0++{_FRACTION}\s*+"
_DATE_PART = rf"\s*+\+?0*+([1-9][0-9]{{0,3}}){_FRACTION}\s*+"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?U)\A{pattern}\z")


def _normalize_text(
    text: Column, clean_pattern: str, accepted_pattern: str, template: str
) -> Column:
    """Rewrite text with ``template`` unless it already matches ``clean_pattern``, the common case.

    The template refers to the capture groups of ``accepted_pattern``, which are empty if the text
    doesn't match.
    """
    rewritten = F.regexp_replace(text, rf"(?sU)\A(?:{accepted_pattern}\z|.*)", template)
    return F.when(_matches(text, clean_pattern), text).otherwise(rewritten)


def _strip_commas(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(","))


def is_number(column: str) -> Column:
    """Check for digits with an optional sign and fraction, ignoring commas and padding."""
    return _matches(_strip_commas(F.col(column)), _NUMBER)


@cache
def whole_number(column: str) -> Column:
    """Parse a bigint, truncating toward zero. Return 0 if non-numeric and null on overflow."""
    text = _strip_commas(F.col(column))
    return _normalize_text(text, "[0-9]++", _NUMBER, "${sign}0${digits}").try_cast(
        "bigint"
    )


def date_from_parts(year: str, month: str, day: str) -> Column:
    """Build a date from three string columns, or null if invalid or outside years 1 to 9999."""
    text = F.concat(year, F.lit("-"), month, F.lit("-"), day)
    clean_pattern = "[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}"
    accepted_pattern = "-".join([_DATE_PART] * 3)
    # The cast accepts years of four to seven digits, so padding with three zeros always works.
    return _normalize_text(
        text, clean_pattern, accepted_pattern, "000$1-$2-$3"
    ).try_cast("date")


def is_date_missing(*parts: str) -> Column:
    """Check whether any date part is missing or 0, which sources use to mean "unknown"."""
    return reduce(
        or_, (is_missing(part) | _matches(F.col(part), _ZERO) for part in parts)
    )


def iso_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd date from year 1 onward. Return null for anything else."""
    text = F.col(column)
    return F.when(
        _matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )
