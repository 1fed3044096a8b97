"""Parsers for raw strings: comma decimals, day-first dates and unsigned integers.

Each format has a regex that defines exactly which strings are valid, and a conversion for those
strings. Silver validates every column of every row but converts only the columns a query reads,
so separating validation from conversion lets Spark prune most conversions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    rlike,
    substring_index,
    trim,
    when,
)

type Text = Column | str


def trimmed(text: Text) -> Column:
    """Trim leading and trailing spaces, preserving tabs, no-break spaces and empty strings."""
    return trim(text)


def blank_to_null(text: Text) -> Column:
    """Trim the text and return null if it is empty, since a missing value is not zero."""
    trimmed_text = trimmed(text)
    return when(trimmed_text != "", trimmed_text)


@dataclass(frozen=True)
class TextFormat:
    """A validation regex and its converter. ``convert`` takes trimmed text matching ``pattern``."""

    pattern: str
    convert: Callable[[Column], Column]

    def fits(self, text: Text) -> Column:
        """Return whether the text is blank or matches the pattern; null for null input."""
        return rlike(text, lit(rf"^ *+(?:{self.pattern}|) *+\z"))

    def value(self, text: Text) -> Column:
        """Convert already validated text, returning null if it is blank."""
        return self.convert(blank_to_null(text))

    def parse(self, text: Text) -> Column:
        """Validate and convert the text, returning null if it is blank or invalid."""
        return when(self.fits(text), self.value(text))


def _to_amount(text: Column) -> Column:
    without_dots = replace(text, lit("."), lit(""))
    return replace(without_dots, lit(","), lit(".")).try_cast("decimal(10,2)")


def _to_date(text: Column) -> Column:
    # Unlike a date pattern, a cast does not depend on the session time zone or parser policy.
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    return concat(year, lit("-"), month, lit("-"), day).try_cast("date")


def _build_bounded_int_regex(max_value: int) -> str:
    """Build a regex matching integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    below_max_patterns = [
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(below_max_patterns)}|{digits})"


AMOUNT = TextFormat(
    r"[0-9][0-9.]{0,7},[0-9][0-9]"  # fast path for the common format
    r"|\.*+[+-]?(?=[,.]*+[0-9])"  # general case: optional sign, at least one digit, dots anywhere
    r"[0.]*+(?!(?:9\.*+){8},(?:\.*+9){2}\.*+[5-9])"  # reject values that round up to 100 million
    r"(?:[0-9]\.*+){0,8}(?:,[0-9.]*+)?",  # at most eight digits before the comma
    _to_amount,
)

_MULTIPLE_OF_FOUR = "[2468][048]|[13579][26]"
DATE = TextFormat(
    r"[012][1-8]/0[1-9]/[1-9][0-9][0-9][0-9]"  # fast path for the common format
    r"|(?:(?:[01]?[1-9]|10|2[0-8])/(?:0?[1-9]|1[0-2])"  # general case: days 1-28 of any month
    r"|(?:29|30)/(?:0?[13-9]|1[0-2])"  # days 29-30, except in February
    r"|31/(?:0?[13578]|1[02]))/[1-9][0-9]{3}"  # day 31 of 31-day months
    rf"|29/0?2/(?:[1-9][0-9](?:0[48]|{_MULTIPLE_OF_FOUR})|(?:{_MULTIPLE_OF_FOUR})00)",  # leap days
    _to_date,
)

UNSIGNED = TextFormat(
    _build_bounded_int_regex(2**31 - 1), lambda text: text.try_cast("int")
)


def locale_decimal(text: Text) -> Column:
    """Parse ``1.272,97`` as the ``decimal(10,2)`` 1272.97; null if blank, invalid or too large.

    Extra decimal places round half away from zero. A dot is always a grouping separator, so
    ``1272.97`` parses as 127297.00.
    """
    return AMOUNT.parse(text)


def dmy_date(text: Text) -> Column:
    """Parse ``1/3/2025`` or ``01/03/2025`` as March 1, 2025; null if blank or not a valid date."""
    return DATE.parse(text)


def unsigned_int(text: Text) -> Column:
    """Parse ``007`` as 7; null if blank, signed, fractional or too large for an ``int``."""
    return UNSIGNED.parse(text)
