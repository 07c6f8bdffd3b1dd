"""Column expressions that normalise the two film sources.

Every helper returns a native Spark ``Column``; nothing here runs Python per
row, so the expressions stay inside whole-stage code generation and filters
built on them can be pushed to the scan where Spark allows it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The catalogue dumps mark a missing value with these two characters
#: (a backslash and a capital N); they are data, never a real null.
SENTINEL = "\\N"

#: A site title ending in a four-digit year in brackets, optionally followed
#: by white space: ``Name (1995)``.
TRAILING_YEAR = r"\(([0-9]{4})\)\s*$"

#: A whole number as the catalogue writes it: ASCII digits with an optional
#: leading minus.
WHOLE_NUMBER = r"^-?[0-9]+\z"

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: str | Column) -> Column:
    """Keep only the ASCII digits 0-9, leading zeros included.

    ``tt0089808`` gives ``0089808``; an id without digits gives ``''``; null
    stays null. Non-ASCII numerals are removed, so ids from both sources
    compare as plain digit strings.
    """
    return F.regexp_replace(col(c), "[^0-9]", "")


def split_literal(c: str | Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty items and white space.

    ``'A||B'`` split on ``'|'`` gives three items and ``''`` gives one empty
    item; null gives a null list.
    """
    return F.split(col(c), re.escape(delimiter), -1)


def trailing_year(c: str | Column) -> Column:
    """The four-digit year of a ``Name (YYYY)`` title as an int, else null."""
    c = col(c)
    return F.when(c.rlike(TRAILING_YEAR), F.regexp_extract(c, TRAILING_YEAR, 1).cast("int"))


def title_without_year(c: str | Column) -> Column:
    """The title with a trailing ``(YYYY)`` removed, trimmed at both ends.

    Titles without such a year are only trimmed, so ``Station 5`` and
    ``Show (2006-2007)`` stay whole.
    """
    return trim_space(F.regexp_replace(col(c), TRAILING_YEAR, ""))


def trim_space(c: str | Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def whole_number(c: str | Column) -> Column:
    """Read catalogue text as a 32-bit int: digits with an optional minus.

    The sentinel, empty strings, spaces, decimals and values that do not fit
    32 bits all give null.
    """
    c = col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def flag(c: str | Column) -> Column:
    """``'1'`` is true, ``'0'`` is false, anything else null."""
    c = col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def utc_day(epoch_seconds: str | Column) -> Column:
    """The UTC calendar date of whole epoch seconds, whatever the session zone."""
    return F.date_from_unix_date(F.floor(col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_timestamp(epoch_seconds: str | Column) -> Column:
    """The instant that many whole seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(col(epoch_seconds))


def exact_decimal(c: str | Column) -> Column:
    """Read a rating as an exact decimal with six places (null if unparsable)."""
    return col(c).try_cast("decimal(20,6)")


EXACT = "decimal(38,0)"


def exact_integer(c: str | Column) -> Column:
    """Cast to a 38-digit exact integer for overflow-free rounding arithmetic."""
    return col(c).cast(EXACT)


def round_half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Round ``numerator / denominator`` half up to ``places`` decimals, exactly.

    Both arguments must be exact integers (see :func:`exact_integer`). The
    quotient is scaled by ``10**places`` and rounded in integer arithmetic,
    ``(2|N| + |D|) div 2|D|`` with the sign restored, and only then divided
    back, so exact ties such as 4.65 always round up instead of depending on
    binary floating point. A zero or null denominator gives null.
    """
    n = exact_integer(numerator) * F.lit(10**places).cast(EXACT)
    d = exact_integer(denominator)
    top = (F.abs(n) * F.lit(2).cast(EXACT) + F.abs(d)).cast(EXACT)
    bottom = F.when(d != 0, (F.abs(d) * F.lit(2).cast(EXACT)).cast(EXACT))
    quotient = ((top - top % bottom) / bottom).cast(EXACT)
    signed = (quotient * (F.signum(n) * F.signum(d)).cast(EXACT)).cast(EXACT)
    return (signed / F.lit(10**places).cast(EXACT)).cast("double")
