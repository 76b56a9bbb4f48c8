"""Lenient, strict-format parsers for raw text columns.

Raw feeds arrive as text. Every parser here returns null for text it does
not accept instead of raising, so ANSI mode never aborts a job on one bad
value. All of them are built from JVM-side expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally followed by a space or `T` and
# hh:mm:ss. Nothing else (no blanks, no other separators) is accepted.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"

# Accepted money text: a plain decimal number, surrounding blanks allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"

# Accepted integer text: digits with an optional sign, surrounding blanks allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

MONEY_TYPE = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_timestamp(c: Column | str) -> Column:
    """Text to a UTC timestamp; anything but the accepted forms is null.

    Calendar validity is checked too, so `2023-02-30 10:00:00` is null. The
    result does not depend on the session time zone, because the text is given
    one. The cast alone would accept more forms than the pattern.
    """
    c = _col(c)
    clock = F.when(F.length(c) == 10, F.lit(" 00:00:00Z")).otherwise(F.lit("Z"))
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.concat(c, clock).try_cast("timestamp"))


def safe_decimal(c: Column | str, type_name: str = MONEY_TYPE) -> Column:
    """Plain decimal text to a decimal, rounded half up; other text or overflow is null.

    The cast itself ignores surrounding blanks; the pattern only admits plain numbers.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(type_name))


def brazilian_amount(c: Column | str) -> Column:
    """Text such as `R$ 1.234,50` as plain decimal text, `1234.50`; null for anything else.

    Digits may be grouped in threes by dots, a comma precedes the cents, and spaces around them are ignored.
    """
    number = F.regexp_extract(_col(c), r"^ *(?:R\$)? *((?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]+)?) *\z", 1)
    return F.when(number != "", F.translate(number, ",.", "."))


def safe_int(c: Column | str) -> Column:
    """Integer text to int; decimals such as `4.0`, words and overflow are null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def title_case(c: Column | str) -> Column:
    """Upper first letter and lower rest of every space-separated word; blanks, accents and hyphens stay."""
    return F.initcap(_col(c))


def upper_case(c: Column | str) -> Column:
    return F.upper(_col(c))


def lower_case(c: Column | str) -> Column:
    return F.lower(_col(c))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    wall = _col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days between the UTC dates of two timestamps; null when either is null."""
    return F.datediff(utc_day(end), utc_day(start))


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the week holding a timestamp, as a timestamp."""
    day = utc_day(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday, so (dow + 5) % 7 counts days since Monday.
    return utc_midnight(F.date_sub(day, (F.dayofweek(day) + 5) % 7))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_day(ts), "month")


def utc_midnight(day: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp, independent of the session time zone."""
    day = _col(day)
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def text(c: Column | str) -> Column:
    """A column compared as text, for deterministic tie-breaking across types."""
    return _col(c).cast("string")
