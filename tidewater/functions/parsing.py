"""Strict parsing of numbers, dates and times held as text.

Bad cells become null instead of failing the job (the ``try_`` forms keep
ANSI mode on while tolerating junk input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal: digits, an optional fraction and an optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An ISO calendar day, exactly yyyy-MM-dd.
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Event times inside messages and scraped rows: yyyy-MM-dd HH:mm:ss.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Invoice times: month/day/year hour:minute, zero padding optional.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"
ASCII_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """A decimal cell as double after trimming spaces; anything else is null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """A decimal cell truncated toward zero to bigint; junk or overflow is null.

    Exact over the whole range: counts never pass through a double.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("decimal(38,18)").try_cast("bigint"))


def parse_iso_day(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text naming a real day as a date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_TEXT), c.try_cast("date"))


def parse_utc(c: Column | str, fmt: str) -> Column:
    """Wall-clock text in ``fmt`` read as a UTC instant, whatever the session time zone; else null."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_hour(ts: Column | str) -> Column:
    """The start of an instant's UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_text(ts: Column | str, fmt: str) -> Column:
    """An instant written as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def parse_event_time(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text naming a real UTC time, else null."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_TEXT), parse_utc(c, EVENT_TIME_FORMAT))


def parse_invoice_time(c: Column | str) -> Column:
    """``M/d/yyyy H:mm`` text (padding optional) as a UTC timestamp, else null."""
    return parse_utc(c, INVOICE_TIME_FORMAT)


def parse_digits(c: Column | str) -> Column:
    """Text made only of ASCII digits as bigint; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("bigint"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    day = _col(day)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
