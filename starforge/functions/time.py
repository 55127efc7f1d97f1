"""Epoch, calendar and date-text helpers.  All of them assume a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import _c

# The calendar columns of a time dimension, in table order.
CALENDAR_PARTS = ("hour", "day", "week", "month", "year")


def from_epoch_millis(col) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_c(col))


def from_epoch_whole_seconds(col) -> Column:
    """Epoch milliseconds cut to whole seconds by integer division."""
    return F.timestamp_seconds(F.floor(_c(col) / 1000).cast("bigint"))


def format_timestamp(col, pattern: str = "MMM dd yyyy HH:mm:ss") -> Column:
    """Display text such as 'Nov 05 2018 21:01:46'."""
    return F.date_format(_c(col), pattern)


def parse_timestamp(col, pattern: str = "yyyy-MM-dd HH:mm:ss Z") -> Column:
    """Parse timestamp text; text that does not fit gives null."""
    return F.try_to_timestamp(_c(col), F.lit(pattern))


def calendar_parts(col) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and year as ints."""
    ts = _c(col)
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
    }


def weekday_label(col, style: str = "number") -> Column:
    """Day of week in one of the encodings the star loads use.

    ``number``: 1..7 with Sunday 1; ``abbr``: 'Sun'..'Sat'; ``upper``: 'SUN'..'SAT';
    ``zero_text``: '0'..'6' with Sunday '0'.
    """
    ts = _c(col)
    if style == "number":
        return F.dayofweek(ts).cast("int")
    if style == "abbr":
        return F.date_format(ts, "EEE")
    if style == "upper":
        return F.upper(F.date_format(ts, "EEE"))
    if style == "zero_text":
        return (F.dayofweek(ts) - 1).cast("string")
    raise ValueError(f"unknown weekday style {style!r}")


def from_day_offset(col, epoch: str = "1960-01-01") -> Column:
    """Whole days since ``epoch`` as a date; null stays null."""
    return F.date_add(F.lit(epoch).cast("date"), _c(col).try_cast("int"))


def parse_compact_date(col, pattern: str) -> Column:
    """Dates written without separators, such as yyyyMMdd or MMddyyyy; invalid text gives null."""
    return F.try_to_date(_c(col), pattern)
