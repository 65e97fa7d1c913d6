"""Parsing of raw date text and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with a yyyy-MM-dd date, optionally followed by a space or 'T' and anything.
DATE_PREFIX = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T].*)?\z"


def parse_date_text(text: Column) -> Column:
    """The calendar date that trimmed text starts with, or null.

    After trimming spaces, the text must start with a valid ``yyyy-MM-dd`` date followed by nothing
    or by a space or ``T`` and anything. Impossible dates such as ``2023-02-30`` give null.
    """
    head = F.regexp_extract(F.trim(text), DATE_PREFIX, 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def has_time_part(text: Column) -> Column:
    """True when trimmed date text carries anything after its ``yyyy-MM-dd`` head."""
    return F.length(F.trim(text)) > 10


def days_from_midnight(start_date: Column, end_ts: Column) -> Column:
    """Whole days from a date's midnight to a timestamp, rounded down.

    The time of day is below one day, so this is the difference of calendar dates; it needs no
    time zone.
    """
    return F.datediff(F.to_date(end_ts), start_date)


def whole_days_between(start_ts: Column, end_ts: Column) -> Column:
    """Whole days between two timestamps without time zone, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start_ts, end_ts)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
