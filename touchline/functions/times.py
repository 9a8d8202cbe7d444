"""Time parsing and calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two spellings of event time the collector writes, both in UTC.
SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_UTC_FORM = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$"

MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ`` text, read as UTC.

    Any other text, or an impossible date, gives null.
    """
    if isinstance(text, str):
        text = F.col(text)
    spaced = F.when(text.rlike(SPACE_FORM), text).when(
        text.rlike(ISO_UTC_FORM), F.regexp_replace(text, ISO_UTC_FORM, "$1 $2")
    )
    return F.try_to_timestamp(
        F.concat(spaced, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    if isinstance(ts, str):
        ts = F.col(ts)
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_slice(ts: Column, seconds: int) -> Column:
    """Index of the fixed-width time slice holding ``ts``; monotone in ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
