"""Event-time parsing.

``created_at`` is ISO-8601 text such as ``2026-03-14T05:06:07Z``.  A time is
valid when it is ``YYYY-MM-DDTHH:MM:SS``, optionally with a fraction of one to
six digits, then ``Z``, and names a real UTC instant.  Anything else (null,
empty text, day-first dates, impossible dates) parses to null, so no bad row
can fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"

# Spark datetime pattern for the same text; the fraction is optional and
# accepts 1 to 6 digits, and X reads the final Z as a zero UTC offset.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def event_time(text: Column) -> Column:
    """Parse event-time text to a timestamp; null when not valid."""
    return F.when(text.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def event_hour(text: Column) -> Column:
    """The event time truncated to its UTC clock hour."""
    return F.date_trunc("hour", event_time(text))


def time_status(text: Column) -> Column:
    """'missing' for null text, 'valid' when it parses, else 'invalid'."""
    return (F.when(text.isNull(), F.lit("missing"))
            .when(event_time(text).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))
