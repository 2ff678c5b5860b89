"""Event-time parsing of the feed's creation-time strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's timestamp form: date, 'T', time, a dot, one to three fraction
# digits and a literal 'Z' (UTC).  Anything else is not an event time.
FEED_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}Z$"


def event_time(created_at: Column) -> Column:
    """UTC instant of a feed timestamp, cut (not rounded) to whole seconds.

    Returns null unless the string has exactly the feed form with a real
    calendar date and time.  The seconds part is re-attached to an explicit
    'Z' offset, so the result does not depend on the session time zone, and
    ``try_to_timestamp`` keeps ANSI mode from failing on impossible dates.
    """
    whole_seconds = F.concat(F.substring(created_at, 1, 19), F.lit("Z"))
    parsed = F.try_to_timestamp(whole_seconds, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(created_at.rlike(FEED_TIME_REGEX), parsed)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and a 'Z'."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / 1_000_000)
    frac = micros - secs * 1_000_000
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = secs - F.floor(secs / 86400) * 86400
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06dZ",
            day.cast("string"),
            F.floor(sod / 3600).cast("int"),
            F.floor((sod % 3600) / 60).cast("int"),
            (sod % 60).cast("int"),
            frac.cast("int"),
        ),
    )
