"""Time parsing and stamping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant in UTC: date 'T' time, optional fraction, then 'Z' or '+00:00'.
_ISO_UTC = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)$"


def iso_utc_time(text: Column) -> Column:
    """ISO-8601 UTC text to TIMESTAMP_NTZ holding the UTC wall time.

    Only the 'Z' and '+00:00' forms are read; null or unreadable text gives
    null. The result does not depend on the session time zone.
    """
    body = F.regexp_extract(text, _ISO_UTC, 1)
    return F.when(text.rlike(_ISO_UTC), body.try_cast("timestamp_ntz"))


def hour_of(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, from its own fields, so the
    result does not depend on the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def is_error_level(level: Column) -> Column:
    """Level equals 'error' ignoring case and surrounding white space."""
    return F.coalesce(F.lower(F.regexp_replace(level, r"^\s+|\s+$", "")) == "error", F.lit(False))


def epoch_millis_of_second(as_of: dt.datetime | None = None) -> Column:
    """Load time as epoch milliseconds truncated to whole seconds, one value
    for the whole query. ``as_of`` is a UTC instant; by default, now."""
    if as_of is None:
        return (F.unix_seconds(F.current_timestamp()) * F.lit(1000)).cast("bigint")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(int(as_of.timestamp()) * 1000).cast("bigint")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)
