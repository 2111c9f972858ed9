"""Calendar features of zone-less action times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_seconds(ts: Column) -> Column:
    """Seconds on the clock since 1970; no day is longer or shorter, as zone-less times have no clock changes."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("long")


def time_features(ts: Column, reference: dt.datetime, as_of: dt.date | None = None) -> dict[str, Column]:
    """Date and time text, an hour key, offsets from ``reference`` and day flags.

    Every feature is NULL when ``ts`` is NULL. ``as_of`` defaults to the
    current date of the session.
    """
    # Built from text: a Python datetime literal would pass through the local zone.
    ref = F.lit(reference.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    text = ts.cast("string")
    day = F.to_date(ts)
    ref_micros = (reference - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    as_of_day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return {
        "date_text": F.substring(text, 1, 10),
        "time_text": F.substring(text, 12, 8),
        "date_hour": F.concat(F.substring(text, 1, 10), F.lit("_"), F.substring(text, 12, 2)),
        "seconds_from_ref": F.call_function("div", clock_seconds(ts) * 1_000_000 - ref_micros, F.lit(1_000_000)),
        "is_before": ts < ref,
        "is_after": ts > ref,
        "is_as_of_day": day == as_of_day,
        "is_day_before": day == F.date_sub(as_of_day, 1),
    }
