"""Column expressions that turn raw log text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; bad input yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action times: yyyy-MM-dd H:mm:ss with a one- or two-digit hour.
# \z is the very end: $ would let a final line break pass.
ACTION_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}\z"
DAY_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd H:mm:ss`` to a zone-less timestamp; anything else is NULL.

    The layout is matched first; the cast then rejects impossible dates and
    times, second 60 among them, whatever the session's time zone.
    """
    text = _col(c)
    return F.when(text.rlike(ACTION_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` to a date; invalid or differently laid out text is NULL."""
    text = _col(c)
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strip_space(c: Column | str) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(_col(c), r"(?U)\A\s+|\s+\z", "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    return F.nullif(_col(c), F.lit(""))


def parse_id_list(c: Column | str) -> Column:
    """Comma-joined id text to ``array<bigint>``.

    NULL or empty text gives NULL. Pieces are trimmed; empty pieces and pieces
    that are not base-10 integers are dropped; order and repeats are kept.
    """
    text = _col(c)
    pieces = F.transform(F.split(text, ","), strip_space)
    numeric = F.filter(pieces, lambda p: p.rlike(INTEGER_PATTERN))
    # try_cast turns an out-of-range integer into NULL, which is then dropped.
    ids = F.filter(F.transform(numeric, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())
    return F.when(blank_to_null(text).isNotNull(), ids)


def split_list_param(c: Column | str) -> Column:
    """Comma-joined parameter text to ``array<string>``; empty pieces dropped, no trimming."""
    text = _col(c)
    return F.when(blank_to_null(text).isNotNull(),
                  F.filter(F.split(text, ","), lambda p: p != F.lit("")))
