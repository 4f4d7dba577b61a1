"""Time parsing, formatting and window arithmetic.

All times are UTC; the session time zone is set to UTC by ``build_session``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event-log time format, as text and as a Spark datetime pattern.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOG_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss``: null for any other shape or an invalid date.

    The shape check rejects padding, a ``T`` separator, missing seconds and
    short fields; ``try_to_timestamp`` then rejects dates such as 30 February
    and hour 24.
    """
    text = _col(text)
    return F.when(text.rlike(LOG_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def format_log_time(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text; fractions of a second are cut."""
    return F.date_format(_col(ts), LOG_TIME_FORMAT)


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds (bigint)."""
    return F.unix_millis(_col(ts))


def epoch_seconds_to_ts(seconds: Column | str) -> Column:
    """Whole epoch seconds (bigint) as a timestamp."""
    return F.timestamp_seconds(_col(seconds))


# The first and last microsecond a timestamp can hold.
MIN_MICROS, MAX_MICROS = -(1 << 63), (1 << 63) - 1


def minus_micros(us: Column | str, less: Column | int) -> Column:
    """``us - less`` in microseconds, or the earliest time where that would be before it."""
    return F.coalesce(F.try_subtract(_col(us), less if isinstance(less, Column) else F.lit(less)),
                      F.when(_col(us).isNotNull(), F.lit(MIN_MICROS)))


def plus_micros(us: Column | str, more: int) -> Column:
    """``us + more`` in microseconds, or the latest time where that would be past it."""
    return F.coalesce(F.try_add(_col(us), F.lit(more)), F.when(_col(us).isNotNull(), F.lit(MAX_MICROS)))


def window_start(ts: Column | str, size_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` that holds ``ts``.

    Integer arithmetic on microseconds, so it stays inside generated code and
    floors correctly before 1970.
    """
    size_us = int(size_seconds * 1_000_000)
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(minus_micros(micros, F.pmod(micros, F.lit(size_us))))


def window_end_micros(ts: Column | str, size_seconds: int) -> Column:
    """End of the window that holds ``ts``, in epoch microseconds."""
    return plus_micros(F.unix_micros(window_start(ts, size_seconds)), int(size_seconds * 1_000_000))
