"""Turning raw lines into typed rows, with malformed lines set apart.

Event lines read ``<event_type>|<yyyy-MM-dd HH:mm:ss>`` with any further
``|`` fields ignored; mark lines read ``<key> <epoch seconds>``.  Parsing is a
pure projection, so it runs inside generated code and works the same on a
batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.times import format_log_time, parse_log_time
from keyedflow.functions.tokens import split_fields

EVENT_FIELDS = ["seq", "arrival_ts", "collector", "event_type", "ts"]
MAX_EPOCH_SECONDS = 9_223_372_036_854


def parse_event_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``event_type``, ``ts`` and ``reason`` (null when the line is well formed).

    Reasons: ``null`` for a null line, ``no_time`` when there is no second
    field, ``bad_time`` when the second field is not a valid strict time.
    """
    parts = split_fields(F.col(value), "|")
    field2 = F.get(parts, 1)
    ts = parse_log_time(field2)
    reason = (F.when(F.col(value).isNull(), F.lit("null"))
              .when(field2.isNull(), F.lit("no_time"))
              .when(ts.isNull(), F.lit("bad_time")))
    return lines.select("*", F.get(parts, 0).alias("event_type"), ts.alias("ts"),
                        reason.alias("reason"))


def distinct_lines(lines: DataFrame, key: str = "seq") -> DataFrame:
    """One row per arrival number; rows sharing it are exact copies."""
    return lines.dropDuplicates([key])


def well_formed_events(lines: DataFrame) -> DataFrame:
    """Typed events of the distinct well-formed lines: seq, arrival_ts, collector, event_type, ts."""
    parsed = parse_event_lines(distinct_lines(lines))
    return parsed.where(F.col("reason").isNull()).select(*EVENT_FIELDS)


def malformed_events(lines: DataFrame) -> DataFrame:
    """The distinct malformed lines with why they failed: seq, collector, value, reason."""
    parsed = parse_event_lines(distinct_lines(lines))
    return parsed.where(F.col("reason").isNotNull()).select("seq", "collector", "value", "reason")


def split_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed events, quarantined lines) from one parse of the distinct lines."""
    parsed = parse_event_lines(distinct_lines(lines))
    good = parsed.where(F.col("reason").isNull()).select(*EVENT_FIELDS)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "collector", "value", "reason")
    return good, bad


def parse_marks(lines: DataFrame, side: str | None = None, value: str = "value") -> DataFrame:
    """Add ``key`` and ``ts`` parsed from ``<key> <epoch seconds>``; ``ok`` flags a good line.

    The line is split at each single space, so a double space or a tab
    leaves no valid second field.  Field 2 must be a whole number (an
    optional minus sign and digits); it is taken as seconds as written.
    """
    parts = F.split(F.col(value), " ", -1)
    field2 = F.get(parts, 1)
    field2 = F.regexp_replace(field2, r"^(-?)0+(?=[0-9])", "$1")
    digits = field2.rlike(r"^-?[0-9]{1,13}\z")
    # Beyond this many seconds a time no longer fits Spark's microsecond clock.
    seconds = F.when(digits & (F.abs(field2.cast("bigint")) <= F.lit(MAX_EPOCH_SECONDS)),
                     field2.cast("bigint"))
    out = lines.select("*", F.get(parts, 0).alias("key"),
                       F.timestamp_seconds(seconds).alias("ts"),
                       (F.col(value).isNotNull() & seconds.isNotNull()).alias("ok"))
    if side is not None:
        out = out.withColumn("side", F.lit(side))
    return out


def well_formed_marks(lines: DataFrame, side: str) -> DataFrame:
    """Typed marks of one log: side, seq, key, ts."""
    return parse_marks(lines, side).where("ok").select("side", "seq", "key", "ts")


def malformed_marks(lines: DataFrame, side: str) -> DataFrame:
    """The lines of one log that do not parse: side, seq, value."""
    return parse_marks(lines, side).where(~F.col("ok")).select("side", "seq", "value")


def render_event_lines(events: DataFrame) -> DataFrame:
    """Shared events as log lines ``<event_type>|<yyyy-MM-dd HH:mm:ss>``: event_id, value."""
    rows = events.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull())
    return rows.select("event_id", F.concat(F.col("event_type"), F.lit("|"),
                                            format_log_time("ts")).alias("value"))
