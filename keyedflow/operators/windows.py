"""Event counts in time windows, event-time watermarks and late rows.

Batch forms compute what a stream would emit, with the strictest repeatable
watermark: it moves after every row in arrival order, to the largest event
time seen so far less the allowed disorder.  A row is late when its window
has already closed, i.e. ``window end - 1 ms <= watermark``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.times import format_log_time, minus_micros, window_end_micros, window_start
from keyedflow.operators.scan import running, seq_chunk

SEQ_CHUNK_ROWS = 1 << 20


def type_counts(events: DataFrame, size_seconds: int = 2, ts: str = "ts",
                key: str = "event_type") -> DataFrame:
    """Rows per window and type, labelled by formatted start: window_start, <key>, cnt."""
    counted = events.groupBy(window_start(ts, size_seconds).alias("_start"), key).agg(
        F.count(F.lit(1)).alias("cnt"))
    return counted.select(format_log_time("_start").alias("window_start"), key, "cnt")


def with_watermark_check(rows: DataFrame, delay_seconds: float = 1, size_seconds: int = 2,
                         ts: str = "ts", order: str = "seq", keys: Sequence[str] = (),
                         rows_per_chunk: int = SEQ_CHUNK_ROWS,
                         seen_before_us: int | Column | None = None) -> DataFrame:
    """Add ``watermark`` (before the row) and ``late`` for each row, in ``order``.

    ``keys`` gives one watermark per key (for example per log); none gives
    one for the whole input, still computed in parallel chunks of ``order``.
    ``seen_before_us`` is the largest event time (epoch microseconds) of
    rows that came before this input, as a stream carries it between
    micro-batches; give a column if it differs by key.
    """
    delay_us = int(delay_seconds * 1_000_000)
    seen = running(rows, list(keys), [order], seq_chunk(order, rows_per_chunk),
                   F.unix_micros(F.col(ts)), how="max", inclusive=False, out="_max_before")
    if seen_before_us is not None:
        before = seen_before_us if isinstance(seen_before_us, Column) else F.lit(seen_before_us)
        seen = seen.withColumn("_max_before", F.greatest("_max_before", before))
    watermark_us = minus_micros("_max_before", delay_us)
    late = F.coalesce(window_end_micros(ts, size_seconds) - F.lit(1000) <= watermark_us, F.lit(False))
    return seen.withColumn("watermark", F.timestamp_micros(watermark_us)).withColumn("late", late).drop("_max_before")


def late_corrections(published: DataFrame, late: DataFrame, size_seconds: int = 2, ts: str = "ts",
                     key: str = "event_type") -> DataFrame:
    """Corrections of ``published`` window counts for rows that came ``late``.

    ``published`` has window_start, <key> and cnt as ``type_counts`` gives them.  One row per window
    and type with late rows: window_start, <key>, published_cnt, late_cnt, corrected_cnt.
    """
    missed = type_counts(late, size_seconds, ts, key).withColumnRenamed("cnt", "late_cnt")
    before = F.coalesce("cnt", F.lit(0))
    return missed.join(published, ["window_start", key], "left").select(
        "window_start", key, before.alias("published_cnt"), "late_cnt", (before + F.col("late_cnt")).alias("corrected_cnt"))


def corrected_counts(published: DataFrame, corrections: DataFrame, key: str = "event_type") -> DataFrame:
    """``published`` with each corrected window and type brought up to its corrected count."""
    new = corrections.select("window_start", key, F.col("corrected_cnt").alias("_new"))
    return published.join(new, ["window_start", key], "full").select(
        "window_start", key, F.coalesce("_new", "cnt").alias("cnt"))


def rollup(rows: DataFrame, aggregates: Sequence[Column], size_seconds: int = 3600, keys: Sequence[str] = ("event_type",),
           ts: str = "ts", label: str = "hour_start") -> DataFrame:
    """Any ``aggregates`` per ``keys`` and epoch-aligned window of ``ts``: <keys>, <label>, one column each.

    Aggregates that Spark can combine before the shuffle keep a hot key cheap.  Rows without a key or
    time are left out.
    """
    present = rows.dropna(subset=[*keys, ts])
    return present.groupBy(*keys, window_start(ts, size_seconds).alias(label)).agg(*aggregates)


def time_of_peak(value: str, ts: str = "ts") -> Column:
    """Aggregate: the earliest ``ts`` of a row that has the largest ``value``; null without values."""
    ranked = F.struct(F.col(value), (-F.unix_micros(ts)).alias("early"))
    return F.timestamp_micros(-F.max(F.when(F.col(value).isNotNull(), ranked))["early"])


def per_minute_ratio(events: DataFrame, numerator: str = "click", denominator: str = "exposure",
                     ts: str = "ts", key: str = "event_type") -> DataFrame:
    """Per minute: clicks, exposures and clicks / exposures (null without exposures)."""
    counted = events.where(F.col(key).isin(numerator, denominator))
    per_minute = counted.groupBy(window_start(ts, 60).alias("minute_start")).agg(
        F.count(F.when(F.col(key) == numerator, 1)).alias("clicks"),
        F.count(F.when(F.col(key) == denominator, 1)).alias("exposures"))
    ratio: Column = F.when(F.col("exposures") > 0,
                           F.col("clicks").cast("double") / F.col("exposures"))
    return per_minute.withColumn("ratio", ratio)
