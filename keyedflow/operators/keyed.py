"""Per-key running state in batch form: counters, resetting counters and heartbeats.

These compute, from a whole table, exactly what the keyed stream
handlers in ``keyedflow.streaming.carried`` write micro-batch by micro-batch.  Keys
such as ``value % 2`` have only a few values, so every running value is a
chunked prefix (see ``keyedflow.operators.scan``) rather than a window over
one key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import running, seq_chunk

SEQ_CHUNK_ROWS = 1 << 20
_TICKS_PER_ROW = 4096


def parity_key(value: Column | str) -> Column:
    """``value % 2`` with the sign of ``value`` kept (-1, 0 or 1), as JVM remainder does."""
    value = F.col(value) if isinstance(value, str) else value
    return value % F.lit(2)


def running_count(rows: DataFrame, key: str = "key", order: str = "seq", out: str = "cnt",
                  rows_per_chunk: int = SEQ_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: rows of the same key up to and including this one, in ``order``."""
    counted = running(rows, [key], [order], seq_chunk(order, rows_per_chunk), F.lit(1),
                      how="sum", out=out)
    return counted.withColumn(out, F.col(out).cast("bigint"))


def key_first_times(rows: DataFrame, key: str = "key", ts: str = "ts") -> DataFrame:
    """Each key's first and last time: <key>, _first_us, _last_us (a small table)."""
    return rows.groupBy(key).agg(F.min(F.unix_micros(ts)).alias("_first_us"),
                                 F.max(F.unix_micros(ts)).alias("_last_us"))


def resetting_count(rows: DataFrame, period_seconds: float = 10, key: str = "key", ts: str = "ts",
                    order: str = "seq", rows_per_chunk: int = SEQ_CHUNK_ROWS) -> DataFrame:
    """Add ``period_start`` and ``cnt``: the count within the key's current period.

    Periods are ``[f + k * period, f + (k + 1) * period)`` from the key's first
    time ``f``; a row exactly on a boundary opens the new period.
    """
    period_us = int(period_seconds * 1_000_000)
    firsts = key_first_times(rows, key, ts).select(key, "_first_us")
    with_first = rows.join(firsts, key, "inner")
    k = F.floor((F.unix_micros(ts) - F.col("_first_us")) / F.lit(period_us))
    start_us = F.col("_first_us") + k * F.lit(period_us)
    with_period = with_first.withColumn("period_start", F.timestamp_micros(start_us.cast("bigint")))
    counted = running(with_period, [key, "period_start"], [order],
                      seq_chunk(order, rows_per_chunk), F.lit(1), how="sum", out="cnt")
    return counted.withColumn("cnt", F.col("cnt").cast("bigint")).drop("_first_us")


def tick_numbers(spans: DataFrame, first: str, last: str, out: str) -> DataFrame:
    """Each row of ``spans`` once for every number ``out`` from its ``first`` to its ``last``.

    Numbers are made in blocks of at most ``_TICKS_PER_ROW``, which are spread over tasks.
    """
    more = F.floor((F.col(last) - F.col(first)) / _TICKS_PER_ROW).cast("bigint")
    blocks = spans.where(F.col(last) >= F.col(first)).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), more))).repartition("_block", first, last)
    lo = F.col(first) + F.col("_block") * _TICKS_PER_ROW
    hi = F.least(F.col(last), lo + (_TICKS_PER_ROW - 1))
    return blocks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_block")


def heartbeat_counts(rows: DataFrame, interval_seconds: float = 2, key: str = "key",
                     ts: str = "ts") -> DataFrame:
    """Ticks every interval from each key's first row, with rows since the previous tick.

    A tick at ``t`` counts rows in ``[t - interval, t)``; ticks run from
    ``first + interval`` to the first tick after the key's last row, zeros
    included.  Rows are counted per tick first, then the idle ticks are added.
    """
    interval_us = int(interval_seconds * 1_000_000)
    spans = key_first_times(rows, key, ts)
    with_first = rows.join(spans.select(key, "_first_us"), key, "inner")
    tick_no = (F.floor((F.unix_micros(ts) - F.col("_first_us")) / F.lit(interval_us)) + 1)
    counted = with_first.groupBy(key, tick_no.cast("bigint").alias("_k")).agg(
        F.count(F.lit(1)).alias("cnt"))
    last_k = F.floor((F.col("_last_us") - F.col("_first_us")) / F.lit(interval_us)) + 1
    ranges = spans.select(key, "_first_us", F.lit(1).cast("bigint").alias("_one"), last_k.cast("bigint").alias("_last"))
    ticks = tick_numbers(ranges, "_one", "_last", "_k")
    joined = ticks.join(counted, [key, "_k"], "left")
    return joined.select(
        key, F.timestamp_micros(F.col("_first_us") + F.col("_k") * F.lit(interval_us)).alias("tick"),
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))


