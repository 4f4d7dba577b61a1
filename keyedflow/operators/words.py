"""Word counts: whole-input, windowed (tumbling, sliding), per-word sessions.

Tokens are exploded on the JVM and counted with ``groupBy``; Spark combines
counts map-side before the shuffle, so a heavily used word costs one
partial row per task rather than one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.times import epoch_millis, format_log_time
from keyedflow.functions.tokens import tokens
from keyedflow.operators.scan import session_sums


def word_occurrences(lines: DataFrame, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``word`` plus the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokens(text)).alias("word"))


def with_unit_weight(occurrences: DataFrame, word: str = "word", weight: str = "w") -> DataFrame:
    """Pair each word with a weight of 1, the input shape of the weighted sums."""
    return occurrences.select(word, F.lit(1).cast("bigint").alias(weight))


def positioned_tokens(lines: DataFrame, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 1-based position: ``keep`` columns, ``pos``, ``token``."""
    exploded = lines.select(*keep, F.posexplode(tokens(text)).alias("p", "token"))
    return exploded.select(*keep, (F.col("p") + 1).cast("int").alias("pos"), "token")


def word_counts(occurrences: DataFrame, word: str = "word", out: str = "cnt") -> DataFrame:
    """One row per distinct word with its number of occurrences."""
    return occurrences.groupBy(word).agg(F.count(F.lit(1)).alias(out))


def weighted_sums(rows: DataFrame, word: str = "word", weight: str = "w",
                  out: str = "cnt") -> DataFrame:
    """Sum of weights per word, over rows whose word and weight are both present."""
    valid = rows.where(F.col(word).isNotNull() & F.col(weight).isNotNull())
    return valid.groupBy(word).agg(F.sum(weight).cast("bigint").alias(out))


def windowed_counts(occurrences: DataFrame, size: str, slide: str | None = None,
                    ts: str = "ts", word: str = "word") -> DataFrame:
    """Occurrences per epoch-aligned window and word: window_start, window_end, word, cnt.

    With ``slide`` each row falls in ``size / slide`` windows; empty windows
    give no row.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    counted = occurrences.groupBy(win.alias("win"), word).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(F.col("win.start").alias("window_start"),
                          F.col("win.end").alias("window_end"), word, "cnt")


def sliced_window_counts(occurrences: DataFrame, tasks: int, size: str, slide: str | None = None,
                         ts: str = "ts", word: str = "word") -> DataFrame:
    """``windowed_counts`` in ``tasks`` tasks, of occurrences that lie in tasks by their column ``slice``.

    Windows and words grow in number with the input, so the counts are spread over as many tasks as the
    input needs.  Each slice is counted where it lies; a hot word sends one row per slice and window.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    counted = occurrences.groupBy("slice", win.alias("win"), word).agg(F.count(F.lit(1)).alias("cnt"))
    summed = counted.repartition(tasks, "win", word).groupBy("win", word).agg(F.sum("cnt").alias("cnt"))
    return summed.select(F.col("win.start").alias("window_start"),
                         F.col("win.end").alias("window_end"), word, "cnt")


def windowed_sums(rows: DataFrame, size: str, ts: str = "ts", word: str = "word",
                  weight: str = "w", out: str = "total") -> DataFrame:
    """Sum of weights per tumbling window and word: window_start, word, total."""
    valid = rows.where(F.col(word).isNotNull() & F.col(weight).isNotNull())
    summed = valid.groupBy(F.window(ts, size).alias("win"), word).agg(
        F.sum(weight).cast("bigint").alias(out))
    return summed.select(F.col("win.start").alias("window_start"), word, out)


def interval_counts(occurrences: DataFrame, seconds: int, ts: str = "ts",
                    word: str = "word") -> DataFrame:
    """Counts per 2 s (or any) interval, labelled with the formatted interval start.

    Each count covers exactly the rows whose time fell in the interval, and
    counts never carry over to the next one.
    """
    return labelled_counts(windowed_counts(occurrences, f"{seconds} seconds", ts=ts, word=word), word)


def labelled_counts(counted: DataFrame, word: str = "word") -> DataFrame:
    """Window counts with the formatted start of their window: window_start, word, cnt."""
    return counted.select(format_log_time("window_start").alias("window_start"), word, "cnt")


def word_sessions(occurrences: DataFrame, gap_seconds: float, ts: str = "ts", word: str = "word",
                  out: str = "cnt") -> DataFrame:
    """Per-word activity sessions: word, session_start, session_end and the count ``out``."""
    return session_sums(occurrences, word, gap_seconds, {out: F.lit(1)}, ts)


def window_start_millis(df: DataFrame, column: str = "window_start",
                        out: str = "window_start_ms") -> DataFrame:
    """Replace a window start timestamp by epoch milliseconds."""
    return df.withColumn(out, epoch_millis(column)).drop(column)
