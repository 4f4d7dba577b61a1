"""Running aggregates and sessions that stay parallel when one key is huge.

A running value over ``Window.partitionBy(key).orderBy(order)`` puts every row
of a key in one task; with no key at all it puts the whole table in one
task.  Here the order column is cut into ranges ("chunks"):

1. the running value is computed inside each (key, chunk) -- a bounded group;
2. each (key, chunk) is folded to one row, a small table;
3. a window over that small table gives what all earlier chunks contribute;
4. the contribution is joined back on (key, chunk) and combined.

Steps 1, 2 and 4 share one hash partitioning on (key, chunk), so the big
rows are shuffled once.  The small table is joined back with a null-safe
equi-join (a null key is a group of its own); adaptive execution broadcasts
it when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.times import minus_micros, plus_micros

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``cols`` where null keys match each other (a null key is a group too)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def seq_chunk(order: str, rows_per_chunk: int) -> Column:
    """Chunk of a dense integer order column (such as an arrival number)."""
    return F.floor(F.col(order) / F.lit(rows_per_chunk)).cast("bigint")


def time_chunk(ts: str, seconds: int) -> Column:
    """Chunk of a timestamp column: epoch-aligned ranges of ``seconds``."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(int(seconds) * 1_000_000)).cast("bigint")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column,
            value: Column | str, how: str = "sum", inclusive: bool = True,
            out: str = "running") -> DataFrame:
    """Add ``out``: the running ``how`` (sum, max or min) of ``value`` per ``keys``.

    ``order`` must be a total order within a key and ``chunk`` must never
    decrease along it.  With ``inclusive=False`` a row sees only earlier rows
    (null when there are none).
    """
    return running_many(df, keys, order, chunk, [(value, how, out)], inclusive)


def running_many(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column,
                 specs: Sequence[tuple[Column | str, str, str]], inclusive: bool = True) -> DataFrame:
    """Several running values in one pass: ``specs`` holds (value, how, out) triples."""
    keys = list(keys)
    base = df.withColumn("_chunk", chunk)
    names = []
    for i, (value, _, _) in enumerate(specs):
        base = base.withColumn(f"_v{i}", F.col(value) if isinstance(value, str) else value)
        names.append(f"_v{i}")
    part = keys + ["_chunk"]
    frame = (Window.partitionBy(*part).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    local = base
    for i, (_, how, _) in enumerate(specs):
        local = local.withColumn(f"_l{i}", _AGGS[how](f"_v{i}").over(frame))
    totals = base.groupBy(*part).agg(*[_AGGS[how](f"_v{i}").alias(f"_t{i}")
                                       for i, (_, how, _) in enumerate(specs)])
    offsets = totals.select(*part, *[_AGGS[how](f"_t{i}").over(earlier).alias(f"_b{i}")
                                     for i, (_, how, _) in enumerate(specs)])
    joined = join_on(local, offsets, part, "left")
    for i, (_, how, out) in enumerate(specs):
        here, before = F.col(f"_l{i}"), F.col(f"_b{i}")
        if how == "sum":
            combined = F.when(here.isNull() & before.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0)))
        elif how == "max":
            combined = F.greatest(here, before)
        else:
            combined = F.least(here, before)
        joined = joined.withColumn(out, combined)
    helpers = ["_chunk"] + names + [f"_{p}{i}" for i in range(len(specs)) for p in "lb"]
    return joined.drop(*helpers)


def _apart(us: Column, before: Column, gap_us: int) -> Column:
    """Whether a time is more than the gap after the one before it, or has none before it."""
    # The difference of two far times may not fit a bigint; it is null then.
    return F.coalesce(F.try_subtract(us, before) > gap_us, F.lit(True))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
             chunk: Column | str, out: str = "session_start") -> DataFrame:
    """Add ``out``: the start of the row's session per ``keys`` ordered by ``ts``.

    A session starts at a key's first row and wherever the time since the
    previous row exceeds the gap; a gap of exactly ``gap_seconds`` stays in
    the session.  Sessions may span chunks: each chunk finds its own starts,
    and a small per-chunk table decides whether a chunk's first rows continue
    a session begun in an earlier chunk.  ``chunk`` may name a column that
    ``df`` already holds (and is perhaps already partitioned by).
    """
    keys = list(keys)
    gap_us = int(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    chunk_name = chunk if isinstance(chunk, str) else "_chunk"
    base = df if isinstance(chunk, str) else df.withColumn("_chunk", chunk)
    base = base.withColumn("_us", micros)
    part = keys + [chunk_name]
    ordered = Window.partitionBy(*part).orderBy("_us")
    prev = F.lag("_us").over(ordered)
    # A start inside the chunk, or the chunk's first row (resolved below).
    flagged = base.withColumn("_start_us", F.when(_apart(F.col("_us"), prev, gap_us),
                                                  F.col("_us")))
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("_local_start", F.max("_start_us").over(upto))

    summary = local.groupBy(*part).agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                                       F.max("_local_start").alias("_last_start"))
    earlier = Window.partitionBy(*keys).orderBy(chunk_name).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_last", F.max("_last").over(earlier))
    summary = summary.withColumn(
        "_first_real", _apart(F.col("_first"), F.col("_prev_last"), gap_us))
    # Latest true session start inside each chunk, if any.
    summary = summary.withColumn(
        "_real_start", F.when((F.col("_last_start") > F.col("_first")) | F.col("_first_real"),
                              F.col("_last_start")))
    summary = summary.withColumn("_carry", F.max("_real_start").over(earlier)).select(
        *part, "_first", "_first_real", "_carry")

    joined = join_on(local, summary, part, "inner")
    continues = (F.col("_local_start") == F.col("_first")) & ~F.col("_first_real")
    start_us = F.when(continues, F.col("_carry")).otherwise(F.col("_local_start"))
    helpers = ["_us", "_start_us", "_local_start", "_first", "_first_real", "_carry"]
    if not isinstance(chunk, str):
        helpers.append("_chunk")
    return joined.withColumn(out, F.timestamp_micros(start_us)).drop(*helpers)


def session_sums(rows: DataFrame, key: str, gap_seconds: float, sums: dict[str, Column], ts: str = "ts") -> DataFrame:
    """Sessions per ``key``, split by gaps over ``gap_seconds``: <key>, session_start, session_end and the ``sums``.

    Rows within one epoch-aligned cell as wide as the gap always share a session, so they are first
    folded to one row; a hot key then has as many rows as cells of time, however often it
    occurs.  A session ends at its last row plus the gap.
    """
    gap_us = int(gap_seconds * 1_000_000)
    us = F.unix_micros(ts)
    cells = rows.groupBy(key, minus_micros(us, F.pmod(us, F.lit(gap_us))).alias("_cell")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), *[F.sum(value).alias(name) for name, value in sums.items()])
    in_time = Window.partitionBy(key).orderBy("_cell")
    opened = cells.withColumn("_opens", F.when(
        _apart(F.col("_first"), F.lag("_last").over(in_time), gap_us), F.col("_first")))
    grouped = opened.withColumn("_start", F.max("_opens").over(in_time)).groupBy(key, "_start").agg(
        F.max("_last").alias("_last"), *[F.sum(name).alias(name) for name in sums])
    return grouped.select(key, F.timestamp_micros("_start").alias("session_start"),
                          F.timestamp_micros(plus_micros("_last", gap_us)).alias("session_end"), *sums)
