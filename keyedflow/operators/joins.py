"""Windowed equi-joins and co-groups of two keyed, timed inputs.

The window start is part of the join key, so rows in adjacent windows never
pair however close they are, and in a stream the window bound lets Spark
expire join state.  The m x n pairs of one key and window are all kept:
output may outgrow input, which ``pair_counts`` measures without building
the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.times import window_start


def _windowed(side: DataFrame, size_seconds: int, ts: str) -> DataFrame:
    return side.withColumn("window_start", window_start(ts, size_seconds))


def window_join(left: DataFrame, right: DataFrame, size_seconds: int = 2, key: str = "key",
                ts: str = "ts", ident: str = "seq") -> DataFrame:
    """All pairs sharing key and window: key, window_start, left_<ident>, left_ts, right_<ident>, right_ts."""
    lw = _windowed(left, size_seconds, ts).select(
        key, "window_start", F.col(ident).alias(f"left_{ident}"), F.col(ts).alias("left_ts"))
    rw = _windowed(right, size_seconds, ts).select(
        key, "window_start", F.col(ident).alias(f"right_{ident}"), F.col(ts).alias("right_ts"))
    return lw.join(rw, [key, "window_start"], "inner")


def window_cogroup(left: DataFrame, right: DataFrame, size_seconds: int = 2, key: str = "key",
                   ts: str = "ts") -> DataFrame:
    """One row per key and window seen on either side, with each side's sorted times.

    Both sides are tagged and unioned, so one shuffle on (key, window) serves
    the co-group; a group holds only the rows of one key in one window.
    """
    tagged = (_windowed(left, size_seconds, ts).select(key, "window_start", ts,
                                                       F.lit(True).alias("_is_left"))
              .unionByName(_windowed(right, size_seconds, ts).select(
                  key, "window_start", ts, F.lit(False).alias("_is_left"))))
    grouped = tagged.groupBy(key, "window_start").agg(
        F.sort_array(F.collect_list(F.when(F.col("_is_left"), F.col(ts)))).alias("left_ts"),
        F.sort_array(F.collect_list(F.when(~F.col("_is_left"), F.col(ts)))).alias("right_ts"))
    return grouped


def pair_counts(left: DataFrame, right: DataFrame, size_seconds: int = 2, bucket_seconds: int = 3600,
                key: str = "key", ts: str = "ts") -> DataFrame:
    """Per key and bucket of window starts: left rows, right rows and join pairs (sum of l x r).

    Each side is counted per (key, window) first, so the pairs are counted,
    never materialized.
    """
    def per_window(side: DataFrame, name: str) -> DataFrame:
        return _windowed(side, size_seconds, ts).groupBy(key, "window_start").agg(
            F.count(F.lit(1)).alias(name))

    both = per_window(left, "_l").join(per_window(right, "_r"), [key, "window_start"], "full")
    bucket = window_start("window_start", bucket_seconds).alias("hour_start")
    return both.groupBy(key, bucket).agg(
        F.sum(F.coalesce("_l", F.lit(0))).cast("bigint").alias("left_rows"),
        F.sum(F.coalesce("_r", F.lit(0))).cast("bigint").alias("right_rows"),
        F.sum(F.coalesce("_l", F.lit(0)) * F.coalesce("_r", F.lit(0))).cast("bigint").alias("pairs"))


def next_match(left: DataFrame, right: DataFrame, within_seconds: int, key: str = "key", ts: str = "ts",
               ident: str = "seq") -> DataFrame:
    """Each left row with the first right row of its key from its own time to ``within_seconds`` later.

    Of right rows at the same time the one with the smallest ``ident`` counts.  Output: <key>, left_<ident>, left_ts,
    right_<ident>, right_ts, the last two null without a match.  A right row may match many left ones.

    Time is cut into cells as wide as the search, and right rows are also put into the cell before
    theirs.  One pass over a cell, latest first, then finds every match in it: no pairs are built, and
    the rows of a hot key are spread over its cells.
    """
    within_us = int(within_seconds * 1_000_000)
    us = F.unix_micros(ts)
    cell = F.floor(us / F.lit(within_us)).cast("bigint")
    firsts = right.groupBy(key, us.alias("_us")).agg(F.min(ident).alias("_id")).select(
        key, "_us", "_id", F.explode(F.array(*[
            (F.floor(F.col("_us") / F.lit(within_us)) - back).cast("bigint") for back in (0, 1)])).alias("_cell"))
    rows = left.select(key, us.alias("_us"), F.col(ident).alias("_left"), cell.alias("_cell"), F.lit(True).alias("_is_left"),
                       F.lit(None).cast("struct<us:bigint,id:bigint>").alias("_right"))
    rows = rows.unionByName(firsts.select(
        key, "_us", F.lit(None).cast(left.schema[ident].dataType).alias("_left"), "_cell", F.lit(False).alias("_is_left"),
        F.struct(F.col("_us").alias("us"), F.col("_id").alias("id")).alias("_right")))
    latest_first = Window.partitionBy(key, "_cell").orderBy(F.col("_us").desc(), "_is_left").rowsBetween(
        Window.unboundedPreceding, 0)
    found = rows.withColumn("_next", F.last("_right", ignorenulls=True).over(latest_first)).where("_is_left")
    match = F.when(F.col("_next.us") - F.col("_us") <= within_us, F.col("_next"))
    return found.select(key, F.col("_left").alias(f"left_{ident}"), F.timestamp_micros("_us").alias("left_ts"),
                        match["id"].alias(f"right_{ident}"), F.timestamp_micros(match["us"]).alias("right_ts"))
