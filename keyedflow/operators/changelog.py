"""Changelogs of a continuous per-key sum: retractions, window change feeds, as-of snapshots.

A continuous grouped sum publishes, for every input row, the new total of
its key.  A retraction changelog also withdraws the previous total first,
so a consumer can apply it to any table; a window change feed publishes
one upsert per key and window.  Running totals use the chunked prefix of
``keyedflow.operators.scan``, so a word that dominates the input is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.scan import running_many, seq_chunk, time_chunk

SEQ_CHUNK_ROWS = 1 << 20


def retract_changelog(rows: DataFrame, key: str = "word", weight: str = "w", order: str = "seq",
                      out: str = "cnt", rows_per_chunk: int = SEQ_CHUNK_ROWS) -> DataFrame:
    """Per row in ``order``: (false, old total) unless it is the key's first row, then (true, new total).

    Columns: <order>, is_add, <key>, <out>.  n rows of a key give 2n - 1 changes.
    """
    valid = rows.where(F.col(key).isNotNull() & F.col(weight).isNotNull())
    seen = running_many(valid, [key], [order], seq_chunk(order, rows_per_chunk),
                        [(weight, "sum", "_new"), (F.lit(1), "sum", "_nth")])
    old = F.col("_new") - F.col(weight)
    changes = F.when(F.col("_nth") == 1,
                     F.array(F.struct(F.lit(True).alias("is_add"), F.col("_new").alias("v"))))\
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), old.alias("v")),
                           F.struct(F.lit(True).alias("is_add"), F.col("_new").alias("v"))))
    exploded = seen.select(order, key, F.explode(changes).alias("c"))
    return exploded.select(order, F.col("c.is_add").alias("is_add"), key,
                           F.col("c.v").cast("bigint").alias(out))


def window_totals(window_counts: DataFrame, key: str = "word", start: str = "window_start",
                  count: str = "cnt", chunk_seconds: int = 86_400, tasks: int | None = None) -> DataFrame:
    """Add ``total``: the key's count over this and all earlier windows.

    ``window_counts`` has one row per key and window, so the running sum runs
    over windows, not over raw rows.  What a key has from earlier chunks of time joins
    each chunk as a first row of its own, so the counts move once, to ``tasks`` tasks if given.
    """
    part = [key, "_chunk"]
    counts = window_counts.withColumn("_chunk", time_chunk(start, chunk_seconds))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.groupBy(*part).agg(F.sum(count).alias("_sum")).select(
        *part, F.sum("_sum").over(earlier).alias("_carried")).where(F.col("_carried").isNotNull())
    rows = counts.unionByName(carried, allowMissingColumns=True)
    rows = rows.repartition(tasks, *part) if tasks else rows
    upto = Window.partitionBy(*part).orderBy(F.col("_carried").isNull(), start).rowsBetween(
        Window.unboundedPreceding, 0)
    totals = rows.withColumn("total", F.sum(F.coalesce("_carried", count)).over(upto).cast("bigint"))
    return totals.where(F.col("_carried").isNull()).drop("_chunk", "_carried")


def totals_as_of(rows: DataFrame, as_of: str, key: str = "word", weight: str = "w",
                 ts: str = "ts") -> DataFrame:
    """Each key's total from rows strictly before ``as_of``: <key>, cnt, last_ts."""
    valid = rows.where(F.col(key).isNotNull() & F.col(weight).isNotNull()
                       & (F.col(ts) < F.lit(as_of).cast("timestamp")))
    return valid.groupBy(key).agg(F.sum(weight).cast("bigint").alias("cnt"),
                                  F.max(ts).alias("last_ts"))


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key (an upsert table's final state)."""
    ranked = rows.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col(order).desc())))
    return ranked.where("_rn = 1").drop("_rn")
