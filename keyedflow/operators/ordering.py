"""Per-key order checks, ordered output and redistribution of keyed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.scan import running, seq_chunk

SEQ_CHUNK_ROWS = 1 << 20


def order_check(rows: DataFrame, key: str = "key", number: str = "number", order: str = "seq",
                rows_per_chunk: int = SEQ_CHUNK_ROWS) -> DataFrame:
    """Per key: rows, rows arriving after a higher number of the key, and the largest number."""
    seen = running(rows, [key], [order], seq_chunk(order, rows_per_chunk), number,
                   how="max", inclusive=False, out="_max_before")
    return seen.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_max_before") > F.col(number), 1)).alias("out_of_order"),
        F.max(number).alias("max_number"))


def sorted_by_key(rows: DataFrame, partitions: int, key: str = "key", number: str = "number",
                  order: str = "seq") -> DataFrame:
    """Rows of each key together in one partition, in (number, seq) order, with ``pos`` from 1.

    The hash partitioning and the sort within partitions are requested
    explicitly; the row number over the same key and order reuses both.
    """
    placed = rows.repartition(partitions, key).sortWithinPartitions(key, number, order)
    pos = F.row_number().over(Window.partitionBy(key).orderBy(number, order))
    return placed.select(key, number, order, pos.cast("bigint").alias("pos"))


def redistribute(rows: DataFrame, partitions: int, key: str = "key") -> DataFrame:
    """The same rows, hash-partitioned by ``key`` into ``partitions`` partitions."""
    return rows.repartition(partitions, key)
