"""Sinks: printing, discarding and writing results, for tables and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter


def print_rows(df: DataFrame, one_task: bool = False) -> DataFrame:
    """Print every row to the stdout of the task that holds it and return ``df``.

    By default each partition prints in parallel on its executor; with
    ``one_task`` the rows are first gathered into a single partition, so one
    task prints them all in one stream of lines (use it only for small results).
    """
    def print_partition(rows) -> None:
        for row in rows:
            print(tuple(row))

    target = df.repartition(1) if one_task else df
    target.foreachPartition(print_partition)
    return df


def console_stream(df: DataFrame, rows_per_batch: int = 20, truncate: bool = False) -> DataStreamWriter:
    """A streaming writer that prints each micro-batch on the driver's console."""
    return (df.writeStream.format("console").option("numRows", rows_per_batch)
            .option("truncate", str(truncate).lower()))


def discard(df: DataFrame) -> None:
    """Run a batch query to the end and drop its rows (a throughput check)."""
    df.write.format("noop").mode("overwrite").save()


class Discarded:
    """``foreachBatch`` handler that computes every row of a stream, keeps none and counts them."""

    def __init__(self) -> None:
        self.batches = self.rows = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        discard(batch.observe(seen, F.count(F.lit(1)).alias("rows")))
        self.batches, self.rows = self.batches + 1, self.rows + seen.get["rows"]
