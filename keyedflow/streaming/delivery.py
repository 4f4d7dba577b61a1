"""Handlers for logs that arrive live: delivery in order, alerts for silent senders, a published event log.

Each class is a ``foreachBatch`` handler.  Results don't depend on where micro-batches end, and a
micro-batch that runs again after a failure rewrites what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.times import window_start
from keyedflow.operators.ingest import EVENT_FIELDS, parse_event_lines
from keyedflow.operators.ordering import SEQ_CHUNK_ROWS
from keyedflow.operators.scan import join_on, running_many, seq_chunk
from keyedflow.operators.windows import with_watermark_check
from keyedflow.streaming.batches import Slots, write_batch
from keyedflow.streaming.jobs import ExactWindowCounts, read_batches


class InOrderDelivery:
    """Passes each key's numbered rows on in number order, from 0, and holds rows back behind a gap.

    Takes rows of ``key``, ``number``, ``seq`` and ``ts``; micro-batches follow each other in ``seq`` order.
    Of rows with equal key and number the first to arrive counts.  Rows without a number, or with one
    below 0, are dropped.  Files of a micro-batch hold a key's rows in number order.  Between
    micro-batches a table carries the held rows and each key's next number.
    """

    def __init__(self, out: str, state: str, rows_per_chunk: int = SEQ_CHUNK_ROWS):
        self.out, self.state, self.rows_per_chunk = out, Slots(state), rows_per_chunk

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = self.state.latest_before(spark, batch_id)
        # A held row has no ``next``; a row without a number says which number its key waits for.
        held = spark.read.parquet(found[1]) if found else spark.createDataFrame(
            [], "key string, number int, seq long, ts timestamp, next long")
        waits = held.where("number is null").select("key", "next")
        arrived = held.where("number is not null").drop("next").unionByName(batch.select("key", "number", "seq", "ts"))
        due = join_on(arrived, waits, ["key"], "left").withColumn("next", F.coalesce("next", F.lit(0).cast("bigint")))
        firsts = due.where("number >= next").groupBy("key", "next", "number").agg(F.min(F.struct("seq", "ts")).alias("first"))
        # Nothing is missing before a row if as many rows as numbers lie between it and the awaited one.
        placed = running_many(firsts, ["key"], ["number"], seq_chunk("number", self.rows_per_chunk), [
            (F.lit(1), "sum", "place"), ("first", "max", "release")]).withColumn(
            "free", F.col("number") - F.col("next") < F.col("place")).persist()
        passed = placed.where("free").select(
            "key", "number", "first.seq", F.col("release.seq").alias("released_seq"), F.col("release.ts").alias("released_ts"))
        write_batch(passed.repartitionByRange("key", "number").sortWithinPartitions("key", "number"), self.out, batch_id)
        after = waits.unionByName(passed.select("key", (F.col("number").cast("bigint") + 1).alias("next"))).groupBy(
            "key").agg(F.max("next").alias("next"))
        rest = placed.where("not free").select("key", "number", "first.*")
        self.state.write(spark, batch_id, rest.unionByName(after, allowMissingColumns=True))
        placed.unpersist()

    def held(self, spark: SparkSession) -> DataFrame:
        """Rows that still wait for a smaller number: key, number, seq."""
        return spark.read.parquet(self.state.latest(spark)).where("number is not null").select("key", "number", "seq")


class SilenceAlerts:
    """Raises an alert for each sender that has been silent for longer than ``quiet_seconds``.

    Time moves with the newest line of any sender, so an alert is written while its sender is still silent.
    When the sender comes back, the alert is written again with the time of that.  Lines come in the
    order of ``ts``.  Between micro-batches one row for each sender is carried.
    """

    def __init__(self, out: str, state: str, quiet_seconds: int = 60, key: str = "collector", ts: str = "arrival_ts"):
        self.out, self.state, self.key, self.ts = out, Slots(state), key, ts
        self.quiet_us = quiet_seconds * 1_000_000

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, key, us = batch.sparkSession, self.key, F.unix_micros(self.ts)
        # No silence fits in a cell of time that is as wide as the limit, so one row for each cell will do.
        cells = batch.groupBy(key, F.floor(us / self.quiet_us)).agg(F.min(us).alias("first"), F.max(us).alias("last"))
        signs = cells.select(key, "first", "last", F.lit(False).alias("alerted"))
        found = self.state.latest_before(spark, batch_id)
        if found:
            signs = signs.unionByName(spark.read.parquet(found[1]).withColumn("first", F.col("last")))
        signs = signs.persist()
        earlier = Window.partitionBy(key).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        ended = signs.withColumn("seen", F.max("last").over(earlier)).where(F.col("first") - F.col("seen") > self.quiet_us)
        now = signs.agg(F.max("last")).first()[0]
        latest = signs.groupBy(key).agg(F.max(F.struct("last", "alerted")).alias("now")).select(key, "now.*")
        silent = F.lit(now) - F.col("last") > self.quiet_us
        begun = latest.where(silent & ~F.col("alerted")).select(
            key, F.col("last").alias("seen"), F.lit(None).cast("bigint").alias("first"))
        alerts = ended.select(key, "seen", "first").unionByName(begun)
        write_batch(alerts.select(
            key, F.timestamp_micros("seen").alias("last_seen"),
            F.timestamp_micros(F.col("seen") + self.quiet_us).alias("alert_ts"),
            F.timestamp_micros("first").alias("resumed_ts")), self.out, batch_id)
        self.state.write(spark, batch_id, latest.select(key, "last", silent.alias("alerted")))
        signs.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """One row for each silence so far: <key>, last_seen, alert_ts, resumed_ts (null while it lasts)."""
        return read_batches(spark, self.out).groupBy(self.key, "last_seen", "alert_ts").agg(
            F.max("resumed_ts").alias("resumed_ts"))


class PublishedEventLog:
    """Publishes an event log as tables below ``root`` and accounts for every line.

    - ``events``: typed events that came in time;
    - ``counts``: their number per type and window, written when the window closes;
    - ``malformed``: lines that do not parse, with the reason;
    - ``late``: events whose window had closed, with the watermark that they missed;
    - ``hours``: lines per hour of arrival and outcome.

    Lines come in ``seq`` order; further copies of a ``seq`` only count as repeated.
    """

    def __init__(self, root: str, size_seconds: int = 2, delay_seconds: float = 1):
        self.root, self.size, self.delay = root, size_seconds, delay_seconds
        self.state = Slots(f"{root}/state/seen")
        self.windows = ExactWindowCounts(f"{root}/counts", f"{root}/state/windows", size_seconds, delay_seconds)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = self.state.latest_before(spark, batch_id)
        seq, high = spark.read.parquet(found[1]).select("seq", "high").first() if found else (None, None)
        lines = batch.groupBy("seq", "arrival_ts", "collector", "value").agg(F.count(F.lit(1)).alias("copies"))
        checked = with_watermark_check(parse_event_lines(lines), self.delay, self.size, seen_before_us=high)
        outcome = F.when(F.col("seq") <= F.lit(seq), "repeated").when(F.col("reason").isNotNull(), "malformed").when(
            F.col("late"), "late").otherwise("counted")
        sorted_out = checked.withColumn("outcome", outcome).persist()

        def those(what: str, *columns: str) -> DataFrame:
            return sorted_out.where(F.col("outcome") == what).select(*columns)

        write_batch(those("counted", *EVENT_FIELDS), f"{self.root}/events", batch_id)
        write_batch(those("malformed", "seq", "arrival_ts", "collector", "value", "reason"), f"{self.root}/malformed", batch_id)
        write_batch(those("late", *EVENT_FIELDS, "watermark"), f"{self.root}/late", batch_id)
        # Late events never move the watermark, so the windows close as if they had seen them.
        self.windows(those("counted", "seq", "event_type", "ts"), batch_id)
        is_copy = F.when(F.col("outcome") == "repeated", F.col("copies")).otherwise(F.col("copies") - 1)
        write_batch(sorted_out.groupBy(window_start("arrival_ts", 3600).alias("hour_start")).agg(
            F.sum("copies").alias("received"), F.sum(is_copy).alias("repeated"),
            *[F.count_if(F.col("outcome") == what).alias(what) for what in ("malformed", "late", "counted")]),
            f"{self.root}/hours", batch_id)
        seen = sorted_out.agg(F.max("seq").alias("seq"), F.max(F.unix_micros("ts")).alias("high"))
        self.state.write(spark, batch_id, seen.select(
            F.greatest("seq", F.lit(seq).cast("bigint")).alias("seq"), F.greatest("high", F.lit(high).cast("bigint")).alias("high")))
        sorted_out.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """End of input: write the counts of the windows that are still open."""
        self.windows.flush(spark)

    def hours(self, spark: SparkSession) -> DataFrame:
        """Lines per hour of arrival: hour_start, received, repeated, malformed, late, counted."""
        names = ["received", "repeated", "malformed", "late", "counted"]
        return read_batches(spark, f"{self.root}/hours").groupBy("hour_start").agg(*[F.sum(n).alias(n) for n in names])
