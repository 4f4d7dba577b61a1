"""Streaming jobs: continuous counts, exact event-time windows, keyed totals, upserts, monitors.

Every job takes a streaming DataFrame (or a folder to watch), a checkpoint
folder and an output folder.  Sinks are idempotent: a micro-batch replayed
after a failure rewrites exactly the files it wrote the first time, so
results are exactly-once with a replayable source.  Jobs return the
running ``StreamingQuery``; ``run_to_end`` drives one over all available
input, and the ``read_*`` helpers turn an output folder into the final
table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from keyedflow.functions.times import format_log_time, minus_micros, window_end_micros, window_start
from keyedflow.operators.ingest import parse_event_lines, parse_marks
from keyedflow.operators.joins import window_cogroup
from keyedflow.operators.keyed import SEQ_CHUNK_ROWS
from keyedflow.operators.scan import seq_chunk, time_chunk
from keyedflow.operators.windows import with_watermark_check
from keyedflow.operators.words import windowed_counts, word_occurrences
from keyedflow.session import use_rocksdb_state
from keyedflow.streaming.batches import Slots, write_batch
from keyedflow.streaming.carried import Heartbeats, ResettingCounts, RunningTotals
from keyedflow.streaming.processors import RETRACT_OUTPUT, RetractChangelog

# ---------------------------------------------------------------- running


def run_to_end(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
               timeout_seconds: float | None = None,
               state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` against ``checkpoint`` and wait until all available input is processed.

    ``state_partitions`` sets the number of shuffle (and state) partitions of
    a new query; a query resumed from a checkpoint keeps the number it
    started with.  The session's own setting is left as it was.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    query = start_query(w, state_partitions)
    if available_now:
        query.awaitTermination(timeout_seconds)
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_query(writer: DataStreamWriter, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query, with so many state partitions if given, and leave the session's setting as it was."""
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        # The query copies the session's settings when it starts.
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_with_restart(start: Callable[[], StreamingQuery], attempts: int = 2) -> StreamingQuery:
    """Run a query; if it fails, start it once more from the same checkpoint."""
    last: Exception | None = None
    for _ in range(attempts):
        try:
            return start()
        except Exception as err:  # a failed query resumes from its checkpoint
            last = err
    assert last is not None
    raise last


# ------------------------------------------------------- continuous counts


def topic_line_stream(records: DataFrame, topic: str = "word-lines",
                      delay: str | None = None) -> DataFrame:
    """Decoded lines of one topic from a stream of queue records, each record once.

    By default every record counts, in any order, and the ids of all records stay in state.  With
    ``delay`` ids are kept only until the watermark (that far behind the
    largest record time) has passed them; later stateful steps share this
    watermark, and records that come later than it are dropped.
    """
    from keyedflow.sources.queue import topic_lines

    if delay is None:
        return topic_lines(records, topic)

    return topic_lines(records.withWatermark("timestamp", delay), topic, within_watermark=True)


def continuous_word_counts(lines: DataFrame, out: str, text: str = "value") -> DataStreamWriter:
    """Word counts kept up to date: each micro-batch writes the counts of the words it touched."""
    counts = word_occurrences(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(sink)


def read_latest_counts(spark: SparkSession, out: str, key: str = "word",
                       value: str = "cnt") -> DataFrame:
    """The newest value per key over all micro-batches written by an update-mode job."""
    changes = spark.read.parquet(out)
    return changes.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def write_final_counts(spark: SparkSession, out: str, target: str, key: str = "word",
                       value: str = "cnt") -> DataFrame:
    """Once a bounded stream has ended, write its final counts as a table and return it."""
    read_latest_counts(spark, out, key, value).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------- exact event-time windows


class ExactWindowCounts:
    """``foreachBatch`` handler: event-time window counts with a per-row watermark.

    Spark's own watermark moves once per micro-batch.  This handler applies
    the stricter rule row by row, in ``seq`` order: a row is late when its
    window's end minus 1 ms is at or before the largest earlier event time
    less the disorder bound.  Between micro-batches it carries that largest
    time and the counts of still-open windows in small state tables; closed
    windows are written once, to the folder of the batch that closed them.
    """

    def __init__(self, out: str, state: str, size_seconds: int = 2, delay_seconds: float = 1,
                 key: str = "event_type"):
        self.out, self.state = out, Slots(state)
        self.size, self.delay, self.key = size_seconds, delay_seconds, key

    def _previous(self, spark: SparkSession, batch_id: int) -> tuple[int | None, DataFrame | None]:
        found = self.state.latest_before(spark, batch_id)
        if found is None:
            return None, None
        saved = spark.read.parquet(found[1])
        high = saved.where(F.col("_kind") == "max").select("_us").first()
        return (None if high is None else high[0]), saved.where(F.col("_kind") == "open")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            # Nothing arrived: the previous state and outputs stand as they are.
            return
        batch = batch.persist()
        seen_us, open_counts = self._previous(spark, batch_id)
        checked = with_watermark_check(batch, self.delay, self.size, seen_before_us=seen_us)
        counted = checked.where(~F.col("late")).groupBy(
            window_start("ts", self.size).alias("_start"), self.key).agg(
            F.count(F.lit(1)).alias("cnt"))
        if open_counts is not None:
            counted = counted.unionByName(open_counts.select("_start", self.key, "cnt"))
            counted = counted.groupBy("_start", self.key).agg(F.sum("cnt").alias("cnt"))
        batch_high = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        high = max(v for v in (seen_us, batch_high) if v is not None) \
            if (seen_us is not None or batch_high is not None) else None
        if high is None:
            closed_expr = F.lit(False)
        else:
            passed = minus_micros(F.lit(high), int(self.delay * 1_000_000))
            closed_expr = window_end_micros("_start", self.size) - F.lit(1000) <= passed
        flagged = counted.withColumn("_closed", closed_expr).cache()
        final = flagged.where("_closed").select(format_log_time("_start").alias("window_start"),
                                               self.key, F.col("cnt").cast("bigint").alias("cnt"))
        write_batch(final, self.out, batch_id)
        still_open = flagged.where(~F.col("_closed")).select(
            F.lit("open").alias("_kind"), F.lit(None).cast("bigint").alias("_us"), "_start",
            self.key, F.col("cnt").cast("bigint").alias("cnt"))
        high_row = spark.range(1).select(
            F.lit("max").alias("_kind"), F.lit(high).cast("bigint").alias("_us"),
            F.lit(None).cast("timestamp").alias("_start"),
            F.lit(None).cast("string").alias(self.key), F.lit(None).cast("bigint").alias("cnt"))
        self.state.write(spark, batch_id, still_open.unionByName(high_row))
        flagged.unpersist()
        batch.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """End of input: every window still open is closed and written."""
        _, open_counts = self._previous(spark, 1 << 62)
        if open_counts is None:
            return
        final = open_counts.select(format_log_time("_start").alias("window_start"), self.key,
                                   F.col("cnt").cast("bigint").alias("cnt"))
        final.write.mode("overwrite").parquet(f"{self.out}/batch_id=end")


def event_time_counts_stream(lines: DataFrame, out: str, state: str, size_seconds: int = 2,
                             delay_seconds: float = 1,
                             dedupe_horizon: str = "10 minutes") -> tuple[DataStreamWriter, ExactWindowCounts]:
    """Flagship stream: event lines to final per-type counts of 2 s event-time windows.

    Copies of a line share ``seq`` and ``arrival_ts``; they are dropped with
    state bounded by a watermark on arrival time, which never goes back.
    """
    distinct = (lines.withWatermark("arrival_ts", dedupe_horizon)
                .dropDuplicatesWithinWatermark(["seq"]))
    parsed = parse_event_lines(distinct).where(F.col("reason").isNull()).select(
        "seq", "event_type", "ts")
    handler = ExactWindowCounts(out, state, size_seconds, delay_seconds)
    return parsed.writeStream.foreachBatch(handler), handler


def event_time_counts_native(lines: DataFrame, size: str = "2 seconds",
                             delay: str = "1 second") -> DataFrame:
    """Per-type window counts with Spark's own watermark, in append mode.

    Cheaper than ``event_time_counts_stream``: all state lives in the state
    store and nothing runs on the driver per micro-batch.  Spark's watermark
    moves once per micro-batch, so it drops a subset of the rows the per-row
    rule drops.  One watermark, on the event time, bounds both the
    de-duplication state (copies of a line share its time) and the windows;
    a second watermark would hold the windows back, since Spark follows the
    slowest one.  Output: window_start text, event_type, cnt.
    """
    parsed = parse_event_lines(lines).where(F.col("reason").isNull()).select("seq", "event_type", "ts")
    distinct = parsed.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
    counted = (distinct.groupBy(F.window("ts", size).alias("win"), "event_type")
               .agg(F.count(F.lit(1)).alias("cnt")))
    return counted.select(format_log_time("win.start").alias("window_start"), "event_type", "cnt")


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """Union of every micro-batch folder an append-once job wrote (without the batch column)."""
    return spark.read.parquet(out).drop("batch_id")


# ------------------------------------------------------------ keyed totals


def cumulative_totals_stream(occurrences: DataFrame, out: str, state: str, size: str = "5 seconds",
                             delay: str | None = None, ts: str = "ts") -> DataStreamWriter:
    """Per word: each closed window's count ``cnt`` and running all-time ``total``.

    Windows close when the watermark passes them; each is written once, with its ``window_start``.
    Give ``delay`` unless the input already carries a watermark on ``ts``.
    """
    marked = occurrences.withWatermark(ts, delay) if delay else occurrences
    counted = windowed_counts(marked, size, ts=ts).drop("window_end")
    handler = RunningTotals(out, state, "word", "window_start", time_chunk("window_start", 86_400), "cnt")
    return counted.writeStream.outputMode("append").foreachBatch(handler)


def running_count_stream(rows: DataFrame, out: str, state: str, key: str = "key") -> DataStreamWriter:
    """Per key: each row's running count ``cnt`` in ``seq`` order."""
    handler = RunningTotals(out, state, key, "seq", seq_chunk("seq", SEQ_CHUNK_ROWS), total="cnt")
    return rows.select("seq", key).writeStream.foreachBatch(handler)


def retract_changelog_stream(updates: DataFrame, key: str = "word", weight: str = "w") -> DataFrame:
    """The retraction changelog of the continuous per-word sum: seq, is_add, word, cnt."""
    use_rocksdb_state(updates.sparkSession)
    valid = updates.where(F.col(key).isNotNull() & F.col(weight).isNotNull())
    return valid.select("seq", F.col(key).alias("word"), F.col(weight).alias("w")).groupBy(
        "word").transformWithStateInPandas(RetractChangelog(), RETRACT_OUTPUT, "Append", "None")


def sql_sum_stream(updates: DataFrame, view: str = "word_updates_stream") -> DataFrame:
    """The continuous grouped sum written in SQL over a stream registered as a view.

    Run it in ``update`` output mode: each micro-batch emits the new total of
    every word it changed.
    """
    from keyedflow.plans.updates import WORD_SUM_QUERY

    updates.createOrReplaceTempView(view)
    return updates.sparkSession.sql(WORD_SUM_QUERY.format(view=view))


def resetting_count_stream(rows: DataFrame, out: str, state: str, period_seconds: float = 10,
                           key: str = "key") -> DataStreamWriter:
    """Per key: running count cleared every period from the key's first row."""
    handler = ResettingCounts(out, state, period_seconds, key)
    return rows.select("seq", "ts", "payload", key).writeStream.foreachBatch(handler)


def heartbeat_stream(rows: DataFrame, out: str, state: str, interval_seconds: float = 2,
                     key: str = "key") -> tuple[DataStreamWriter, Heartbeats]:
    """Per key: ticks every interval from the first row with rows since the last tick, zeros too."""
    handler = Heartbeats(out, state, interval_seconds, key)
    return rows.select("ts", key).writeStream.foreachBatch(handler), handler


def trim_idle_tail(ticks: DataFrame, key: str = "key") -> DataFrame:
    """Heartbeats up to each key's last tick that counted rows (the end of its input)."""
    last = ticks.where(F.col("cnt") > 0).groupBy(key).agg(F.max("tick").alias("_last"))
    return ticks.join(last, key, "inner").where(F.col("tick") <= F.col("_last")).drop("_last")


def window_sums_stream(rows: DataFrame, out: str, size_seconds: int = 1, word: str = "word",
                       weight: str = "w", ts: str = "ts") -> DataStreamWriter:
    """Sums of weights per tumbling window and word, for rows that may come at any time.

    Each micro-batch writes what it adds to the windows it touches; ``read_window_sums`` adds that up.
    So nothing is ever late, and no state grows with the windows seen.
    """
    valid = rows.where(F.col(word).isNotNull() & F.col(weight).isNotNull()).select(
        window_start(ts, size_seconds).alias("window_start"), F.col(word).alias("word"), F.col(weight).alias("w"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("window_start", "word").agg(F.sum("w").alias("total")), out, batch_id)

    return valid.writeStream.foreachBatch(sink)


def read_window_sums(spark: SparkSession, out: str) -> DataFrame:
    """One row for each window and word that a ``window_sums_stream`` has written to ``out``."""
    return spark.read.parquet(out).groupBy("window_start", "word").agg(F.sum("total").cast("bigint").alias("total"))


# ------------------------------------------------------------------ upserts


class UpsertTotals:
    """``foreachBatch`` handler keeping a table of per-key totals, merged batch by batch.

    Keys are spread over ``buckets`` by hash, and every bucket has two slots
    in a table partitioned by (bucket, slot).  A micro-batch rewrites, for
    each bucket it touches, the slot that is not live (dynamic partition
    overwrite, so other buckets are not read or written), then commits a
    small table naming the live slot of every bucket (``Slots``).  A replay
    of the batch reads the same live slots and rewrites the same spare ones,
    so a retry never counts an increment twice, and a failure while files
    are being replaced can only touch slots nobody reads.
    """

    def __init__(self, table: str, key: str = "word", weight: str = "w", order: str = "seq",
                 buckets: int = 64):
        self.table, self.key, self.weight, self.order = table, key, weight, order
        self.data, self.live, self.buckets = f"{table}/data", Slots(f"{table}/live"), buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets))
        changes = batch.where(F.col(self.key).isNotNull() & F.col(self.weight).isNotNull()) \
            .groupBy(self.key).agg(F.sum(self.weight).cast("bigint").alias("_d"),
                                   F.max(self.order).alias("_s")) \
            .withColumn("bucket", bucket.cast("int"))
        touched = changes.select("bucket").distinct()
        found = self.live.latest_before(spark, batch_id)
        if found is None:
            live = spark.createDataFrame([], "bucket int, slot int")
            current = spark.createDataFrame([], f"{self.key} string, cnt long, updated_seq long, bucket int")
        else:
            live = spark.read.parquet(found[1])
            stored = spark.read.parquet(self.data).join(live, ["bucket", "slot"], "left_semi")
            current = stored.join(touched, "bucket", "left_semi").drop("slot")
        spare = touched.join(live, "bucket", "left").select(
            "bucket", (F.lit(1) - F.coalesce("slot", F.lit(1))).cast("int").alias("slot"))
        merged = current.join(changes, [self.key, "bucket"], "full").select(
            self.key, "bucket",
            (F.coalesce("cnt", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("bigint").alias("cnt"),
            F.greatest("_s", "updated_seq").alias("updated_seq"))
        rows = merged.join(spare, "bucket", "inner").persist()
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "slot").parquet(self.data))
        kept = live.join(touched, "bucket", "left_anti")
        self.live.write(spark, batch_id, kept.unionByName(spare))
        rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after the newest committed micro-batch: key, cnt, updated_seq."""
        folder = self.live.latest(spark)
        if folder is None:
            raise ValueError(f"no committed table in {self.table}")
        live = spark.read.parquet(folder)
        stored = spark.read.parquet(self.data).join(live, ["bucket", "slot"], "left_semi")
        return stored.select(self.key, "cnt", "updated_seq")


# ------------------------------------------------------------- file trees


def dated_tree_monitor(spark: SparkSession, root: str, day: str | None = None, path_prefix: str = "",
                       files_per_batch: int | None = None) -> DataFrame:
    """Lines of newly seen files below ``root`` whose path below it names ``day``: path, value.

    ``day`` is ``yyyyMMdd``; ``None`` means today's date, read again at each
    micro-batch.  Run it with ``trigger(processingTime="10 seconds")`` to poll
    the tree every ten seconds; the checkpoint records the files already read.
    """
    from keyedflow.plans.texts import _plain
    from keyedflow.sources.files import on_day, relative_path
    from keyedflow.streaming.sources import text_stream

    lines = text_stream(spark, root, files_per_batch)
    rel = relative_path(F.col("path"), _plain(root), path_prefix)
    below = F.substring(rel, len(path_prefix) + 1, 1 << 30)
    return lines.where(on_day(below, day)).select(rel.alias("path"), "value")


# -------------------------------------------------------------- mark joins


class ExactPairedWindows:
    """``foreachBatch`` handler: both mark logs joined or grouped per key and window.

    ``combine`` is ``window_cogroup`` or ``window_join``.  Each log has its own watermark.

    Takes rows of ``side`` (left or right), ``seq``, ``key`` and ``ts``.  A row is late by the largest earlier
    time of its own log, less the disorder bound, row by row in ``seq`` order; so it does not matter
    where micro-batches end.  A window is written once, when both logs have passed it.  Between
    micro-batches the rows of open windows and each log's largest time are carried in a table.
    """

    def __init__(self, out: str, state: str, combine: Callable[[DataFrame, DataFrame, int], DataFrame] = window_cogroup,
                 size_seconds: int = 2, delay_seconds: float = 1):
        self.out, self.state, self.combine = out, Slots(state), combine
        self.size, self.delay = size_seconds, delay_seconds

    def _combined(self, rows: DataFrame) -> DataFrame:
        left, right = (rows.where(F.col("side") == side).drop("side", "high") for side in ("left", "right"))
        return self.combine(left, right, self.size)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        found = self.state.latest_before(spark, batch_id)
        held = spark.read.parquet(found[1]) if found else None
        highs = {} if held is None else {r.side: r.high for r in held.where("high is not null").collect()}
        before = F.coalesce(*[F.when(F.col("side") == side, F.lit(high)) for side, high in highs.items()],
                            F.lit(None).cast("bigint"))
        checked = with_watermark_check(batch, self.delay, self.size, keys=["side"], seen_before_us=before)
        rows = checked.where(~F.col("late")).select("side", "seq", "key", "ts")
        if held is not None:
            rows = rows.unionByName(held.where("high is null").drop("high"))
        for side, high in batch.groupBy("side").agg(F.max(F.unix_micros("ts"))).collect():
            highs[side] = max(high, highs.get(side, high))
        # A log that has not begun may still send rows for any window.
        passed = minus_micros(F.lit(min(highs.values())), int(self.delay * 1_000_000)) if len(highs) == 2 else F.lit(None)
        closed = F.coalesce(window_end_micros("ts", self.size) - 1000 <= passed, F.lit(False))
        write_batch(self._combined(rows.where(closed)), self.out, batch_id)
        marks = spark.createDataFrame(list(highs.items()), "side string, high long")
        self.state.write(spark, batch_id, rows.where(~closed).unionByName(marks, allowMissingColumns=True))
        batch.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """End of input: write every window that is still open."""
        folder = self.state.latest(spark)
        if folder is not None:
            rest = spark.read.parquet(folder).where("high is null")
            self._combined(rest).write.mode("overwrite").parquet(f"{self.out}/batch_id=end")


def paired_windows_stream(
        left: DataFrame, right: DataFrame, out: str, state: str,
        combine: Callable[[DataFrame, DataFrame, int], DataFrame] = window_cogroup, size_seconds: int = 2,
        delay_seconds: float = 1) -> tuple[DataStreamWriter, ExactPairedWindows]:
    """Co-groups (or the join) of two streams of marks, written as windows close.

    The streams come from ``marks_stream`` without a delay.
    """
    handler = ExactPairedWindows(out, state, combine, size_seconds, delay_seconds)
    return left.unionByName(right).writeStream.foreachBatch(handler), handler


def marks_stream(lines: DataFrame, side: str, delay: str | None) -> DataFrame:
    """Well-formed marks of one streamed log, watermarked by ``delay`` when given."""
    parsed = parse_marks(lines, side).where("ok").select("side", "seq", "key", "ts")
    return parsed.withWatermark("ts", delay) if delay else parsed


def windowed_join_stream(left: DataFrame, right: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Pairs of marks sharing key and tumbling window, as they match.

    The window is part of the join key, so with watermarked sides Spark drops
    a window's join state once both watermarks have passed it.
    """
    # Only the window carries the event-time mark; the times are plain copies.
    def plain(ts: str):
        return F.timestamp_micros(F.unix_micros(ts))

    lw = left.select("key", F.window("ts", size).alias("win"), F.col("seq").alias("left_seq"),
                     plain("ts").alias("left_ts"))
    rw = right.select(F.col("key").alias("_rkey"), F.window("ts", size).alias("_rwin"),
                      F.col("seq").alias("right_seq"), plain("ts").alias("right_ts"))
    joined = lw.join(rw, (lw["key"] == rw["_rkey"]) & (lw["win"] == rw["_rwin"]), "inner")
    return joined.select("key", F.col("win.start").alias("window_start"), "left_seq", "left_ts",
                         "right_seq", "right_ts")
