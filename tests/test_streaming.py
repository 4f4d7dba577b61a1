"""Stream jobs on small inputs written as files, one file per micro-batch."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import types as T

from epoch_times import secs, ts
from keyedflow.operators.keyed import parity_key
from keyedflow.streaming import jobs
from keyedflow.streaming.sources import parquet_stream, text_stream

TIMED = T.StructType([T.StructField("seq", T.LongType()), T.StructField("word", T.StringType()),
                      T.StructField("ts", T.TimestampType())])


class Feed:
    """A folder that receives one Parquet file per call, each newer than the last."""

    def __init__(self):
        self.root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.source = os.path.join(self.root, "in")
        os.makedirs(self.source)
        self.n = 0

    def add(self, pdf: pd.DataFrame):
        path = os.path.join(self.source, f"{self.n:05d}.parquet")
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + self.n, 1_700_000_000 + self.n))
        self.n += 1

    def path(self, name):
        return os.path.join(self.root, name)


def words(rows, start=0):
    return pd.DataFrame({"seq": range(start, start + len(rows)), "word": [w for w, _ in rows],
                         "ts": pd.to_datetime([ts(t) for _, t in rows]).astype("datetime64[us]")})


def test_cumulative_totals_resume_from_checkpoint(spark):
    feed = Feed()
    feed.add(words([("a", 100), ("a", 101), ("a", 104), ("a", 120)]))

    def run():
        stream = parquet_stream(spark, feed.source, TIMED, files_per_batch=1)
        totals = jobs.cumulative_totals_stream(stream.select("word", "ts"), feed.path("out"), feed.path("state"),
                                               "2 seconds", "1 second")
        jobs.run_to_end(totals, feed.path("ckpt"))
        return sorted((secs(r.window_start), r.cnt, r.total) for r in jobs.read_batches(spark, feed.path("out")).collect())

    assert run() == [(100, 2, 2), (104, 1, 3)]
    feed.add(words([("a", 200)], start=4))
    assert run() == [(100, 2, 2), (104, 1, 3), (120, 1, 4)]


BURST = [(0, "exposure", 100), (1, "exposure", 101), (2, "click", 102), (3, "exposure", 103),
         (4, "click", 104), (5, "click", 102), (6, "click", 100), (7, "exposure", 104)]
LINES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
                      T.StructField("collector", T.StringType()), T.StructField("value", T.StringType())])


def test_exact_late_rows_whatever_the_split(spark):
    def line(seq, kind, t):
        return (seq, ts(105), "c1", f"{kind}|{(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)):%Y-%m-%d %H:%M:%S}")

    for split in ([8], [3, 5], [1] * 8):
        feed = Feed()
        at = 0
        for size in split:
            chunk = [line(*BURST[i]) for i in range(at, at + size)]
            if at == 0:
                chunk.append(chunk[0])  # an exact copy of a line, sent twice
            feed.add(pd.DataFrame(chunk, columns=["seq", "arrival_ts", "collector", "value"])
                     .astype({"arrival_ts": "datetime64[us]"}))
            at += size
        stream = parquet_stream(spark, feed.source, LINES, files_per_batch=1)
        writer, handler = jobs.event_time_counts_stream(stream, feed.path("out"), feed.path("state"))
        jobs.run_to_end(writer, feed.path("ckpt"))
        handler.flush(spark)
        got = sorted(tuple(r) for r in jobs.read_batches(spark, feed.path("out")).collect())
        assert got == [("1970-01-01 00:01:40", "exposure", 2), ("1970-01-01 00:01:42", "click", 2),
                       ("1970-01-01 00:01:42", "exposure", 1), ("1970-01-01 00:01:44", "click", 1),
                       ("1970-01-01 00:01:44", "exposure", 1)], split


NUMBERS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
                        T.StructField("value", T.LongType()), T.StructField("payload", T.StringType())])


def numbers(rows):
    return pd.DataFrame({"seq": [r[0] for r in rows],
                         "ts": pd.to_datetime([ts(r[1]) for r in rows]).astype("datetime64[us]"),
                         "value": [r[2] for r in rows], "payload": [str(r[2]) for r in rows]})


def test_keyed_counters_and_heartbeats(spark):
    rows = [(0, 100, 3), (1, 101, 0), (2, 101, 3), (3, 106, 0), (4, 110, 3), (5, 111, 8)]
    for split in ([6], [3, 2, 1], [1] * 6):
        feed, at = Feed(), 0
        for size in split:
            feed.add(numbers(rows[at:at + size]))
            at += size
        keyed = parquet_stream(spark, feed.source, NUMBERS, files_per_batch=1).withColumn("key", parity_key("value"))

        def written(name):
            return jobs.read_batches(spark, feed.path(name)).collect()

        jobs.run_to_end(jobs.running_count_stream(keyed, feed.path("rc"), feed.path("s1")), feed.path("c1"))
        assert {r.seq: r.cnt for r in written("rc")} == {0: 1, 1: 1, 2: 2, 3: 2, 4: 3, 5: 3}

        jobs.run_to_end(jobs.resetting_count_stream(keyed, feed.path("rs"), feed.path("s2"), 10), feed.path("c2"))
        assert {r.seq: (r.cnt, secs(r.period_start)) for r in written("rs")} == {
            0: (1, 100), 1: (1, 101), 2: (2, 100), 3: (2, 101), 4: (1, 110), 5: (1, 111)}

        writer, handler = jobs.heartbeat_stream(keyed, feed.path("hb"), feed.path("s3"), 2)
        jobs.run_to_end(writer, feed.path("c3"))
        handler.flush(spark)
        ticks = jobs.trim_idle_tail(jobs.read_batches(spark, feed.path("hb")))
        assert sorted((r.key, secs(r.tick), r.cnt) for r in ticks.collect()) == [
            (0, 103, 1), (0, 105, 0), (0, 107, 1), (0, 109, 0), (0, 111, 0), (0, 113, 1),
            (1, 102, 2), (1, 104, 0), (1, 106, 0), (1, 108, 0), (1, 110, 0), (1, 112, 1)], split


def test_no_increment_is_too_late_for_its_window(spark):
    feed = Feed()
    for n, rows in enumerate(([("a", 5000), ("b", 5000)], [("a", 3), ("a", 5000)])):
        pdf = words(rows, start=2 * n)
        pdf["w"] = 2
        feed.add(pdf)
    stream = spark.readStream.schema("seq long, word string, ts timestamp, w long").option(
        "maxFilesPerTrigger", 1).parquet(feed.source)
    jobs.run_to_end(jobs.window_sums_stream(stream, feed.path("out")), feed.path("ckpt"))
    got = sorted((secs(r.window_start), r.word, r.total) for r in jobs.read_window_sums(spark, feed.path("out")).collect())
    assert got == [(3, "a", 2), (5000, "a", 4), (5000, "b", 2)]


def test_upsert_is_idempotent_on_replay(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = jobs.UpsertTotals(os.path.join(root, "table"))
    rows = "seq long, word string, w long"
    b0 = spark.createDataFrame([(0, "a", 1), (1, "b", 2), (2, None, 5)], rows)
    b1 = spark.createDataFrame([(3, "a", 1), (4, "a", -1), (5, "c", None)], rows)
    handler(b0, 0)
    handler(b1, 1)
    handler(b1, 1)  # the same micro-batch again, as after a failure
    got = sorted(tuple(r) for r in handler.read(spark).collect())
    assert got == [("a", 1, 4), ("b", 2, 1)]


def test_continuous_counts_keep_the_latest_value(spark):
    feed = Feed()
    feed.add(pd.DataFrame({"value": ["a b", "a"]}))
    feed.add(pd.DataFrame({"value": ["a  ", "", None]}))
    lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(feed.source)
    jobs.run_to_end(jobs.continuous_word_counts(lines, feed.path("out")), feed.path("ckpt"))
    got = dict(tuple(r) for r in jobs.read_latest_counts(spark, feed.path("out")).collect())
    assert got == {"a": 3, "b": 1, "": 1}


def test_native_watermark_drops_no_more_than_the_exact_rule(spark):
    def line(seq, kind, t):
        stamp = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")
        return (seq, ts(105), "c1", f"{kind}|{stamp}")

    feed = Feed()
    for lo, hi in ((0, 3), (3, 8)):
        feed.add(pd.DataFrame([line(*BURST[i]) for i in range(lo, hi)],
                              columns=["seq", "arrival_ts", "collector", "value"])
                 .astype({"arrival_ts": "datetime64[us]"}))
    # A far-later line closes every window at the end of input.
    feed.add(pd.DataFrame([line(8, "click", 1000)], columns=["seq", "arrival_ts", "collector", "value"])
             .astype({"arrival_ts": "datetime64[us]"}))
    stream = parquet_stream(spark, feed.source, LINES, files_per_batch=1)
    counts = jobs.event_time_counts_native(stream)
    jobs.run_to_end(counts.writeStream.format("parquet").option("path", feed.path("out"))
                    .outputMode("append"), feed.path("ckpt"))
    got = {(w, e): c for w, e, c in (tuple(r) for r in spark.read.parquet(feed.path("out")).collect())}
    exact = {("1970-01-01 00:01:40", "exposure"): 2, ("1970-01-01 00:01:42", "click"): 2,
             ("1970-01-01 00:01:42", "exposure"): 1, ("1970-01-01 00:01:44", "click"): 1,
             ("1970-01-01 00:01:44", "exposure"): 1}
    for key, cnt in exact.items():
        assert got.get(key, 0) >= cnt
    assert sum(got.values()) <= len(BURST)


UPDATES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("word", T.StringType()),
                        T.StructField("w", T.LongType()), T.StructField("ts", T.TimestampType())])


def test_changelog_and_sql_sum_on_a_stream(spark):
    feed = Feed()
    feed.add(pd.DataFrame({"seq": [0, 1], "word": ["a", "b"], "w": [1, 1],
                           "ts": pd.to_datetime([ts(1), ts(2)]).astype("datetime64[us]")}))
    feed.add(pd.DataFrame({"seq": [2, 3, 4], "word": ["a", None, "a"],
                           "w": pd.array([1, 4, None], dtype="Int64"),
                           "ts": pd.to_datetime([ts(3), ts(4), ts(5)]).astype("datetime64[us]")}))
    stream = parquet_stream(spark, feed.source, UPDATES, files_per_batch=1)
    log = jobs.retract_changelog_stream(stream)
    jobs.run_to_end(log.writeStream.format("parquet").option("path", feed.path("log")), feed.path("c1"))
    got = sorted(tuple(r) for r in spark.read.parquet(feed.path("log")).collect())
    assert got == [(0, True, "a", 1), (1, True, "b", 1), (2, False, "a", 1), (2, True, "a", 2)]

    sums = jobs.sql_sum_stream(parquet_stream(spark, feed.source, UPDATES, files_per_batch=1))

    def sink(batch, batch_id):
        jobs.write_batch(batch, feed.path("sums"), batch_id)

    jobs.run_to_end(sums.writeStream.outputMode("update").foreachBatch(sink), feed.path("c2"))
    final = dict(tuple(r) for r in jobs.read_latest_counts(spark, feed.path("sums")).collect())
    assert final == {"a": 2, "b": 1}


def test_slots_survive_an_attempt_that_died_mid_write(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slots = jobs.Slots(os.path.join(root, "state"))
    slots.write(spark, 0, spark.createDataFrame([(1,)], "v int"))
    slots.write(spark, 1, spark.createDataFrame([(2,)], "v int"))
    # Batch 2's first attempt: it clears the spare slot's stamp, writes half its
    # files and dies before stamping.
    spare = 0
    slots._write_stamp(spark, spare, -1)
    spark.createDataFrame([(99,)], "v int").write.mode("overwrite").parquet(
        os.path.join(root, "state", f"slot-{spare}"))
    found = slots.latest_before(spark, 2)
    assert found[0] == 1 and [r.v for r in spark.read.parquet(found[1]).collect()] == [2]
    slots.write(spark, 2, spark.createDataFrame([(3,)], "v int"))
    assert [r.v for r in spark.read.parquet(slots.latest(spark)).collect()] == [3]
    assert slots.latest_before(spark, 2)[0] == 1


def test_many_small_files_are_looked_up_in_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/in")
    for n in range(200):
        with open(f"{root}/in/{n}.txt", "w") as out:
            out.write(f"a w{n}\n")
    query = jobs.run_to_end(jobs.continuous_word_counts(text_stream(spark, f"{root}/in"), f"{root}/out"), f"{root}/ckpt")
    counts = {r.word: r.cnt for r in jobs.read_latest_counts(spark, f"{root}/out").collect()}
    assert counts == {"a": 200, **{f"w{n}": 1 for n in range(200)}}
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) < 100
