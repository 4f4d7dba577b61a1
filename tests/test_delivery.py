"""Ordered delivery, silence alerts and the published event log against plain Python; all rows are made up."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute as B
from epoch_times import secs, ts
from keyedflow.streaming import jobs
from keyedflow.streaming.delivery import InOrderDelivery, PublishedEventLog, SilenceAlerts
from test_live_words import fed

SPLITS = [[1000], [20, 1, 30, 1000]]


def drive(spark, feed, schema, handler):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed.source)
    jobs.run_to_end(stream.writeStream.foreachBatch(handler), feed.path("ckpt"))


def numbered():
    rng = random.Random(5)
    rows = [(k, n) for k, top in (("whole", 40), ("gap", 20), ("late start", 9)) for n in range(top)]
    rows = [r for r in rows if r not in (("gap", 7), ("late start", 0))] + [("whole", 3), ("gap", 2), ("whole", -1)]
    rng.shuffle(rows)
    return [{"seq": i, "key": k, "number": n, "ts": pd.Timestamp(ts(100 + i))} for i, (k, n) in enumerate(rows)]


@pytest.mark.parametrize("split", SPLITS)
def test_rows_pass_once_nothing_before_them_is_missing(spark, split):
    rows = numbered()
    first = {}
    for r in rows:
        first.setdefault((r["key"], r["number"]), r["seq"])
    expect = {}
    for (key, n), seq in first.items():
        before = [first.get((key, m)) for m in range(n + 1)]
        if n >= 0:
            expect[key, n] = (seq, None if None in before else max(before))
    feed = fed(rows, split)
    delivery = InOrderDelivery(feed.path("out"), feed.path("state"), rows_per_chunk=4)
    drive(spark, feed, "seq long, key string, number long, ts timestamp", lambda batch, n: delivery(
        batch.withColumn("number", F.col("number").cast("int")), n))
    passed = jobs.read_batches(spark, feed.path("out")).collect()
    assert all(secs(r.released_ts) == 100 + r.released_seq for r in passed)
    got = {(r.key, r.number): (r.seq, r.released_seq) for r in passed}
    got |= {(r.key, r.number): (r.seq, None) for r in delivery.held(spark).collect()}
    assert got == expect


def test_alert_is_raised_during_the_silence(spark):
    def rows(*seen):
        return pd.DataFrame([{"collector": c, "arrival_ts": pd.Timestamp(ts(t))} for c, t in seen])

    feed = fed([], [])
    alerts = SilenceAlerts(feed.path("out"), feed.path("state"))

    def after(*seen):
        feed.add(rows(*seen))
        drive(spark, feed, "collector string, arrival_ts timestamp", alerts)
        return sorted((r.collector, secs(r.last_seen), secs(r.alert_ts), r.resumed_ts and secs(r.resumed_ts))
                      for r in alerts.read(spark).collect())

    assert after(("a", 100), ("b", 100), ("b", 130), ("b", 160)) == []
    assert after(("b", 161)) == [("a", 100, 160, None)]
    assert after(("b", 200), ("b", 261)) == [("a", 100, 160, None), ("b", 200, 260, 261)]
    assert after(("a", 300), ("a", 300), ("b", 321)) == [("a", 100, 160, 300), ("b", 200, 260, 261)]


def log_lines():
    rng = random.Random(8)
    rows = []
    for seq in range(90):
        at = 3550 + seq
        value = rng.choice([None, "click", "click|soon", *[f"{kind}|{B.fmt((at - rng.choice([0, 1, 2, 9])) * B.US)}|x"
                                                          for kind in ("click", "exposure", "close") * 3]])
        rows += [{"seq": seq, "arrival_ts": pd.Timestamp(ts(at)), "collector": "c", "value": value}] * rng.choice([1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("split", SPLITS)
def test_every_log_line_has_one_outcome(spark, split):
    rows = log_lines()
    feed = fed(rows, split)
    log = PublishedEventLog(feed.path("log"))
    drive(spark, feed, "seq long, arrival_ts timestamp, collector string, value string", log)
    log.flush(spark)

    parsed = B.event_rows(pd.DataFrame(rows).astype({"value": object}).replace({float("nan"): None}))
    late = B.late_flags([(r[0], r[5]) for r in parsed if r[6] is None])
    outcome = {r[0]: "malformed" if r[6] else "late" if late[r[0]][0] else "counted" for r in parsed}
    hours = {}
    for r in rows:
        hour = hours.setdefault(r["arrival_ts"].hour * 3600, B.Counter())
        hour["received"] += 1
        hour[outcome.pop(r["seq"], "repeated")] += 1
    got = {secs(r.hour_start): {k: v for k, v in r.asDict().items() if k != "hour_start" and v} for r in log.hours(spark).collect()}
    assert got == {hour: dict(counts) for hour, counts in hours.items()}

    def seqs(table):
        return sorted(r.seq for r in jobs.read_batches(spark, feed.path(f"log/{table}")).collect())

    assert seqs("late") == sorted(s for s, flag in late.items() if flag[0])
    assert seqs("events") == sorted(s for s, flag in late.items() if not flag[0])
    assert seqs("malformed") == sorted(r[0] for r in parsed if r[6])
    counts = B.Counter((B.fmt(B.floor_to(r[5], 2 * B.US)), r[4]) for r in parsed if r[6] is None and not late[r[0]][0])
    windows = jobs.read_batches(spark, feed.path("log/counts")).collect()
    assert len(windows) == len(counts) and {(r.window_start, r.event_type): r.cnt for r in windows} == counts
