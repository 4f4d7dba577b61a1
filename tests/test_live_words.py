"""Live jobs give the same result wherever micro-batches end, and after a stop; all rows are made up."""

import pandas as pd
import pytest

import brute as B
from epoch_times import secs, ts
from keyedflow.operators.joins import window_cogroup
from keyedflow.streaming import jobs
from test_streaming import Feed

TIMES = [("a", 1000), ("b", 1001), ("a", 1005), ("b", 1007), ("a", 1011), ("b", 1012), ("end", 9000)]
MARKS = [("left", "k", 100), ("right", "k", 101), ("right", "j", 104), ("left", "k", 101), ("left", "k", 107),
         ("right", "k", 100), ("left", "j", 104), ("left", "k", 103)]
LINES = ["a b", "a", "b  ", "c a"]


def fed(rows, split):
    feed, at = Feed(), 0
    for size in split:
        feed.add(pd.DataFrame(rows[at:at + size]))
        at += size
    return feed


@pytest.mark.parametrize("split", [[8], [3, 1, 4]])
def test_both_logs_close_their_windows_together(spark, split):
    rows = [{"side": side, "seq": i, "key": key, "ts": pd.Timestamp(ts(t))} for i, (side, key, t) in enumerate(MARKS)]
    feed = fed(rows, split)
    stream = spark.readStream.schema("side string, seq long, key string, ts timestamp").option(
        "maxFilesPerTrigger", 1).parquet(feed.source)
    sides = [stream.where(f"side = '{side}'") for side in ("left", "right")]
    writer, handler = jobs.paired_windows_stream(*sides, feed.path("out"), feed.path("state"), window_cogroup)
    jobs.run_to_end(writer, feed.path("ckpt"))
    handler.flush(spark)
    expect = {}
    for n, side in enumerate(("left", "right")):
        own = [(i, t * B.US, k) for i, (s, k, t) in enumerate(MARKS) if s == side]
        late = B.late_flags(own)
        for i, us, key in own:
            if not late[i][0]:
                expect.setdefault((key, B.floor_to(us, 2 * B.US) / B.US), ([], []))[n].append(us / B.US)
    got = {(r.key, secs(r.window_start)): ([*map(secs, r.left_ts)], [*map(secs, r.right_ts)])
           for r in jobs.read_batches(spark, feed.path("out")).collect()}
    assert got == {k: (sorted(a), sorted(b)) for k, (a, b) in expect.items()}
