"""Funnels of any number of steps and open sessions on small made-up rows, against plain Python."""

import random

from epoch_times import secs, ts
from keyedflow.operators.behaviour import next_steps, open_at_once


def test_chains_of_four_steps(spark):
    rng = random.Random(2)
    events = [(rng.choice([1, 1, 2]), rng.choice("abcdx"), rng.randrange(60) * 600) for _ in range(120)]
    rows = spark.createDataFrame([(u, k, ts(t)) for u, k, t in events] + [(None, "a", ts(1)), (1, "a", None)],
                                 "user_id long, event_type string, ts timestamp")
    expect = set()
    for user, kind, at in events:
        if kind == "a":
            times = [at]
            for step in "bcd":
                later = [t for u, k, t in events if u == user and k == step and times[-1] is not None and t > times[-1]]
                times.append(min(later, default=None))
            expect.add((user, *[t if t is None else t * 1_000_000 for t in times]))
    got = [tuple(r) for r in next_steps(rows, "abcd").collect()]
    assert len(got) == len(expect) and set(got) == expect


def test_open_spans_over_an_hour_border(spark):
    spans = [(3500, 3700), (3590, 3600), (3599, 3601), (3700, 3710), (9000, 9000)]
    rows = spark.createDataFrame([(ts(a), ts(b)) for a, b in spans], "session_start timestamp, session_end timestamp")
    got = {secs(r.hour_start): (r.sessions, r.peak_open, secs(r.peak_ts)) for r in open_at_once(rows).collect()}
    # An end is no longer open, so the span that begins at 3700 meets none; an empty span is never open.
    assert got == {0: (3, 3, 3599), 3600: (3, 2, 3600)}
