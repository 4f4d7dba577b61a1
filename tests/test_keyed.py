from hypothesis import given, settings
from hypothesis import strategies as st

from epoch_times import secs, ts
from keyedflow.operators.keyed import heartbeat_counts, parity_key, resetting_count, running_count
from keyedflow.operators.scan import running, seq_chunk, sessions, time_chunk

NUMBERS = [(0, 100, 3), (1, 101, 0), (2, 101, 3), (3, 106, 0), (4, 110, 3)]


def keyed(spark):
    df = spark.createDataFrame([(s, ts(t), v, str(v)) for s, t, v in NUMBERS],
                               "seq long, ts timestamp, value long, payload string")
    return df.withColumn("key", parity_key("value"))


def test_parity_key_keeps_sign(spark):
    df = spark.createDataFrame([(-3,), (-4,), (5,), (0,)], "value long")
    assert [r[0] for r in df.select(parity_key("value")).collect()] == [-1, 0, 1, 0]


def test_running_and_resetting_counts(spark):
    got = {r.seq: r.cnt for r in running_count(keyed(spark), rows_per_chunk=2).collect()}
    assert got == {0: 1, 1: 1, 2: 2, 3: 2, 4: 3}
    got = {r.seq: (r.cnt, secs(r.period_start)) for r in resetting_count(keyed(spark), 10).collect()}
    assert got == {0: (1, 100), 1: (1, 101), 2: (2, 100), 3: (2, 101), 4: (1, 110)}


def test_heartbeats_include_idle_ticks(spark):
    got = sorted((r.key, secs(r.tick), r.cnt) for r in heartbeat_counts(keyed(spark), 2).collect())
    assert got == [(0, 103, 1), (0, 105, 0), (0, 107, 1),
                   (1, 102, 2), (1, 104, 0), (1, 106, 0), (1, 108, 0), (1, 110, 0), (1, 112, 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5)),
                min_size=1, max_size=40),
       st.integers(1, 7))
def test_chunked_running_values_equal_brute_force(spark, rows, chunk):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "seq long, k string, v long")
    got_sum = running(df, ["k"], ["seq"], seq_chunk("seq", chunk), "v", "sum", out="s")
    got = running(got_sum, ["k"], ["seq"], seq_chunk("seq", chunk), "v", "max", inclusive=False,
                  out="m")
    got = {r.seq: (r.s, r.m) for r in got.collect()}
    totals, highs = {}, {}
    for i, (k, v) in enumerate(rows):
        before = highs.get(k)
        totals[k] = totals.get(k, 0) + v
        assert got[i] == (totals[k], before), i
        highs[k] = v if before is None else max(before, v)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 60)),
                min_size=1, max_size=40),
       st.integers(1, 20))
def test_chunked_sessions_equal_brute_force(spark, rows, chunk):
    df = spark.createDataFrame([(k, ts(t)) for k, t in rows], "k string, ts timestamp")
    got = sessions(df, ["k"], "ts", 5, time_chunk("ts", chunk)).collect()
    got = sorted(((r.k, secs(r.ts), secs(r.session_start)) for r in got), key=repr)
    expect = []
    for key in ["x", "y", None]:
        times = sorted(t for k, t in rows if k == key)
        start = None
        prev = None
        for t in times:
            if prev is None or t - prev > 5:
                start = t
            expect.append((key, t, start))
            prev = t
    assert got == sorted(expect, key=repr)


def test_no_window_over_a_whole_key(spark):
    df = keyed(spark)
    plan = running_count(df, rows_per_chunk=2)._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" in plan and "Python" not in plan
