from epoch_times import secs, ts
from keyedflow.operators.windows import type_counts, with_watermark_check
from keyedflow.operators.words import (
    interval_counts,
    windowed_counts,
    word_occurrences,
    word_sessions,
)

TIMED = [(100, "a b"), (101, "a"), (106, "a"), (112, "a b")]


def occurrences(spark):
    df = spark.createDataFrame([(ts(t), v) for t, v in TIMED], "ts timestamp, value string")
    return word_occurrences(df, "value", keep=["ts"])


def by_word(rows, *fields):
    out = {}
    for r in rows:
        out.setdefault(r["word"], []).append(tuple(r[f] for f in fields))
    return {k: sorted(v) for k, v in out.items()}


def test_tumbling_five_seconds(spark):
    got = windowed_counts(occurrences(spark), "5 seconds").collect()
    got = by_word([r.asDict() | {"s": secs(r.window_start)} for r in got], "s", "cnt")
    assert got == {"a": [(100, 2), (105, 1), (110, 1)], "b": [(100, 1), (110, 1)]}


def test_sliding_ten_by_five(spark):
    got = windowed_counts(occurrences(spark), "10 seconds", "5 seconds").collect()
    got = by_word([r.asDict() | {"s": secs(r.window_start)} for r in got], "s", "cnt")
    assert got == {"a": [(95, 2), (100, 3), (105, 2), (110, 1)],
                   "b": [(95, 1), (100, 1), (105, 1), (110, 1)]}


def test_sessions_merge_at_exactly_one_gap(spark):
    got = word_sessions(occurrences(spark), 5).collect()
    got = by_word([r.asDict() | {"s": secs(r.session_start), "e": secs(r.session_end)}
                   for r in got], "s", "e", "cnt")
    assert got == {"a": [(100, 111, 3), (112, 117, 1)], "b": [(100, 105, 1), (112, 117, 1)]}


def test_interval_counts_are_labelled_by_their_own_interval(spark):
    got = sorted(tuple(r) for r in interval_counts(occurrences(spark), 2).collect())
    assert got == [("1970-01-01 00:01:40", "a", 2), ("1970-01-01 00:01:40", "b", 1),
                   ("1970-01-01 00:01:46", "a", 1), ("1970-01-01 00:01:52", "a", 1),
                   ("1970-01-01 00:01:52", "b", 1)]


BURST = [(0, "exposure", 100), (1, "exposure", 101), (2, "click", 102), (3, "exposure", 103),
         (4, "click", 104), (5, "click", 102), (6, "click", 100), (7, "exposure", 104)]


def test_late_rows_follow_the_per_row_watermark(spark):
    df = spark.createDataFrame([(s, e, ts(t), ts(105)) for s, e, t in BURST],
                               "seq long, event_type string, ts timestamp, arrival_ts timestamp")
    for chunk in (1, 3, 1 << 20):
        got = with_watermark_check(df, 1, 2, rows_per_chunk=chunk).collect()
        late = sorted(r.seq for r in got if r.late)
        assert late == [6], chunk
        marks = {r.seq: (None if r.watermark is None else secs(r.watermark)) for r in got}
        assert marks == {0: None, 1: 99, 2: 100, 3: 101, 4: 102, 5: 103, 6: 103, 7: 103}


def test_arrival_time_counts(spark):
    df = spark.createDataFrame([(s, e, ts(t), ts(105)) for s, e, t in BURST],
                               "seq long, event_type string, ts timestamp, arrival_ts timestamp")
    got = sorted(tuple(r) for r in type_counts(df, 2, ts="arrival_ts").collect())
    assert got == [("1970-01-01 00:01:44", "click", 4), ("1970-01-01 00:01:44", "exposure", 4)]


def test_batch_window_plan_has_no_python(spark):
    df = occurrences(spark)
    plan = windowed_counts(df, "5 seconds")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan
