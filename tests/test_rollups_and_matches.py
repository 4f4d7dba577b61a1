"""Next matches, late corrections, caller's aggregates and daily trends against plain Python."""

import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute as B
from epoch_times import secs, ts
from keyedflow.operators.joins import next_match
from keyedflow.operators.windows import corrected_counts, late_corrections, rollup, time_of_peak, type_counts
from keyedflow.plans import events, marks, texts


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_next_match_across_cells(spark):
    rng = random.Random(3)
    sides = [[(i, rng.choice(["hot", "hot", "a", None]), rng.randint(-40, 40) / 2) for i in range(n)] for n in (150, 60)]
    left, right = (spark.createDataFrame([(i, k, ts(t)) for i, k, t in rows], "seq long, key string, ts timestamp")
                   for rows in sides)
    got = {r.left_seq: r.right_seq for r in next_match(left, right, 5).collect()}
    expect = {}
    for i, key, t in sides[0]:
        found = [(u, j) for j, k, u in sides[1] if k == key and t <= u <= t + 5]
        expect[i] = min(found)[1] if found else None
    assert got == expect


def test_response_times_keep_every_left_mark(spark, folder):
    rows = pd.read_parquet(os.path.join(folder, "left_marks.parquet"))
    good = {r.seq for r in rows.itertuples() if B.parse_mark(r.value)}
    got = marks.mark_response_times(spark, folder).select("left_seq", "wait_seconds").collect()
    assert len(got) == len(good) and {r.left_seq for r in got} == good
    assert all(r.wait_seconds is None or 0 <= r.wait_seconds <= 5 for r in got)


def test_corrections_count_every_line_once(spark, folder):
    rows = [(r[0], r[5], r[4]) for r in B.event_rows(pd.read_parquet(os.path.join(folder, "event_lines.parquet")))
            if r[6] is None]
    late = B.late_flags(rows)
    counts = {flag: Counter((B.fmt(B.floor_to(t, 2 * B.US)), kind) for seq, t, kind in rows if late[seq][0] == flag)
              for flag in (True, False)}
    got = {(r.window_start, r.event_type): (r.published_cnt, r.late_cnt, r.corrected_cnt)
           for r in events.event_count_corrections(spark, folder).collect()}
    assert got == {k: (counts[False][k], n, counts[False][k] + n) for k, n in counts[True].items()}


def test_corrected_table(spark):
    def at(*rows):
        return spark.createDataFrame([(ts(t), kind) for t, kind in rows], "ts timestamp, event_type string")

    published = type_counts(at((0, "a"), (1, "a"), (2, "b")))
    fixed = corrected_counts(published, late_corrections(published, at((1, "a"), (9, "c"))))
    assert sorted(tuple(r) for r in fixed.collect()) == [
        ("1970-01-01 00:00:00", "a", 3), ("1970-01-01 00:00:02", "b", 1), ("1970-01-01 00:00:08", "c", 1)]


def test_rollup_takes_any_aggregates(spark, folder):
    nan = float("nan")
    rows = [("a", 10, 1.0), ("a", 20, 3.0), ("a", 15, 3.0), ("a", 3700, None), ("b", 5, nan), ("b", 6, 9.0), (None, 5, 1.0)]
    table = spark.createDataFrame([(k, ts(t), v) for k, t, v in rows], "event_type string, ts timestamp, value double")
    got = rollup(table, [F.count("value").alias("values"), time_of_peak("value").alias("peak")])
    assert sorted((r.event_type, secs(r.hour_start), r["values"], r.peak and secs(r.peak)) for r in got.collect()) == [
        ("a", 0, 3, 15), ("a", 3600, 0, None), ("b", 0, 2, 5)]
    by_count = events.event_value_rollup(spark, folder, [F.count(F.lit(1)).alias("n")])
    assert by_count.columns == ["event_type", "hour_start", "n"]


def test_daily_trends(spark, folder):
    lines = pd.read_parquet(os.path.join(folder, "file_lines.parquet"))
    days = texts.TREND_DAYS
    counts = {d: Counter(w for p, v in zip(lines.path, lines.value) if d in p for w in B.split_tokens(v)) for d in days}
    expect = {}
    for before, day in zip(days, days[1:]):
        totals = [sum(counts[d].values()) for d in (day, before)]
        for w in counts[day].keys() | counts[before].keys():
            n = [counts[d][w] for d in (day, before)]
            expect[day, w] = (*n, *[x / t if t else None for x, t in zip(n, totals)])
    got = {(r.day, r.word): tuple(r)[2:] for r in texts.daily_word_trends(spark, folder).collect()}
    assert got.keys() == expect.keys() and all(got[k] == pytest.approx(expect[k]) for k in got)
