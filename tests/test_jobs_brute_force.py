"""Jobs without reference SQL, compared with plain-Python versions over the sf0.01 tables."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute as B
from keyedflow.plans import events, marks, queue


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def records(folder):
    return pd.read_parquet(os.path.join(folder, "topic_messages.parquet"))


@pytest.fixture(scope="module")
def occ(records):
    return B.occurrences(records)


@pytest.fixture(scope="module")
def event_lines(folder):
    return pd.read_parquet(os.path.join(folder, "event_lines.parquet"))


def collect(df):
    """Rows with timestamps as epoch microseconds."""
    def micros(f):
        if f.dataType.typeName() == "timestamp":
            return F.unix_micros(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "array" and f.dataType.elementType.typeName() == "timestamp":
            return F.transform(f.name, lambda t: F.unix_micros(t)).alias(f.name)
        return F.col(f.name)
    return [tuple(r) for r in df.select(*[micros(f) for f in df.schema.fields]).collect()]


def test_message_word_count(spark, folder, occ):
    assert dict(collect(queue.message_word_count(spark, folder))) == dict(Counter(w for w, _ in occ))


def test_tumbling_and_sliding(spark, folder, occ):
    size = 5 * B.US
    expect = Counter((B.floor_to(t, size), w) for w, t in occ)
    got = {(s, w): c for s, e, w, c in collect(queue.tumbling_word_count(spark, folder))}
    assert got == dict(expect)
    expect = Counter()
    for w, t in occ:
        start = B.floor_to(t, size)
        expect[(start, w)] += 1
        expect[(start - size, w)] += 1
    got = {(s, w): c for s, e, w, c in collect(queue.sliding_word_count(spark, folder))}
    assert got == dict(expect)
    assert sum(got.values()) == 2 * len(occ)


def test_word_sessions(spark, folder, occ):
    by_word = defaultdict(list)
    for w, t in occ:
        by_word[w].append(t)
    expect = sorted((k, s, last + 5 * B.US, n) for k, s, last, n in B.sessions(by_word, 5 * B.US))
    assert sorted(collect(queue.session_word_count(spark, folder))) == expect


def test_interval_and_cumulative_counts(spark, folder, occ):
    two = Counter((B.floor_to(t, 2 * B.US), w) for w, t in occ)
    got = {(s, w): c for s, w, c in collect(queue.timer_flushed_word_counts(spark, folder))}
    assert got == {(B.fmt(s), w): c for (s, w), c in two.items()}

    totals = defaultdict(int)
    expect = {}
    for (s, w), c in sorted(two.items()):
        totals[w] += c
        expect[(s, w)] = (c, totals[w])
    got = {(s, w): (c, t) for s, w, c, t in collect(queue.window_and_total_counts(spark, folder))}
    assert got == expect

    five = Counter((B.floor_to(t, 5 * B.US), w) for w, t in occ)
    totals = defaultdict(int)
    feed, cumulative = {}, {}
    for (s, w), c in sorted(five.items()):
        feed[(s, w)] = (c, totals[w], totals[w] + c)
        totals[w] += c
        cumulative[(s // 1000, w)] = totals[w]
    got = {(s, w): (c, p, n) for s, w, c, p, n in collect(queue.word_window_change_feed(spark, folder))}
    assert got == feed
    got = {(s, w): t for s, w, t in collect(queue.queue_cumulative_word_totals(spark, folder))}
    assert got == cumulative


def test_top_words_per_hour(spark, folder, occ):
    per_hour = defaultdict(Counter)
    for w, t in occ:
        per_hour[B.floor_to(t, 3600 * B.US)][w] += 1
    expect = []
    for hour, counts in per_hour.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        expect += [(hour, i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    assert sorted(collect(queue.top_words_per_hour(spark, folder))) == sorted(expect)


def test_approximate_distinct_words(spark, folder, occ):
    tokens, words = Counter(), defaultdict(set)
    for w, t in occ:
        minute = B.floor_to(t, 60 * B.US)
        tokens[minute] += 1
        words[minute].add(w)
    got = {m: (n, d) for m, n, d in collect(queue.approx_distinct_words_per_minute(spark, folder))}
    assert set(got) == set(tokens)
    for minute, (n, d) in got.items():
        exact = len(words[minute])
        assert n == tokens[minute]
        assert abs(d - exact) <= (2 if exact < 40 else 0.05 * exact), minute


def test_heavy_hitters(spark, folder, occ):
    counts = Counter(w for w, _ in occ)
    n = len(occ)
    got = dict(collect(queue.heavy_hitter_words(spark, folder)))
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * n


def test_accounts(spark, folder, records):
    lines = B.word_lines(records)
    windows = defaultdict(lambda: [0, 0])
    times = defaultdict(list)
    for text, account, us in zip(lines["text"], lines["account"], lines["us"]):
        key = (account, B.floor_to(us, 60 * B.US))
        windows[key][0] += 1
        windows[key][1] += len(B.split_tokens(text))
        times[account].append(us)
    got = {(a, m): [r, t] for a, m, r, t in collect(queue.account_window_counts(spark, folder))}
    assert got == dict(windows)
    expect = [(a, s, last + 5 * B.US, n) for a, s, last, n in B.sessions(times, 5 * B.US)]
    got = collect(queue.account_sessions(spark, folder))
    assert sorted(got, key=repr) == sorted(expect, key=repr)


def test_lag_quantiles(spark, folder, records):
    recs = records[records["timestampType"] == 0].drop_duplicates(["topic", "partition", "offset"])
    got = {(t, p): (n, q, m) for t, p, n, q, m in
           collect(queue.approx_lag_quantiles_per_partition(spark, folder))}
    for (topic, part), group in recs.groupby(["topic", "partition"]):
        high, lags = None, []
        for us in [B.micros(t) for t in group.sort_values("offset")["timestamp"]]:
            lags.append(0.0 if high is None else max(0.0, (high - us) / B.US))
            high = us if high is None else max(high, us)
        n, q, m = got[(topic, part)]
        assert n == len(lags) and m == pytest.approx(max(lags))
        assert B.exact_quantile(lags, 0.98) - 1e-9 <= q <= max(lags) + 1e-9


def test_duplicates_and_decoding(spark, folder, records):
    copies = records.groupby(["topic", "partition", "offset"]).size()
    expect = {k: v for k, v in copies.items() if v > 1}
    got = {(t, p, o): c for t, p, o, c in collect(queue.duplicate_record_report(spark, folder))}
    assert got == expect
    decoded = queue.queue_record_decode(spark, folder)
    assert decoded.count() == len(copies)
    bad = decoded.where(F.col("value_text").contains("�")).count()
    assert bad > 0


def test_event_jobs(spark, folder, event_lines):
    rows = B.event_rows(event_lines)
    good = [r for r in rows if r[6] is None]
    bad = {r[0]: (r[2], r[3], r[6]) for r in rows if r[6] is not None}
    got = {s: (c, v, why) for s, c, v, why in collect(events.event_line_quarantine(spark, folder))}
    assert got == bad

    counts = Counter((B.fmt(B.floor_to(r[5], 2 * B.US)), r[4]) for r in good)
    assert {(w, e): c for w, e, c in collect(events.event_time_type_counts(spark, folder))} == counts
    arrivals = Counter((B.fmt(B.floor_to(r[1], 2 * B.US)), r[4]) for r in good)
    assert {(w, e): c for w, e, c in collect(events.arrival_time_type_counts(spark, folder))} == arrivals

    flags = B.late_flags([(r[0], r[5]) for r in good])
    by_seq = {r[0]: r for r in good}
    expect = {s: (by_seq[s][4], by_seq[s][5], wm) for s, (late, wm) in flags.items() if late}
    got = {s: (e, t, wm) for s, e, t, wm in collect(events.late_events(spark, folder))}
    assert got == expect
    kept = Counter((B.fmt(B.floor_to(r[5], 2 * B.US)), r[4]) for r in good if not flags[r[0]][0])
    assert {(w, e): c for w, e, c in collect(events.on_time_type_counts(spark, folder))} == kept

    summary = defaultdict(lambda: [0, 0])
    for r in good:
        summary[r[4]][1 if flags[r[0]][0] else 0] += 1
    got = {e: (c, d, share) for e, c, d, share in collect(events.late_event_summary(spark, folder))}
    assert {e: (c, d) for e, (c, d, _) in got.items()} == {e: tuple(v) for e, v in summary.items()}

    minutes = defaultdict(lambda: [0, 0])
    for r in good:
        if r[4] in ("click", "exposure"):
            minutes[B.floor_to(r[5], 60 * B.US)][0 if r[4] == "click" else 1] += 1
    got = {m: (c, e, ratio) for m, c, e, ratio in collect(events.click_exposure_ratio_per_minute(spark, folder))}
    assert {m: [c, e] for m, (c, e, _) in got.items()} == dict(minutes)
    for m, (c, e, ratio) in got.items():
        assert ratio == (c / e if e else None)

    hours = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        h = hours[(r[2], B.floor_to(r[1], 3600 * B.US))]
        h[0] += 1
        h[1 if r[6] is None else 2] += 1
    got = {(c, h): [a, b, d] for c, h, a, b, d in collect(events.collector_event_counts(spark, folder))}
    assert got == dict(hours)

    lags = defaultdict(list)
    for r in good:
        lags[r[4]].append((r[1] - r[5]) / B.US)
    for e, n, p50, p90, p99, mx in collect(events.event_lateness_quantiles(spark, folder)):
        values = lags[e]
        assert n == len(values) and mx == pytest.approx(max(values))
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo = B.exact_quantile(values, max(q - 0.01, 0))
            hi = B.exact_quantile(values, min(q + 0.01, 1))
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_mark_jobs(spark, folder):
    sides = {}
    for side in ("left", "right"):
        df = pd.read_parquet(os.path.join(folder, f"{side}_marks.parquet"))
        sides[side] = [(s, *B.parse_mark(v)) for s, v in zip(df["seq"], df["value"]) if B.parse_mark(v)]
    groups = defaultdict(lambda: ([], []))
    for i, side in enumerate(("left", "right")):
        for seq, key, us in sides[side]:
            groups[(key, B.floor_to(us, 2 * B.US))][i].append((us, seq))
    got = {(k, w): (lt, rt) for k, w, lt, rt in collect(marks.windowed_mark_cogroup(spark, folder))}
    expect = {}
    for key, (lefts, rights) in groups.items():
        expect[key] = ([t for t, _ in sorted(lefts)], [t for t, _ in sorted(rights)])
    assert {k: (list(a), list(b)) for k, (a, b) in got.items()} == expect

    text = {(k, w): line for k, w, line in collect(marks.cogroup_text(spark, folder))}
    for (key, w), (lefts, rights) in expect.items():
        body = "".join(f"({key},{t // 1000})," for t in lefts)
        body2 = "".join(f"({key},{t // 1000})," for t in rights)
        assert text[(key, w)] == f"1:{body};----2{body2}"

    pairs = {}
    for (key, _), (lefts, rights) in groups.items():
        for lt, ls in lefts:
            for rt, rs in rights:
                pairs[(ls, rs)] = f"({key},{lt // 1000})-({key},{rt // 1000})"
    assert dict(((a, b), c) for a, b, c in collect(marks.join_pair_text(spark, folder))) == pairs

    times = defaultdict(list)
    for side in ("left", "right"):
        for _, key, us in sides[side]:
            times[key].append((us, side))
    expect = []
    for key, items in times.items():
        items.sort()
        start = prev = None
        counts = [0, 0]
        for us, side in items:
            if prev is not None and us - prev > 5 * B.US:
                expect.append((key, start, prev + 5 * B.US, *counts))
                counts = [0, 0]
                start = None
            if start is None:
                start = us
            counts[0 if side == "left" else 1] += 1
            prev = us
        expect.append((key, start, prev + 5 * B.US, *counts))
    assert sorted(collect(marks.mark_response_sessions(spark, folder))) == sorted(expect)

    expect = set()
    for side in ("left", "right"):
        flags = B.late_flags([(s, us) for s, _, us in sides[side]])
        keys = {s: k for s, k, _ in sides[side]}
        stamps = {s: us for s, _, us in sides[side]}
        expect |= {(side, s, keys[s], stamps[s], wm) for s, (late, wm) in flags.items() if late}
    assert set(collect(marks.late_mark_drop(spark, folder))) == expect


def test_mark_summaries(spark, folder):
    expect_late, expect_lag = {}, {}
    for side in ("left", "right"):
        df = pd.read_parquet(os.path.join(folder, f"{side}_marks.parquet"))
        parsed = [(s, B.parse_mark(v), B.micros(a)) for s, v, a in zip(df["seq"], df["value"], df["arrival_ts"])]
        good = [(s, m[1], a) for s, m, a in parsed if m]
        flags = B.late_flags([(s, us) for s, us, _ in good])
        dropped = sum(1 for late, _ in flags.values() if late)
        expect_late[side] = (len(good) - dropped, dropped)
        expect_lag[side] = [(a - us) / B.US for _, us, a in good]
    got = {side: (k, d, share) for side, k, d, share in collect(marks.late_mark_summary(spark, folder))}
    assert {side: (k, d) for side, (k, d, _) in got.items()} == expect_late
    for side, (k, d, share) in got.items():
        assert share == pytest.approx(d / (k + d))
    for side, n, p50, p90, p99, mx in collect(marks.mark_lateness_quantiles(spark, folder)):
        values = expect_lag[side]
        assert n == len(values) and mx == pytest.approx(max(values))
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert B.exact_quantile(values, q - 0.01) - 1e-6 <= v <= B.exact_quantile(values, min(q + 0.01, 1)) + 1e-6
