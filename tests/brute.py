"""Plain-Python versions of the jobs, written from their definitions, for comparison."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pandas as pd

EPOCH = dt.datetime(1970, 1, 1)
US = 1_000_000


def micros(t) -> int:
    if isinstance(t, pd.Timestamp):
        t = t.tz_convert(None) if t.tzinfo else t
        return int(t.value // 1000)
    return int((t - EPOCH) / dt.timedelta(microseconds=1))


def split_tokens(text):
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def floor_to(us, size_us):
    return us - (us % size_us)


def fmt(us):
    return (EPOCH + dt.timedelta(microseconds=us)).strftime("%Y-%m-%d %H:%M:%S")


def word_lines(records: pd.DataFrame) -> pd.DataFrame:
    """Distinct word-lines records with decoded text and account."""
    recs = records[records["topic"] == "word-lines"].drop_duplicates(["topic", "partition", "offset"])
    out = pd.DataFrame({
        "text": [None if v is None else bytes(v).decode("utf-8", "replace") for v in recs["value"]],
        "account": [None if k is None else bytes(k).decode("utf-8", "replace") for k in recs["key"]],
        "us": [micros(t) for t in recs["timestamp"]],
    })
    return out


def occurrences(records):
    lines = word_lines(records)
    return [(w, us) for text, us in zip(lines["text"], lines["us"]) for w in split_tokens(text)]


LOG_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def parse_time(text):
    if text is None or not LOG_TIME.match(text):
        return None
    try:
        return micros(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return None


def event_rows(lines: pd.DataFrame):
    """Distinct-seq lines as (seq, arrival_us, collector, value, event_type, ts_us, reason)."""
    out = []
    for r in lines.drop_duplicates(["seq"]).itertuples(index=False):
        value = r.value
        if value is None:
            out.append((r.seq, micros(r.arrival_ts), r.collector, value, None, None, "null"))
            continue
        parts = value.rstrip("|").split("|")
        if len(parts) < 2:
            out.append((r.seq, micros(r.arrival_ts), r.collector, value, parts[0], None, "no_time"))
            continue
        ts = parse_time(parts[1])
        out.append((r.seq, micros(r.arrival_ts), r.collector, value, parts[0], ts,
                    None if ts is not None else "bad_time"))
    return out


def late_flags(rows, size_s=2, delay_s=1):
    """rows: (seq, ts_us, ...) well formed; returns {seq: (late, watermark_us)}."""
    high = None
    out = {}
    for row in sorted(rows, key=lambda r: r[0]):
        seq, ts = row[0], row[1]
        wm = None if high is None else high - delay_s * US
        end = floor_to(ts, size_s * US) + size_s * US
        out[seq] = (wm is not None and end - 1000 <= wm, wm)
        high = ts if high is None else max(high, ts)
    return out


def parse_mark(value):
    if value is None:
        return None
    parts = value.split(" ")
    if len(parts) < 2 or not re.fullmatch(r"-?[0-9]+", parts[1]):
        return None
    seconds = int(parts[1])
    if abs(seconds) > 9_223_372_036_854:
        return None
    return parts[0], seconds * US


def sessions(times_by_key, gap_us):
    """{key: [us...]} -> [(key, start, last, n)] with gaps > gap starting a session."""
    out = []
    for key, times in times_by_key.items():
        times = sorted(times)
        start = prev = None
        n = 0
        for t in times:
            if prev is None or t - prev > gap_us:
                if prev is not None:
                    out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return out


def exact_quantile(values, q):
    """Smallest value whose rank fraction reaches q (the rank-based definition)."""
    values = sorted(values)
    idx = max(0, math.ceil(q * len(values)) - 1)
    return values[min(idx, len(values) - 1)]


__all__ = ["Counter", "defaultdict"]
