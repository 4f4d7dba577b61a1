import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.ingest import (
    parse_event_lines,
    parse_marks,
    render_event_lines,
    split_event_lines,
)
from keyedflow.operators.windows import type_counts


def test_windows_start_on_even_seconds_and_types_stay_as_written(spark):
    values = ["close|2024-03-04 23:59:59", "close|2024-03-05 00:00:00", "close|2024-03-05 00:00:01",
              "Close|2024-03-05 00:00:01", "close|2024-03-05 00:00:02"]
    lines = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    parsed = parse_event_lines(lines).where(F.col("reason").isNull())
    assert sorted(tuple(r) for r in type_counts(parsed, 2).collect()) == [
        ("2024-03-04 23:59:58", "close", 1), ("2024-03-05 00:00:00", "Close", 1),
        ("2024-03-05 00:00:00", "close", 2), ("2024-03-05 00:00:02", "close", 1)]


@pytest.mark.parametrize("value,reason", [
    ("click", "no_time"), ("click|2019-02-30 00:00:00", "bad_time"), (None, "null"),
    ("click|2024-03-04 24:00:00", "bad_time"), ("click|2024-03-04T00:00:00", "bad_time"),
    ("click|2024/03/04 00:00:00", "bad_time"), ("click|1709600000", "bad_time"),
    ("click|2024-03-04 00:00", "bad_time"), ("click| 2024-03-04 00:00:00", "bad_time"),
    ("click|2024-03-04 00:00:00 ", "bad_time"), ("click|", "no_time"), ("click||", "no_time"), ("click||x", "bad_time"), ("", "no_time"), ("|", "no_time"),
    ("click|2024-03-04 00:00:00|u=1|ref=x", None), (" Click|2024-03-04 00:00:00", None),
])
def test_malformed_reasons(spark, value, reason):
    df = spark.createDataFrame([(1, value)], "seq long, value string")
    assert parse_event_lines(df).first().reason == reason


def test_split_keeps_one_row_per_seq(spark):
    rows = [(1, "c1", "click|2024-03-04 00:00:01"), (1, "c1", "click|2024-03-04 00:00:01"),
            (2, "c1", "click"), (3, "c2", "click|2024-03-04 00:00:01")]
    df = spark.createDataFrame(rows, "seq long, collector string, value string").withColumn(
        "arrival_ts", F.current_timestamp())
    good, bad = split_event_lines(df)
    assert sorted(r.seq for r in good.collect()) == [1, 3]
    assert [(r.seq, r.reason) for r in bad.collect()] == [(2, "no_time")]


def test_marks_parse(spark):
    rows = ["a 101", "a  101", "a\t101", "a 101000", "a x1", "a", None, "A 5 extra", "a -3"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "seq long, value string")
    got = {r.seq: (r.key, r.ts, r.ok) for r in parse_marks(df).collect()}
    assert got[0][2] and got[0][0] == "a"
    assert not got[1][2] and not got[2][2] and not got[4][2] and not got[5][2] and not got[6][2]
    assert got[3][2] and got[7][2] and got[7][0] == "A" and got[8][2]


def test_marks_reject_line_ends_and_accept_leading_zeros(spark):
    rows = ["a 101\r", "a 101\n", "a 000000000000000101", "a -007", "a 9223372036854", "a 9223372036855",
            "a -9223372036854", "a 99999999999999999999"]
    df = spark.createDataFrame(list(enumerate(rows)), "seq long, value string")
    got = {r.seq: (r.ok, r.at) for r in parse_marks(df).withColumn("at", F.unix_seconds("ts")).drop("ts").collect()}
    assert got == {0: (False, None), 1: (False, None), 2: (True, 101), 3: (True, -7),
                   4: (True, 9223372036854), 5: (False, None), 6: (True, -9223372036854), 7: (False, None)}


def test_render_round_trip(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 7, 179575), "error"), (2, None, "view"),
            (3, dt.datetime(2024, 1, 1, 0, 3, 52), None), (4, dt.datetime(2024, 1, 2), "a b")]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp, event_type string")
    lines = render_event_lines(events)
    assert sorted(tuple(r) for r in lines.collect()) == [
        (1, "error|2024-01-01 00:00:07"), (4, "a b|2024-01-02 00:00:00")]
    back = parse_event_lines(lines).where(F.col("reason").isNull())
    assert sorted((r.event_type, r.ts) for r in back.collect()) == [
        ("a b", dt.datetime(2024, 1, 2)), ("error", dt.datetime(2024, 1, 1, 0, 0, 7))]
