"""Jobs over the two keyed mark logs: ingestion, windowed joins, co-groups, sessions, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import cogroup_line, join_pair_line
from keyedflow.functions.times import epoch_millis
from keyedflow.operators.ingest import malformed_marks, parse_marks, well_formed_marks
from keyedflow.operators.joins import next_match, pair_counts, window_cogroup, window_join
from keyedflow.operators.scan import session_sums
from keyedflow.operators.sketches import quantile_summary
from keyedflow.operators.windows import with_watermark_check
from keyedflow.session import work_dir
from keyedflow.sources.tables import read_table

WINDOW_SECONDS = 2
DISORDER_SECONDS = 1
SESSION_GAP_SECONDS = 5
RESPONSE_SECONDS = 5


def marks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Well-formed (left, right) marks: side, seq, key, ts."""
    return (well_formed_marks(read_table(spark, folder, "left_marks"), "left"),
            well_formed_marks(read_table(spark, folder, "right_marks"), "right"))


def keyed_mark_ingest(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Both logs as typed (side, seq, key, ts) rows; malformed lines go to a quarantine table."""
    left_raw = read_table(spark, folder, "left_marks")
    right_raw = read_table(spark, folder, "right_marks")
    bad = malformed_marks(left_raw, "left").unionByName(malformed_marks(right_raw, "right"))
    target = quarantine_dir or work_dir(spark, "keyed_mark_ingest", fresh=True)
    bad.write.mode("errorifexists").parquet(target)
    return (well_formed_marks(left_raw, "left")
            .unionByName(well_formed_marks(right_raw, "right")))


def windowed_mark_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every left/right pair sharing key and 2 s window."""
    left, right = marks(spark, folder)
    return window_join(left, right, WINDOW_SECONDS)


def windowed_mark_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 2 s window on either side: sorted left and right times."""
    left, right = marks(spark, folder)
    return window_cogroup(left, right, WINDOW_SECONDS)


def mark_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """For each left mark the first right mark of its key within 5 s, and the wait in seconds."""
    left, right = marks(spark, folder)
    found = next_match(left, right, RESPONSE_SECONDS)
    wait = F.unix_seconds("right_ts") - F.unix_seconds("left_ts")
    return found.select("left_seq", "key", "left_ts", "right_seq", "right_ts", wait.alias("wait_seconds"))


def join_pair_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each join pair as ``(key,left_ms)-(key,right_ms)``."""
    pairs = windowed_mark_join(spark, folder)
    return pairs.select("left_seq", "right_seq",
                        join_pair_line("key", epoch_millis("left_ts"), epoch_millis("right_ts"))
                        .alias("line"))


def cogroup_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each co-group as ``1:(key,ms),...;----2(key,ms),...``."""
    groups = windowed_mark_cogroup(spark, folder)

    def to_ms(times: str):
        return F.transform(F.col(times), lambda t: F.unix_millis(t))

    return groups.select("key", "window_start",
                         cogroup_line("key", to_ms("left_ts"), to_ms("right_ts")).alias("line"))


def mark_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and hour: left rows, right rows and join pairs."""
    left, right = marks(spark, folder)
    return pair_counts(left, right, WINDOW_SECONDS, 3600)


def mark_response_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sessions of both logs together split by gaps over 5 s, with each side's rows."""
    left, right = marks(spark, folder)
    return session_sums(left.unionByName(right), "key", SESSION_GAP_SECONDS, {
        f"{side}_rows": (F.col("side") == side).cast("int") for side in ("left", "right")})


def late_mark_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Per log, marks a 2 s window with a 1 s disorder bound drops: side, seq, key, ts, watermark."""
    left, right = marks(spark, folder)
    both = left.unionByName(right)
    checked = with_watermark_check(both, DISORDER_SECONDS, WINDOW_SECONDS, keys=["side"])
    return checked.where("late").select("side", "seq", "key", "ts", "watermark")


def _marks_sql(table: str) -> str:
    return f"""
    SELECT seq, split_part(value, ' ', 1) AS key,
           to_timestamp(CAST(string_split(value, ' ')[2] AS BIGINT)) AS ts
    FROM {table}
    WHERE value IS NOT NULL AND len(string_split(value, ' ')) >= 2
      AND regexp_full_match(string_split(value, ' ')[2], '-?[0-9]{{1,13}}')"""


WINDOWED_MARK_JOIN_SQL = f"""
WITH l AS ({_marks_sql('left_marks')}), r AS ({_marks_sql('right_marks')})
SELECT l.key, time_bucket(INTERVAL 2 SECOND, l.ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       l.seq AS left_seq, l.ts AS left_ts, r.seq AS right_seq, r.ts AS right_ts
FROM l JOIN r ON l.key = r.key
 AND time_bucket(INTERVAL 2 SECOND, l.ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
   = time_bucket(INTERVAL 2 SECOND, r.ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
"""

MARK_RESPONSE_TIMES_SQL = f"""
WITH l AS ({_marks_sql('left_marks')}), r AS ({_marks_sql('right_marks')}),
firsts AS (SELECT key, ts, min(seq) AS seq FROM r GROUP BY 1, 2)
SELECT l.seq AS left_seq, l.key, l.ts AS left_ts,
       CASE WHEN f.ts <= l.ts + INTERVAL 5 SECOND THEN f.seq END AS right_seq,
       CASE WHEN f.ts <= l.ts + INTERVAL 5 SECOND THEN f.ts END AS right_ts,
       CASE WHEN f.ts <= l.ts + INTERVAL 5 SECOND THEN (epoch(f.ts) - epoch(l.ts))::BIGINT END AS wait_seconds
FROM l ASOF LEFT JOIN firsts f ON l.key = f.key AND l.ts <= f.ts
"""

MARK_PAIR_COUNTS_SQL = f"""
WITH l AS ({_marks_sql('left_marks')}), r AS ({_marks_sql('right_marks')}),
lw AS (SELECT key, time_bucket(INTERVAL 2 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') w, count(*) n FROM l GROUP BY 1, 2),
rw AS (SELECT key, time_bucket(INTERVAL 2 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') w, count(*) n FROM r GROUP BY 1, 2)
SELECT coalesce(lw.key, rw.key) AS key,
       time_bucket(INTERVAL 1 HOUR, coalesce(lw.w, rw.w), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour_start,
       sum(coalesce(lw.n, 0))::BIGINT AS left_rows, sum(coalesce(rw.n, 0))::BIGINT AS right_rows,
       sum(coalesce(lw.n, 0) * coalesce(rw.n, 0))::BIGINT AS pairs
FROM lw FULL JOIN rw ON lw.key = rw.key AND lw.w = rw.w
GROUP BY 1, 2
"""


def late_mark_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: marks the 2 s windowed join keeps, marks it drops as late, and the dropped share.

    The figure to watch when choosing the join's disorder bound: a high
    share means the bound is too tight for how the log arrives.
    """
    left, right = marks(spark, folder)
    checked = with_watermark_check(left.unionByName(right), DISORDER_SECONDS, WINDOW_SECONDS,
                                   keys=["side"])
    summary = checked.groupBy("side").agg(
        F.count(F.when(~F.col("late"), 1)).alias("kept"),
        F.count(F.when(F.col("late"), 1)).alias("dropped"))
    return summary.withColumn(
        "dropped_share", F.col("dropped").cast("double") / (F.col("kept") + F.col("dropped")))


def mark_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: marks, approximate p50/p90/p99 of arrival lag behind the stated time, exact maximum.

    Arrival lag is ``arrival_ts - ts`` in seconds; a mark stated in the
    future has a negative lag.
    """
    rows = []
    for side in ("left", "right"):
        parsed = parse_marks(read_table(spark, folder, f"{side}_marks"), side).where("ok")
        lag_us = F.try_subtract(F.unix_micros("arrival_ts").cast("decimal(20,0)"), F.unix_micros("ts"))
        rows.append(parsed.select("side", (lag_us.cast("double") / F.lit(1_000_000.0)).alias("lag")))
    lags = rows[0].unionByName(rows[1])
    out = quantile_summary(lags, ["side"], "lag", [0.5, 0.9, 0.99])
    return out.select("side", "n", F.col("quantiles")[0].alias("p50"),
                      F.col("quantiles")[1].alias("p90"), F.col("quantiles")[2].alias("p99"),
                      F.col("max_value").alias("max_lag"))
