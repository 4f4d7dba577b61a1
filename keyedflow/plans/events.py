"""Event-log jobs: ingestion, quarantine, windowed type counts, lateness and monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.behaviour import daily_funnel, with_share
from keyedflow.operators.ingest import (
    malformed_events,
    parse_event_lines,
    render_event_lines,
    split_event_lines,
    well_formed_events,
)
from keyedflow.operators.scan import session_sums
from keyedflow.operators.windows import (
    corrected_counts,
    late_corrections,
    per_minute_ratio,
    rollup,
    time_of_peak,
    type_counts,
    with_watermark_check,
)
from keyedflow.session import work_dir
from keyedflow.sources.tables import read_table

WINDOW_SECONDS = 2
DISORDER_SECONDS = 1


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return well_formed_events(read_table(spark, folder, "event_lines"))


def render_shared_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The shared events as log lines; the lines are also written as text files."""
    lines = render_event_lines(read_table(spark, folder, "events"))
    target = out_dir or work_dir(spark, "event_log_render", fresh=True)
    lines.select("value").write.mode("errorifexists").text(target)
    return lines


def shared_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: shared events rendered as log lines, parsed back, counted per type in 2 s windows."""
    lines = render_event_lines(read_table(spark, folder, "events"))
    parsed = parse_event_lines(lines).where(F.col("reason").isNull())
    return type_counts(parsed, WINDOW_SECONDS)


SHARED_EVENT_TYPE_COUNTS_SQL = """
SELECT strftime(time_bucket(INTERVAL 2 SECOND, date_trunc('second', ts), TIMESTAMP '1970-01-01'),
                '%Y-%m-%d %H:%M:%S') AS window_start,
       event_type, count(*)::BIGINT AS cnt
FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
  AND strpos(event_type, '|') = 0
GROUP BY 1, 2
"""


def event_line_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed events of the raw lines; writes the typed table and the quarantine table."""
    good, bad = split_event_lines(read_table(spark, folder, "event_lines"))
    target = out_dir or work_dir(spark, "event_line_ingest", fresh=True)
    good.write.mode("errorifexists").parquet(f"{target}/events")
    bad.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/events")


def event_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct malformed lines with the reason: seq, collector, value, reason."""
    return malformed_events(read_table(spark, folder, "event_lines"))


def event_time_type_counts(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Counts per type in 2 s event-time windows, every well-formed line counted however late.

    The malformed lines are written to ``quarantine_dir`` (by default a new
    folder under the work folder) with the reason each failed.
    """
    good, bad = split_event_lines(read_table(spark, folder, "event_lines"))
    target = quarantine_dir or work_dir(spark, "event_time_type_counts", "quarantine", fresh=True)
    bad.write.mode("errorifexists").parquet(target)
    return type_counts(good, WINDOW_SECONDS)


def arrival_time_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per type in 2 s windows of arrival time; the stated time only validates the line."""
    return type_counts(_events(spark, folder), WINDOW_SECONDS, ts="arrival_ts")


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the 2 s window job drops as late under a 1 s disorder bound: seq, event_type, ts, watermark."""
    checked = with_watermark_check(_events(spark, folder), DISORDER_SECONDS, WINDOW_SECONDS)
    return checked.where("late").select("seq", "event_type", "ts", "watermark")


def on_time_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What the 2 s event-time window stream emits: late rows dropped, every window closed at the end."""
    checked = with_watermark_check(_events(spark, folder), DISORDER_SECONDS, WINDOW_SECONDS)
    return type_counts(checked.where(~F.col("late")), WINDOW_SECONDS)


def event_count_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of the published 2 s counts for events that came after their window had closed.

    The published counts, the corrections and the corrected counts are written to the shared work
    folder; the corrections are returned.
    """
    path = work_dir(spark, "event_counts", fresh=True)
    checked = with_watermark_check(_events(spark, folder), DISORDER_SECONDS, WINDOW_SECONDS)
    type_counts(checked.where(~F.col("late")), WINDOW_SECONDS).write.parquet(f"{path}/published")
    published = spark.read.parquet(f"{path}/published")
    late_corrections(published, checked.where("late"), WINDOW_SECONDS).write.parquet(f"{path}/corrections")
    corrections = spark.read.parquet(f"{path}/corrections")
    corrected_counts(published, corrections).write.parquet(f"{path}/corrected")
    return corrections


def event_value_rollup(spark: SparkSession, folder: str, aggregates: Sequence[Column] | None = None) -> DataFrame:
    """Event values per type and hour; by default rows, sum, least and largest value, and the time of the latter."""
    return rollup(read_table(spark, folder, "events"), aggregates or [
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"), F.min("value").alias("value_min"),
        F.max("value").alias("value_max"), time_of_peak("value").alias("peak_ts")])


def late_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: rows counted, rows dropped as late, and the dropped share."""
    checked = with_watermark_check(_events(spark, folder), DISORDER_SECONDS, WINDOW_SECONDS)
    summary = checked.groupBy("event_type").agg(
        F.count(F.when(~F.col("late"), 1)).alias("counted"),
        F.count(F.when(F.col("late"), 1)).alias("dropped"))
    return summary.withColumn(
        "dropped_share", F.col("dropped").cast("double") / (F.col("counted") + F.col("dropped")))


def event_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: rows, approximate p50/p90/p99 of arrival lag in seconds, and the exact maximum."""
    from keyedflow.operators.sketches import quantile_summary

    lag = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    rows = _events(spark, folder).withColumn("lag", lag)
    out = quantile_summary(rows, ["event_type"], "lag", [0.5, 0.9, 0.99])
    return out.select("event_type", "n", F.col("quantiles")[0].alias("p50"),
                      F.col("quantiles")[1].alias("p90"), F.col("quantiles")[2].alias("p99"),
                      F.col("max_value").alias("max_lag"))


def click_exposure_ratio_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of event time: clicks, exposures and their ratio."""
    return per_minute_ratio(_events(spark, folder))


def collector_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and arrival hour: lines received, well formed and malformed."""
    parsed = parse_event_lines(read_table(spark, folder, "event_lines").dropDuplicates(["seq"]))
    hour = F.timestamp_micros(F.unix_micros("arrival_ts") - F.pmod(F.unix_micros("arrival_ts"),
                                                                   F.lit(3_600_000_000)))
    return parsed.groupBy("collector", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("well_formed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("malformed"))


def user_event_sessions(spark: SparkSession, folder: str, gap_hours: int = 6) -> DataFrame:
    """Per user, sessions of shared events split by gaps over 6 hours, with value sums."""
    rows = read_table(spark, folder, "events").dropna(subset=["user_id", "ts"])
    return session_sums(rows, "user_id", gap_hours * 3600, {"events": F.lit(1), "value_sum": F.col("value")})


USER_EVENT_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, value,
                  lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 6 HOUR THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 6 HOUR AS session_end,
       count(*)::BIGINT AS events, sum(value) AS value_sum
FROM s GROUP BY user_id, sid
"""


def user_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, users who viewed something, and those who then clicked and then bought within 24 hours."""
    funnel = daily_funnel(read_table(spark, folder, "events"), ["view", "click", "purchase"],
                          ["viewers", "clickers", "buyers"])
    return with_share(funnel, "buyers", "viewers", "buyer_share")


USER_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts,
             EXISTS (FROM e c WHERE c.user_id = v.user_id AND c.event_type = 'click'
                     AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR) AS clicked,
             EXISTS (FROM e c JOIN e p ON p.user_id = c.user_id AND p.ts > c.ts
                     WHERE c.user_id = v.user_id AND c.event_type = 'click' AND p.event_type = 'purchase'
                     AND c.ts > v.ts AND p.ts <= v.ts + INTERVAL 24 HOUR) AS bought
      FROM e v WHERE event_type = 'view')
SELECT ts::DATE AS day, count(DISTINCT user_id)::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE clicked)::BIGINT AS clickers,
       count(DISTINCT user_id) FILTER (WHERE bought)::BIGINT AS buyers,
       count(DISTINCT user_id) FILTER (WHERE bought) / count(DISTINCT user_id) AS buyer_share
FROM v GROUP BY 1
"""


def printed_type_counts(spark: SparkSession, folder: str, one_task: bool = False) -> DataFrame:
    """The event-time type counts, printed to the console in parallel (or through one task)."""
    from keyedflow.sinks import print_rows

    return print_rows(event_time_type_counts(spark, folder), one_task)
