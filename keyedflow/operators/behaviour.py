"""What users and sessions do over time: funnels of steps, and how many sessions are open at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import running, running_many
from keyedflow.session import work_dir

_SECOND = 1_000_000


def next_steps(events: DataFrame, steps: Sequence[str], key: str = "user_id", ts: str = "ts",
               kind: str = "event_type", chunk_seconds: int = 3600) -> DataFrame:
    """When the events of the first step lead to the later ones: <key>, ``at_0``, ``at_1``, ...

    Times are epoch microseconds.  Each step must come later than the one before it, so the earliest
    next step always leaves the most room for the rest; ``at_n`` is null where step n never follows.
    Repeated events of a key count once.  Rows without a key or time are left out.  Each step's result is
    written to the shared work folder, so the events are read once, whatever the number of steps.
    """
    spark, path = events.sparkSession, work_dir(events.sparkSession, "next_steps", fresh=True)
    known = events.where(F.col(kind).isin(*steps)).dropna(subset=[key, ts])
    # One row for each key and instant, as equal times don't follow each other.
    rows = known.groupBy(key, F.unix_micros(ts).alias("at_0")).agg(
        *[F.max(F.col(kind) == step).alias(f"is_{n}") for n, step in enumerate(steps)])
    backwards = -F.floor(F.col("at_0") / (chunk_seconds * _SECOND)).cast("bigint")
    for n in range(len(steps) - 1, 0, -1):
        rows.write.parquet(f"{path}/before-{n}")
        rows = spark.read.parquet(f"{path}/before-{n}")
        # From the last step to the first: take over what the next event of step n has found.
        found = ["at_0", *[f"at_{later}" for later in range(n + 1, len(steps))]]
        names = [f"at_{later}" for later in range(n, len(steps))]
        rows = running_many(rows, [key], [F.col("at_0").desc()], backwards, [
            (F.when(F.col(f"is_{n}"), F.col(value)), "min", name) for value, name in zip(found, names)], inclusive=False)
    return rows.where("is_0").select(key, *[f"at_{n}" for n in range(len(steps))])


def daily_funnel(events: DataFrame, steps: Sequence[str], names: Sequence[str], within_seconds: int = 86_400,
                 key: str = "user_id", ts: str = "ts", kind: str = "event_type") -> DataFrame:
    """Distinct keys per day of the first step that reach each step in time: ``day``, then ``names``.

    All steps must follow within ``within_seconds`` of the first one, that many seconds included.
    """
    reached = [F.coalesce(F.col(f"at_{n}") - F.col("at_0") <= within_seconds * _SECOND, F.lit(False))
               for n in range(len(steps))]
    day = F.to_date(F.timestamp_micros("at_0")).alias("day")
    per_key = next_steps(events, steps, key, ts, kind).groupBy(day, key).agg(
        *[F.max(flag).alias(name) for flag, name in zip(reached, names)])
    return per_key.groupBy("day").agg(*[F.count_if(name).alias(name) for name in names])


def open_at_once(spans: DataFrame, start: str = "session_start", end: str = "session_end", size_seconds: int = 3600,
                 label: str = "hour_start") -> DataFrame:
    """How many spans are open in each window: <label>, ``sessions``, ``peak_open``, ``peak_ts``.

    A span is open from ``start``, included, to ``end``, excluded.  ``peak_open`` is the most open at one
    instant and ``peak_ts`` the first such instant; a span from an earlier window counts from the
    window's start.  Openings and closings are summed per instant and counted up minute by minute, so
    a busy window is spread over tasks.
    """
    size = size_seconds * _SECOND
    first, last = F.unix_micros(start), F.unix_micros(end) - 1
    window = F.explode(F.sequence(first - F.pmod(first, F.lit(size)), last - F.pmod(last, F.lit(size)), F.lit(size)))
    parts = spans.where(F.col(start) < F.col(end)).select(
        window.alias("_window"), first.alias("_first"), (last + 1).alias("_end"))
    changes = parts.select("_window", F.inline(F.array(
        *[F.struct(at.alias("_at"), F.lit(change).alias("_change"), F.lit(opened).alias("_opened"))
          for at, change, opened in ((F.greatest("_first", "_window"), 1, 1), (F.col("_end"), -1, 0))]))).where(F.col("_at") < F.col("_window") + size)
    instants = changes.groupBy("_window", "_at").agg(F.sum("_change").alias("_change"), F.sum("_opened").alias("_opened"))
    minute = F.floor(F.col("_at") / (60 * _SECOND)).cast("bigint")
    counted = running(instants, ["_window"], ["_at"], minute, "_change", out="_open")
    peak = F.max(F.struct("_open", (-F.col("_at")).alias("_early")))
    return counted.groupBy("_window").agg(F.sum("_opened").alias("sessions"), peak.alias("_peak")).select(
        F.timestamp_micros("_window").alias(label), "sessions", F.col("_peak._open").alias("peak_open"),
        F.timestamp_micros(-F.col("_peak._early")).alias("peak_ts"))


def with_share(rows: DataFrame, part: str, whole: str, out: str) -> DataFrame:
    """Add ``out``: ``part`` / ``whole``, null where the whole is 0."""
    return rows.withColumn(out, F.when(F.col(whole) != 0, F.col(part) / F.col(whole)))

