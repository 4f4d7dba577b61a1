"""Jobs over queue records: decoding, duplicates, and word counts of the word-lines topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.times import window_start
from keyedflow.functions.tokens import decode_utf8, tokens
from keyedflow.operators.behaviour import open_at_once
from keyedflow.operators.changelog import window_totals
from keyedflow.operators.scan import running, seq_chunk
from keyedflow.operators.sketches import approx_distinct, heavy_hitters, quantile_summary
from keyedflow.operators.words import (
    labelled_counts,
    sliced_window_counts,
    window_start_millis,
    word_counts,
    word_occurrences,
    word_sessions,
)
from keyedflow.sources.queue import (
    RECORD_ID,
    decode_records,
    distinct_records,
    record_tasks,
    sliced_records,
    spread_records,
    topic_lines,
)
from keyedflow.sources.tables import read_table

WORD_TOPIC = "word-lines"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines of the word topic, each record once: value_text, ts, account, ..."""
    return topic_lines(spread_records(records(spark, folder).where(F.col("topic") == WORD_TOPIC)), WORD_TOPIC)


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of the word topic, with its record's time: word, ts."""
    return word_occurrences(lines(spark, folder), "value_text", keep=["ts"])


def window_counts(spark: SparkSession, folder: str, size: str, slide: str | None = None) -> tuple[DataFrame, int]:
    """Counts of the topic's words by window, and the number of tasks of bounded size they lie in."""
    word_records = records(spark, folder).where(F.col("topic") == WORD_TOPIC)
    tasks = record_tasks(word_records)
    texts = sliced_records(word_records, tasks).select(
        "slice", F.col("timestamp").alias("ts"), decode_utf8("value").alias("value_text"))
    return sliced_window_counts(word_occurrences(texts, "value_text", keep=["slice", "ts"]), tasks, size, slide), tasks


def queue_record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every topic once, with text key and value."""
    return decode_records(records(spark, folder))


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once: topic, partition, offset, copies."""
    counted = records(spark, folder).groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def message_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token of the word topic, each record counted once."""
    return word_counts(occurrences(spark, folder))


def tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in 5 s tumbling windows of record time."""
    return window_counts(spark, folder, "5 seconds")[0]


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in 10 s windows sliding by 5 s; each token counts in two windows."""
    return window_counts(spark, folder, "10 seconds", "5 seconds")[0]


def session_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word sessions of occurrences split by gaps over 5 s."""
    return word_sessions(occurrences(spark, folder), 5)


def timer_flushed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts flushed every 2 s, labelled with the formatted start of their interval."""
    return labelled_counts(window_counts(spark, folder, "2 seconds")[0])


def queue_cumulative_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 s window and word in it: the word's running total up to that window."""
    counted, tasks = window_counts(spark, folder, "5 seconds")
    totals = window_totals(counted.drop("window_end"), tasks=tasks).select("window_start", "word", "total")
    return window_start_millis(totals).select("window_start_ms", "word", "total")


def window_and_total_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 2 s window and word: the window's count and the word's all-time count so far."""
    counted, tasks = window_counts(spark, folder, "2 seconds")
    totals = window_totals(counted.drop("window_end"), tasks=tasks)
    return totals.select("window_start", "word", F.col("cnt").alias("window_cnt"),
                         F.col("total").alias("total_cnt"))


def word_window_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 s window and word: window count, total before and total after, as upserts."""
    counted, tasks = window_counts(spark, folder, "5 seconds")
    totals = window_totals(counted.drop("window_end"), tasks=tasks)
    return totals.select("window_start", "word", F.col("cnt").alias("window_cnt"),
                         (F.col("total") - F.col("cnt")).alias("prev_total"),
                         F.col("total").alias("new_total"))


def top_words_per_hour(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each hour, ties by word in code-point order."""
    occ = occurrences(spark, folder)
    counted = occ.groupBy(window_start("ts", 3600).alias("hour_start"), "word").agg(
        F.count(F.lit(1)).alias("cnt"))
    return top_k(counted, ["hour_start"], k)


def top_k(counted: DataFrame, groups: list[str], k: int, buckets: int = 64) -> DataFrame:
    """Per group, the ``k`` rows of highest ``cnt`` (ties by ``word`` in code-point order) with rank.

    Exact in two steps: each word lies in one hash bucket, so the group's top
    ``k`` is among the buckets' own top ``k``; no task ever ranks more than one
    bucket of a group's words, or ``buckets * k`` candidates.
    """
    # Binary order of UTF-8 bytes is code-point order.
    order = [F.col("cnt").desc(), F.col("word").cast("binary")]
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets))
    local = F.row_number().over(Window.partitionBy(*groups, bucket).orderBy(*order))
    candidates = counted.withColumn("_r", local).where(F.col("_r") <= k).drop("_r")
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    ranked = candidates.withColumn("rank", rank.cast("int"))
    return ranked.where(F.col("rank") <= k).select(*groups, "rank", "word", "cnt")


def approx_distinct_words_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: exact token count and an estimate of the distinct tokens."""
    occ = occurrences(spark, folder)
    return occ.groupBy(window_start("ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("tokens"), approx_distinct("word").alias("distinct_words"))


def heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least 1% of all tokens, with estimated counts."""
    return heavy_hitters(occurrences(spark, folder), 0.01)


def account_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and minute of record time: records and tokens."""
    per_line = lines(spark, folder).select(
        "account", window_start("ts", 60).alias("minute_start"),
        F.coalesce(F.size(tokens("value_text")), F.lit(0)).alias("_tokens"))
    # size(null) is -1 under legacy settings; a null text has zero tokens either way.
    per_line = per_line.withColumn("_tokens", F.greatest("_tokens", F.lit(0)))
    return per_line.groupBy("account", "minute_start").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_tokens").cast("bigint").alias("tokens"))


def account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, sessions of records split by gaps over 5 s."""
    return word_sessions(lines(spark, folder).select("account", "ts"), 5, word="account", out="records")


def peak_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the account sessions open in it and the most that are open at one instant.

    Accounts are told apart by the bytes of their keys; records without a key are one account.
    """
    word_records = distinct_records(records(spark, folder).where(F.col("topic") == WORD_TOPIC))
    return open_at_once(word_sessions(word_records.select("key", "timestamp"), 5, ts="timestamp", word="key"))


PEAK_OPEN_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", key, epoch_us(timestamp) AS t FROM topic_messages
           WHERE topic = 'word-lines'),
g AS (SELECT key, t, t - lag(t) OVER (PARTITION BY key ORDER BY t) AS gap FROM r),
n AS (SELECT key, t, count(*) FILTER (WHERE gap IS NULL OR gap > 5000000)
             OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g),
s AS (SELECT min(t) AS a, max(t) + 5000000 AS b FROM n GROUP BY key, sid),
h AS (SELECT unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) * 3600000000 AS h, a, b FROM s),
i AS (SELECT h, greatest(a, h) AS t, b FROM h),
o AS (SELECT x.h, x.t, count(*) AS n FROM (SELECT DISTINCT h, t FROM i) x
      JOIN i ON i.h = x.h AND i.t <= x.t AND i.b > x.t GROUP BY x.h, x.t),
c AS (SELECT h, count(*) AS sessions FROM i GROUP BY h)
SELECT make_timestamptz(h) AS hour_start, any_value(sessions)::BIGINT AS sessions, max(n)::BIGINT AS peak_open,
       make_timestamptz(arg_max(t, (n, -t))) AS peak_ts
FROM o JOIN c USING (h) GROUP BY h
"""


def approx_lag_quantiles_per_partition(spark: SparkSession, folder: str,
                                       rows_per_chunk: int = 1 << 20) -> DataFrame:
    """Per topic partition: records, approximate p99 and exact maximum of producer-time lag."""
    recs = records(spark, folder).where(F.col("timestampType") == 0).dropDuplicates(RECORD_ID)
    seen = running(recs, ["topic", "partition"], ["offset"], seq_chunk("offset", rows_per_chunk),
                   F.unix_micros("timestamp"), how="max", inclusive=False, out="_max_before")
    lag_us = F.greatest(F.coalesce(F.col("_max_before") - F.unix_micros("timestamp"), F.lit(0)),
                        F.lit(0))
    lagged = seen.withColumn("lag", lag_us / F.lit(1_000_000.0))
    out = quantile_summary(lagged, ["topic", "partition"], "lag", [0.99])
    return out.select("topic", "partition", F.col("n").alias("records"),
                      F.col("quantiles")[0].alias("p99_lag"), F.col("max_value").alias("max_lag"))
