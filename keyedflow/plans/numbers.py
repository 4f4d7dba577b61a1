"""Jobs over numbered sequences and keyed numbers: order checks, counters, resets, heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.keyed import heartbeat_counts, parity_key, resetting_count, running_count
from keyedflow.operators.ordering import order_check, redistribute, sorted_by_key
from keyedflow.sources.tables import read_table

PARTITIONS = 16


def numbered(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "numbered_rows")


def keyed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a value, keyed by ``value % 2`` with the sign kept."""
    rows = read_table(spark, folder, "keyed_numbers").where(F.col("value").isNotNull())
    return rows.withColumn("key", parity_key("value"))


def sequence_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: rows, rows arriving after a higher number, and the largest number."""
    return order_check(numbered(spark, folder))


def key_redistribute(spark: SparkSession, folder: str, partitions: int = PARTITIONS) -> DataFrame:
    """The numbered rows unchanged, hash-partitioned by key over more tasks."""
    return redistribute(numbered(spark, folder), partitions)


def sorted_sequences(spark: SparkSession, folder: str, partitions: int = PARTITIONS) -> DataFrame:
    """Each key's rows together and ordered by number, with their position."""
    return sorted_by_key(numbered(spark, folder), partitions)


def running_parity_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's running count within its key ``value % 2``: seq, key, cnt."""
    return running_count(keyed_numbers(spark, folder)).select("seq", "key", "cnt")


def resetting_keyed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per key, cleared every 10 s from the key's first row."""
    counted = resetting_count(keyed_numbers(spark, folder), 10)
    return counted.select("seq", "key", "payload", "period_start", "cnt")


def keyed_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every 2 s from each key's first row: rows since the previous tick, zeros included."""
    return heartbeat_counts(keyed_numbers(spark, folder), 2)


SEQUENCE_ORDER_CHECK_SQL = """
WITH r AS (SELECT key, number,
  max(number) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM numbered_rows)
SELECT key, count(*)::BIGINT AS rows, count(*) FILTER (WHERE mb > number)::BIGINT AS out_of_order,
       max(number) AS max_number
FROM r GROUP BY key
"""

SORTED_SEQUENCES_SQL = """
SELECT key, number, seq, row_number() OVER (PARTITION BY key ORDER BY number, seq)::BIGINT AS pos
FROM numbered_rows
"""

KEY_REDISTRIBUTE_SQL = "SELECT seq, key, number, ts FROM numbered_rows"

RUNNING_PARITY_COUNT_SQL = """
SELECT seq, (value % 2)::BIGINT AS key,
       row_number() OVER (PARTITION BY value % 2 ORDER BY seq)::BIGINT AS cnt
FROM keyed_numbers WHERE value IS NOT NULL
"""

RESETTING_KEYED_COUNT_SQL = """
WITH k AS (SELECT seq, value % 2 AS key, payload, ts,
                  min(epoch_us(ts)) OVER (PARTITION BY value % 2) AS f
           FROM keyed_numbers WHERE value IS NOT NULL),
p AS (SELECT *, f + floor((epoch_us(ts) - f) / 10000000)::BIGINT * 10000000 AS ps FROM k)
SELECT seq, key::BIGINT AS key, payload, make_timestamptz(ps) AS period_start,
       row_number() OVER (PARTITION BY key, ps ORDER BY seq)::BIGINT AS cnt
FROM p
"""

HEARTBEAT_COUNTS_SQL = """
WITH k AS (SELECT value % 2 AS key, epoch_us(ts) AS t FROM keyed_numbers WHERE value IS NOT NULL),
s AS (SELECT key, min(t) AS f, max(t) AS l FROM k GROUP BY key),
ticks AS (SELECT s.key, s.f, unnest(range(1, (floor((s.l - s.f) / 2000000) + 2)::BIGINT)) AS n FROM s),
c AS (SELECT k.key, floor((k.t - s.f) / 2000000)::BIGINT + 1 AS n, count(*) AS cnt
      FROM k JOIN s USING (key) GROUP BY 1, 2)
SELECT ticks.key::BIGINT AS key, make_timestamptz(ticks.f + ticks.n * 2000000) AS tick,
       coalesce(c.cnt, 0)::BIGINT AS cnt
FROM ticks LEFT JOIN c ON ticks.key = c.key AND ticks.n = c.n
"""
