"""Jobs over word increments: SQL and table sums, changelogs, windowed sums and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.changelog import retract_changelog, totals_as_of
from keyedflow.operators.words import weighted_sums, windowed_sums
from keyedflow.sources.tables import read_table

AS_OF = "2024-03-05 00:00:00"

# The grouped sum as the SQL job states it, over a view of the increments.
WORD_SUM_QUERY = """
SELECT word, CAST(sum(w) AS BIGINT) AS cnt
FROM {view}
WHERE word IS NOT NULL AND w IS NOT NULL
GROUP BY word
"""


def updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_updates")


def sql_word_sum(spark: SparkSession, folder: str, view: str = "word_updates") -> DataFrame:
    """Register the increments as a view and total them per word in SQL: word, cnt."""
    updates(spark, folder).createOrReplaceTempView(view)
    return spark.sql(WORD_SUM_QUERY.format(view=view))


def table_word_sum(spark: SparkSession, folder: str, view: str = "word_updates") -> DataFrame:
    """The same totals through the table interface, the result column named ``count``."""
    updates(spark, folder).createOrReplaceTempView(view)
    return weighted_sums(spark.table(view), out="count")


def retract_word_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retraction changelog of the continuous per-word sum: seq, is_add, word, cnt."""
    return retract_changelog(updates(spark, folder))


def weighted_word_second_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of increments per word in 1 s tumbling windows: window_start, word, total."""
    return windowed_sums(updates(spark, folder), "1 second")


def word_totals_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Each word's total from increments before ``as_of``: word, cnt, last_ts."""
    return totals_as_of(updates(spark, folder), as_of)


def word_sum_final_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the upserted totals table: word, cnt, updated_seq (batch form)."""
    valid = updates(spark, folder).where(F.col("word").isNotNull() & F.col("w").isNotNull())
    return valid.groupBy("word").agg(F.sum("w").cast("bigint").alias("cnt"),
                                     F.max("seq").alias("updated_seq"))


SQL_WORD_SUM_SQL = """
SELECT word, sum(w)::BIGINT AS cnt FROM word_updates
WHERE word IS NOT NULL AND w IS NOT NULL GROUP BY word
"""

TABLE_WORD_SUM_SQL = """
SELECT word, sum(w)::BIGINT AS count FROM word_updates
WHERE word IS NOT NULL AND w IS NOT NULL GROUP BY word
"""

RETRACT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, word, w,
         sum(w) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS new_total,
         row_number() OVER (PARTITION BY word ORDER BY seq) AS n
  FROM word_updates WHERE word IS NOT NULL AND w IS NOT NULL)
SELECT seq, true AS is_add, word, new_total::BIGINT AS cnt FROM r
UNION ALL
SELECT seq, false AS is_add, word, (new_total - w)::BIGINT AS cnt FROM r WHERE n > 1
"""

WEIGHTED_WORD_SECOND_SUMS_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       word, sum(w)::BIGINT AS total
FROM word_updates WHERE word IS NOT NULL AND w IS NOT NULL GROUP BY 1, 2
"""

WORD_TOTALS_AS_OF_SQL = """
SELECT word, sum(w)::BIGINT AS cnt, max(ts) AS last_ts FROM word_updates
WHERE word IS NOT NULL AND w IS NOT NULL AND ts < TIMESTAMPTZ '2024-03-05 00:00:00+00'
GROUP BY word
"""

WORD_SUM_FINAL_TABLE_SQL = """
SELECT word, sum(w)::BIGINT AS cnt, max(seq) AS updated_seq FROM word_updates
WHERE word IS NOT NULL AND w IS NOT NULL GROUP BY word
"""
