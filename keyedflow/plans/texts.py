"""Jobs over text: documents, file lines, and text-file trees in a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.associations import lift, neighbour_counts
from keyedflow.operators.words import positioned_tokens, word_counts, word_occurrences
from keyedflow.session import work_dir
from keyedflow.sources.files import on_day, read_lines, read_numbered_lines, relative_path
from keyedflow.sources.tables import read_table

DAY = "20240305"
TREND_DAYS = ("20240304", "20240305", "20240306")
LANDING_ROOT = "/landing/logs"

# Tokens of a text under the space-split rules, in DuckDB's dialect.
TOKENS_SQL = ("CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
              "ELSE string_split(rtrim({c}, ' '), ' ') END")


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the shared documents, each document's text one line."""
    docs = read_table(spark, folder, "documents").select("text")
    return word_counts(word_occurrences(docs, "text"))


DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({TOKENS_SQL.format(c='text')}) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""


def line_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every file line split into tokens: path, line_no, pos, token."""
    lines = read_table(spark, folder, "file_lines").select("path", "line_no", "value")
    return positioned_tokens(lines, "value", keep=["path", "line_no"])


LINE_TOKENIZE_SQL = f"""
SELECT path, line_no, (generate_subscripts(t, 1))::INT AS pos, unnest(t) AS token
FROM (SELECT path, line_no, {TOKENS_SQL.format(c='value')} AS t FROM file_lines)
"""


def file_line_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over every row of the file-lines table (the table form of a tree count)."""
    lines = read_table(spark, folder, "file_lines").select("value")
    return word_counts(word_occurrences(lines, "value"))


BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({TOKENS_SQL.format(c='value')}) AS word FROM file_lines)
GROUP BY word
"""


def tree_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every line of every text file below ``root``."""
    return word_counts(word_occurrences(read_lines(spark, root), "value"))


def dated_tree_lines(spark: SparkSession, root: str, day: str = DAY,
                     path_prefix: str = "") -> DataFrame:
    """Lines of the files below ``root`` whose path below it names ``day``: path, line_no, value.

    The date may sit in any folder or in the file name; the root's own path
    is not looked at.  Returned paths are ``path_prefix`` + the path below
    ``root``.
    """
    lines = read_numbered_lines(spark, root)
    rel = relative_path(F.col("path"), _plain(root), path_prefix)
    picked = lines.withColumn("path", rel).where(on_day(F.substring(
        F.col("path"), len(path_prefix) + 1, 1 << 30), day))
    return picked.select("path", "line_no", "value")


def _plain(root: str) -> str:
    """A root as the plain path that ``file_path`` produces."""
    if root.startswith("file:"):
        root = "/" + root.split(":", 1)[1].lstrip("/")
    return root.rstrip("/")


def dated_file_lines(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """The file-lines rows whose path below the landing root names ``day``."""
    rows = read_table(spark, folder, "file_lines")
    below = F.substring(F.col("path"), len(LANDING_ROOT) + 1, 1 << 30)
    return rows.where(on_day(below, day)).select("path", "line_no", "value")


DATED_DIRECTORY_SCAN_SQL = """
SELECT path, line_no, value FROM file_lines
WHERE strpos(substr(path, length('/landing/logs') + 1), '20240305') > 0
"""


def dated_directory_word_count(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Word counts over the day's files: word, cnt, files (distinct paths holding the word)."""
    occ = word_occurrences(dated_file_lines(spark, folder, day), "value", keep=["path"])
    per_file = occ.groupBy("word", "path").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("word").agg(F.sum("_n").cast("bigint").alias("cnt"),
                                        F.count(F.lit(1)).alias("files"))


DATED_DIRECTORY_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt, count(DISTINCT path)::BIGINT AS files
FROM (SELECT path, unnest({TOKENS_SQL.format(c='value')}) AS word FROM file_lines
      WHERE strpos(substr(path, length('/landing/logs') + 1), '20240305') > 0)
GROUP BY word
"""


def daily_word_trends(spark: SparkSession, folder: str, days: Sequence[str] = TREND_DAYS) -> DataFrame:
    """Each word's count and share of all tokens on a day and on the day before, for all ``days`` but the first.

    A day's lines are those of files whose path names it.
    """
    named = F.filter(F.array(*map(F.lit, days)), lambda day: F.contains(F.col("path"), day))
    lines = read_table(spark, folder, "file_lines").select("value", F.explode(named).alias("day"))
    counts = word_occurrences(lines, "value", keep=["day"]).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    later = F.create_map(*[F.lit(d) for pair in zip(days, days[1:]) for d in pair])
    # Every count is one of its own day and the earlier one of the next.
    none = F.lit(0).cast("bigint")
    sides = counts.select("word", F.explode(F.array(
        F.struct(F.col("day"), F.col("n").alias("cnt"), none.alias("prev_cnt")),
        F.struct(F.try_element_at(later, F.col("day")).alias("day"), none.alias("cnt"), F.col("n").alias("prev_cnt"))
    )).alias("side")).select("word", "side.*").where(F.col("day").isin(*days[1:]))
    trends = sides.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    totals = trends.groupBy("day").agg(F.sum("cnt").alias("_all"), F.sum("prev_cnt").alias("_prev_all"))
    return trends.join(totals, "day").select(
        "day", "word", "cnt", "prev_cnt",
        *[F.when(F.col(total) > 0, F.col(part) / F.col(total)).alias(name) for part, total, name in (
            ("cnt", "_all", "share"), ("prev_cnt", "_prev_all", "prev_share"))])


def word_pair_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Words that follow each other in the file lines, with how much more often than by chance (``lift``).

    The pair counts are written to the shared work folder, as three totals are taken from them.
    """
    path = work_dir(spark, "word_pairs", fresh=True)
    neighbour_counts(read_table(spark, folder, "file_lines")).write.parquet(path)
    return lift(spark.read.parquet(path))


WORD_PAIR_ASSOCIATIONS_SQL = f"""
WITH t AS (SELECT {TOKENS_SQL.format(c='value')} AS t FROM file_lines),
p AS (SELECT unnest(t[:-2]) AS word, unnest(t[2:]) AS next_word FROM t WHERE len(t) > 1),
c AS (SELECT word, next_word, count(*) AS cnt FROM p GROUP BY ALL)
SELECT word, next_word, cnt::BIGINT AS cnt, (sum(cnt) OVER (PARTITION BY word))::BIGINT AS word_cnt,
       (sum(cnt) OVER (PARTITION BY next_word))::BIGINT AS next_word_cnt,
       cnt * (sum(cnt) OVER ())::DOUBLE
           / ((sum(cnt) OVER (PARTITION BY word))::DOUBLE * sum(cnt) OVER (PARTITION BY next_word)) AS lift
FROM c
"""
