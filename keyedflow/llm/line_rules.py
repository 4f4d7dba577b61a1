"""Quality rules that use how often a line occurs across the documents of a host.

Menus, banners and licence notes repeat from page to page, because a template puts them on every
page of a site or of a section.  So a line is boilerplate if it stands in a tenth of its host's
documents.  Below five documents the same line can as well be a quotation or a copy, and above a
hundred it is boilerplate however large the host.  Such a line is removed everywhere but in the
first document that has it, and a document that loses too much of its text this way is rejected.
Short texts and texts that mostly repeat themselves are rejected beforehand.
Everything here is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.scan import join_on
from keyedflow.session import work_dir

MAX_DOCUMENTS_PER_LINE = 100
MIN_DOCUMENTS_PER_LINE = 5
BOILERPLATE_SHARE = 0.1
MIN_KEPT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
_POSITION_BITS = 30  # a text of at most 2**31 bytes has fewer words


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_words(text: str) -> Column:
    """Words of a text: runs of characters other than the ASCII white space."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in ``words``.

    Window hashes are packed with their positions into one sorted array of
    numbers, where equal neighbours are candidates.  Only these are compared word by word.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def window(ws: Column, i: Column) -> list[Column]:
        return [F.get(ws, i + k) for k in range(3)]

    def count(ws: Column) -> Column:
        packed = _bind(F.transform(ws, lambda w: F.xxhash64(w)), lambda hs: F.transform(
            F.slice(hs, 1, F.size(hs) - 2), lambda h, i: F.xxhash64(h, F.get(hs, i + 1), F.get(hs, i + 2))
            .bitwiseAND(~position_mask).bitwiseOR(i.cast("long"))))

        def pairs(s: Column) -> Column:
            """Positions of equal neighbours: the first of each pair, then the second."""
            def like(x: Column, other: Column) -> Column:
                return F.shiftrightunsigned(x.bitwiseXOR(other), _POSITION_BITS) == 0

            first = F.filter(s, lambda x, k: like(x, F.get(s, k + 1)))
            return _bind(first, lambda f: F.when(F.size(f) == 0, f).otherwise(F.array_union(
                f, F.filter(s, lambda x, k: F.when(k > 0, like(x, F.get(s, k - 1)))))))

        candidates = _bind(F.sort_array(packed), pairs)
        texts = F.sort_array(F.transform(candidates, lambda x: _bind(
            x.bitwiseAND(position_mask).cast("int"),
            lambda i: F.struct(F.array(*window(ws, i)).alias("words"), i.alias("at")))))

        def equal(sorted_: Column, x: Column, at: Column) -> Column:
            return F.coalesce(F.get(sorted_, at)["words"] == x["words"], F.lit(False))

        repeated = _bind(texts, lambda s: F.transform(F.filter(
            s, lambda x, k: F.when(k > 0, equal(s, x, k - 1)).otherwise(False) | equal(s, x, k + 1)),
            lambda x: x["at"]))
        covered = _bind(F.sort_array(repeated), lambda s: F.aggregate(
            F.transform(s, lambda p, k: F.least(F.coalesce(F.get(s, k + 1) - p, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, n: total + n))
        return F.when(F.size(ws) >= 3, covered).otherwise(F.lit(0).cast("long"))

    return _bind(words, count)


def text_lines(text: str) -> Column:
    """Lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\\n"),
                    lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))


def measure(docs: DataFrame, host: str) -> DataFrame:
    """One pass over the texts: counts of words, symbols and repeats, and hashes of the lines.

    ``lines`` holds each distinct line once (by a hash of its trimmed lower-case text) with the
    characters it takes up in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    by_words = _bind(text_words("text"), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        repeated_words(ws).alias("n_repeat_words")))
    by_lines = _bind(text_lines("text"), lambda ls: F.struct(
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.transform(ls, lambda line: F.struct(F.xxhash64(F.lower(F.trim(line))).alias("line"),
                                              F.length(line).alias("chars"))).alias("lines")))
    return docs.select(
        "doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_key"),
        F.length(text).alias("text_chars"), by_words.alias("w"), by_lines.alias("l"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    ).select("doc_id", "host", "text_key", "text_chars", "w.n_words", "w.word_chars", "n_symbols",
             "l.n_dup_lines", "w.n_repeat_words", "l.lines")


def frequent_lines(measured: DataFrame, max_documents: int, min_documents: int = MIN_DOCUMENTS_PER_LINE,
                   share: float = BOILERPLATE_SHARE) -> DataFrame:
    """Characters that each document loses to lines too frequent on its host.

    A line is too frequent in more than ``max_documents`` documents, or in ``min_documents`` that
    are at least ``share`` of the host's documents with text.  Rows equal in id and text count as
    one document.  A null host is a host of its own.
    """
    hosts = (measured.where(F.col("n_words") > 0).select("doc_id", "text_key", "host").distinct()
             .groupBy("host").agg(F.count("*").alias("host_documents")))
    lines = (measured.select("doc_id", "text_key", "host", F.inline("lines"))
             .groupBy("doc_id", "text_key", "host", "line").agg(F.sum("chars").alias("chars")))
    repeated = (lines.groupBy("host", "line")
                .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
                .where(F.col("documents") >= min(min_documents, max_documents + 1)))
    common = (join_on(repeated, hosts, ["host"], "inner")
              .where((F.col("documents") > max_documents)
                     | ((F.col("documents") >= min_documents)
                        & (F.col("documents") >= share * F.col("host_documents"))))
              .select("host", "line", "first_id"))
    return (join_on(lines, common, ["host", "line"], "inner")
            .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
            .groupBy("doc_id", "text_key").agg(F.sum("chars").alias("removed_chars")))


def judge_documents(docs: DataFrame, host: str = "source",
                    max_documents: int = MAX_DOCUMENTS_PER_LINE,
                    min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Measures of every text, ``base_failed``, ``removed_chars`` and the verdict ``kept``.

    Null and empty texts have no words and fail.  Every input row gives one row.  The measures are
    written to the shared work folder once, so the texts are read and split a single time.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "line_rules", fresh=True)
    measure(docs, host).write.parquet(path)
    measured = spark.read.parquet(path)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    removed = F.coalesce(F.col("removed_chars"), F.lit(0))
    return (join_on(measured.drop("lines", "host"), frequent_lines(measured, max_documents),
                    ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), removed.alias("removed_chars"),
                    (~failed & (F.col("text_chars") - removed >= min_kept_share * F.col("text_chars")))
                    .alias("kept")))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line-frequency verdict on every document, with its source as the host."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
