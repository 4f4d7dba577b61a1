"""Text-file trees: line readers with paths and line numbers, dated-path selection.

Paths come from Spark's ``_metadata.file_path``, which is a URI: spaces and
``%`` are percent-encoded while ``+`` is literal.  ``file_path`` turns it back
into the plain path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_path(uri: Column | str = "_metadata.file_path") -> Column:
    """Plain path from a file URI, with any ``file:`` scheme removed."""
    uri = F.col(uri) if isinstance(uri, str) else uri
    # url_decode reads '+' as a space, so protect literal plus signs first.
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


def relative_path(path: Column, root: str, prefix: str = "") -> Column:
    """``prefix`` + the part of ``path`` below ``root``."""
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = root.split(":", 1)[1]
        while root.startswith("//"):
            root = root[1:]
    return F.concat(F.lit(prefix), F.substring(path, len(root) + 1, 1 << 30))


def read_lines(spark: SparkSession, root: str, path_glob: str | None = None) -> DataFrame:
    """Every line of every file below ``root``: ``value``, ``path``.

    Only ``\\n`` ends a line, so a carriage return before it stays in the text.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(root).select("value", file_path().alias("path"))


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line below ``root`` with its 1-based number: ``path``, ``line_no``, ``value``.

    Line numbers need the whole file, so each file is read as one value and
    split at ``\\n``; a file is the unit of work, never the whole tree.  The
    last line's terminator leaves an empty tail, which is not a line.
    """
    whole = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
             .select(file_path().alias("path"), "value"))
    body = F.when(F.col("value").endswith("\n"),
                  F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    lines = whole.where(F.col("value") != "").select(
        "path", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.col("line").alias("value"))


def on_day(path: Column | str, day: str | None) -> Column:
    """Whether a path names the day ``yyyyMMdd`` anywhere, in a folder or a file name.

    With ``day=None`` the day is today's, evaluated when the query runs (on a
    stream: at every micro-batch, so a long-running monitor follows the date).
    """
    path = F.col(path) if isinstance(path, str) else path
    return path.contains(today_tag() if day is None else F.lit(day))


def today_tag() -> Column:
    """Today's date as ``yyyyMMdd`` (UTC)."""
    return F.date_format(F.current_date(), "yyyyMMdd")
