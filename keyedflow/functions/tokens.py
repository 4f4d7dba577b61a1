"""Splitting text the way the JVM's ``String.split(" ")`` does.

Rules: every single space U+0020 separates two tokens, so leading and inner
empty tokens are kept; trailing empty tokens are dropped; an empty text is one
empty token and a text of only spaces has none.  Tabs, ideographic spaces and
carriage returns are ordinary characters.  Spark's ``rtrim`` strips U+0020
only, which makes ``split(rtrim(text))`` exact for every non-blank text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column | str) -> Column:
    """Array of space-separated tokens; null text gives null (no tokens)."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(text)
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def decode_utf8(raw: Column | str) -> Column:
    """Binary to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def split_fields(text: Column | str, separator: str) -> Column:
    """Split at a one-character separator; empty fields at the end don't count, others do."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = "\\" + separator if not separator.isalnum() else separator
    return F.split(F.rtrim(text, F.lit(separator)), pattern, -1)
