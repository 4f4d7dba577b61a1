"""Which words follow each other more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.tokens import tokens


def neighbour_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """How often each two tokens stand side by side in a line: word, next_word, cnt."""
    parts = lines.select(tokens(text).alias("t")).where(F.size("t") > 1)
    rest = F.size("t") - 1
    pairs = parts.select(F.inline(F.arrays_zip(
        F.slice("t", 1, rest).alias("word"), F.slice("t", 2, rest).alias("next_word"))))
    return pairs.toDF("word", "next_word").groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))


def lift(counts: DataFrame, left: str = "word", right: str = "next_word") -> DataFrame:
    """Add to pair counts each side's own count and the ``lift`` over chance, which is 1.

    The totals of a side are joined back, so no task holds all pairs of a frequent word.
    """
    sides = [counts.groupBy(side).agg(F.sum("cnt").alias(f"{side}_cnt")) for side in (left, right)]
    total = counts.agg(F.sum("cnt").cast("double")).scalar()
    joined = counts.join(sides[0], left).join(sides[1], right)
    return joined.select(left, right, "cnt", f"{left}_cnt", f"{right}_cnt", (
        F.col("cnt") * total / (F.col(f"{left}_cnt").cast("double") * F.col(f"{right}_cnt"))).alias("lift"))
