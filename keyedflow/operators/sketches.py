"""Bounded-memory estimates: heavy hitters, distinct counts and quantiles.

All of them are Spark aggregate functions whose partial states merge, so each
task keeps a sketch of fixed size and the shuffle moves sketches, not rows.
A sketch aggregated over a whole table would still end in one task merging
one partial sketch per input partition, a number that grows with the data,
so heavy hitters and quantiles merge in two levels instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, share: float = 0.01, item: str = "word",
                  tracked: int = 20_000, buckets: int = 64) -> DataFrame:
    """Items making up at least ``share`` of all rows, with estimated counts: <item>, est_cnt.

    Items are split by hash into ``buckets``; each bucket keeps an
    ``approx_top_k`` frequent-items sketch of ``tracked`` counters, whose
    count error is a small fraction of the bucket's rows (so of all rows).
    An item lies in one bucket, so the heavy items overall are among the
    buckets' candidates; the exact total decides which ones qualify, and
    items within the sketch's error below the share may also appear.  One
    pass: totals and sketches come from the same aggregation.
    """
    candidates = int(2 / share) + 10
    bucket = F.pmod(F.xxhash64(item), F.lit(buckets)).alias("_bucket")
    sketches = items.groupBy(bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({item}, {candidates}, {tracked})").alias("_top"))
    # A window over the per-bucket rows (at most ``buckets`` of them) gives the
    # total; it is taken before the candidates are exploded into rows.
    with_total = sketches.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    found = with_total.select("_total", F.explode("_top").alias("t")).select(
        "_total", F.col("t.item").alias(item), F.col("t.count").cast("bigint").alias("est_cnt"))
    threshold = F.lit(share - share * 0.05) * F.col("_total")
    return found.where(F.col("est_cnt") >= threshold).select(item, "est_cnt")


def quantile_summary(rows: DataFrame, groups: Sequence[str], value: str,
                     probabilities: Sequence[float], k: int = 1000, salts: int = 256) -> DataFrame:
    """Per group: exact row count ``n``, exact maximum ``max_value`` and approximate quantiles.

    Level one builds a KLL sketch per group and input-partition salt, so no
    reducer merges more than about ``partitions / salts`` partial sketches;
    level two folds the at most ``salts`` sketches of a group into one.
    With ``k=1000`` the rank error is a fraction of a percent.
    """
    groups = list(groups)
    salt = F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt")
    level1 = rows.groupBy(*groups, salt).agg(
        F.count(F.lit(1)).alias("_n"), F.max(value).alias("_max"),
        F.kll_sketch_agg_double(F.col(value).cast("double"), k).alias("_sk"))
    level2 = level1.groupBy(*groups).agg(
        F.sum("_n").alias("n"), F.max("_max").alias("max_value"),
        F.collect_list("_sk").alias("_sks"))
    merged = F.aggregate(F.slice("_sks", 2, salts), F.col("_sks")[0],
                         lambda acc, sk: F.kll_sketch_merge_double(acc, sk))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return level2.select(*groups, "n", "max_value",
                         F.kll_sketch_get_quantile_double(merged, probs).alias("quantiles"))


def approx_distinct(column: Column | str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values, 1% standard error by default."""
    return F.approx_count_distinct(column, relative_error)


def approx_quantile(column: Column | str, q: float | list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantile(s); rank error is at most 1 / ``accuracy`` of the rows."""
    return F.percentile_approx(column, q, accuracy)
