from pyspark.sql import functions as F

from epoch_times import secs, ts
from keyedflow.functions.text import cogroup_line, join_pair_line
from keyedflow.operators.joins import pair_counts, window_cogroup, window_join

LEFT = [("a", 101), ("a", 102), ("a", 103), ("b", 102)]
RIGHT = [("a", 102), ("a", 103), ("a", 104), ("c", 102)]


def sides(spark):
    def make(rows):
        return spark.createDataFrame([(i, k, ts(t)) for i, (k, t) in enumerate(rows)],
                                     "seq long, key string, ts timestamp")
    return make(LEFT), make(RIGHT)


def test_join_pairs_within_a_window_only(spark):
    left, right = sides(spark)
    got = sorted((r.key, secs(r.left_ts), secs(r.right_ts)) for r in window_join(left, right, 2).collect())
    assert got == [("a", 102, 102), ("a", 102, 103), ("a", 103, 102), ("a", 103, 103)]


def test_cogroup_lists_both_sides(spark):
    left, right = sides(spark)
    got = sorted((r.key, secs(r.window_start), [secs(t) for t in r.left_ts],
                  [secs(t) for t in r.right_ts]) for r in window_cogroup(left, right, 2).collect())
    assert got == [("a", 100, [101], []), ("a", 102, [102, 103], [102, 103]),
                   ("a", 104, [], [104]), ("b", 102, [102], []), ("c", 102, [], [102])]


def test_pair_count_law(spark):
    left, right = sides(spark)
    pairs = window_join(left, right, 2).count()
    groups = window_cogroup(left, right, 2).select(
        F.sum(F.size("left_ts") * F.size("right_ts"))).first()[0]
    counted = pair_counts(left, right, 2, 3600).select(F.sum("pairs")).first()[0]
    assert pairs == groups == counted == 4


def test_text_renderings(spark):
    df = spark.createDataFrame([("a", 102000, 103000)], "k string, l long, r long")
    assert df.select(join_pair_line("k", "l", "r")).first()[0] == "(a,102000)-(a,103000)"
    groups = spark.createDataFrame([("b", [102000], []), ("c", [], [102000])],
                                   "k string, l array<long>, r array<long>")
    got = [r[0] for r in groups.select(cogroup_line("k", "l", "r")).collect()]
    assert got == ["1:(b,102000),;----2", "1:;----2(c,102000),"]
