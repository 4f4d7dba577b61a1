from pyspark.sql import functions as F

from keyedflow.operators.changelog import retract_changelog, totals_as_of, window_totals


def test_retractions(spark):
    rows = spark.createDataFrame([(0, "a", 1), (1, "b", 1), (2, "a", 1), (3, None, 1), (4, "a", None)],
                                 "seq long, word string, w long")
    for chunk in (1, 2, 1 << 20):
        got = sorted(tuple(r) for r in retract_changelog(rows, rows_per_chunk=chunk).collect())
        assert got == [(0, True, "a", 1), (1, True, "b", 1), (2, False, "a", 1), (2, True, "a", 2)]


def test_folding_the_changelog_gives_the_sum(spark):
    import random
    rnd = random.Random(7)
    data = [(i, rnd.choice(["x", "y", "", " x"]), rnd.choice([1, 1, 2, -1])) for i in range(200)]
    rows = spark.createDataFrame(data, "seq long, word string, w long")
    log = retract_changelog(rows, rows_per_chunk=16).collect()
    folded = {}
    for r in log:
        folded[r.word] = folded.get(r.word, 0) + (r.cnt if r.is_add else -r.cnt)
    expect = {}
    for _, word, w in data:
        expect[word] = expect.get(word, 0) + w
    assert folded == expect
    assert len(log) == 2 * len(data) - len(expect)


def test_totals_as_of(spark):
    import datetime as dt
    rows = spark.createDataFrame([("a", 2, dt.datetime(2024, 3, 4)), ("a", 3, dt.datetime(2024, 3, 5)),
                                  ("b", 1, dt.datetime(2024, 3, 6))], "word string, w long, ts timestamp")
    got = [tuple(r) for r in totals_as_of(rows, "2024-03-05 00:00:00").collect()]
    assert got == [("a", 2, dt.datetime(2024, 3, 4))]


def test_window_totals_carry_over_days_and_keep_null_words_apart(spark):
    rows = spark.createDataFrame([("a", 10, 1), ("a", 86_395, 2), ("a", 86_400, 4), ("a", 300_000, 8),
                                  (None, 20, 16), (None, 90_000, 32), ("b", 90_000, 64)], "word string, s long, cnt long")
    counts = rows.select("word", F.timestamp_seconds("s").alias("window_start"), "cnt")
    for tasks in (None, 3):
        got = {(r.word, int(r.window_start.timestamp())): (r.cnt, r.total) for r in window_totals(counts, tasks=tasks).collect()}
        assert got == {("a", 10): (1, 1), ("a", 86_395): (2, 3), ("a", 86_400): (4, 7), ("a", 300_000): (8, 15),
                       (None, 20): (16, 16), (None, 90_000): (32, 48), ("b", 90_000): (64, 64)}
