import os
import tempfile

from pyspark.sql import functions as F

from keyedflow.operators.words import word_counts, word_occurrences
from keyedflow.plans.texts import dated_tree_lines, tree_word_count
from keyedflow.sinks import discard, print_rows
from keyedflow.sources.files import read_lines, read_numbered_lines
from keyedflow.sources.queue import consumer_options, decode_records, distinct_records, redacted, spread_records, topic_lines


def make_tree():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "20240101/x.txt": "a b\nc\r\n\n",
        "other/20240101.txt": "d\n",
        "other/y.txt": "e\n",
        "sp ace/é+%/20240101 f.txt": "f  g\nh\n",
    }
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return root


def test_lines_keep_carriage_returns_and_odd_paths(spark):
    root = make_tree()
    got = sorted((r.path[len(root):], r.value) for r in read_lines(spark, root).collect())
    assert ("/20240101/x.txt", "c\r") in got and ("/20240101/x.txt", "") in got
    assert ("/sp ace/é+%/20240101 f.txt", "f  g") in got
    numbered = {(r.path[len(root):], r.line_no): r.value for r in read_numbered_lines(spark, root).collect()}
    assert numbered[("/20240101/x.txt", 2)] == "c\r" and numbered[("/20240101/x.txt", 3)] == ""
    assert len(numbered) == 7


def test_dated_selection_looks_below_the_root(spark):
    root = make_tree()
    got = sorted((r.path, r.line_no, r.value) for r in dated_tree_lines(spark, root, "20240101", "/logs").collect())
    assert got == [("/logs/20240101/x.txt", 1, "a b"), ("/logs/20240101/x.txt", 2, "c\r"),
                   ("/logs/20240101/x.txt", 3, ""), ("/logs/other/20240101.txt", 1, "d"),
                   ("/logs/sp ace/é+%/20240101 f.txt", 1, "f  g"),
                   ("/logs/sp ace/é+%/20240101 f.txt", 2, "h")]


def test_tree_word_count_matches_the_lines(spark):
    root = make_tree()
    got = dict((r.word, r.cnt) for r in tree_word_count(spark, root).collect())
    assert got == {"a": 1, "b": 1, "c\r": 1, "": 2, "d": 1, "e": 1, "f": 1, "g": 1, "h": 1}


def test_consumer_options_and_redaction():
    # Made-up credentials for the test, with a quote and a backslash to escape.
    opts = consumer_options("b1:9092", "word-lines", "wc", enable_security=True,
                            username='u"x', password="p\\w")
    assert opts["subscribe"] == "word-lines" and opts["startingOffsets"] == "latest"
    assert opts["kafka.fetch.min.bytes"] == "4096" and opts["groupIdPrefix"] == "wc"
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="u\\"x" password="p\\\\w";' in opts["kafka.sasl.jaas.config"]
    assert "enable.auto.commit" not in " ".join(opts) and "auto.offset.reset" not in " ".join(opts)
    shown = redacted(opts)
    assert "p\\w" not in str(shown) and shown["kafka.sasl.jaas.config"] == "***"
    plain = consumer_options("b1:9092", "t")
    assert "kafka.sasl.jaas.config" not in plain


def kafka_rows(spark):
    import datetime as dt
    rows = [(b"acct-1", b"a b", "word-lines", 0, 0, dt.datetime(1970, 1, 1, 0, 1, 40), 0),
            (b"acct-1", b"a b", "word-lines", 0, 0, dt.datetime(1970, 1, 1, 0, 1, 40), 0),
            (None, b"a", "word-lines", 1, 0, dt.datetime(1970, 1, 1, 0, 1, 41), 1),
            # Deliberately corrupted UTF-8, made up for the test.
            (b"acct-2", b"bad \xff", "audit-lines", 0, 0, dt.datetime(1970, 1, 1, 0, 1, 46), 0),
            (b"acct-3", None, "word-lines", 0, 1, dt.datetime(1970, 1, 1, 0, 1, 52), 0)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset long, timestamp timestamp, timestampType int")


def test_decode_and_topic_lines(spark):
    df = kafka_rows(spark)
    decoded = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text)
               for r in decode_records(df).collect()}
    assert len(decoded) == 4 and decoded[("audit-lines", 0, 0)] == ("acct-2", "bad �")
    lines = topic_lines(df)
    assert lines.count() == 3
    counts = dict((r.word, r.cnt) for r in word_counts(word_occurrences(lines, "value_text")).collect())
    assert counts == {"a": 2, "b": 1}


def test_more_records_take_more_tasks_not_larger_ones(spark):
    for count in (1000, 4000):
        records = spark.range(count).selectExpr("'t' AS topic", "int(id % 3) AS partition", "id AS offset", "'v' AS value")
        spread = spread_records(records.unionByName(records.where("offset = 7")), rows_per_task=100)
        sizes = distinct_records(spread).groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.sum() == count and sizes.max() < 200
        plan = distinct_records(spread)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_sinks(spark, capfd):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    assert print_rows(df, one_task=True) is df
    discard(df.select(F.col("n") + 1))


def test_today_is_the_default_day(spark):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    today = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")
    os.makedirs(os.path.join(root, today))
    with open(os.path.join(root, today, "a.txt"), "w") as fh:
        fh.write("x\n")
    with open(os.path.join(root, "old.txt"), "w") as fh:
        fh.write("y\n")
    from keyedflow.sources.files import on_day
    got = [r.value for r in read_lines(spark, root).where(on_day("path", None)).collect()]
    assert got == ["x"]
