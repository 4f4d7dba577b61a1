from pyspark.sql import functions as F

from keyedflow.functions.tokens import decode_utf8, tokens
from keyedflow.operators.words import weighted_sums, with_unit_weight, word_counts, word_occurrences


def split_like_jvm(text):
    """Brute-force JVM String.split(" "): drop trailing empties; "" stays [""]."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = ["a b", "a  b", " a", "a  ", "", "  ", "a\tb", "x\r", "ab　cd ", " ", "é  ü", "a b \r"]


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(c,) for c in CASES] + [(None,)], "value string")
    got = {r.value: r.t for r in df.select("value", tokens("value").alias("t")).collect()}
    for case in CASES:
        assert got[case] == split_like_jvm(case), case
    assert got[None] is None


def test_text_lines_word_count(spark):
    lines = ["a b", "a  b", " a", "a  ", "", "  ", "a\tb"]
    df = spark.createDataFrame([(v,) for v in lines] + [(None,)], "value string")
    counts = {r.word: r.cnt for r in word_counts(word_occurrences(df)).collect()}
    assert counts == {"a": 4, "b": 2, "": 3, "a\tb": 1}


def test_decode_replaces_bad_bytes(spark):
    # Deliberately corrupted UTF-8 bytes, made up for the test.
    raw = [b"ok", b"ab\xffc", b"\xe2\x82", "naïve".encode(), None]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    assert got == [r.decode("utf-8", "replace") if r is not None else None for r in raw]


def test_tokens_stay_in_generated_code(spark):
    df = spark.range(10).select(F.lit("a b").alias("value"))
    plan = df.select(F.explode(tokens("value"))).groupBy().count()._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_unit_weights_sum_to_counts(spark):
    df = spark.createDataFrame([("a b a",), ("b",)], "value string")
    occ = word_occurrences(df)
    summed = {r.word: r.cnt for r in weighted_sums(with_unit_weight(occ)).collect()}
    assert summed == {r.word: r.cnt for r in word_counts(occ).collect()} == {"a": 2, "b": 2}
