"""Explicit schemas of the raw inputs and a Parquet reader that applies them.

Reading with a declared schema keeps the jobs independent of whatever a file's
footer happens to say, and lets Spark prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Records as a queue reader delivers them (Kafka's own source schema).
    "topic_messages": T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]),
    # The queue's index of its records in the order they were appended.
    "topic_appends": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("appended_ts", T.TimestampType()),
    ]),
    # Raw event-log lines: "<event_type>|<yyyy-MM-dd HH:mm:ss>[|extra...]".
    "event_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("collector", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    # One row per line of a file in a landing tree.
    "file_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("modified_ts", T.TimestampType()),
    ]),
    # Two keyed time logs: "<key> <epoch seconds>".
    "left_marks": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "right_marks": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    # Word increments.
    "word_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("w", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    # Numbered sequences per key.
    "numbered_rows": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    # Numbers to be counted per key.
    "keyed_numbers": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]),
    # A shared table of user events; ``ts`` is stored without a time zone.
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    # A shared table of documents, each text taken as one line.
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if name == "events":
        # Wall-clock times without a zone are UTC here; watermarks need a zoned type.
        from pyspark.sql import functions as F
        df = df.withColumn("ts", F.col("ts").cast("timestamp"))
    return df
