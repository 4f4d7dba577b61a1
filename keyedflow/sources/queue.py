"""Queue (Kafka) records: consumer options, a stream reader, decoding and de-duplication.

Records carry Kafka's own source schema (``key``, ``value`` as binary plus
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so the
same decoding runs on a live ``readStream.format("kafka")`` source and on a
table of captured records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.tokens import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]

# Consumer defaults of the word-count jobs: start at the latest offsets when
# there is no checkpoint, and fetch at least 4096 bytes per request.
DEFAULT_STARTING_OFFSETS = "latest"
DEFAULT_FETCH_MIN_BYTES = 4096


def _jaas_quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"')


def consumer_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                     enable_security: bool = False, username: str | None = None,
                     password: str | None = None,
                     starting_offsets: str = DEFAULT_STARTING_OFFSETS,
                     fetch_min_bytes: int = DEFAULT_FETCH_MIN_BYTES) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    Spark tracks offsets in the query checkpoint, so the group id is only a
    prefix for the consumer group name, auto-commit is never set, and
    ``startingOffsets`` applies only when no checkpoint exists.  With
    ``enable_security`` the connection uses SASL/PLAIN over plaintext; the
    credentials are quoted for the JAAS line and never logged.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "kafka.fetch.min.bytes": str(fetch_min_bytes),
    }
    if group_id:
        opts["groupIdPrefix"] = group_id
    if enable_security:
        if username is None or password is None:
            raise ValueError("a secured connection needs a username and a password")
        opts["kafka.security.protocol"] = "SASL_PLAINTEXT"
        opts["kafka.sasl.mechanism"] = "PLAIN"
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{_jaas_quote(username)}" password="{_jaas_quote(password)}";')
    return opts


def redacted(options: dict[str, str]) -> dict[str, str]:
    """The options with credentials masked, safe to print or log."""
    return {k: ("***" if "jaas" in k or "password" in k else v) for k, v in options.items()}


def read_queue_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming DataFrame of queue records (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def distinct_records(records: DataFrame, within_watermark: bool = False) -> DataFrame:
    """One row per record: redelivered copies share (topic, partition, offset).

    On a watermarked stream, ``within_watermark`` keeps each record id in
    state only until the watermark passes its time, so state stays bounded.
    """
    if within_watermark:
        return records.dropDuplicatesWithinWatermark(RECORD_ID)
    return records.dropDuplicates(RECORD_ID)


def record_tasks(records: DataFrame, rows_per_task: int = 1 << 17) -> int:
    """How many tasks of about ``rows_per_task`` the records fill; at least one for each core."""
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // rows_per_task))


def spread_records(records: DataFrame, rows_per_task: int = 1 << 17) -> DataFrame:
    """Deal records by their id to tasks of about ``rows_per_task``, however many records there are.

    Steps that make many rows of each record, such as words by window, then need no more memory
    for a larger input.  Copies of a record stay together, so ``distinct_records`` moves nothing again.
    """
    return records.repartition(record_tasks(records, rows_per_task), *RECORD_ID)


def sliced_records(records: DataFrame, slices: int) -> DataFrame:
    """Each record once, in as many tasks as ``slices``; the column ``slice`` names a record's task.

    Grouping by ``slice`` and other columns then moves no rows.
    """
    part = F.pmod(F.xxhash64(*RECORD_ID), F.lit(slices)).cast("int")
    dealt = records.withColumn("slice", part).repartitionById(slices, "slice")
    return dealt.dropDuplicates(["slice", *RECORD_ID])


def decode_records(records: DataFrame) -> DataFrame:
    """Text keys and values with the record coordinates, one row per record."""
    return distinct_records(records).select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
        F.col("timestamp").alias("ts"),
        F.col("timestampType").alias("timestamp_type"),
    )


def topic_lines(records: DataFrame, topic: str = "word-lines",
                within_watermark: bool = False) -> DataFrame:
    """Decoded text lines of one topic, each record once: ``value_text``, ``ts``, ``account``.

    The topic filter comes first so it reaches the Parquet scan (or the
    subscription) before the de-duplicating shuffle.
    """
    one_topic = records.where(F.col("topic") == topic)
    return distinct_records(one_topic, within_watermark).select(
        decode_utf8("value").alias("value_text"),
        F.col("timestamp").alias("ts"),
        decode_utf8("key").alias("account"),
        "topic", "partition", "offset",
    )
