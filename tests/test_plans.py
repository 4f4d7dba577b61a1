"""Plan checks over every batch job, and results that do not depend on partitioning."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedflow.plans import events, marks, numbers, queue, texts, updates
from keyedflow.sources.queue import record_tasks

BATCH_JOBS = [
    events.shared_event_type_counts, events.user_event_sessions, events.event_line_quarantine,
    events.arrival_time_type_counts, events.late_events, events.on_time_type_counts,
    events.late_event_summary, events.event_lateness_quantiles,
    events.click_exposure_ratio_per_minute, events.collector_event_counts,
    queue.queue_record_decode, queue.duplicate_record_report, queue.message_word_count,
    queue.tumbling_word_count, queue.sliding_word_count, queue.session_word_count,
    queue.timer_flushed_word_counts, queue.queue_cumulative_word_totals,
    queue.window_and_total_counts, queue.word_window_change_feed, queue.top_words_per_hour,
    queue.approx_distinct_words_per_minute, queue.heavy_hitter_words,
    queue.account_window_counts, queue.account_sessions, queue.approx_lag_quantiles_per_partition,
    marks.windowed_mark_join, marks.windowed_mark_cogroup, marks.join_pair_text,
    marks.cogroup_text, marks.mark_pair_counts, marks.mark_response_sessions,
    marks.late_mark_drop, marks.late_mark_summary, marks.mark_lateness_quantiles,
    updates.sql_word_sum, updates.table_word_sum, updates.retract_word_changelog,
    updates.weighted_word_second_sums, updates.word_totals_as_of, updates.word_sum_final_table,
    numbers.sequence_order_check, numbers.sorted_sequences, numbers.key_redistribute,
    numbers.running_parity_count, numbers.resetting_keyed_count, numbers.keyed_heartbeats,
    texts.documents_word_count, texts.line_tokenize, texts.file_line_word_count,
    texts.dated_file_lines, texts.dated_directory_word_count,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_stays_on_the_jvm_without_cartesian_joins(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_of(queue.message_word_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,word-lines)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def frame(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
            else F.col(f.name) for f in df.schema.fields]
    pdf = df.select(*cols).toPandas()
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(repr)
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


SPREAD_JOBS = [queue.session_word_count, queue.account_sessions, updates.retract_word_changelog,
               numbers.running_parity_count, numbers.sequence_order_check, events.late_events,
               marks.windowed_mark_cogroup, queue.window_and_total_counts]


@pytest.mark.parametrize("job", SPREAD_JOBS, ids=[j.__name__ for j in SPREAD_JOBS])
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.001")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "1")
        one = frame(job(spark, folder))
        spark.conf.set(key, "13")
        many = frame(job(spark, folder))
    finally:
        spark.conf.set(key, before)
    pd.testing.assert_frame_equal(one, many)


@pytest.mark.parametrize("job", [queue.tumbling_word_count, queue.sliding_word_count, queue.timer_flushed_word_counts,
                                 queue.window_and_total_counts, queue.word_window_change_feed], ids=lambda j: j.__name__)
def test_counts_by_window_lie_in_as_many_tasks_as_the_records_fill(spark, tmp_path, monkeypatch, job):
    spark.range(1200).selectExpr(
        "binary('k') AS key", "binary(string(id)) AS value", "'word-lines' AS topic", "int(id % 3) AS partition",
        "id AS offset", "timestamp_seconds(id * 5) AS timestamp", "0 AS timestampType",
    ).write.parquet(f"{tmp_path}/topic_messages.parquet")
    monkeypatch.setattr(queue, "record_tasks", lambda records: record_tasks(records, rows_per_task=100))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        sizes = job(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = 2400 if job is queue.sliding_word_count else 1200
    assert sizes.sum() == rows and sizes.max() < rows / 5
