"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedflow.plans import events, marks, numbers, queue, texts, updates

CASES = [
    (events.shared_event_type_counts, events.SHARED_EVENT_TYPE_COUNTS_SQL),
    (events.user_event_sessions, events.USER_EVENT_SESSIONS_SQL),
    (events.user_conversion_funnel, events.USER_CONVERSION_FUNNEL_SQL),
    (queue.peak_open_sessions, queue.PEAK_OPEN_SESSIONS_SQL),
    (texts.word_pair_associations, texts.WORD_PAIR_ASSOCIATIONS_SQL),
    (texts.documents_word_count, texts.DOCUMENTS_WORD_COUNT_SQL),
    (texts.line_tokenize, texts.LINE_TOKENIZE_SQL),
    (texts.file_line_word_count, texts.BATCH_WORD_COUNT_SQL),
    (texts.dated_file_lines, texts.DATED_DIRECTORY_SCAN_SQL),
    (texts.dated_directory_word_count, texts.DATED_DIRECTORY_WORD_COUNT_SQL),
    (marks.windowed_mark_join, marks.WINDOWED_MARK_JOIN_SQL),
    (marks.mark_pair_counts, marks.MARK_PAIR_COUNTS_SQL),
    (updates.sql_word_sum, updates.SQL_WORD_SUM_SQL),
    (updates.table_word_sum, updates.TABLE_WORD_SUM_SQL),
    (updates.retract_word_changelog, updates.RETRACT_CHANGELOG_SQL),
    (updates.weighted_word_second_sums, updates.WEIGHTED_WORD_SECOND_SUMS_SQL),
    (updates.word_totals_as_of, updates.WORD_TOTALS_AS_OF_SQL),
    (updates.word_sum_final_table, updates.WORD_SUM_FINAL_TABLE_SQL),
    (numbers.sequence_order_check, numbers.SEQUENCE_ORDER_CHECK_SQL),
    (numbers.sorted_sequences, numbers.SORTED_SEQUENCES_SQL),
    (numbers.key_redistribute, numbers.KEY_REDISTRIBUTE_SQL),
    (numbers.running_parity_count, numbers.RUNNING_PARITY_COUNT_SQL),
    (numbers.resetting_keyed_count, numbers.RESETTING_KEYED_COUNT_SQL),
    (numbers.keyed_heartbeats, numbers.HEARTBEAT_COUNTS_SQL),
]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def spark_rows(df):
    cols = [F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
            if f.dataType.typeName() in ("timestamp", "timestamp_ntz") else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols).toPandas()


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = [f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"'
            for c, t in zip(rel.columns, rel.types)]
    return con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()


def canonical(df):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].map(lambda v: "nan" if v is None or math.isnan(v) else f"{v:.9g}")
    df = df.astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    got = spark_rows(job(spark, folder))
    expect = duck_rows(duck(folder), sql)
    assert list(got.columns) == list(expect.columns)
    assert len(got) == len(expect)
    pd.testing.assert_frame_equal(canonical(got), canonical(expect))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder next to the test data")
    got = spark_rows(job(spark, folder))
    expect = duck_rows(duck(folder), sql)
    pd.testing.assert_frame_equal(canonical(got), canonical(expect))
