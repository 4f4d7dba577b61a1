from pyspark.sql import functions as F

from epoch_times import ts
from keyedflow.operators.ordering import order_check, redistribute, sorted_by_key


def sequences(spark):
    a = [("a", n) for n in range(21)]
    b = [("b", n) for n in [0, 1, 2, 3, 5, 4] + list(range(6, 21))]
    c = [("c", n) for n in range(20, -1, -1)]
    rows = [x for triple in zip(a, b, c) for x in triple]
    return spark.createDataFrame([(i, k, n, ts(i)) for i, (k, n) in enumerate(rows)],
                                 "seq long, key string, number int, ts timestamp")


def test_out_of_order_counts(spark):
    got = sorted(tuple(r) for r in order_check(sequences(spark), rows_per_chunk=5).collect())
    assert got == [("a", 21, 0, 20), ("b", 21, 1, 20), ("c", 21, 20, 20)]


def test_repeated_number_is_not_out_of_order(spark):
    df = spark.createDataFrame([(0, "k", 1), (1, "k", 1), (2, "k", 0)], "seq long, key string, number int")
    assert order_check(df).first().out_of_order == 1


def test_redistribute_keeps_rows_and_groups_keys(spark):
    df = sequences(spark)
    out = redistribute(df, 10)
    assert out.rdd.getNumPartitions() == 10
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    per_part = out.select("key", F.spark_partition_id().alias("p")).distinct()
    assert per_part.groupBy("key").count().where("count > 1").count() == 0


def test_sorted_within_partitions(spark):
    out = sorted_by_key(sequences(spark), 4)
    for part in out.rdd.glom().collect():
        keys = [r.key for r in part]
        assert keys == sorted(keys)
        for key in set(keys):
            rows = [r for r in part if r.key == key]
            assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
            assert [r.number for r in rows] == sorted(r.number for r in rows)
