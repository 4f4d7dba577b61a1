"""Groups of documents that share most of their five-word shingles.

Circulant MinHash: one permutation scatters a document's shingles over a circle, and a second one,
shifted by one place for each coordinate, ranks them; so two permutations give the whole signature,
and the ranks of a shingle for all coordinates lie side by side in memory.  Documents that agree on
a band of coordinates meet in a bucket.  There they are compared with the
bucket's first document.  Buckets that still hold several groups, say of documents with one common
passage, are settled by rare shingles: only documents that share one of their rarest are compared.
Every link is confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.components import connected_components
from keyedflow.llm.textarrays import distinct, map_texts, mix, split_words, text_bytes, windows
from keyedflow.session import work_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 40, 5  # a pair of similarity 0.75 meets in no bucket with probability 2e-5
CIRCLE_BITS = 20
SIZE_CLASSES = 16  # for each doubling of a set's size

_tables: dict[str, np.ndarray] = {}


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes on the circle, and the ranks read from each place on."""
    if not _tables:
        rng, size = np.random.default_rng(5), 1 << CIRCLE_BITS
        ranks = rng.permutation(size).astype(np.uint32)
        _tables["places"] = rng.permutation(size)
        _tables["ranks"] = sliding_window_view(
            np.concatenate([ranks, ranks[:BANDS * ROWS]]), BANDS * ROWS)
    return _tables["places"], _tables["ranks"]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    Letters A to Z count as lower case.  A text of fewer words is one shingle, one without words has none.
    """
    words = split_words(*text_bytes(column), lower=True)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        yield distinct(windows(words.hashes[a:b], min(SHINGLE_WORDS, max(int(b - a), 1))))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the signature of a shingle set."""
    places, ranks = _permutations()
    at = places[shingles >> np.uint64(64 - CIRCLE_BITS)]
    signature = np.full(BANDS * ROWS, 1 << CIRCLE_BITS, np.uint32)
    for i in range(0, len(at), 2048):
        np.minimum(signature, ranks[at[i:i + 2048]].min(axis=0), out=signature)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Size, 128-bit fingerprint and band keys of each document's shingle set."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sums, mixes, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            mixes.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
            bands.append(band_keys(shingles) if len(shingles) else None)
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(mixes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_sum", "set_mix", "bands"])

    return map_texts(docs, work, "doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, "
                                 "bands array<bigint>", "doc_id")


def confirm(pairs: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose full shingle sets are similar enough."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                same = []
                for one, two in zip(shingle_sets(part.column("text_a")),
                                    shingle_sets(part.column("text_b")), strict=True):
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    same.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
                yield part.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(work, "a bigint, b bigint"))


def shingle_table(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Shingles of the documents named by ``node`` in ``groups``, with their group ``own``.

    ``size`` and ``set_sum`` tell the texts of a repeated id apart.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch.column("text")))
        sizes = np.array([len(x) for x in sets], np.int64)
        sums = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
        rows = np.repeat(np.arange(len(sets)), sizes)
        return pa.record_batch(
            [*(batch.column(c).take(pa.array(rows)) for c in ("node", "own")), pa.array(sizes[rows]),
             pa.array(sums[rows]), pa.array(np.concatenate(sets).view(np.int64))],
            ["node", "own", "size", "set_sum", "shingle"])

    texts = docs.select(F.col("doc_id").alias("node"), "text")
    return map_texts(texts.join(groups, "node"), work,
                     "node bigint, own bigint, size bigint, set_sum bigint, shingle bigint", "node", "own",
                     slice_bytes=1 << 20)


def rare_partners(docs: DataFrame, groups: DataFrame, path: str, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents of different groups that may be similar enough.

    Order the shingles of two similar sets alike, rarest first.  Then the first one in common has so many
    shingles from it on, in each set, that the sets can still overlap enough: this bounds the size of a partner
    for each shingle, and only shingles that allow any partner are kept.  Shingles that only one
    group holds come first of all, so a document with many of them has no partner and leaves at once.
    """
    spark = docs.sparkSession
    shingle_table(docs, groups).write.parquet(f"{path}/shingles")
    held = spark.read.parquet(f"{path}/shingles")
    shared = held.groupBy("shingle").agg(
        F.count("*").alias("times"), F.min("own").alias("low"), F.max("own").alias("high")).where(
        "low < high").select("shingle", "times")
    text = Window.partitionBy("node", "size", "set_sum")
    (held.join(shared, "shingle")
     .withColumn("rank", F.row_number().over(text.orderBy("times", "shingle")))
     .withColumn("left", F.count("*").over(text) - F.col("rank") + 1)
     .withColumn("least", F.ceil(F.col("size") * percent / 100))
     .withColumn("most", F.floor(F.col("left") * (100 + percent) / percent) - F.col("size"))
     .where("least <= most")
     .select("shingle", "own", "node", "size", "least", "most").write.parquet(f"{path}/rare"))
    rare = spark.read.parquet(f"{path}/rare")

    def size_class(size: str | Column) -> Column:
        return F.floor(F.log2(size) * SIZE_CLASSES)

    def side(frame: DataFrame, end: str) -> DataFrame:
        return frame.select("shingle", "class", *[
            F.col(c).alias(f"{c}_{end}") for c in frame.columns if c not in ("shingle", "class")])

    def holders(frame: DataFrame) -> DataFrame:
        return frame.groupBy("shingle", "class", "own").agg(
            F.min("size").alias("size"), F.min("least").alias("least"), F.max("most").alias("most"))

    # The smaller document of a pair waits in the class of its size, the larger one calls at all classes it
    # allows.  Groups meet before their members do, so that no group is joined with itself.
    smaller = rare.where("size <= most").withColumn("class", size_class("size"))
    larger = rare.withColumn("class", F.explode(F.sequence(
        size_class("least"), size_class(F.least("size", "most")))))
    fits = "size_b <= most_a and size_a <= most_b"
    meeting = side(holders(smaller), "a").join(side(holders(larger), "b"), ["shingle", "class"]).where(
        f"own_a != own_b and {fits}").select("shingle", "class", "own_a", "own_b")
    return (meeting.join(side(smaller, "a"), ["shingle", "class", "own_a"])
            .join(side(larger, "b"), ["shingle", "class", "own_b"])
            .where(f"{fits} and size_a between least_b and size_b")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def group_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    The component is the smallest id reachable over links, its own for a text without
    words; the row with that id is kept.  Rows without an id are linked with nothing, have no
    component and are kept.  Rows that repeat an id count as one document.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "near_duplicates", fresh=True)
    signatures(docs).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    classes = linkable.groupBy("set_sum", "set_mix").agg(F.min("doc_id").alias("node"))
    copies = linkable.select("doc_id", "set_sum", "set_mix").join(classes, ["set_sum", "set_mix"]).where(
        "doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    first = linkable.join(classes, ["set_sum", "set_mix"]).where("doc_id = node")
    buckets = first.select("node", F.explode("bands").alias("key"))
    leaders = buckets.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where(
        "leader < last").drop("last")
    buckets.join(leaders, "key").where("node != leader").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    confirm(members.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(),
            docs, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links, f"{path}/groups")

    # Buckets whose members (the first apart, which all were held against) are of several groups.
    placed = members.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("own"))
    mixed = placed.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high")).where(
        "low < high").select("key")
    crowd = placed.join(mixed, "key").select("node", "own").distinct()
    confirm(rare_partners(docs, crowd, path, percent), docs, percent).write.parquet(f"{path}/late_links")
    late = spark.read.parquet(f"{path}/late_links")
    final = connected_components(links.unionAll(late).unionAll(copies), f"{path}/components")
    return signed.select("doc_id", "n_shingles").join(
        final.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id; columns stay as they are."""
    dropped = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
