"""Pack documents into token sequences of a fixed length with as little padding as possible.

Only documents longer than a sequence are cut: into full sequences and one shorter first piece.
The other pieces are packed in groups by best-fit decreasing.  A lower bound from dual feasible
functions certifies a group whose number of sequences cannot be beaten; groups above their
bound exchange the documents of their unfilled sequences and pack them again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.textarrays import map_texts
from keyedflow.llm.tokenize import ENCODE_BYTES, END_ID, load, tokenizer_file
from keyedflow.session import work_dir

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 8192
MAX_ROUNDS = 4

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint, open boolean"


def document_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``tokens`` ids of every document, each document ended by ``end_id``.

    Null and empty texts are a piece that holds the end id alone.  Rows that repeat an id
    each give pieces of their own.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, piece, start, length, crc = [], [], [], [], []
        for row, ids in enumerate(load(tokenizer).encode(batch.column("text").to_pylist())):
            data = np.append(ids.astype("<u4"), np.uint32(end_id)).tobytes()
            n = len(data) // 4
            cuts = [0, *range(n % tokens or tokens, n + 1, tokens)]
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows.append(row)
                piece.append(i)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(data[4 * a:4 * b]))
        return pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                               ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs, work, PIECES, "doc_id", slice_bytes=ENCODE_BYTES,
                     finish=lambda: load(tokenizer).forget())


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each size, and the space left in each bin.

    Bins are kept by their free space; a bit for each space with a bin finds the tightest fit.
    """
    where, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        where[i], offset[i] = chosen, capacity - space
        free[chosen] = space = space - size
        if space:
            by_space[space].append(chosen)
            spaces |= 1 << space
    return where, offset, np.array(free, np.int64)


def bins_needed(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``sizes`` can beat, from dual feasible functions.

    Such a function maps sizes so that whatever fits in one bin still sums to at most 1; the
    mapped total is then a lower bound.  Two classic families are tried over all their parameters.
    """
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    # Count sizes over capacity - e as whole bins and ignore those under e.
    over, volume = np.cumsum(count[::-1])[::-1], np.cumsum(count * size)
    for e in range(1, capacity // 2 + 1):
        middle = int(volume[capacity - e] - volume[e - 1])
        whole = int(over[capacity - e + 1])
        best = max(best, whole - (-middle // capacity))
    # Round (k + 1) * size / capacity down, unless it is a whole number already.
    for k in range(1, 21):
        scaled = (k + 1) * size
        exact = scaled % capacity == 0
        units = np.where(exact, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ units) // (k * capacity)))
    return best


def _pack_group(capacity: int, number: int):
    """Function that packs the pieces of one group and marks those open to a better packing."""
    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        sizes = np.asarray(table["length"])
        where, offset, free = best_fit_decreasing(sizes, capacity)
        certified = len(free) <= bins_needed(sizes, capacity)
        base = ((key[0].as_py() * MAX_ROUNDS + number) << 32) * 2 + 1
        return pa.table([*(table[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                         pa.array(base + 2 * where), pa.array(offset),
                         pa.array((free[where] > 0) & (not certified))],
                        ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "open"])

    return pack


def _rounds(spark: SparkSession, pieces: DataFrame, path: str, capacity: int,
            group_pieces: int) -> Iterator[DataFrame]:
    """Packed pieces: after each round those that stay, at the end all that are left."""
    waiting, earlier, bins = pieces, None, None
    for number in range(MAX_ROUNDS):
        groups = -(-waiting.count() // group_pieces)
        if not groups:
            return
        group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)), F.lit(groups))
        (waiting.select(*[c.split()[0] for c in PIECES.split(", ")], group.alias("pack_group"))
         .groupBy("pack_group").applyInArrow(_pack_group(capacity, number), PACKED)
         .write.parquet(f"{path}/round-{number}"))
        packed = spark.read.parquet(f"{path}/round-{number}")
        used, still = packed.select(
            F.count(F.when(F.col("offset") == 0, 1)),
            F.count(F.when(F.col("open") & (F.col("offset") == 0), 1))).first()
        if bins is not None and used >= bins:  # the exchange saved nothing: keep what was there
            yield earlier
            return
        if not still or groups == 1 or number == MAX_ROUNDS - 1:
            yield packed
            return
        yield packed.where(~F.col("open"))
        waiting = earlier = packed.where("open")
        bins = still


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place of every piece of every document: its sequence and its offset there.

    Sequences are filled without gaps from offset 0.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "packing", fresh=True)
    document_pieces(docs, tokenizer, tokens).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    columns = [c.split()[0] for c in PACKED.split(", ")[:-1]]
    whole = pieces.where(F.col("length") == tokens).withColumns(
        {"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")})
    result = whole.select(*columns)
    for part in _rounds(spark, pieces.where(F.col("length") < tokens), path, tokens, group_pieces):
        result = result.unionByName(part.select(*columns))
    return result


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          tokenizer_file("byte_bpe_50k.json"))
