"""Remove passages that an earlier document already holds.

Every word starts a suffix of its document.  Only the first 13 words of a suffix matter here, so
each is represented by a fingerprint of them, and suffixes are divided by the leading bits of that
fingerprint into groups that fit in memory.  Sorting a group brings equal suffixes together: these
are the inner nodes, 13 words deep, of the group's suffix tree.  Neighbouring
repeats join into maximal ones.  Documents travel in slices in the order of their
ids; a slice sends each fingerprint once and gets one bit back for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keyedflow.llm.textarrays import BATCH_BYTES, split_words, text_bytes, windows
from keyedflow.session import work_dir

REPEAT_WORDS = 13
GROUP_SUFFIXES = 2_000_000
_BYTES_PER_WORD = 6


def _compressed(column: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([column], ["text"])
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def slice_texts(image: pa.Scalar) -> pa.Array:
    return pa.ipc.open_stream(image.as_buffer()).read_all().combine_chunks()["text"].chunk(0)


def write_slices(docs: DataFrame, path: str, columns: tuple[str, ...] = (),
                 slice_bytes: int = BATCH_BYTES, ordered: bool = True) -> None:
    """Write the documents in ascending order of id, many to a row; an id is never split.

    Without ``ordered`` they stay in the order and the partitions they are in.

    The named other columns travel along in ``others``.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, number = TaskContext.get().partitionId() << 32, 0
        ids: list[int | None] = []
        texts: list[str] = []
        others: list[pa.Scalar] = []
        size = 0

        def flush() -> pa.RecordBatch:
            beside = pa.array([x.as_py() for x in others], others[0].type)
            return pa.record_batch(
                [pa.array([base + number]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([_compressed(pa.array(texts, pa.large_string()))], pa.binary()),
                 pa.ListArray.from_arrays([0, len(beside)], beside)],
                ["slice", "doc_ids", "texts", "others"])

        for batch in batches:
            row = 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(),
                                    strict=True):
                if size >= slice_bytes and (not ordered or doc_id != ids[-1]):
                    yield flush()
                    ids, texts, others, size, number = [], [], [], 0, number + 1
                ids.append(doc_id)
                others.append(batch.column("others")[row])
                row += 1
                texts.append(text or "")
                size += len(texts[-1])
        if ids:
            yield flush()

    beside = F.struct(*columns) if columns else F.struct(F.lit(0).alias("none"))
    rows = docs.select("doc_id", "text", beside.alias("others"))
    schema = (StructType.fromDDL("slice bigint, doc_ids array<bigint>, texts binary")
              .add("others", ArrayType(rows.schema["others"].dataType)))
    if ordered:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(work, schema)
     .write.option("parquet.block.size", 32 << 20).parquet(path))


class SliceSuffixes:
    """Fingerprints of one slice's suffixes, and which of them repeat inside the slice."""

    def __init__(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        self.words = split_words(*text_bytes(texts))
        bounds = self.words.bounds
        hashes = windows(self.words.hashes, REPEAT_WORDS)
        document = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(hashes)]
        named = np.asarray(doc_ids.is_valid())
        whole = (np.arange(len(hashes)) + REPEAT_WORDS <= bounds[document + 1]) & named[document]
        self.at = np.flatnonzero(whole)
        hashes, owner = hashes[self.at], np.asarray(doc_ids.fill_null(0))[document[self.at]]
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        self.fingerprints = hashes[order[new]]
        self.group = np.empty(len(order), dtype=np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.repeats_here = owner > owner[order[new]][self.group] if len(order) else new

    def removed_words(self, seen_before: np.ndarray) -> np.ndarray:
        """Whether each word lies in a repeated window; ``seen_before`` marks fingerprints."""
        start = self.at[self.repeats_here | seen_before[self.group]]
        change = np.zeros(len(self.words.starts) + 1, dtype=np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + REPEAT_WORDS, -1)
        return np.cumsum(change[:-1]) > 0


def _send(groups: int):
    """Function that gives each slice's sorted fingerprints, divided by their leading bits."""
    limits = np.array([(i << 64) // groups for i in range(1, groups)], dtype=np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                prints = SliceSuffixes(batch.column("doc_ids")[i].values,
                                       slice_texts(batch.column("texts")[i])).fingerprints
                cuts = [0, *np.searchsorted(prints, limits).tolist(), len(prints)]
                full = [g for g in range(groups) if cuts[g] < cuts[g + 1]]
                # Bytes of equal weight lie together, which compresses the leading ones.
                parts = [prints[cuts[g]:cuts[g + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for g in full]
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array([batch.column("slice")[i].as_py()]
                                                                            * len(full), pa.int64()),
                                       pa.array(parts, pa.binary())], ["prefix", "slice", "prints"])

    return work


def _answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For each slice's fingerprints of one group: a bit that tells if an earlier slice has it."""
    table = table.sort_by("slice")
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
             for x in table["prints"]]
    prints = np.concatenate(parts)
    order = np.argsort(prints, kind="stable")
    seen = np.zeros(len(prints), dtype=bool)
    seen[order[1:]] = prints[order[1:]] == prints[order[:-1]]
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(seen[e - len(p):e]).tobytes() for p, e in zip(parts, ends, strict=True)]
    return pa.table([table["prefix"], table["slice"], pa.array([len(p) for p in parts], pa.int64()),
                     pa.array(bits, pa.binary())], ["prefix", "slice", "n", "bits"])


def _kept_bytes(words, offsets: np.ndarray, removed: np.ndarray, spaced: bool) -> Iterator[bytes]:
    """Text of each document without its removed words.

    With ``spaced`` the kept words are joined by one space, else the white space after them stays.
    """
    change = np.zeros(len(words.data) + 1, dtype=np.int64)
    document = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    if spaced:
        stay = ~removed
        np.add.at(change, words.starts[stay], 1)
        np.add.at(change, np.minimum(words.ends + 1, offsets[document + 1])[stay], -1)
        keep = np.cumsum(change[:-1]) > 0
    else:
        following = np.append(words.starts[1:], len(words.data))
        np.add.at(change, words.starts[removed], 1)
        np.add.at(change, np.minimum(following, offsets[document + 1])[removed], -1)
        keep = np.cumsum(change[:-1]) == 0
    data = words.data
    if spaced:
        data = data.copy()
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[words.starts] += 1
        np.add.at(inside, words.ends, -1)
        data[np.cumsum(inside[:-1]) == 0] = 0x20
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        text = data[a:b][keep[a:b]].tobytes()
        yield text.rstrip(b" ") if spaced else text


def remove_repeats(docs: DataFrame, *columns: str, with_text: bool = True, with_counts: bool = True,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the named columns and what is left of every document.

    Without ``with_counts`` the two counts are left out, so that the named columns may have their names.
    A word goes if a run of 13 words around it also occurs in a document with a smaller id.  What is
    left comes as ``text`` or, without ``with_text``, as ``kept_sha256``, the digest of the kept words
    joined by one space.  Null and empty texts have no words; rows without an id lose nothing and take
    nothing away; rows that share an id do not affect each other.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeated_passages", fresh=True)
    write_slices(docs, f"{path}/slices", columns)
    slices = spark.read.parquet(f"{path}/slices")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // _BYTES_PER_WORD // group_suffixes + 1
    (slices.mapInArrow(_send(groups), "prefix int, slice bigint, prints binary")
     .groupBy("prefix").applyInArrow(_answer, "prefix int, slice bigint, n bigint, bits binary")
     .write.parquet(f"{path}/answers"))
    answers = spark.read.parquet(f"{path}/answers").groupBy("slice").agg(
        F.array_sort(F.collect_list(F.struct("prefix", "n", "bits"))).alias("answers"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_ids, texts = batch.column("doc_ids")[i].values, slice_texts(batch.column("texts")[i])
                suffixes = SliceSuffixes(doc_ids, texts)
                seen = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]).view(bool)
                        for a in batch.column("answers")[i].as_py() or []]
                removed = suffixes.removed_words(np.concatenate([*seen, np.zeros(0, dtype=bool)]))
                words, offsets = suffixes.words, text_bytes(texts)[1]
                totals = np.concatenate([[0], np.cumsum(removed)])
                left = _kept_bytes(words, offsets, removed, spaced=not with_text)
                result = ([t.decode() for t in left] if with_text
                          else [hashlib.sha256(t).hexdigest() for t in left])
                yield pa.record_batch(
                    [doc_ids, pa.array(np.diff(words.bounds)), pa.array(np.diff(totals[words.bounds])),
                     batch.column("others")[i].values, pa.array(result, pa.string())],
                    ["doc_id", "n_words", "n_removed", "others", last])

    last = "text" if with_text else "kept_sha256"
    counts = ["n_words", "n_removed"] if with_counts else []
    schema = (StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint")
              .add("others", slices.schema["others"].dataType.elementType).add(last, "string"))
    return (slices.join(answers, "slice", "left").select("doc_ids", "texts", "others", "answers")
            .mapInArrow(work, schema)
            .select("doc_id", *counts, *[f"others.`{c}`" for c in columns], last))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier one, and the digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False)
