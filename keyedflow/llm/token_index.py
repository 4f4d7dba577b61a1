"""Token ids of a corpus in wavelet matrices: compressed files that answer queries as they are.

A wavelet matrix stores one bit-plane for each bit of the ids.  Going from the highest plane down,
the ids are parted stably by that bit, so every plane can be followed with rank (ones before a
position) alone.  One file then gives the id at any place, the number of times an
id occurs, and where it occurs, without being unpacked.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.textarrays import in_slices
from keyedflow.llm.tokenize import ENCODE_BYTES, END_ID, load, tokenizer_file
from keyedflow.operators.scan import running
from keyedflow.session import work_dir

SHARD_TOKENS = 1 << 20
_MAGIC = b"WMX1"
_WORD = 512  # bits between two entries of the rank directory


class WaveletMatrix:
    """Sequence of unsigned numbers with access, rank and select."""

    def __init__(self, length: int, planes: np.ndarray, ones: np.ndarray) -> None:
        self.length = length
        self.planes = planes  # bits, highest plane first, packed 8 to a byte, rows of whole words
        self.ones = ones      # for each plane, the ones before each word, and the total

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        n = len(values)
        planes = np.zeros((bits, -(-n // _WORD) * _WORD // 8), np.uint8)
        for row in range(bits):
            bit = (values >> values.dtype.type(bits - 1 - row)) & values.dtype.type(1) != 0
            packed = np.packbits(bit)
            planes[row, :len(packed)] = packed
            values = np.concatenate([values[~bit], values[bit]])
        return cls(n, planes, cls._directory(planes))

    @staticmethod
    def _directory(planes: np.ndarray) -> np.ndarray:
        ones = np.bitwise_count(planes.view("<u8")).reshape(len(planes), -1, _WORD // 64).sum(
            axis=2, dtype=np.int64)
        return np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)

    def to_bytes(self) -> bytes:
        """File image: a header, the rank directory and the planes."""
        return b"".join([_MAGIC, struct.pack("<QI", self.length, len(self.planes)),
                         self.ones.astype("<u4").tobytes(), self.planes.tobytes()])

    @classmethod
    def from_bytes(cls, image: bytes) -> WaveletMatrix:
        if image[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        length, bits = struct.unpack_from("<QI", image, 4)
        words = -(-length // _WORD)
        ones = np.frombuffer(image, "<u4", bits * (words + 1), 16).reshape(bits, -1)
        planes = np.frombuffer(image, np.uint8, bits * words * _WORD // 8, 16 + ones.nbytes)
        return cls(length, planes.reshape(bits, -1), ones)

    def _rank(self, row: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        word, rest = divmod(at, _WORD)
        first = word * _WORD // 8
        part = self.planes[row, first:first + (rest + 7) // 8]
        count = int(np.bitwise_count(part).sum())
        if rest % 8:
            count -= int(part[-1] & (0xFF >> rest % 8)).bit_count()
        return int(self.ones[row, word]) + count

    def _select(self, row: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``bit`` in a plane."""
        before = self.ones[row].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _WORD - before
        word = int(np.searchsorted(before, nth, "right")) - 1
        first = word * _WORD // 8
        inside = np.unpackbits(self.planes[row, first:first + _WORD // 8]) == bit
        return word * _WORD + int(np.flatnonzero(inside)[nth - int(before[word])])

    def _zeros(self, row: int) -> int:
        return self.length - int(self.ones[row, -1])

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for row in range(len(self.planes)):
            bit = self.planes[row, at // 8] >> (7 - at % 8) & 1
            ones = self._rank(row, at)
            at = self._zeros(row) + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, upto: int) -> tuple[int, int]:
        """Range below the last plane of the occurrences of ``value`` before ``upto``."""
        low, high = 0, upto
        for row in range(len(self.planes)):
            ones = self._rank(row, low), self._rank(row, high)
            if value >> (len(self.planes) - 1 - row) & 1:
                low, high = (self._zeros(row) + o for o in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, value: int, upto: int | None = None) -> int:
        """How often ``value`` occurs before position ``upto`` (anywhere by default)."""
        low, high = self._range(value, self.length if upto is None else min(upto, self.length))
        return high - low

    def find(self, value: int) -> Iterator[int]:
        """Positions of ``value`` in ascending order."""
        low, high = self._range(value, self.length)
        for at in range(low, high):
            for row in reversed(range(len(self.planes))):
                if value >> (len(self.planes) - 1 - row) & 1:
                    at = self._select(row, 1, at - self._zeros(row))
                else:
                    at = self._select(row, 0, at)
            yield at

    def values(self) -> np.ndarray:
        """The whole sequence, unparted plane by plane from the lowest."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for row in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[row], count=self.length).view(bool)
            above = np.empty_like(out)
            zeros = self._zeros(row)
            above[~bit] = out[:zeros]
            above[bit] = out[zeros:] | out.dtype.type(1 << len(self.planes) - 1 - row)
            out = above
        return out


SHARDS = "part int, shard int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary"


def write_index(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all texts, in ascending order of ``doc_id``, as a table of shards.

    Each document ends with ``end_id``; null and empty texts hold nothing else.  Rows without an id
    come first, and rows with the same id in the order of their texts.  A shard
    holds whole documents, about ``shard_tokens`` ids of them.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            values = np.concatenate(ids)
            bits = max(1, int(load(tokenizer).tokenizer.get_vocab_size() - 1).bit_length())
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(values)]),
                 pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([WaveletMatrix.build(values, bits).to_bytes()], pa.binary())],
                ["part", "shard", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for piece in in_slices(batch, max_bytes=ENCODE_BYTES):
                found = load(tokenizer).encode(piece.column("text").to_pylist())
                for doc_id, own in zip(piece.column("doc_id").to_pylist(), found, strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.append(own, own.dtype.type(end_id)))
                    size += len(own) + 1
                    if size >= shard_tokens:
                        yield flush()
                        doc_ids, ids, size, shard = [], [], 0, shard + 1
        if ids:
            yield flush()
        load(tokenizer).forget()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(work, SHARDS).write.option("compression", "zstd")
     .option("parquet.block.size", 32 << 20).parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read from the wavelet matrices."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                values = WaveletMatrix.from_bytes(batch.column("matrix")[i].as_py()).values()
                data = memoryview(values.astype("<u4").tobytes())
                doc_ids = batch.column("doc_ids")[i].values
                lengths = np.asarray(batch.column("lengths")[i].values)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(data[4 * (e - n):4 * e]) for n, e in zip(lengths, ends, strict=True)]
                yield pa.record_batch(
                    [pa.array(np.repeat(np.asarray(batch.column(c)[i:i + 1]), len(ends)))
                     for c in ("part", "shard")]
                    + [doc_ids, pa.array(ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    documents = shards.select("part", "shard", "doc_ids", "lengths", "matrix").mapInArrow(
        work, "part int, shard int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    before = running(shards.select("part", "shard", "n_tokens"), [], ["part", "shard"], F.col("part"),
                     "n_tokens", inclusive=False, out="before").drop("n_tokens")
    return documents.join(before, ["part", "shard"]).select(
        "doc_id", (F.coalesce("before", F.lit(0)) + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token index and list them as read back."""
    path = work_dir(spark, "token_index", fresh=True)
    write_index(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return read_documents(spark, path)
