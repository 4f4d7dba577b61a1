"""Words and hashes of Arrow text columns as numpy arrays, without Python strings.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  All of
these are ASCII, so words of UTF-8 text can be found byte by byte.  Texts
are worked through in blocks cut at white space, so the memory needed
follows the block size and the number of words, not the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
WORD_OR_SPACE = (~SPACE).astype(np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte spans, 64-bit hashes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                kinds: np.ndarray = WORD_OR_SPACE) -> Words:
    """Words of the texts that ``offsets`` delimits in ``data``.

    ``lower`` lower-cases A to Z.  ``kinds`` gives each byte its kind: a word is
    a run of one kind, and kind 0 separates words.
    """
    if lower:
        data = LOWER[data]
    kind = kinds[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & (kind != 0))
    ends = np.flatnonzero(edge[1:] & (kind != 0)) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        at = int(starts[word])
        upto = max(word + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, "right")))
        block = data[at:ends[upto - 1]]
        up, down = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up[:len(block)], out=sums[1:])
        low = starts[word:upto] - at
        hashes[word:upto] = mix((sums[ends[word:upto] - at] - sums[low]) * down[low])
        word = upto
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def prefix_hashes(words: Words, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hash of the first n bytes of every word for each n of ``sizes`` (of all, if it is shorter)."""
    padded = np.concatenate([words.data, np.zeros(max(sizes), np.uint8)])
    running = np.zeros(len(words.starts), dtype=np.uint64)
    out = []
    for i in range(max(sizes)):
        at = words.starts + i
        running += np.where(at < words.ends, padded[at], 0).astype(np.uint64) + np.uint64(1)
        running *= _BASE
        if i + 1 in sizes:
            out.append(mix(running))
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= _BASE
        total += hashes[i:i + n]
    return mix(total)


def in_slices(batch: pa.RecordBatch, text: str = "text",
              max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``max_bytes`` of text, or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(batch):
        done = int(ends[at - 1]) if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: str | StructType, *columns: str, slice_bytes: int = BATCH_BYTES,
              finish: Callable[[], None] = lambda: None) -> DataFrame:
    """Apply ``work`` to slices of ``docs`` that hold ``text`` and the named columns only.

    ``finish`` is called at the end of each task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in in_slices(batch, max_bytes=slice_bytes):
                    out = work(part)
                    if out is not None and len(out):
                        yield out
        finally:
            finish()

    return docs.select(*columns, F.col("text")).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray],
                 slice_bytes: int = BATCH_BYTES) -> DataFrame:
    """Rows of ``docs`` for which ``keep`` holds, judged slice by slice; columns stay as they are."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(keep(batch), pa.bool_()))

    others = [c for c in docs.columns if c != "text"]
    return map_texts(docs, work, docs.select(*others, "text").schema, *others,
                     slice_bytes=slice_bytes).select(*docs.columns)
