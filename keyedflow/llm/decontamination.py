"""Find benchmark passages in documents, also when they were slightly edited.

Q-gram lemma: a passage of m bytes that occurs with at most k edits shares at least
m - q + 1 - k * q of its q-grams with the text, and the shared ones lie on neighbouring diagonals
(text position minus passage position).  Shared q-grams are counted in
overlapping bands of diagonals; only bands that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.textarrays import LOWER, SPACE, filter_texts, map_texts, text_bytes

QGRAM = 12
EDIT_SHARE = 0.05
BLOCK_BYTES = 1 << 20
_FILTER_BITS = 22

NORMAL = LOWER.copy()
NORMAL[SPACE] = 0x20


def squeezed(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the bytes that stay when runs are shortened: blanks to one, other bytes to ``QGRAM``.

    ``starts`` are the places where texts begin; no run goes on across them.  Rows of blanks or
    dashes would otherwise share every q-gram with every other such row.
    """
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = data[1:] != data[:-1]
    begins[starts[starts < len(data)]] = True
    place = np.arange(len(data))
    run = place - np.maximum.accumulate(np.where(begins, place, 0))
    return np.flatnonzero(run < np.where(data == 0x20, 1, QGRAM))


def qgram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``QGRAM`` bytes from each position on."""
    n = len(data) - QGRAM + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    data = np.ascontiguousarray(data)

    def eight(at: int) -> np.ndarray:
        return np.ndarray(n, "<u8", data.data, at, (1,))

    h = eight(0) * np.uint64(0x9E3779B97F4A7C15)
    h ^= eight(QGRAM - 8) * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h


@dataclass
class PassageIndex:
    """Normalised passages of one block and where each of their q-grams lies."""

    ids: list[int]
    passages: list[np.ndarray]
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> PassageIndex:
        passages = [NORMAL[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        passages = [p[squeezed(p, np.zeros(1, np.int64))] for p in passages]
        hashes = [qgram_hashes(p) for p in passages]
        grams = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(ids, passages, grams[first], np.append(first, len(grams)), owner[order],
                   place[order].astype(np.int64), present)

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text position, passage and passage position of every shared q-gram."""
        hashes = qgram_hashes(data)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - _FILTER_BITS)])
        if not len(at) or not len(self.grams):
            return at[:0], at[:0], at[:0]
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[slot] == hashes[at]
        at, slot = at[same], slot[same]
        times = self.first[slot + 1] - self.first[slot]
        which = np.repeat(self.first[slot], times) + np.arange(times.sum()) - np.repeat(
            np.cumsum(times) - times, times)
        return np.repeat(at, times), self.owner[which], self.place[which]


def edits_allowed(length: int, share: float) -> int:
    """Edits a passage may have: ``share`` of its length, but few enough for the q-gram bound."""
    return max(0, min(int(length * share), (length - QGRAM) // QGRAM))


def best_alignment(passage: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the piece of ``region`` nearest to ``passage``; None beyond ``edits``.

    Only the diagonals of ``region`` are filled, one passage byte at a time.  Each cell holds
    its cost times ``unit`` plus the start of its piece, so both follow the same minimum.
    ``region`` is padded by ``edits`` bytes that match nothing on either side, so a piece at
    its edge may lack bytes of the passage.
    """
    width = len(region) - len(passage) + 2 * edits + 1
    if width <= 0:
        return None
    unit = len(region) + edits + 1
    steps = np.arange(width)
    cell = steps.astype(np.int64)
    padded = np.concatenate([np.full(edits, -1, np.int16), region.astype(np.int16),
                             np.full(edits, -1, np.int16)])
    for i, byte in enumerate(passage):
        change = cell + unit * (padded[i:i + width] != byte)
        change[:-1] = np.minimum(change[:-1], cell[1:] + unit)
        cell = np.minimum.accumulate(change - unit * steps) + unit * steps
    best = int(np.argmin(cell))
    cost, start = divmod(int(cell[best]), unit)
    end = len(passage) + best - edits
    return (cost, max(0, start - edits), min(end, len(region))) if cost <= edits else None


def leaks_in(data: np.ndarray, offsets: np.ndarray, index: PassageIndex,
             edit_share: float = EDIT_SHARE) -> list[tuple[int, int, int, int, int]]:
    """(row, passage, start, end, edits) of each passage in each text, at its best place.

    Starts and ends are byte positions in the row's text.
    """
    data, texts_at = NORMAL[data], offsets
    stays = squeezed(data, offsets)
    data, offsets = data[stays], np.searchsorted(stays, offsets)
    at, owner, place = index.shared(data)
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + QGRAM <= offsets[row + 1]
    at, owner, place, row = at[inside], owner[inside], place[inside], row[inside]
    lengths = np.array([len(p) for p in index.passages], dtype=np.int64)
    allowed = np.array([edits_allowed(int(n), edit_share) for n in lengths], dtype=np.int64)
    # The diagonals of one occurrence span at most 2 k + 1, the step of the bands, and a band
    # covers two steps: so one band holds all of them.
    step = 2 * allowed[owner] + 1
    longest = int(lengths.max(initial=0))
    bands = len(data) + longest + 2
    key = (row * len(lengths) + owner) * bands + (at - place + longest) // step
    keys, counts = np.unique(key, return_counts=True)
    together = counts.copy()
    together[:-1] += np.where(keys[1:] == keys[:-1] + 1, counts[1:], 0)
    pair, band = np.divmod(keys, bands)
    rows, owners = np.divmod(pair, max(len(lengths), 1))
    enough = together >= (lengths - QGRAM + 1 - allowed * QGRAM)[owners]
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for r, o, b in zip(rows[enough].tolist(), owners[enough].tolist(), band[enough].tolist(), strict=True):
        k = int(allowed[o])
        if best.get((r, o), (1,))[0] == 0:
            continue
        start = b * (2 * k + 1) - longest
        low = max(int(offsets[r]), start - k)
        high = min(int(offsets[r + 1]), start + 2 * (2 * k + 1) + int(lengths[o]) + k)
        hit = best_alignment(index.passages[o], data[low:high], k)
        if hit and hit[0] < best.get((r, o), (k + 1,))[0]:
            shift = low - int(offsets[r])
            best[r, o] = (hit[0], hit[1] + shift, hit[2] + shift)
    hits = []
    for (r, o), (edits, start, end) in best.items():
        first, last = stays[[offsets[r] + start, offsets[r] + max(end, start + 1) - 1]] - texts_at[r]
        hits.append((r, o, int(first), int(last) + 1, edits))
    return hits


def passage_blocks(benchmark: DataFrame, max_bytes: int = BLOCK_BYTES) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's passages, each over about ``max_bytes`` of text.

    Null passages and those shorter than a q-gram are left out: they cannot be told from chance.
    """
    ids, texts, size = [], [], 0
    rows = benchmark.select("item_id", "text").where(F.octet_length("text") >= QGRAM)
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= max_bytes:
            yield PassageIndex.build(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield PassageIndex.build(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Benchmark passages in ``docs``: ``doc_id``, ``item_id``, byte span and number of edits.

    Letters A to Z match in either case, white space of any kind and length matches, and so do longer
    runs of one character.  The benchmark is
    the query set: every block of it is held against all documents.  Documents without a
    passage, null and empty texts among them, give no row.
    """
    schema = "doc_id bigint, item_id bigint, start_byte bigint, end_byte bigint, edits int"

    def search(index: PassageIndex) -> DataFrame:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = leaks_in(*text_bytes(batch.column("text")), index, edit_share)
            rows, items, starts, ends, edits = zip(*found, strict=True) if found else [()] * 5
            return pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array([index.ids[i] for i in items], pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(edits, pa.int32())],
                ["doc_id", "item_id", "start_byte", "end_byte", "edits"])

        return map_texts(docs, work, schema, "doc_id")

    parts = [search(index) for index in passage_blocks(benchmark)]
    found = parts[0] if parts else docs.sparkSession.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.unionAll(part)
    return found


def remove_leaking(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns stay as they are."""
    def clean(index: PassageIndex) -> Callable[[pa.RecordBatch], np.ndarray]:
        def keep(batch: pa.RecordBatch) -> np.ndarray:
            kept = np.ones(len(batch), dtype=bool)
            kept[[hit[0] for hit in leaks_in(*text_bytes(batch.column("text")), index, edit_share)]] = False
            return kept

        return keep

    for index in passage_blocks(benchmark):
        docs = filter_texts(docs, clean(index))
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
