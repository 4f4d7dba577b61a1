"""Log-probability of documents under a language model that mixes the votes of hashed contexts.

A word is coded as bits: first those of its frequency class, from the highest down, then its share of
that class, or its spelling if training never saw it.  For every class bit several predictors
vote, each looking up a hash of a different context in counts gathered from all training documents.
A logistic mixer combines the votes with weights chosen by the bit's place; after each block of
words a document's own weights move towards what would have coded the block better, and so does the
share given to words that the document has used before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.repeated_passages import slice_texts, write_slices
from keyedflow.llm.textarrays import Words, split_words, text_bytes
from keyedflow.session import work_dir

FOLDS, HELD_OUT_FOLD = 7, 2
CLASS_BITS = 5
WORD_BITS = 12
SLICE_BYTES = 4 << 20  # a task works on one slice at a time
LETTERS_AT_ONCE = 1 << 19
BLOCK_WORDS = 64
LEARNING_RATE = 0.02
GROUP_WORDS = 1_000_000
END = np.uint64(0x5BD1E9955BD1E995)

# Regions of the table of counts: class bits after the last class, after the last two, after a
# hash of the last word, and after a hash of the last two; then letters after the three before.
_SIZES = (1 << 2 * CLASS_BITS, 1 << 3 * CLASS_BITS, 1 << WORD_BITS + CLASS_BITS, 1 << WORD_BITS + CLASS_BITS)
_STARTS = np.concatenate([[0], np.cumsum(_SIZES)])
_LETTERS = int(_STARTS[-1])
_FAR_BITS = 14  # for a hash of the three letters before; the pairs of neighbours follow
_LETTER_ROWS = (1 << 8 + _FAR_BITS) + (1 << 16)


def is_training(doc_id: int | None) -> bool:
    """Whether the model learns from a document; never from one without an id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS != HELD_OUT_FOLD


class SliceWords:
    """Words of one slice, each text closed by an end sign, and their distinct fingerprints."""

    def __init__(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        self.words: Words = split_words(*text_bytes(texts), lower=True)
        self.tokens = np.insert(self.words.hashes, self.words.bounds[1:], END)
        self.bounds = self.words.bounds + np.arange(len(texts) + 1)
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.training = np.array([is_training(i) for i in doc_ids.to_pylist()], dtype=bool)
        self.prints, self.slot = np.unique(self.tokens, return_inverse=True)

    def training_counts(self) -> np.ndarray:
        return np.bincount(self.slot[self.training[self.document]], minlength=len(self.prints))


def frequency_class(counts: np.ndarray) -> np.ndarray:
    """0 for words not seen, else 1 more than the whole binary logarithm, up to the highest class."""
    return np.minimum(np.frexp(counts.astype(np.float64))[1], (1 << CLASS_BITS) - 1)


def _send(groups: int):
    """Function that gives each slice's fingerprints and training counts by their leading bits."""
    limits = np.array([(i << 64) // groups for i in range(1, groups)], dtype=np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = SliceWords(batch.column("doc_ids")[i].values, slice_texts(batch.column("texts")[i]))
                counts = own.training_counts().astype("<u4")
                cuts = [0, *np.searchsorted(own.prints, limits).tolist(), len(own.prints)]
                spans = [(g, cuts[g], cuts[g + 1]) for g in range(groups) if cuts[g] < cuts[g + 1]]
                yield pa.record_batch(
                    [pa.array([g for g, _, _ in spans], pa.int32()),
                     pa.array([batch.column("slice")[i].as_py()] * len(spans), pa.int64()),
                     pa.array([own.prints[a:b].view(np.uint8).reshape(-1, 8).T.tobytes()
                               for _, a, b in spans], pa.binary()),
                     pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary())],
                    ["prefix", "slice", "prints", "counts"])

    return work


def _total(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Training counts of one group's words over all slices, and the words and tokens of each class."""
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
             for x in table["prints"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["counts"]])
    words, slot = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(slot, counts, len(words)).astype(np.int64)
    kind, width = frequency_class(total), 1 << CLASS_BITS
    kinds = [np.bincount(kind, minlength=width), np.bincount(kind, total, width).astype(np.int64)]
    ends = np.cumsum([len(p) for p in parts])
    answers = [total[slot[e - len(p):e]].tobytes() for p, e in zip(parts, ends, strict=True)]
    first = [[k.tolist()] + [None] * (len(parts) - 1) for k in kinds]
    return pa.table([table["prefix"], table["slice"], pa.array(answers, pa.binary()),
                     *(pa.array(f, pa.list_(pa.int64())) for f in first)],
                    ["prefix", "slice", "totals", "types", "mass"])


def contexts(own: SliceWords, kind: np.ndarray) -> np.ndarray:
    """Table row of each predictor for every token, before the bits of its class are added."""
    last, before = np.zeros_like(kind), np.zeros_like(kind)
    word, pair = np.zeros(len(kind), np.int64), np.zeros(len(kind), np.int64)
    short = (own.tokens >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    same1 = own.document[1:] == own.document[:-1]
    same2 = own.document[2:] == own.document[:-2]
    last[1:][same1] = kind[:-1][same1] + 0
    before[2:][same2] = kind[:-2][same2]
    word[1:][same1] = short[:-1][same1]
    pair[2:][same2] = short[:-2][same2]
    pair = (word * 31 + pair * 17) & ((1 << WORD_BITS) - 1)
    rows = np.stack([last, last << CLASS_BITS | before, word, pair])
    return (rows << CLASS_BITS) + _STARTS[:4, None]


def _with_totals(batch: pa.RecordBatch, i: int) -> tuple[SliceWords, np.ndarray]:
    own = SliceWords(batch.column("doc_ids")[i].values, slice_texts(batch.column("texts")[i]))
    totals = b"".join(a["totals"] for a in batch.column("answers")[i].as_py())
    return own, np.frombuffer(totals, np.int64)[own.slot]


def _letters(words: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spell the chosen words, closing blanks included, about ``LETTERS_AT_ONCE`` letters at a time.

    Gives the places in ``which`` that a block spells, the table rows of its letter pairs, and the word
    of each pair, counted from the block's first.
    """
    padded = np.append(words.data, np.uint8(0x20))
    sizes = (words.ends - words.starts)[which]
    block = np.cumsum(sizes + 1) // LETTERS_AT_ONCE
    cuts = np.flatnonzero(np.diff(block)) + 1
    for part in np.split(np.arange(len(which)), cuts) if len(which) else []:
        size = sizes[part]
        owner = np.repeat(np.arange(len(part)), size + 1)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1)
        at = words.starts[which[part]][owner] + step
        letter = np.where(step < size[owner], padded[at], 0x20).astype(np.int64)
        one, two, three = (np.where(step >= k, padded[at - k], 0x20).astype(np.int64) for k in (1, 2, 3))
        far = (one * 40503 ^ two * 9973 ^ three * 1297) & ((1 << _FAR_BITS) - 1)
        yield part, _LETTERS + np.stack([far << 8 | letter, (1 << 8 + _FAR_BITS) + (one << 8 | letter)]), owner


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of zeros and ones at every table row, over a task's training documents.

    A training word is classed by its other occurrences, as an unseen document would find it.
    """
    seen = np.zeros((2, _LETTERS + _LETTER_ROWS), dtype=np.int64)
    for batch in batches:
        for i in range(len(batch)):
            own, totals = _with_totals(batch, i)
            kind = frequency_class(np.maximum(totals - 1, 0)).astype(np.int64)
            train = own.training[own.document]
            rows, node = contexts(own, kind)[:, train], np.ones(int(train.sum()), np.int64)
            for level in reversed(range(CLASS_BITS)):
                bit = kind[train] >> level & 1
                for side in (0, 1):
                    seen[side, :_LETTERS] += np.bincount((rows + node)[:, bit == side].ravel(),
                                                         minlength=_LETTERS)
                node = node << 1 | bit
            inner = np.delete(np.arange(len(own.tokens)), own.bounds[1:] - 1)
            new = np.flatnonzero((train & (kind == 0))[inner])
            for _, pairs, _ in _letters(own.words, new):
                seen[1] += np.bincount(pairs.ravel(), minlength=seen.shape[1])
    used = np.flatnonzero(seen.any(axis=0))
    yield pa.record_batch([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
                          ["place", "zeros", "ones"])


@dataclass
class MixingModel:
    """Votes (log odds) by table row, chances of letters, and the size of each class."""

    votes: np.ndarray
    far: np.ndarray
    near: np.ndarray
    doubt: np.ndarray
    types: np.ndarray
    mass: np.ndarray

    @classmethod
    def from_counts(cls, seen: np.ndarray, types: np.ndarray, mass: np.ndarray) -> MixingModel:
        votes = np.log((seen[1, :_LETTERS] + 2) / (seen[0, :_LETTERS] + 2)).astype(np.float32)
        far, near = np.split(seen[1, _LETTERS:], [1 << 8 + _FAR_BITS])
        far, near = far.reshape(-1, 256), near.reshape(256, 256) + 0.02
        near /= near.sum(axis=1, keepdims=True)
        # Share of a context's letters that its counts explain; neighbours alone explain the rest.
        total = far.sum(axis=1, keepdims=True)
        trust = total / (total + 2)
        far /= np.maximum(total, 1)
        return cls(votes, (far * trust).astype(np.float32).ravel(), near.ravel(),
                   (1 - trust).ravel(), types, mass)

    def word_scores(self, own: SliceWords, totals: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token, coded from the start of its text on."""
        kind = frequency_class(totals).astype(np.int64)
        rows = contexts(own, kind)
        static = np.log(np.maximum(totals, 1) / np.maximum(self.mass[kind], 1))
        inner = np.delete(np.arange(len(own.tokens)), own.bounds[1:] - 1)
        new = np.flatnonzero(kind[inner] == 0)
        for part, (far, near), owner in _letters(own.words, new):
            far, near = far - _LETTERS, near - _LETTERS - (1 << 8 + _FAR_BITS)
            chance = self.far[far] + self.doubt[far >> 8] * self.near[near]
            static[inner[new[part]]] = np.bincount(owner, np.log(chance), len(part))
        # How often a token occurred in its own text before, for the document's own vocabulary.
        order = np.lexsort((own.slot, own.document))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (own.slot[order[1:]] != own.slot[order[:-1]]) | (
            own.document[order[1:]] != own.document[order[:-1]])
        index = np.arange(len(order))
        earlier = np.empty(len(order))
        earlier[order] = index - np.maximum.accumulate(np.where(first, index, 0))
        place = index - own.bounds[:-1][own.document]
        again = earlier / np.maximum(place, 1)

        sizes, out = np.diff(own.bounds), np.zeros(len(own.tokens))
        weights = np.full((len(sizes), CLASS_BITS, 4), 0.26, dtype=np.float32)
        share = np.full(len(sizes), 0.1)
        for block in range(-(-int(sizes.max(initial=0)) // BLOCK_WORDS)):
            docs = np.flatnonzero(sizes > block * BLOCK_WORDS)
            n = np.minimum(sizes[docs] - block * BLOCK_WORDS, BLOCK_WORDS)
            starts = np.cumsum(n) - n
            owner = np.repeat(np.arange(len(docs)), n)
            at = np.arange(len(owner)) - starts[owner] + (own.bounds[docs] + block * BLOCK_WORDS)[owner]
            node, coded, own_rows = np.ones(len(at), np.int64), static[at], rows[:, at]
            for level in range(CLASS_BITS):
                bit = kind[at] >> (CLASS_BITS - 1 - level) & 1
                votes = self.votes[own_rows + node]
                margin = np.einsum("kn,nk->n", votes, weights[docs, level][owner])
                coded = coded - np.logaddexp(0, np.where(bit == 1, -margin, margin))
                miss = (bit - 1 / (1 + np.exp(-margin))) * (LEARNING_RATE / 8)
                weights[docs, level] += np.add.reduceat(votes * miss, starts, axis=1).T
                node = node << 1 | bit
            part = share[docs][owner]
            both = (1 - part) * np.exp(coded)
            repeat = part * again[at]
            out[at] = np.where(repeat > 0, np.log(np.maximum(both + repeat, 1e-300)), np.log1p(-part) + coded)
            told = np.add.reduceat(repeat / np.maximum(both + repeat, 1e-300), starts)
            share[docs] = (share[docs] * BLOCK_WORDS + told + 0.1) / (BLOCK_WORDS + n + 1)
        return out


def score_documents(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Token counts and the log10 probabilities of every text under word frequencies and the mixer.

    ``bits_per_byte`` is the mixer's total code length for each byte of text.  Null and empty texts
    are a lone end sign.  Rows without an id are scored but not learned from.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "context_mixing", fresh=True)
    write_slices(docs, f"{path}/slices", slice_bytes=SLICE_BYTES, ordered=False)
    slices = spark.read.parquet(f"{path}/slices").select("slice", "doc_ids", "texts")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    (slices.mapInArrow(_send(size // 20 // group_words + 1),
                       "prefix int, slice bigint, prints binary, counts binary")
     .groupBy("prefix").applyInArrow(_total, "prefix int, slice bigint, totals binary, "
                                             "types array<bigint>, mass array<bigint>")
     .write.parquet(f"{path}/totals"))
    totals = spark.read.parquet(f"{path}/totals")
    types, mass = np.zeros(1 << CLASS_BITS, np.int64), np.zeros(1 << CLASS_BITS, np.int64)
    for column, into in (("types", types), ("mass", mass)):
        for kind, n in totals.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col")).collect():
            into[kind] = n
    answers = totals.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("prefix", "totals")))
                                          .alias("answers"))
    slices.join(answers, "slice").drop("slice").write.option("parquet.block.size", 32 << 20).parquet(
        f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    seen = np.zeros((2, _LETTERS + _LETTER_ROWS))
    learned = counted.mapInArrow(_learn, "place bigint, zeros bigint, ones bigint").groupBy("place").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()  # never more than the table's rows
    for side, column in enumerate(("zeros", "ones")):
        seen[side, np.asarray(learned["place"])] = np.asarray(learned[column])
    model = MixingModel.from_counts(seen, types, mass)
    tokens, vocabulary = int(mass.sum()), int(types[1:].sum())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, counts = _with_totals(batch, i)
                sums = [np.add.reduceat(x, own.bounds[:-1]) for x in (
                    (counts > 0).astype(np.int64), np.log10((counts + 1) / (tokens + vocabulary + 1)),
                    model.word_scores(own, counts) / np.log(10))]
                n = len(own.training)
                length = np.diff(text_bytes(slice_texts(batch.column("texts")[i]))[1])
                yield pa.record_batch(
                    [batch.column("doc_ids")[i].values, pa.array(~own.training), pa.array(np.diff(own.bounds)),
                     pa.array(sums[0]), pa.array(np.full(n, tokens)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.array(-sums[2] * np.log2(10) / np.maximum(length, 1))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                     "bits_per_byte"])

    return counted.mapInArrow(work, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                    "train_tokens bigint, base_score double, score double, bits_per_byte double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model learned from those outside the held-out fold."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
