"""Quality scores of documents: random-indexing word vectors and a small neural network.

Random indexing gives every token a fixed sparse random vector; a token's
meaning vector is the sum of the random vectors of its neighbours.  A
document is the mean of its tokens' meaning vectors, together with the length of the mean of their
random vectors, which grows when few tokens are repeated many times.  A network with one hidden
layer turns this into a score, and a temperature fitted on spare rows makes it a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.labelled import held_out, training_sample
from keyedflow.llm.textarrays import (
    SPACE, distinct, filter_texts, in_slices, map_texts, prefix_hashes, split_words, text_bytes)

DIMENSIONS = 48
NONZEROS = 8
WINDOW = 2
HIDDEN = 24
MIN_DOCUMENTS = 8
BUCKET_BITS = 18
THRESHOLD = 0.5
SLICE_BYTES = 1 << 20  # every token takes about 300 bytes while its text is scored
FOLDS, HELD_OUT_FOLD = 3, 1

# Kinds of bytes: 1 letters, 2 digits, 3 other signs.  Shapes: one byte for each kind of character.
_KINDS = np.full(256, 3, dtype=np.uint8)
_KINDS[SPACE] = 0
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the tokens, buckets of their shapes, and each text's range of tokens."""
    words = split_words(data, offsets, kinds=_KINDS)
    shift = np.uint64(64 - BUCKET_BITS)
    exact = (words.hashes >> shift).astype(np.int64)
    words.data = _SHAPES[data]
    shape = (prefix_hashes(words, (3,))[0] >> shift).astype(np.int64)
    return exact, shape, words.bounds


@dataclass
class QualityModel:
    """Vocabulary slots, word vectors, and the layers of the network."""

    slots: np.ndarray
    index: np.ndarray
    context: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def slot(self, exact: np.ndarray, shape: np.ndarray) -> np.ndarray:
        """Slot of each token: its own, else its shape's, else the last one."""
        own = self.slots[exact]
        return np.where(own >= 0, own, self.slots[shape])

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of features for each text; texts without tokens give zeros."""
        exact, shape, bounds = tokens(data, offsets)
        slot, sizes = self.slot(exact, shape), np.diff(bounds)
        out = np.zeros((len(sizes), DIMENSIONS + 2))
        full = np.flatnonzero(sizes)
        if len(full):
            at = bounds[full]
            n = sizes[full][:, None]
            out[full, :DIMENSIONS] = np.add.reduceat(self.context[slot], at, axis=0) / n
            # Random vectors of the exact tokens, so that repeats of unknown words count too.
            signs = _random_vectors(exact, 16)
            mean = np.add.reduceat(signs, at, axis=0) / n
            out[full, DIMENSIONS] = np.sqrt((mean ** 2).mean(axis=1))
            out[full, DIMENSIONS + 1] = np.log1p(n[:, 0])
        return out

    def margin(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features) / self.temperature, -40, 40)))


_SIGNS = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (1 << BUCKET_BITS, 16))


def _random_vectors(buckets: np.ndarray, width: int) -> np.ndarray:
    return _SIGNS[buckets, :width]


def fit(sample: pa.Table, epochs: int = 300, seed: int = 3) -> QualityModel:
    """Fit word vectors and the network on ``sample`` (``text``, ``label``).

    A sample with no rows or one label only gives that label's share as every score.
    """
    rng = np.random.default_rng(seed)
    buckets = 1 << BUCKET_BITS
    parts = [part for batch in sample.combine_chunks().to_batches()
             for part in in_slices(batch, max_bytes=2 << 20)]
    seen = np.zeros(buckets)
    for part in parts:
        exact, shape, bounds = tokens(*text_bytes(part.column("text")))
        owner = np.repeat(np.arange(len(part)), np.diff(bounds)) * buckets
        for each in (exact, shape):
            seen += np.bincount(distinct(each + owner) % buckets, minlength=buckets)
    chosen = np.flatnonzero(seen >= MIN_DOCUMENTS)
    slots = np.full(buckets, -1, dtype=np.int64)
    slots[chosen] = np.arange(len(chosen))
    index = np.zeros((len(chosen) + 1, DIMENSIONS), dtype=np.float32)
    for i in range(len(index)):
        index[i, rng.choice(DIMENSIONS, NONZEROS, replace=False)] = rng.choice([-1, 1], NONZEROS)
    context = np.zeros_like(index)
    model = QualityModel(slots, index, context, np.zeros(DIMENSIONS + 2), np.ones(DIMENSIONS + 2), [])
    for part in parts:
        exact, shape, bounds = tokens(*text_bytes(part.column("text")))
        slot = model.slot(exact, shape)
        owner = np.repeat(np.arange(len(part)), np.diff(bounds))
        for gap in range(1, WINDOW + 1):
            near = owner[gap:] == owner[:-gap]
            pairs = slot[gap:][near] % len(index) * len(index) + slot[:-gap][near] % len(index)
            pairs, times = np.unique(pairs, return_counts=True)
            left, right = pairs // len(index), pairs % len(index)
            for here, there in ((left, right), (right, left)):
                for k in range(DIMENSIONS):
                    context[:, k] += np.bincount(here, times * index[there, k], len(index))
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)

    y = np.asarray(sample["label"]) > 0 if sample.num_rows else np.zeros(0, dtype=bool)
    share = (y.sum() + 1) / (len(y) + 2)
    width = DIMENSIONS + 2
    model.layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                    np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
    if y.all() or not y.any():
        return model
    x = np.concatenate([model.pooled(*text_bytes(part.column("text"))) for part in parts])
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - model.centre) / model.spread
    spare = rng.random(len(y)) < 0.15
    zt, yt = z[~spare], y[~spare].astype(float)
    weight = np.where(yt > 0, 0.5 / max(yt.mean(), 1e-6), 0.5 / max(1 - yt.mean(), 1e-6)) ** 0.5
    mean, square = [0.0] * 4, [0.0] * 4
    for step in range(1, epochs + 1):
        w1, b1, w2, b2 = model.layers
        hidden = np.tanh(zt @ w1 + b1)
        error = (1 / (1 + np.exp(-(hidden @ w2 + b2[0]))) - yt) * weight / len(yt)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [zt.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2,
                  np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope ** 2
            model.layers[i] = model.layers[i] - 0.02 * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    if spare.any():
        margin, ys = model.margin(x[spare]), y[spare]
        trials = np.geomspace(0.3, 5, 40)
        loss = [np.logaddexp(0, np.where(ys, -margin, margin) / t).mean() for t in trials]
        model.temperature = float(trials[int(np.argmin(loss))])
    return model


def score_quality(docs: DataFrame, model: QualityModel, *columns: str) -> DataFrame:
    """``doc_id``, the named ``columns`` and ``score``, the chance that a text is of good quality.

    Null and empty texts get the score that the network gives to a text without tokens.
    Every input row gives one row, repeated and null ids included.
    """
    kept = ["doc_id", *columns]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(model.pooled(*text_bytes(batch.column("text"))))
        return pa.record_batch([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return map_texts(docs, work, f"{schema}, score double", *kept, slice_bytes=SLICE_BYTES)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score under ``threshold``; columns stay as they are."""
    return filter_texts(docs, lambda batch: model.scores(
        model.pooled(*text_bytes(batch.column("text")))) >= threshold, SLICE_BYTES)


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model learned from the labelled documents outside the held-out fold."""
    return fit(training_sample(docs, labels, "quality", FOLDS, HELD_OUT_FOLD))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, fit_to_labels(docs, labels)).select(
        "doc_id", held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
