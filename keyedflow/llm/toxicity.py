"""Toxicity scores learned from document labels alone, with the sentences that cause them.

Multiple-instance learning: only whole documents are labelled, yet a document
is toxic because some sentence in it is.  A logistic model scores each
sentence from the beginnings of its words, the noisy-or of the sentence
scores is the document's score, and the weights are fitted so that this
score meets the document labels.  The sentence scores then show where the offence lies.

A text does not become toxic by being long.  Sentences without any toxic feature score 0, and
the document has one base rate instead.  Faint hints add up wherever they stand, but as any long text
holds many of them, each counts for less than the next stronger one.  So all hints together never
count for more than five times the strongest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.labelled import held_out, training_sample
from keyedflow.llm.textarrays import distinct, in_slices, map_texts, prefix_hashes, split_words, text_bytes

PREFIXES = (3, 4, 5, 6, 7, 8, 10, 12)
BUCKET_BITS = 20
EVIDENCE = 18.0
MIN_POSITIVES = 4
THRESHOLD = 0.3
FADE = 0.8  # weight of a sentence relative to the next stronger one
FOLDS, HELD_OUT_FOLD = 4, 2

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """Sentences of several texts, with the hashed features of their words."""

    document: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_sentence: np.ndarray
    features: np.ndarray


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Cut texts after words that end in ``.``, ``!`` or ``?`` and at line ends."""
    words = split_words(data, offsets, lower=True)
    n = len(words.starts)
    first = np.zeros(n + 1, dtype=bool)
    first[words.bounds] = True
    ended = np.zeros(n + 1, dtype=bool)
    ended[1:] = _ENDS_SENTENCE[data[words.ends - 1]]
    lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    ended[1:n] |= lines[words.starts[1:]] != lines[words.starts[:-1]]
    begin = np.flatnonzero((first | ended)[:-1])
    hashes = [*prefix_hashes(words, PREFIXES), words.hashes]
    return Sentences(
        np.searchsorted(words.bounds, begin, "right") - 1, words.starts[begin],
        words.ends[np.append(begin[1:], n) - 1] if n else begin,
        np.cumsum((first | ended)[:-1]) - 1,
        np.stack([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for h in hashes]))


@dataclass
class ToxicityModel:
    """Chosen feature buckets (1-based slots, 0 for none), their weights, and the biases.

    ``bias`` is that of a sentence with a chosen feature, ``base`` that of a document.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    base: float

    def hits(self, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (sentence, feature) pairs of the chosen features."""
        slots = self.slots[found.features]
        row, word = np.nonzero(slots)
        width = len(self.weights) + 1
        pairs = distinct(found.word_sentence[word] * width + slots[row, word])
        return pairs // width, pairs % width - 1

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        """Chance that each sentence is toxic; 0 without a chosen feature."""
        sentence, feature = self.hits(found)
        scores = np.zeros(len(found.document))
        hit = distinct(sentence)
        margin = np.bincount(sentence, self.weights[feature], len(scores))[hit]
        scores[hit] = sigmoid(self.bias + margin)
        return scores

    def document_scores(self, found: Sentences, scores: np.ndarray, documents: int) -> np.ndarray:
        """Chance that each document is toxic, given its sentences' ``scores``; 0 without sentences."""
        base = np.zeros(documents)
        base[found.document] = sigmoid(self.base)
        return noisy_or(found.document, scores, shares(found.document, scores), base)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-x))


def shares(document: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """How much each sentence counts in its document: 1 for the highest score, ``FADE`` for the next, and so on.

    ``document`` never falls.
    """
    order = np.lexsort((-scores, document))
    counts = np.empty(len(scores))
    counts[order] = FADE ** (np.arange(len(document)) - np.searchsorted(document, document))
    return counts


def noisy_or(document: np.ndarray, scores: np.ndarray, counts: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Chance that a sentence of each document is toxic, or the document by its ``base`` chance."""
    clean = np.bincount(document, counts * np.log1p(-np.minimum(scores, 1 - 1e-12)), len(base))
    return -np.expm1(clean + np.log1p(-base))


def fit(sample: pa.Table, steps: int = 200, decay: float = 0.3) -> ToxicityModel:
    """Fit sentence weights to the document labels of ``sample`` (``text``, ``label``).

    Features are kept if their presence in documents speaks for the positive label by a
    likelihood ratio of ``EVIDENCE``.  Without any labelled document or any
    such feature the model gives every document the same small score.
    """
    buckets = 1 << BUCKET_BITS
    parts = [(part, np.asarray(part.column("label")) > 0)
             for batch in sample.combine_chunks().to_batches()
             for part in in_slices(batch, max_bytes=2 << 20)]
    seen = np.zeros((2, buckets))
    for part, label in parts:
        found = sentences(*text_bytes(part.column("text")))
        owner = found.document[found.word_sentence]
        keys = distinct((found.features + owner * buckets).ravel())
        positive = label[keys // buckets]
        for side in (0, 1):
            seen[side] += np.bincount(keys[positive == side] % buckets, minlength=buckets)
    positives = float(sum(label.sum() for _, label in parts))
    negatives = sample.num_rows - positives
    slots = np.zeros(buckets, dtype=np.int32)
    if not positives or not negatives:
        return ToxicityModel(slots, np.zeros(0), -8.0, -8.0)
    without, having = seen + 0.5
    share = positives / (positives + negatives)
    both = without + having
    evidence = 2 * (having * np.log(having / (both * share))
                    + without * np.log(without / (both * (1 - share))))
    chosen = np.flatnonzero((evidence > EVIDENCE) & (seen[1] >= MIN_POSITIVES)
                            & (having / positives > without / negatives))
    slots[chosen] = np.arange(1, len(chosen) + 1)
    model = ToxicityModel(slots, np.zeros(len(chosen)), -5.0, -5.0)

    labels, owners, at, features = [], [], [], []
    documents = count = 0
    for part, label in parts:
        found = sentences(*text_bytes(part.column("text")))
        sentence, feature = model.hits(found)
        hit = distinct(sentence)
        labels.append(label)
        owners.append(found.document[hit] + documents)
        at.append(np.searchsorted(hit, sentence) + count)
        features.append(feature)
        documents += len(label)
        count += len(hit)
    y, owner = np.concatenate(labels).astype(float), np.concatenate(owners)
    sentence, feature = np.concatenate(at), np.concatenate(features)
    mean, square = np.zeros(len(chosen) + 2), np.zeros(len(chosen) + 2)
    for step in range(1, steps + 1):
        margin = model.bias + np.bincount(sentence, model.weights[feature], count)
        score, base = sigmoid(margin), sigmoid(model.base)
        counts = shares(owner, score)
        whole = noisy_or(owner, score, counts, np.full(documents, base))
        error = (whole - y) / np.maximum(whole, 1e-6)
        slope = error[owner] * score * counts
        gradient = np.concatenate([np.bincount(feature, slope[sentence], len(chosen))
                                   + decay * model.weights, [slope.sum(), error.sum() * base]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model.weights -= move[:-2]
        model.bias -= move[-2]
        model.base -= move[-1]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``offending`` (sentences at or above ``threshold``) of every text.

    Null and empty texts score 0 and have no offending sentences.  Every input
    row gives one row, repeated and null ids included; other columns are ignored.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        found = sentences(data, offsets)
        scores = model.sentence_scores(found)
        offending: list[list[str]] = [[] for _ in range(len(batch))]
        for i in np.flatnonzero(scores >= threshold):
            span = data[found.starts[i]:found.ends[i]]
            offending[found.document[i]].append(span.tobytes().decode("utf-8", "replace"))
        whole = model.document_scores(found, scores, len(batch))
        return pa.record_batch([batch.column("doc_id"), pa.array(whole),
                                pa.array(offending, pa.list_(pa.string()))],
                               ["doc_id", "score", "offending"])

    return map_texts(docs, work, "doc_id bigint, score double, offending array<string>", "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(training_sample(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")
