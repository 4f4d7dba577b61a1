"""Folds and bounded training samples of labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_DOCUMENTS = 8_000
FIT_CHARS = 60_000


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never trained on; so does a null id."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    documents: int = FIT_DOCUMENTS, chars: int = FIT_CHARS) -> pa.Table:
    """``text`` and ``label`` (0 or 1) of at most ``documents`` labelled documents outside ``fold``.

    The sample is the same for any partitioning: ids are taken in the order of a
    hash.  Documents of more than ``chars`` characters are left out, which bounds
    the size of the sample.  An id with several labels counts as its highest one.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out("doc_id", folds, fold))
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    texts = docs.select("doc_id", "text").where(F.length("text") <= chars)
    return (texts.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "label").toArrow()
            .sort_by([("doc_id", "ascending"), ("text", "ascending")]).select(["text", "label"]))
