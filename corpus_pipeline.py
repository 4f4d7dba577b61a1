"""Turn a table of raw documents into packed training sequences.

Each stage takes the documents that the one before has kept.  A stage is a function of
(spark, docs, folder); ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import decontamination, near_duplicates, packing, quality, repeated_passages
from keyedflow.llm.tokenize import tokenizer_file
from keyedflow.session import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.keep_good(docs, quality.fit_to_labels(docs, labels))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the new text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = repeated_passages.remove_repeats(docs, *others, with_counts=False).select(*docs.columns)
    if "n_chars" in others:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(kind))
    return cleaned


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontamination.remove_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is written to the shared work folder."""
    path = work_dir(spark, "corpus", fresh=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/stage-{number}")
        docs = spark.read.parquet(f"{path}/stage-{number}")
    return docs
