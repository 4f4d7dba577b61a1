"""Streaming readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyedflow.session import use_few_listing_tasks


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def text_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files arriving anywhere below ``root``: ``value`` and ``path``.

    Each file is read once, when first seen; the checkpoint records which
    files were read, so a restart neither skips nor repeats one.
    """
    from keyedflow.sources.files import file_path

    use_few_listing_tasks(spark)
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(root).select("value", file_path().alias("path"))
