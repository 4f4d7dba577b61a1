"""Readers: Parquet tables, queue (Kafka) records, and text-file trees."""

from keyedflow.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
