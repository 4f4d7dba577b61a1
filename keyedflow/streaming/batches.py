"""Micro-batch outputs and state that survive a replay: what a batch wrote, it rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing a replay's earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(out, batch_id))


class Slots:
    """Two folders that take turns holding a ``foreachBatch`` handler's state.

    Batch ``b`` reads the slot stamped with the newest batch before ``b`` and
    rewrites the other one, then stamps it with ``b``.  A replay of ``b`` after
    a failure therefore reads exactly what the first attempt read, and the
    state never takes more than two copies of storage.
    """

    def __init__(self, root: str):
        self.root = root

    def _fs(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _stamp(self, spark: SparkSession, slot: int) -> int | None:
        fs, path = self._fs(spark, f"{self.root}/slot-{slot}.batch")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        value = int(text.strip())
        return value if value >= 0 else None

    def _write_stamp(self, spark: SparkSession, slot: int, batch_id: int) -> None:
        fs, path = self._fs(spark, f"{self.root}/slot-{slot}.batch")
        out = fs.create(path, True)
        try:
            out.write(bytearray(str(batch_id).encode()))
        finally:
            out.close()

    def latest_before(self, spark: SparkSession, batch_id: int) -> tuple[int, str] | None:
        """(batch, folder) of the newest state written by a batch before ``batch_id``."""
        held = [(self._stamp(spark, slot), slot) for slot in (0, 1)]
        held = [(b, slot) for b, slot in held if b is not None and b < batch_id]
        if not held:
            return None
        b, slot = max(held)
        return b, f"{self.root}/slot-{slot}"

    def latest(self, spark: SparkSession) -> str | None:
        found = self.latest_before(spark, 1 << 62)
        return None if found is None else found[1]

    def write(self, spark: SparkSession, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the state after ``batch_id`` into the slot not read by it."""
        found = self.latest_before(spark, batch_id)
        slot = 0 if found is None or found[1].endswith("slot-1") else 1
        self._write_stamp(spark, slot, -1)
        df.write.mode("overwrite").parquet(f"{self.root}/slot-{slot}")
        self._write_stamp(spark, slot, batch_id)
