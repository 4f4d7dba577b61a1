"""Session set-up and the shared work folder.

Jobs that write tables, text files or stream checkpoints keep them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
storage every executor can reach, so nothing here falls back to a local
temporary folder: a session without the setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every keyedflow session wants: UTC wall clock, adaptive execution
# with skew handling, and the RocksDB state store, which transformWithState
# needs and which keeps large keyed state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "keyedflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the keyedflow defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store, which keyed ``transformWithState`` processors need.

    The setting is read when a query first starts and kept in its
    checkpoint, so switching it here does not affect queries already running.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def use_few_listing_tasks(spark: SparkSession) -> None:
    """Let a session look up files in a few tasks for each core.

    A stream looks up the files of each micro-batch again, by default in one task for each file, which
    costs more than reading small files.  The setting is read in every micro-batch, so it stays.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; keyedflow writes its tables and stream "
            "checkpoints there, so it must name storage shared by all executors")
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint folder.

    With ``fresh=True`` a new unique leaf is added, so a run never reuses (or
    has to delete) the output of another run.
    """
    root = checkpoint_root(spark)
    path = "/".join([root.rstrip("/"), "keyedflow", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few helpers that use Python file I/O."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))




def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist), through Hadoop."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


__all__ = ["build_session", "checkpoint_root", "work_dir", "local_path", "exists", "list_dir",
           "use_few_listing_tasks", "use_rocksdb_state"]
