"""keyedflow: keyed word, event and timer analytics on Spark DataFrames.

The library turns raw text lines, event logs, keyed time marks, word
increments and queue records into counts, windows, joins, changelogs and
per-key running state.  Every operator is a function from DataFrame to
DataFrame built from Spark SQL expressions, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.  Stream forms use
Structured Streaming with checkpointed state.
"""

from keyedflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
__version__ = "0.1.0"
