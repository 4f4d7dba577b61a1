"""Ready-made jobs: each reads its tables from a folder and returns the result DataFrame.

Each job is a function ``(spark, folder) -> DataFrame``.  Jobs that write
tables, text files or checkpoints put them under ``keyedflow.work_dir``.
Reference SQL (DuckDB dialect, over views named after the tables) sits
beside the jobs it describes, for tests that compare the two.
"""
