"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from ``DataFrame`` to
``DataFrame`` and the ready-made job that applies it to a folder of tables.
"""
