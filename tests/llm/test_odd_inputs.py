"""Clashing column names, empty tables and repetitive texts; all rows are made up for these tests."""

import time

import numpy as np
import pyarrow as pa
import pytest

from keyedflow.llm import context_mixing, decontamination, near_duplicates, repeated_passages
from keyedflow.llm.textarrays import text_bytes

TEXT = " ".join(f"word{i % 89}x{i % 31}" for i in range(300))
HELPERS = "node bigint, own bigint, n_words bigint, n_removed bigint, a int, b int, size int, shingle int"


@pytest.fixture(scope="module")
def clashing(spark):
    texts = [TEXT, TEXT, TEXT + " end", "another text", None]
    return spark.createDataFrame([(i, t, *range(8)) for i, t in enumerate(texts)], f"doc_id bigint, text string, {HELPERS}")


def test_helper_columns_do_not_clash(clashing):
    kept = near_duplicates.keep_one_of_each(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
    others = [c for c in clashing.columns if c not in ("doc_id", "text")]
    left = repeated_passages.remove_repeats(clashing, *others, with_counts=False).select(*clashing.columns)
    assert {r.doc_id: (r.text, r.n_words) for r in left.collect() if r.doc_id != 4} == {
        0: (TEXT, 2), 1: ("", 2), 2: ("end", 2), 3: ("another text", 2)}


def test_long_runs_are_searched_in_time():
    code = "def f(x):\n" + " " * 60 + "return x + 1  # adds one to it\n" + "-" * 80 + "\nprint(f(2), f(3), f(4))"
    index = decontamination.PassageIndex.build([7], [code])
    texts = [" " * 1_000_000, "-" * 1_000_000, "before it " + code.replace(" " * 60, "\t") + " after it"]
    began = time.monotonic()
    found = decontamination.leaks_in(*text_bytes(pa.array(texts)), index)
    assert time.monotonic() - began < 20
    assert [hit[:2] for hit in found] == [(2, 0)]
    _, _, start, end, edits = found[0]
    assert (texts[2][start:end], edits) == (code.replace(" " * 60, "\t"), 0)


def test_words_are_spelled_alike_in_blocks_of_any_size(monkeypatch):
    own = context_mixing.SliceWords(pa.array([1, 2]), pa.array([TEXT, "x " * 50 + "é longer"]))
    which = np.arange(0, len(own.words.starts), 2)
    whole = [np.concatenate(x, axis=-1) for x in zip(*[(p, r) for p, r, _ in context_mixing._letters(own.words, which)])]
    monkeypatch.setattr(context_mixing, "LETTERS_AT_ONCE", 40)
    blocks = list(context_mixing._letters(own.words, which))
    assert len(blocks) > 5
    for a, b in zip(whole, zip(*[(p, r) for p, r, _ in blocks]), strict=True):
        assert np.array_equal(a, np.concatenate(b, axis=-1))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert decontamination.remove_leaking(docs, benchmark).count() == 0
    assert context_mixing.score_documents(docs).count() == 0
