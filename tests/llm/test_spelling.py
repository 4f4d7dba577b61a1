"""Spelling variants against a comparison of all pairs of made-up words."""

import random

from keyedflow.llm.spelling import spelling_variants, word_runs


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 7))) for _ in range(300)} | {"aaaaa", "aaaaaa"}
    counts = {w: rng.choice([3, 4, 6, 9, 30, 100]) for w in words}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)]
    rows += [(None, "x"), ("abcd", "x"), ("rarely", "x")]  # null, too short, too rare
    got = spelling_variants(spark.createDataFrame(rows, "word string, root string"))
    assert {tuple(r) for r in got.collect()} == all_pairs(counts)


def test_runs_of_letters(spark):
    schema = "doc_id int, text string, word int"
    rows = [(1, "Don't STOP, ÉTÉ_x été", 5), (2, None, 5), (3, " 12 ", 5), (None, "one", 5)]
    got = sorted(map(tuple, word_runs(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(1, w) for w in ("don", "t", "stop", "ÉtÉ", "x", "été")] + [(None, "one")], key=str)
    assert spelling_variants(word_runs(spark.createDataFrame([], schema))).count() == 0
