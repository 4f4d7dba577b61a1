"""Corpus operators against brute force on small, partly odd rows, all made up for these tests."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import (
    context_mixing, decontamination, line_rules, near_duplicates, packing, quality, repeated_passages,
    token_index, toxicity, web_archive)
from keyedflow.llm.tokenize import WordTokenizer, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 97}x{i % 13}" for i in range(400))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [None, "", "  \n", "one", LONG, LONG, LONG + " tail", "Start here. " + PASSAGE + " end", PASSAGE,
         "a b c\na b c\nA b c", "é　x\ty  z\n\nq", "## $$ word% | <x>", "different " + LONG[900:]]
SCHEMA = "doc_id bigint, text string, source string, lang string, score int, component string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "host", None, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, LONG, None, None, None, None), rows[4]], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def rows(frame):
    return sorted((r.asDict() for r in frame.collect()), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))


def test_tokenizer_equals_the_library():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = WordTokenizer(tokenizer_file(name), max_known=20)
        for _ in range(2):
            for text, ids in zip(TEXTS, own.encode(TEXTS), strict=True):
                assert ids.tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_tokenizer_learns_many_words_in_bounded_parts():
    """What the library returns for a word takes much memory; the words are made up."""
    own = WordTokenizer(tokenizer_file("byte_bpe_50k.json"))
    direct, sizes = own._direct, []
    own._direct = lambda texts: sizes.append(len(texts)) or direct(texts)
    text = " ".join(f"w{n}, x{n}" for n in range(15_000))
    assert own.encode([text])[0].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) >= 30_000 and max(sizes) <= 10_000


def test_packing_places_every_piece_without_gaps(docs):
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokens=64,
                                    group_pieces=4).toPandas()
    assert len(packed[packed.piece == 0]) == docs.count()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64
    assert packing.bins_needed(np.array([6, 6, 6]), 10) == 3


def test_wavelet_matrix_queries_and_round_trip(spark, docs):
    values = np.random.default_rng(1).integers(0, 40, 1500).astype(np.uint16)
    matrix = token_index.WaveletMatrix.from_bytes(token_index.WaveletMatrix.build(values, 6).to_bytes())
    assert matrix.values().tolist() == values.tolist()
    assert [matrix[i] for i in range(0, 1500, 7)] == values[::7].tolist()
    assert list(matrix.find(9)) == np.flatnonzero(values == 9).tolist()
    assert matrix.count(9, 700) == (values[:700] == 9).sum()
    path = repeated_passages.work_dir(spark, "test_index", fresh=True)
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_index.write_index(named, path, tokenizer_file("word_bpe_49k.json"), shard_tokens=300)
    own, start = WordTokenizer(tokenizer_file("word_bpe_49k.json")), 0
    for row, ids in zip(rows(token_index.read_documents(spark, path)), own.encode(TEXTS), strict=True):
        ids = np.append(ids, 2).astype("<u4")
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_near_duplicates_equal_exact_components(docs):
    found = rows(near_duplicates.group_near_duplicates(docs))
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups[4] == groups[5] == groups[6] == 4 and groups[None] is None
    assert groups[8] == 7
    assert all(groups[i] == i for i in range(13) if i not in (5, 6, 8))
    assert [r["n_shingles"] for r in found[:4]] == [0, 0, 0, 1]


def test_common_passage_hides_no_near_duplicate(spark):
    """Made-up texts with one passage in common, some in pairs that miss the crowd's first document."""
    rng = np.random.default_rng(4)
    texts = {}
    for i in range(60):
        own = " ".join(f"t{x}" for x in rng.integers(0, 10_000, 30))
        texts[2 * i] = f"{PASSAGE} {own}"
        texts[2 * i + 1] = f"{PASSAGE} {own} more" if i % 3 else f"{PASSAGE} {own[::-1]}"
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, w in ((i, words(t)) for i, t in texts.items())}
    links = {(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert links == {(i, i + 1) for i in range(0, 120, 2) if i // 2 % 3}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    alone = frame.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("own"))
    path = repeated_passages.work_dir(spark, "test_partners", fresh=True)
    partners = {tuple(r) for r in near_duplicates.rare_partners(frame, alone, path, 75).collect()}
    assert links <= partners and len(partners) < 2 * len(links)
    found = rows(near_duplicates.group_near_duplicates(frame))
    partner = {b: a for a, b in links}
    assert all(r["component_id"] == partner.get(r["doc_id"], r["doc_id"]) for r in found)


def test_long_common_passage_makes_no_pair_for_each_two_documents(spark):
    """Made-up texts that share two thirds of their shingles, some of different lengths in real pairs."""
    rng = np.random.default_rng(6)
    passage = " ".join(f"p{x}" for x in range(84))
    texts = {i: f"{passage} " + " ".join(f"t{x}" for x in rng.integers(0, 10**6, 18)) for i in range(80)}
    for i in range(0, 80, 8):
        texts[100 + i] = texts[i] + " more" * (i // 4)
        texts[200 + i] = " ".join(texts[i].split()[i // 4:])
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, w in ((i, words(t)) for i, t in texts.items())}
    links = {(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len({len(sets[i]) for pair in links for i in pair}) > 5
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    alone = frame.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("own"))
    path = repeated_passages.work_dir(spark, "test_partners", fresh=True)
    partners = {tuple(r) for r in near_duplicates.rare_partners(frame, alone, path, 75).collect()}
    assert links <= partners and len(partners) < 3 * len(texts)


def test_repeats_equal_brute_force(docs):
    kept = rows(repeated_passages.remove_repeats(docs.dropDuplicates(["doc_id"]), "lang", with_text=False))
    seen = {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        gone = set()
        for at in range(len(own) - 12):
            if seen.setdefault(tuple(own[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        left = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (kept[i]["n_words"], kept[i]["n_removed"]) == (len(own), len(gone))
        assert kept[i]["kept_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_line_rules_measure_and_reject(docs):
    found = rows(line_rules.judge_documents(docs))
    for i, text in enumerate(TEXTS):
        own = words(text)
        grams = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        row = next(r for r in found if r["doc_id"] == i)
        assert (row["n_words"], row["n_repeat_words"]) == (len(own), len(covered))
        assert row["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
    menu = docs.sparkSession.range(30).select(
        F.col("id").alias("doc_id"), F.lit(PASSAGE).alias("text"), F.lit("h").alias("source"))
    assert [r["kept"] for r in rows(line_rules.judge_documents(menu, max_documents=10))] == [True] + [False] * 29


def test_menu_of_a_small_host_is_removed(spark):
    menu = "Home | News | Contact | " + " ".join(f"section{i}" for i in range(60))
    small = [(i, f"{menu}\n" + " ".join(f"p{i}w{k}" for k in range(20)), "small") for i in range(6)]
    quoted = [(i, (f"{menu}\n" if i < 15 else "") + " ".join(f"p{i}w{k}" for k in range(60)), "large")
              for i in range(10, 80)]
    found = rows(line_rules.judge_documents(spark.createDataFrame(
        [*small, *quoted], "doc_id long, text string, source string")))
    lost = {r["doc_id"]: r["removed_chars"] for r in found if r["removed_chars"]}
    assert lost == {i: len(menu) for i in range(1, 6)}
    assert [r["doc_id"] for r in found if not r["kept"]] == [1, 2, 3, 4, 5]


def test_edited_passages_are_found(spark, docs):
    edited = PASSAGE.replace("shared30", "shard30").upper()
    more = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(99, "x " + edited)], "a long, b string"))
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "tiny")], "item_id bigint, text string")
    leaks = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(more, benchmark).collect()}
    assert leaks == {(7, 1, 0), (8, 1, 0), (99, 1, 1)}
    assert decontamination.remove_leaking(docs, benchmark).count() == docs.count() - 2


def test_shortened_passages_at_the_edges_of_a_text_are_found(spark):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    shorter = PASSAGE.replace("shared30", "shaed30")
    texts = [shorter, shorter + " and more", "more and " + shorter, PASSAGE[1:], PASSAGE[:-1] + " and more", PASSAGE[3:-2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.edits, r.start_byte, r.end_byte) for r in decontamination.find_leaks(docs, benchmark).collect()}
    n = len(shorter)
    assert {i: found.get(i) for i in range(4)} == {0: (1, 0, n), 1: (1, 0, n), 2: (1, 9, n + 9), 3: (1, 0, n)}
    assert (found[4][:2], found[5]) == ((1, 0), (5, 0, len(PASSAGE) - 5))
    assert decontamination.remove_leaking(docs, benchmark).count() == 0


def test_archive_gives_records_back(spark):
    pages = [(1, "u", "x" * 1200), (2, "u", "x" * 1200), (3, None, None), (4, "v", "é"), (5, "v", "é")]
    path = repeated_passages.work_dir(spark, "test_archive", fresh=True)
    web_archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in web_archive.record_summary(spark, path).collect()}
    assert kinds == {1: ("revisit", 2), **{i: ("response", None) for i in range(2, 6)}}
    for r in web_archive.read_records(spark, path).collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\r\nContent-Length: (\d+)$", head)[1]) == len(block) - 4


def test_archive_summary_is_read_from_the_records(spark, monkeypatch):
    html = {1: "é\r\n\r\n" * 300, 2: "é\r\n\r\n" * 300, 3: None, 4: "\r\n\r\n"}
    path = repeated_passages.work_dir(spark, "test_summary", fresh=True)
    pages = [*html.items(), (2, html[2]), (None, html[2])]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id bigint, html string")
                              .withColumn("url", F.lit("u")), path)
    rebuilt, read_records = [], web_archive.read_records
    monkeypatch.setattr(web_archive, "read_records", lambda *a: rebuilt.append(a) or read_records(*a))
    found = web_archive.record_summary(spark, path).collect()
    assert len(found) == len(pages) and rebuilt
    for r in found:
        payload = (html[r.page_id or 2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))


def test_mixer_counts_equal_brute_force(docs):
    found = rows(context_mixing.score_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])))
    known = [w for i, t in enumerate(TEXTS) if context_mixing.is_training(i) for w in [*words((t or "").lower()), None]]
    for i, text in enumerate(TEXTS):
        own = [*words((text or "").lower()), None]
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(w in known for w in own))
        assert found[i]["train_tokens"] == len(known) and found[i]["score"] < 0


@pytest.mark.parametrize("job, label, least", [
    (toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.9)])
def test_classifiers_are_right_on_held_out_rows(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = job(spark, folder).where("held_out").join(labels, "doc_id").select(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_length_alone_makes_no_text_toxic(spark):
    # Made-up texts; "grobian" stands in for an insult.
    def text(i, n):
        return " ".join(f"word{(i * 31 + k) % 89} goes with word{(i + k * k) % 97}." for k in range(n))

    sample = pa.table({"text": [text(i, 20) + " You grobian." * (i % 8 == 0) for i in range(400)],
                       "label": [float(i % 8 == 0) for i in range(400)]})
    long = text(1, 150_000)
    assert len(long) > 3_000_000
    texts = spark.createDataFrame([(0, long), (1, long + " You grobian."), (2, "")], "doc_id long, text string")
    clean, toxic, empty = rows(toxicity.score_toxicity(texts, toxicity.fit(sample)))
    assert clean["score"] < 0.1 and not clean["offending"]
    assert toxic["score"] > 0.5 and toxic["offending"] == ["You grobian."]
    assert empty["score"] == 0


def test_neutral_sentences_never_change_a_toxicity_score(spark):
    # Made-up texts; "grobian" stands in for an insult and "oaf" for a fainter one.
    sample = pa.table({
        "text": ["You grobian." if i % 16 == 0 else "An oaf." if i % 16 == 8 or i % 24 == 1 else f"Word{i % 7} here."
                 for i in range(800)],
        "label": [float(i % 8 == 0) for i in range(800)]})
    texts = [(n, "An oaf. " + "Nothing here. " * n + "That oaf.") for n in (0, 47, 48, 49, 50, 1000)]
    scored = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), toxicity.fit(sample))
    first, *others = [r["score"] for r in rows(scored)]
    assert first > 0.3 and others == pytest.approx([first] * 5)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert line_rules.judge_documents(none).count() == 0
    assert context_mixing.score_documents(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
