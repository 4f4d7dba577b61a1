"""Groups spelling variants: words that one inserted, deleted or replaced character tells apart.

Near words are found with a permuterm index.  Each word gets an end mark and is rotated in every way.
Words that differ in one character have rotations that agree in all but their last character, and
a word that lacks a character has a rotation that is the longer word's one without its last
character.  So near words stand side by side among the sorted rotations, in groups that begin alike.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.session import work_dir

MIN_LENGTH = 5
MIN_COUNT = 3
# A word is a variant of a near one that occurs this many times as often.
FORM_RATIO = 2
_NO_LETTERS = "[^a-zÀ-ÿ]+"
_END = "\0"


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters in each ``text``, A to Z in lower case.

    A null or empty text has no words.  Other columns are ignored.
    """
    lowered = F.translate(F.col("text"), ascii_uppercase, ascii_lowercase)
    runs = docs.select("doc_id", F.explode(F.split(lowered, _NO_LETTERS)).alias("word"))
    return runs.where(F.col("word") != "")


def frequent_words(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct values of ``word`` that are long and frequent enough, with how often each occurs in ``n``."""
    counted = occurrences.where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, whole and without its last character: ``prefix`` and ``entry``.

    An entry is the negated count, the word and what the prefix leaves out: nothing ("whole"), a
    character ("first"), or one that repeats the character before it ("repeat").
    """
    marked = F.concat("word", F.lit(_END))
    turned = words.select("word", "n", marked.alias("marked"), F.explode(F.sequence(
        F.lit(1), F.char_length("word") + 1)).alias("at"))
    last = F.substring("marked", F.col("at"), F.lit(1))
    # The rotation that ends with the character at ``at``.
    head = F.concat(F.substring("marked", F.col("at") + 1, F.char_length("marked")),
                    F.substring("marked", F.lit(1), F.col("at") - 1))
    repeats = (F.col("at") > 1) & (last == F.substring("marked", F.col("at") - 1, F.lit(1)))

    def entry(left_out):
        return F.struct((-F.col("n")).alias("rank"), F.col("word").alias("word"), left_out.alias("left_out"))

    both = F.array(
        F.struct(F.concat(head, last).alias("prefix"), entry(F.lit("whole")).alias("entry")),
        F.struct(F.when(last != _END, head).alias("prefix"),
                 entry(F.when(repeats, "repeat").otherwise("first")).alias("entry")))
    return turned.select(F.inline(both)).where(F.col("prefix").isNotNull())


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words their number ``n_near`` and the most frequent one in ``best``.

    ``words`` has distinct ``word`` and ``n``.  Words of a group differ in the one character that the
    prefix leaves out, so a group is never larger than the alphabet.  A character can be taken from
    a run of equal ones in several places; only the first counts.
    """
    groups = _rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list("entry")).alias("group"))
    groups = groups.where(F.size("group") > 1)

    def near(a, b):
        one_whole = (a["left_out"] == "whole") | (b["left_out"] == "whole")
        repeat = (a["left_out"] == "repeat") | (b["left_out"] == "repeat")
        return (a["word"] != b["word"]) & ~(one_whole & repeat)

    found = groups.select(F.explode(F.transform("group", lambda a: F.struct(
        a["word"].alias("word"), F.filter("group", lambda b: near(a, b)).alias("near")))).alias("member"))
    found = found.select("member.word", F.size("member.near").alias("near"), F.get("member.near", F.lit(0)).alias("best"))
    return found.where(F.col("near") > 0).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct("best.rank", "best.word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each word of ``forms`` (``word``, ``form``).

    Each pass doubles the steps taken.  A form is at least twice as frequent as its word, so chains
    are as short as the logarithm of the largest count.
    """
    spark = forms.sparkSession
    path = work_dir(spark, "spelling_roots", fresh=True)
    reached, passes, open_chains = forms.select("word", F.col("form").alias("root")), 0, True
    while open_chains:
        reached.write.parquet(f"{path}/pass-{passes}")
        reached = spark.read.parquet(f"{path}/pass-{passes}")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        open_chains = not reached.join(onward, "root", "left_semi").isEmpty()
        if open_chains:
            reached = reached.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
        passes += 1
    return reached


def spelling_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The frequent words of ``occurrences`` (one row for each ``word``), each with the word it is a variant of.

    ``n`` is how often a word occurs and ``n_near`` how many frequent words are near it.  ``form`` is
    the most frequent near word (of equally frequent ones the first in code-point order), with
    ``form_n`` occurrences, if it is at least twice as frequent; otherwise null.  ``root`` follows the
    forms to the last one, and is the word itself if it has none.  Null words are ignored, other
    columns too; an empty table gives no rows.
    """
    spark = occurrences.sparkSession
    path = work_dir(spark, "spelling", fresh=True)
    frequent_words(occurrences, min_length, min_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    usual = (-F.col("best.rank") >= FORM_RATIO * F.col("n"))
    words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
