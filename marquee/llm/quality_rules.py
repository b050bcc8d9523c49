"""Quality rules: word statistics of a document and how often its lines recur on its host.

Menus, cookie banners and licence notes repeat on thousands of pages of a host.
Every line is normalised (letters only, lower case) and hashed together with
its host, and the distinct documents that hold it are counted.  Lines found in
more than ``max_documents`` documents are removed, and a document that loses
too much of its text that way is rejected.  Lines leave the documents as
hashes, so texts are read once and never shuffled; a line shared by a third of
all documents is counted partially by every task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import columns
from marquee.session import shared_root

MAX_DOCUMENTS = 20
MIN_LEFT = 0.5
MIN_WORDS = 50
MAX_REPEATED = 0.5


# Start positions take the low bits of a packed window, its hash the others.
_AT_BITS = 26
_AT_MASK = (1 << _AT_BITS) - 1


def with_repeated_words(docs: DataFrame, words: str, name: str, width: int = 3) -> DataFrame:
    """Add the number of words inside windows of ``width`` words that occur twice or more.

    Every window becomes one long, hash above position, so that a plain sort
    makes equal windows neighbours.  Neighbours are compared word by word, and
    the lengths of the repeated ones are added up without counting an overlap
    twice.  The steps are separate columns, which keeps Spark from computing an
    array again for each of its elements.
    """

    def window(word: Column, i: Column) -> Column:
        rest = [F.get(words, i + k) for k in range(1, width)]
        return F.xxhash64(word, *rest).bitwiseAND(F.lit(~_AT_MASK)).bitwiseOR(i.cast("long"))

    def same_hash(packed: Column, i: Column) -> Column:
        return packed.bitwiseXOR(F.get("_packed", i)).between(0, _AT_MASK)

    def same_words(packed: Column, i: Column) -> Column:
        one = packed.bitwiseAND(F.lit(_AT_MASK)).cast("int")
        other = F.get("_near", i).bitwiseAND(F.lit(_AT_MASK)).cast("int")
        return F.slice(words, one + 1, F.lit(width)) == F.slice(words, other + 1, F.lit(width))

    def add(state: Column, at: Column) -> Column:
        new = F.least(F.lit(width).cast("long"), at - state["last"])
        return F.struct(at.alias("last"), (state["n"] + new).alias("n"))

    count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    start = F.struct(F.lit(-width).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    return (
        docs.withColumn("_packed", F.sort_array(F.slice(F.transform(words, window), F.lit(1), count)))
        .withColumn("_near", F.filter("_packed", lambda p, i: same_hash(p, i - 1) | same_hash(p, i + 1)))
        .withColumn("_near", F.filter("_near", lambda p, i: same_words(p, i - 1) | same_words(p, i + 1)))
        .withColumn("_near", F.sort_array(F.transform("_near", lambda p: p.bitwiseAND(F.lit(_AT_MASK)))))
        .withColumn(name, F.aggregate("_near", start, add)["n"])
        .drop("_packed", "_near")
    )


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(columns.WORD))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def host_lines(text: Column, host: Column) -> Column:
    """Per line of the text: a hash of host and normalised line, and the line's letters.

    Lines without a letter have a null hash.
    """
    normal = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\n]+", " ")

    def line(value: Column) -> Column:
        kept = F.trim(value)
        return F.struct(
            F.when(kept != "", F.xxhash64(host, kept)).alias("line"), F.length(kept).alias("letters")
        )

    return F.transform(F.split(normal, "\n"), line)


def judge_documents(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """Statistics, verdict and recurring lines of every document.

    Returns one row per input row: the key, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    50 words, or over half of them in repeated three-word windows),
    ``removed_lines`` (numbers, from 0, of the lines found in more than
    ``max_documents`` documents of the host), ``left_share`` (letters outside
    them) and ``kept``.

    A null text counts as empty and fails the base rules.  A null host is a
    host of its own.  Repeated rows are separate documents.  Columns of ``docs``
    other than the three named ones are not used.
    """
    shared_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = docs.select(
        F.col(key).alias("key"),
        columns.words(whole).alias("words"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(whole).alias("n_dup_lines"),
        host_lines(whole, F.col(host)).alias("lines"),
    )
    digest = (
        with_repeated_words(digest, "words", "n_repeat_words")
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .drop("words")
    )
    # Row numbers tell repeated rows apart; the checkpoint keeps them fixed.
    digest = digest.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    lines = digest.select("row", F.posexplode("lines").alias("at", "part")).select(
        "row", "at", "part.line", "part.letters"
    )
    recurring = (
        digest.select(F.explode(F.array_distinct("lines.line")).alias("line"))
        .where("line is not null")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_documents"))
        .where(F.col("n_documents") > max_documents)
        .select("line")
    )
    removed = (
        lines.join(recurring, "line")
        .groupBy("row")
        .agg(F.sum("letters").alias("removed_letters"), F.sort_array(F.collect_list("at")).alias("removed_lines"))
    )
    letters = F.aggregate("lines.letters", F.lit(0), lambda total, n: total + n)
    share = F.coalesce(1 - F.col("removed_letters") / F.nullif(F.col("all_letters"), F.lit(0)), F.lit(1.0))
    n_words, n_repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (n_repeated > MAX_REPEATED * n_words)
    return (
        digest.withColumn("all_letters", letters)
        .drop("lines")
        .join(removed, "row", "left")
        .withColumn("left_share", share)
        .select(
            F.col("key").alias(key),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (F.col("left_share") >= min_left)).alias("kept"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
            "left_share",
        )
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """The text without the lines of the given numbers."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed_lines, i))
    return F.array_join(kept, "\n")
