"""Words grouped with their spelling variants: every other word that is one edit away.

Two words that are one inserted, deleted or replaced letter apart have almost the
same letters.  As binary vectors with an entry for each occurrence of a letter,
they differ in two entries at most.  The letters of the alphabet are partitioned,
and for every way to leave out two parts, a signature is made of the letters in
the others (the partition-and-enumerate scheme).  Two such words agree outside of
two parts, so they always share a signature.  An equi-join on signatures finds
all candidates, and the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import maybe_broadcast
from marquee.llm.shingles import mixed
from marquee.session import shared_root

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
PARTS = 9
_LEFT_OUT = np.array(list(combinations(range(PARTS), 2)))


def signatures(words: list[str]) -> np.ndarray:
    """The signatures of each word (row), one for every pair of parts left out."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    # Sums of hashes don't depend on the order of letters.
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (word, (letters % np.uint64(PARTS)).astype(np.int64)), mixed(letters))
    left = parts.sum(axis=1, keepdims=True) - parts[:, _LEFT_OUT[:, 0]] - parts[:, _LEFT_OUT[:, 1]]
    return mixed(left * np.uint64(len(_LEFT_OUT)) + np.arange(len(_LEFT_OUT), dtype=np.uint64))


def _signatures(word: Column) -> Column:
    @F.arrow_udf("array<long>")
    def found(words: pa.Array) -> pa.Array:
        values = signatures(words.to_pylist()).astype(np.int64)
        places = pa.array(np.arange(len(words) + 1) * values.shape[1], pa.int32())
        return pa.ListArray.from_arrays(places, pa.array(values.reshape(-1)))

    return found(word)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, as ``a`` and ``b`` with ``a < b``, and their ``n_a`` and ``n_b``."""
    rows = words.select(F.explode(_signatures(F.col("word"))).alias("signature"), "word", "n", F.length("word").alias("size"))
    shared = rows.groupBy("signature").agg(F.count(F.lit(1)).alias("_held")).where("_held > 1").select("signature")
    rows = rows.join(shared, "signature", "left_semi")
    one, other = (rows.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("word", "n", "size")]) for side in "ab")
    near = (F.col("word_a") < F.col("word_b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= 1)
    near &= F.levenshtein("word_a", "word_b", 1) == 1
    pairs = one.join(other, (one["signature"] == other["signature"]) & near)
    return pairs.select(F.col("word_a").alias("a"), F.col("word_b").alias("b"), "n_a", "n_b").distinct()


def frequent_words(words: DataFrame, *, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The different words of a table with a row per occurrence: ``word`` and ``n``, their number.

    Words of fewer than ``min_length`` code points or ``min_count`` occurrences are left out, and so are nulls.
    """
    long = words.where(F.length(word) >= min_length)
    return long.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def grouped_variants(words: DataFrame, *, ratio: int = RATIO) -> DataFrame:
    """Each word with the form that it is a variant of.

    ``words`` has one row per word: ``word`` and ``n``, its number of occurrences;
    other columns are not used.  Returned are ``word``, ``n``, ``n_near``, the
    number of words one edit away, ``form``, the most frequent of them (of equally
    frequent ones the first in code-point order) if it occurs at least ``ratio``
    times as often, with ``form_n``, else null, and ``root``, where forms of forms
    lead in the end.  Nulls are left out.
    """
    shared_root(words.sparkSession)
    words = words.select("word", "n").where("word is not null").checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("m"))
    both = both.union(pairs.select("b", "a", "n_a"))
    # The least of the negated counts comes first, and of equal counts the first word.
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("m"), "other")).alias("best"))
    found = words.join(best.select("word", "n_near", "best.other", (-F.col("best.col1")).alias("m")), "word", "left")
    is_form = F.col("m") >= ratio * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("other")).alias("form"),
        F.when(is_form, F.col("m")).alias("form_n"),
    ).checkpoint()
    # Every round doubles the steps taken; counts grow by the ratio with each step, so there are few.
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = maybe_broadcast(roots, roots.count()).select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if moved.where("next is not null").isEmpty():
            break
        roots = moved.drop("next")
    return found.join(maybe_broadcast(roots, roots.count()), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
