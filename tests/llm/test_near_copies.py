"""Fingerprints estimate the similarity of texts, and near copies match a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import fingerprints
from tests.llm.test_corpus_operators import linked, prose, table


def test_likeness_estimates_the_similarity(spark):
    words = prose(1, 2000)
    texts = [" ".join(words[k : k + 1000]) for k in range(0, 1001, 100)]
    rows = table(spark, dict(enumerate([*texts, None, "", " \n", "one two", "ONE  two"])))
    found = dict(rows.select("doc_id", fingerprints.fingerprint(F.col("text"))).collect())
    for k in range(11):
        shared = max(0, 1000 - 100 * k - 4)
        assert abs(fingerprints.compared(found[0], found[k]) - shared / (2 * 996 - shared)) < 0.15
    assert found[11] == found[12] == found[13] == "" and found[14] == found[15] != ""
    assert fingerprints.compared("", found[0]) == 0 and fingerprints.compared("", "") == 1
    assert fingerprints.compared(None, "") is None


def edited(words: list[str], rng: np.random.Generator) -> str:
    words = list(words)
    for place in rng.integers(0, len(words), rng.integers(0, 8)):
        words[place] = f"x{rng.integers(0, 10**9)}"
    return " ".join(words)


def test_near_copies_match_brute_force(spark):
    """Groups of copies in many degrees of likeness, repeated rows and odd texts; all made up."""
    rng = np.random.default_rng(5)
    texts = [edited(base, rng) for base in (prose(2, 150), prose(3, 90), prose(4, 60)) for _ in range(12)]
    rows = [*enumerate([*texts, "", None, "a b", "A b", " ".join(prose(7, 80))]), (3, texts[3]), (None, texts[0])]
    found = {row["doc_id"]: row["component"] for row in fingerprints.near_copies(table(spark, rows)).collect()}
    expected = {key: part for key, _, part in linked([row for row in rows if row[0] is not None])}
    groups = list(expected.values())
    assert found == {key: part for key, part in expected.items() if len({k for k in expected if expected[k] == part}) > 1}
    assert len(set(groups)) > 3


def test_very_long_copies(spark):
    long = " ".join(prose(6, 120_000))
    assert sorted(fingerprints.near_copies(table(spark, {4: long, 9: long + " end", 5: "end"})).collect()) == [(4, 4), (9, 4)]


def test_tables_without_copies(spark):
    assert fingerprints.near_copies(table(spark, {})).isEmpty()
    assert fingerprints.near_copies(table(spark, {1: "a b", 2: "c d", 3: None})).isEmpty()


def test_near_copies_that_meet_only_in_crowded_bands_are_found(spark):
    # Made-up texts: all share 840 shingles, just too few to be near copies, and those of a pair 880.
    def words(name, n):
        return [f"{name}x{k}" for k in range(n)]

    texts = [
        (2 * pair + half, " ".join(words("all", 844) + words(f"pair{pair}", 40) + words(f"own{pair}y{half}", 116)))
        for pair in range(60)
        for half in range(2)
    ]
    found = fingerprints.near_copies(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(key, key - key % 2) for key in range(120)]


def test_likeness_of_columns_and_of_values_agree(spark):
    texts = ["a b c d e f g h", "a b c d e f g i", "x y z", "", None]
    rows = table(spark, dict(enumerate(texts))).select(fingerprints.fingerprint(F.col("text")).alias("one")).collect()
    values = [row["one"] for row in rows] + [None]
    pairs = spark.createDataFrame([(a, b) for a in values for b in values], "one string, other string")
    for row in pairs.select("*", fingerprints.likeness(F.col("one"), F.col("other")).alias("found")).collect():
        assert row["found"] == fingerprints.compared(row["one"], row["other"])
