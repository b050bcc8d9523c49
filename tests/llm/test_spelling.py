"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import numpy as np

from marquee.llm import spelling

SCHEMA = "word string, n long, signature string, size int"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def grouped(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if distance(a, b) == 1] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_match_brute_force(spark):
    """Words over few letters, so that many are near; counts with ties; letters outside ASCII and the BMP."""
    rng = np.random.default_rng(1)
    counts = {"".join(rng.choice(list("abé𝒳"), rng.integers(4, 7))): int(5 ** rng.integers(0, 5)) for _ in range(250)}
    counts |= {"": 3, "a": 1, "chain": 625, "chains": 125, "chainss": 25, "chainsss": 5, "chainssss": 1}
    rows = [(word, n, "x", 1) for word, n in counts.items()] + [(None, 7, "x", 1)]
    found = spelling.grouped_variants(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {tuple(row) for row in found.collect()} == grouped(counts)


def test_only_frequent_words_count(spark):
    words = ["letter"] * 5 + ["lettér"] * 4 + ["short"] * 9 + [None] * 6
    found = spelling.frequent_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert found.collect() == [("letter", 5)]
    assert spelling.grouped_variants(found.where("n > 5")).isEmpty()
