"""Distances between people, against a plain breadth-first search."""

from __future__ import annotations

import numpy as np

from marquee.operators.costars import costar_distances


def searched(cast: list[tuple[str, str]], start: str) -> set[tuple]:
    people = {person for person, _ in cast}
    links = [(a, b, title) for a, title in cast for b, other in cast if title == other and a != b]
    distance, ahead = {start: 0} if start in people else {}, [start]
    while ahead:
        ahead = sorted({b for a, b, _ in links if a in ahead and b not in distance})
        distance |= {b: max(distance.values()) + 1 for b in ahead} if ahead else {}
    rows = set()
    for person in people:
        nearer = [(a, t) for a, b, t in links if b == person and distance.get(a, -9) == distance.get(person, -7) - 1]
        rows.add((person, distance.get(person), *(min(nearer) if nearer else (None, None))))
    return rows


def test_distances_match_a_plain_search(spark):
    rng = np.random.default_rng(4)
    for n_titles, start in ((14, "p3"), (30, "p3"), (22, "nobody")):
        cast = [(f"p{rng.integers(0, 25)}", f"t{rng.integers(0, n_titles)}") for _ in range(40)]
        cast += [cast[0], ("p3", "t0")]
        rows = spark.createDataFrame([(*row, "x") for row in cast], "person_id string, title_id string, via string")
        assert {tuple(row) for row in costar_distances(rows, start).collect()} == searched(cast, start)


def test_an_empty_cast_has_no_distances(spark):
    assert costar_distances(spark.createDataFrame([], "person_id string, title_id string"), "p").collect() == []
