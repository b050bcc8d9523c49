"""Estimated ratings on made-up titles whose ratings follow from type, genre and cast."""

from __future__ import annotations

import random

from marquee.operators.estimates import estimated_ratings, trait_effects

TITLES = "title_id string, primary_title string, title_type string, start_year int, genres string"
CREDITS = "title_id string, person_id string, category string"


def test_estimates_beat_the_mean_of_the_type(spark):
    chance = random.Random(5)
    liked = {f"p{k}": chance.gauss(0, 0.8) for k in range(40)}
    titles, credits, true = [], [], {}
    for k in range(1500):
        kind, genre = chance.choice(["movie", "short"]), chance.choice(["Drama", "Horror", "Comedy"])
        people = chance.sample(sorted(liked), 2)
        titles.append((f"t{k}", f"Title {k}", kind, 1950 + k % 70, genre))
        credits += [(f"t{k}", person, "actor") for person in people]
        mean = {"movie": 6.0, "short": 5.0}[kind] + {"Drama": 0.8, "Horror": -0.8, "Comedy": 0.0}[genre]
        true[f"t{k}"] = (kind, min(10.0, max(1.0, mean + sum(liked[p] for p in people) + chance.gauss(0, 0.3))))
    held_out = {title for title in true if int(title[1:]) % 5 == 0}
    rated = [(title, rating) for title, (_, rating) in true.items() if title not in held_out]
    found = estimated_ratings(
        spark.createDataFrame(titles, TITLES),
        spark.createDataFrame(rated, "title_id string, rating double"),
        spark.createDataFrame(credits, CREDITS),
    )
    estimates = {row["title_id"]: row["estimate"] for row in found.collect()}
    assert set(estimates) == held_out
    means = {}
    for kind in ("movie", "short"):
        of_kind = [rating for title, rating in rated if true[title][0] == kind]
        means[kind] = sum(of_kind) / len(of_kind)
    error = sum((estimates[t] - true[t][1]) ** 2 for t in held_out)
    plain = sum((means[true[t][0]] - true[t][1]) ** 2 for t in held_out)
    assert error < 0.25 * plain


def test_gaps_and_repeats(spark):
    titles = [("a", "A", "movie", 2000, None), ("a", "A", "movie", 2000, None), ("b", None, None, None, None), (None, "C", "movie", 1, "Drama")]
    titles = spark.createDataFrame([*titles, ("d", "D", "movie", 2001, "Drama")], TITLES)
    credits = spark.createDataFrame([("b", None, "actor"), (None, "p", "self"), ("tconst", "nconst", "category")], CREDITS)
    ratings = spark.createDataFrame([("d", 7.0), ("d", 7.0), ("x", 1.0)], "title_id string, rating double")
    found = estimated_ratings(titles, ratings, credits).collect()
    assert sorted(tuple(row) for row in found) == [("a", "A", 7.0), ("b", None, 7.0)]
    assert {row["estimate"] for row in estimated_ratings(titles, ratings.limit(0), credits).collect()} == {None}


def test_traits_that_do_not_differ_have_no_effect(spark):
    rows = [(trait, residual) for trait in "abc" for residual in (-1.0, 1.0)]
    assert trait_effects(spark.createDataFrame(rows, "trait string, residual double")) is None
