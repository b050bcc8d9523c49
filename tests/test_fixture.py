"""Golden answers on a small catalogue built here, with its awkward rows:
a title opening with a quote, unrated and unknown titles, a credit for a
person with no bio, a person credited twice in one title, ties in ratings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import cast as C
from marquee.operators import ratings as R
from marquee.operators import titles as T
from marquee.plans import profiles
from marquee.streaming import votes as live

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def catalogue(spark):
    # A made-up catalogue and vote stream for the test.
    titles = spark.createDataFrame(
        [
            ("tt1", "movie", "Alpha", "Alpha", 0, 1999, None, 100, "Drama,Comedy"),
            ("tt2", "movie", "Beta", "Beta", 0, 2001, None, 90, "Drama"),
            ("tt3", "tvSeries", "Alpha", "Alfa", 0, 2010, 2012, None, None),
            ("tt4", "short", '"Gamma', '"Gamma', 0, 2015, None, 12, "Comedy"),
            ("tt5", "movie", "Delta", "Delta", 1, None, None, 80, "Action"),
        ],
        "title_id STRING, title_type STRING, primary_title STRING, original_title STRING, is_adult INT, "
        "start_year INT, end_year INT, runtime_minutes INT, genres STRING",
    )
    people = spark.createDataFrame(
        [("nm1", "Ana", 1970, None), ("nm2", "Rui", 1940, 2005), ("nm3", "Ana", 1990, None), ("nm4", "Eva", None, None)],
        "person_id STRING, name STRING, birth_year INT, death_year INT",
    )
    credits = spark.createDataFrame(
        [
            ("tt1", 1, "nm1", "actress"), ("tt1", 2, "nm2", "actor"), ("tt1", 3, "nm4", "director"),
            ("tt2", 1, "nm1", "actress"), ("tt2", 2, "nm1", "self"), ("tt3", 1, "nm1", "actress"),
            ("tt4", 1, "nm1", "actress"), ("tt4", 2, "nm2", "archive_self"), ("tt5", 1, "nm3", "self"),
            ("tt5", 2, "nm8", "actor"), ("tt8", 1, "nm1", "actress"), ("tt9", 1, "nm1", "actress"),
        ],
        "title_id STRING, ordering INT, person_id STRING, category STRING",
    )
    ratings = spark.createDataFrame(
        [("tt1", Decimal("10.0"), 10), ("tt2", Decimal("9.1"), 3), ("tt3", Decimal("9.0"), 3),
         ("tt4", Decimal("9.1"), 5), ("tt9", Decimal("7.0"), 1)],
        "title_id STRING, rating DECIMAL(3,1), num_votes BIGINT",
    )
    vote_rows = [("tt1", 8, 0), ("tt1", 9, 1), ("tt1", 10, 2), ("tt2", 5, 3), ("tt5", 7, 4), ("tt8", 10, 4),
                 ("tt2", 6, 6), ("tt2", 7, 7), ("tt3", 10, 8), ("tt1", 4, 12), ("tt1", 6, 13), ("tt2", 9, 14),
                 ("tt2", 10, 15)]
    votes = spark.createDataFrame(
        [(i, t, float(s), START + dt.timedelta(minutes=m), START + dt.timedelta(minutes=m))
         for i, (t, s, m) in enumerate(vote_rows)],
        "vote_id BIGINT, title_id STRING, score DOUBLE, ts TIMESTAMP, received_at TIMESTAMP",
    )
    return {"titles": titles, "people": people, "credits": credits, "ratings": ratings, "votes": votes}


def test_genre_counts(catalogue):
    got = {r.genre: r.n for r in T.genre_counts(catalogue["titles"]).collect()}
    assert got == {"Action": 1, "Comedy": 2, "Drama": 2}


def test_exact_and_substring_cast(catalogue):
    assert C.cast_credits(catalogue["credits"]).count() == 10
    assert C.cast_credits(catalogue["credits"], contains=True).count() == 11


def test_rating_joins(catalogue):
    t, r = catalogue["titles"], catalogue["ratings"]
    assert T.title_rating(t, r).count() == 4
    left = {x.title_id: x.rating for x in T.title_rating_left(t, r).collect()}
    assert len(left) == 5 and left["tt5"] == Decimal("0.0")
    full = {x.title_id: (x.title, x.rating) for x in T.title_info(t, r).collect()}
    assert len(full) == 6 and full["tt9"] == ("", Decimal("7.0"))


def test_credit_info_and_filmography(catalogue):
    c = catalogue
    cast = C.cast_credits(c["credits"])
    assert C.credit_info(cast, c["titles"], c["ratings"]).count() == 9
    assert C.filmography(cast, c["people"], c["titles"], c["ratings"]).count() == 7


def test_best_rated_sorts_numerically_and_breaks_ties_by_id(catalogue):
    rows = T.best_rated_titles(catalogue["titles"], catalogue["ratings"]).orderBy("rank").collect()
    assert [(r.rank, r.title_id) for r in rows] == [(1, "tt1"), (2, "tt2"), (3, "tt4")]


def test_four_film_counts_for_one_person(catalogue):
    c = catalogue
    cast = C.cast_credits(c["credits"])
    film = C.filmography(cast, c["people"], c["titles"], c["ratings"])

    def of_nm1(df):
        return df.where(F.col("person_id") == "nm1").first().n

    assert of_nm1(C.credit_counts(cast)) == 7
    assert of_nm1(C.filmography_counts(film)) == 5
    assert of_nm1(C.distinct_title_id_counts(cast)) == 6
    assert of_nm1(C.distinct_title_name_counts(cast, c["people"], c["titles"])) == 3


def test_top_titles_drop_unrated_people(catalogue):
    c = catalogue
    info = C.credit_info(C.cast_credits(c["credits"]), c["titles"], c["ratings"])
    rows = C.top_titles(info, 3, require_rated=True).collect()
    got = sorted((r.person_id, r.rank, r.title_id) for r in rows)
    assert got == [("nm1", 1, "tt1"), ("nm1", 2, "tt2"), ("nm1", 3, "tt4"), ("nm2", 1, "tt1")]
    packed = {r.person_id: r.packed for r in C.packed_top_titles(info).collect()}
    assert packed == {"nm1": "tt1%tt2%tt4", "nm2": "tt1"}
    back = sorted(tuple(r) for r in C.unpack_top_titles(C.packed_top_titles(info)).collect())
    assert back == sorted((p, k, t) for p, k, t in got)


def test_no_self_pairs(catalogue):
    c = catalogue
    info = C.credit_info(C.cast_credits(c["credits"]), c["titles"], c["ratings"])
    pairs = sorted((r.person_id, r.costar_id, r.title_id) for r in C.costar_pairs(info).collect())
    assert pairs == [("nm1", "nm2", "tt1"), ("nm2", "nm1", "tt1"), ("nm3", "nm8", "tt5"), ("nm8", "nm3", "tt5")]


def test_profiles_cover_people_without_credits_and_credits_without_bio(catalogue):
    c = catalogue
    built = profiles.person_profiles(c["people"], c["credits"], c["titles"], c["ratings"])
    assert sorted(r.person_id for r in built.collect()) == ["nm1", "nm2", "nm3", "nm4", "nm8"]
    requested = c["people"].sparkSession.createDataFrame(
        [("nm1",), ("nm2",), ("nm1",), ("nm8",), ("nm9",)], "person_id STRING"
    )
    pages = profiles.person_pages(built, requested)
    rows = {(r.person_id, r.section, r.rank): r.value for r in pages.collect()}
    assert rows[("nm2", "status", 1)] == "2005"
    assert rows[("nm1", "status", 1)] == "Still alive!"
    assert rows[("nm1", "film", 1)] == "Alpha%10.0"
    assert rows[("nm1", "collaborator", 1)] == "nm2%Alpha"
    assert rows[("nm8", "name", 1)] is None
    assert {p for p, _, _ in rows} == {"nm1", "nm2", "nm8"}  # nm4 not requested, nm9 has no profile
    assert pages.where((F.col("person_id") == "nm1") & (F.col("section") == "name")).count() == 1


def test_refresh_rounds_half_up(catalogue):
    c = catalogue
    logged = live.enrich(c["votes"], c["titles"]).select("title_id", "score")
    got = {r.title_id: (r.rating, r.num_votes) for r in R.refresh_ratings(c["ratings"], logged).collect()}
    assert got == {"tt1": (9.1, 15), "tt2": (8.0, 8), "tt3": (9.3, 4), "tt4": (9.1, 5), "tt9": (7.0, 1)}


def test_histogram_score_is_null_without_votes(catalogue):
    got = {r.title_id: r.mean_score for r in R.histogram_score(catalogue["titles"], catalogue["votes"]).collect()}
    assert got == {"tt1": 7.4, "tt2": 7.4, "tt3": 10.0, "tt4": None, "tt5": 7.0, "tt8": 10.0}


def _first_window(df):
    return [r.title_id for r in df.where(F.col("window_start") == START).orderBy("rank").collect()]


def _by_start(df):
    out: dict[int, list[str]] = {}
    for r in df.collect():
        out.setdefault(int((r.window_start - START).total_seconds() // 60), []).append(r.title_id)
    return {k: sorted(v) for k, v in out.items()}
