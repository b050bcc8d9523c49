"""Laws that hold for any input: checked on generated rows and on the tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.columns import key_score, key_title
from marquee.jobs import cast as cast_jobs
from marquee.jobs import streams as stream_jobs
from marquee.jobs import votes as vote_jobs
from marquee.operators import cast as C
from marquee.operators import ratings as R

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.sampled_from(["tt1", "tt2", "tt3", " tt1", "TT2"])
people_ids = st.sampled_from(["nm1", "nm2", "nm3", "nm4"])
categories = st.sampled_from(["actor", "actress", "self", "Actress", "actor ", "director"])
credit_rows = st.lists(st.tuples(ids, st.integers(1, 5), people_ids, categories), min_size=1, max_size=25)
half_scores = st.integers(-2, 22).map(lambda x: x / 2)


def _credits(spark, rows):
    return spark.createDataFrame(rows, "title_id STRING, ordering INT, person_id STRING, category STRING")


@SETTINGS
@given(rows=credit_rows)
def test_costar_pairs_are_symmetric_and_never_self(spark, rows):
    info = _credits(spark, rows).select("person_id", "title_id", F.lit("x").alias("title"), F.lit(0).alias("rating"))
    pairs = {(r.person_id, r.costar_id, r.title_id) for r in C.costar_pairs(C.cast_credits(info.withColumn(
        "category", F.lit("actor")))).collect()}
    assert all((b, a, t) in pairs for a, b, t in pairs)
    assert all(a != b for a, b, _ in pairs)


@SETTINGS
@given(rows=credit_rows)
def test_film_counts_are_ordered(spark, rows):
    credits = _credits(spark, rows)
    cast = C.cast_credits(credits)
    titles = spark.createDataFrame([("tt1", "A"), ("tt2", "A"), ("tt3", "B")], "title_id STRING, primary_title STRING")
    people = spark.createDataFrame([("nm1", "x"), ("nm2", "y"), ("nm3", "z")], "person_id STRING, name STRING")
    names = {r.person_id: r.n for r in C.distinct_title_name_counts(cast, people, titles).collect()}
    distinct = {r.person_id: r.n for r in C.distinct_title_id_counts(cast).collect()}
    total = {r.person_id: r.n for r in C.credit_counts(cast).collect()}
    for p, n in names.items():
        assert n <= distinct[p]
    for p, n in distinct.items():
        assert n <= total[p]


@SETTINGS
@given(scores=st.lists(st.tuples(ids, half_scores), max_size=30))
def test_histogram_score_equals_plain_mean(spark, scores):
    titles = spark.createDataFrame([("tt1",), ("tt2",)], "title_id STRING")
    votes = spark.createDataFrame(scores, "title_id STRING, score DOUBLE")
    got = {r.title_id: r.mean_score for r in R.histogram_score(titles, votes).collect()}
    for t in got:
        mine = [s for i, s in scores if i == t]
        assert got[t] == (sum(mine) / len(mine) if mine else None)


@SETTINGS
@given(log=st.lists(st.tuples(st.sampled_from(["tt1", "tt2", "tt7"]), half_scores), max_size=30))
def test_refresh_rounding_is_exact_half_up(spark, log):
    ratings = spark.createDataFrame(
        [("tt1", Decimal("9.0"), 3), ("tt2", Decimal("7.5"), 11)], "title_id STRING, rating DECIMAL(3,1), num_votes BIGINT"
    )
    vote_log = spark.createDataFrame(log, "title_id STRING, score DOUBLE")
    got = {r.title_id: (r.rating, r.num_votes) for r in R.refresh_ratings(ratings, vote_log).collect()}
    for t, r10, n in (("tt1", 90, 3), ("tt2", 75, 11)):
        mine = [s for i, s in log if i == t]
        if not mine:
            assert got[t] == (r10 / 10, n)
            continue
        num, den = r10 * n + round(sum(mine) * 10), n + len(mine)
        assert got[t] == ((2 * num + den) // (2 * den) / 10, den)
    assert set(got) == {"tt1", "tt2"}


def test_empty_log_leaves_ratings_unchanged(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    empty = spark.createDataFrame([], "title_id STRING, score DOUBLE")
    refreshed = R.refresh_ratings(ratings, empty)
    before = ratings.select("title_id", F.col("rating").cast("double").alias("rating"), "num_votes")
    assert refreshed.exceptAll(before).count() == 0 and before.exceptAll(refreshed).count() == 0


def test_composite_key_round_trips(spark, sf001):
    keyed = vote_jobs.keyed_vote_counters(spark, sf001)
    bad = keyed.where((key_title("key") != F.col("title_id")) | (key_score("key") != F.col("score")))
    assert bad.count() == 0


def test_approx_distinct_counts_within_bound(spark, sf001):
    approx = cast_jobs.approx_distinct_title_id_counts(spark, sf001).withColumnRenamed("n", "approx")
    exact = cast_jobs.distinct_title_id_counts(spark, sf001)
    joined = exact.join(approx, "person_id", "full")
    assert joined.where(F.col("approx").isNull() | F.col("n").isNull()).count() == 0
    tolerance = F.greatest(F.lit(1.0), F.col("n") * 0.05)
    assert joined.where(F.abs(F.col("approx") - F.col("n")) > tolerance).count() == 0


def test_every_last_seen_trend_is_an_adjacent_trend(spark, sf001):
    last_seen = stream_jobs.trending_last_seen(spark, sf001).select("window_start", "title_id")
    adjacent = stream_jobs.trending_adjacent(spark, sf001).select("window_start", "title_id")
    assert last_seen.subtract(adjacent).count() == 0
