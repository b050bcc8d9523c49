"""Rating refreshes from logged votes, and per-title vote counters.

Ratings are refreshed in tenths so that rounding is exact:

    mean tenths = (10R * N + 10S) / (N + C)

with R the old rating, N its vote count, S the sum and C the count of logged
scores.  ``10R`` is an integer because ratings carry one decimal, and ``10S``
is one for scores in whole tenths (votes are whole or half points), so the
half-up rounding ``floor(mean tenths + 1/2)`` is decided in integers and a
mean of exactly 9.25 always becomes 9.3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (
    composite_key,
    is_valid_vote,
    round_half_up_ratio,
    tenths,
)

SCORES = tuple(range(1, 11))


# --------------------------------------------------------------------------
# Logged votes and refreshed ratings


def vote_totals(vote_log: DataFrame) -> DataFrame:
    """Sum and count of logged scores per title (partial aggregation per task)."""
    return vote_log.groupBy("title_id").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("vote_count")
    )


def join_votes_to_ratings(vote_log: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating with its logged totals (null when none); unrated log titles drop."""
    totals = vote_totals(vote_log)
    joined = totals.join(ratings.select("title_id", "rating", "num_votes"), "title_id", "right")
    return joined.select("title_id", "rating", "num_votes", "score_sum", "vote_count")


# Ratings and scores are summed as whole ten-thousandths.
_UNITS = 10_000


def _units(value: Column) -> Column:
    return F.round(value * _UNITS).cast("bigint")


def _exact_totals(vote_log: DataFrame) -> DataFrame:
    return vote_log.groupBy("title_id").agg(
        F.sum(_units(F.col("score"))).alias("_sum"), F.count(F.lit(1)).alias("_c")
    )


def refresh_ratings(ratings: DataFrame, vote_log: DataFrame, rounded: bool = True) -> DataFrame:
    """Fold all logged votes into the base ratings.

    Always apply the whole log to the base ratings: applying it to an earlier
    output would count the same votes twice.  Titles without logged votes
    pass through unchanged; log titles without a rating are ignored.
    """
    totals = _exact_totals(vote_log)
    joined = ratings.select("title_id", "rating", "num_votes").join(totals, "title_id", "left")
    n, c = F.col("num_votes"), F.col("_c")
    total = _units(F.col("rating")) * n + F.col("_sum")
    denominator = n + c
    if rounded:
        new_rating = round_half_up_ratio(total, denominator * (_UNITS // 10)) / 10
    else:
        new_rating = F.try_divide(total, denominator) / _UNITS
    voted = c.isNotNull() & (c > 0)
    return joined.select(
        "title_id",
        F.when(voted, new_rating).otherwise(F.col("rating").cast("double")).alias("rating"),
        F.when(voted, denominator).otherwise(n).cast("bigint").alias("num_votes"),
    )


def rating_changes(ratings: DataFrame, vote_log: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles whose published (rounded) rating differs from the base rating after a refresh."""
    refreshed = refresh_ratings(ratings, vote_log, rounded=True).select(
        "title_id", F.col("rating").alias("new_rating"), F.col("num_votes").alias("new_num_votes")
    )
    base = ratings.select(
        "title_id", F.col("rating").cast("double").alias("old_rating"), F.col("num_votes").alias("old_num_votes")
    )
    changed = base.join(refreshed, "title_id").where(F.col("new_rating") != F.col("old_rating"))
    names = titles.select("title_id", F.col("primary_title").alias("title"))
    return changed.join(names, "title_id", "left").select(
        "title_id", "title", "old_rating", "new_rating", "old_num_votes", "new_num_votes",
        (F.col("new_rating") - F.col("old_rating")).alias("change"),
    )


def round_mean_scores(vote_log: DataFrame) -> DataFrame:
    """Mean logged score per title and its half-up rounding to one decimal."""
    totals = vote_log.groupBy("title_id").agg(
        F.sum("score").alias("_sum"),
        F.sum(tenths(F.col("score"))).alias("_s10"),
        F.count(F.lit(1)).alias("_n"),
    )
    return totals.select(
        "title_id",
        (F.col("_sum") / F.col("_n")).alias("mean"),
        (round_half_up_ratio(F.col("_s10"), F.col("_n")) / 10).alias("rounded"),
    )


# --------------------------------------------------------------------------
# Vote counters


def distinct_votes(votes: DataFrame) -> DataFrame:
    """One row per vote_id: copies delivered twice by the collector are dropped.

    Copies are whole-row repeats, so keeping any one of them is exact; the
    shuffle is on vote_id, which no title's popularity can skew.
    """
    return votes.dropDuplicates(["vote_id"])


def valid_votes(votes: DataFrame) -> DataFrame:
    """Votes with a title id and a score; scores are not range-checked."""
    return votes.where(is_valid_vote())


def histogram_dense(titles: DataFrame) -> DataFrame:
    """Ten zeroed counters (scores 1..10) per title."""
    return titles.select(
        "title_id",
        F.explode(F.sequence(F.lit(1), F.lit(10))).alias("score"),
        F.lit(0).cast("bigint").alias("votes"),
    )


def vote_counts(votes: DataFrame) -> DataFrame:
    """Valid votes counted per (title_id, score)."""
    return valid_votes(votes).groupBy("title_id", "score").agg(F.count(F.lit(1)).alias("votes"))


def histogram_increment(counters: DataFrame, votes: DataFrame) -> DataFrame:
    """Apply a batch of votes to (title_id, score, votes) counters.

    Existing counters are incremented and missing ones created; counters the
    batch does not touch keep their value.  Counters and deltas are combined
    by one aggregation, not a join, so a hot title cannot skew it.
    """
    deltas = vote_counts(votes)
    base = counters.select("title_id", F.col("score").cast("double"), "votes")
    return base.unionByName(deltas).groupBy("title_id", "score").agg(F.sum("votes").alias("votes"))


def histogram_from_titles(titles: DataFrame, votes: DataFrame) -> DataFrame:
    """Zero counters for every title, then all valid votes applied."""
    return histogram_increment(histogram_dense(titles), votes)


def _titles_and_votes(titles: DataFrame, votes: DataFrame) -> DataFrame:
    zero = titles.select("title_id", F.lit(None).cast("double").alias("score"))
    return zero.unionByName(valid_votes(votes).select("title_id", "score"))


def histogram_wide(titles: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per title (catalogued or voted) with counts q1..q10 of exact scores."""
    rows = _titles_and_votes(titles, votes)
    return rows.groupBy("title_id").agg(
        *[F.count_if(F.col("score") == s).cast("bigint").alias(f"q{s}") for s in SCORES]
    )


def histogram_score(titles: DataFrame, votes: DataFrame) -> DataFrame:
    """Vote-weighted mean score per title from its counters; null without votes."""
    rows = _titles_and_votes(titles, votes)
    totals = rows.groupBy("title_id").agg(
        F.count("score").alias("votes"), F.sum("score").alias("_sum")
    )
    return totals.select("title_id", "votes", F.try_divide(F.col("_sum"), F.col("votes")).alias("mean_score"))


def keyed_counters(votes: DataFrame) -> DataFrame:
    """Counters keyed as 'title&score', with the decoded parts alongside."""
    counts = vote_counts(votes)
    return counts.select(
        composite_key("title_id", "score").alias("key"), "title_id", "score", "votes"
    )
