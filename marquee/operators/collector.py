"""Checks on what the vote collector delivers: late votes and broken feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import utc_day

# An optional sign, digits, and optionally a point and digits; spaces and carriage returns around it.
_NUMBER = r"^[ \r]*([+-]?[0-9]+(?:\.[0-9]+)?)[ \r]*$"


def late_votes(votes: DataFrame, threshold_seconds: float = 60) -> DataFrame:
    """Per title and day of arrival, the votes that arrive late and how late they are, in seconds.

    A repeated delivery of a vote counts once.  A percentile is the smallest lag
    that at least so many of the late votes do not exceed.  Votes that are on
    time are dropped before anything is shuffled.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1_000_000
    late = (
        votes.where(F.col("title_id").isNotNull())
        .select("vote_id", "title_id", utc_day("received_at").alias("day"), lag.alias("lag"))
        .where(F.col("lag") > threshold_seconds)
        .dropDuplicates(["vote_id"])
    )
    percentiles = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY lag)").alias(f"p{p}_lag") for p in (50, 90, 99)]
    return late.groupBy("title_id", "day").agg(
        F.count(F.lit(1)).alias("late_votes"), *percentiles, F.max("lag").alias("max_lag")
    )


def feed_line_quality(feed: DataFrame) -> DataFrame:
    """Per day of arrival, the feed lines by outcome; the five outcomes add up to ``lines``."""
    parts = F.split("line", "\t", -1)
    score = F.regexp_extract(F.get(parts, F.lit(1)), _NUMBER, 1)
    outcome = (
        F.when(~F.contains("line", F.lit("\t")), "junk")
        .when(F.get(parts, F.lit(0)) == "", "no_id")
        .when(score == "", "unreadable_score")
        .when(~score.try_cast("double").between(1, 10), "out_of_range")
        .otherwise("typed_votes")
    )
    lines = feed.select(utc_day("received_at").alias("day"), outcome.alias("outcome"))
    outcomes = ("typed_votes", "no_id", "unreadable_score", "out_of_range", "junk")
    return lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    )
