"""Operators on live vote streams.

They are plain DataFrame transformations, valid on streaming and batch
DataFrames alike, so a replay of stored votes gives the same answer as the
live job.  Windows are on ``received_at`` (arrival time), epoch-aligned and
half-open [start, end).

State: windowed aggregates keep one entry per (window, title) until a
watermark passes the window.  ``lateness=None`` keeps every window (needed
when a replay may deliver rows in any order); a live job passes a lateness
such as "10 minutes" so state stays bounded, at the price of ignoring votes
that arrive later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (
    is_valid_vote,
    minute_of_hour,
    parse_vote_line,
    window_end_label,
)

TIME_COL = "received_at"


def seconds(n: int) -> str:
    return f"{n} seconds"


def parse_feed(lines: DataFrame, tab_runs: bool = False) -> DataFrame:
    """Typed votes from raw feed lines; lines without an id or a readable score drop."""
    title_id, score = parse_vote_line("line", tab_runs)
    parsed = lines.select("line_no", TIME_COL, title_id.alias("title_id"), score.alias("score"))
    return parsed.where(is_valid_vote())


def valid_votes(votes: DataFrame) -> DataFrame:
    """Votes with a title id and a score (scores are not range-checked)."""
    return votes.where(is_valid_vote())


def with_lateness(votes: DataFrame, lateness: str | None) -> DataFrame:
    return votes.withWatermark(TIME_COL, lateness) if lateness else votes


def enrich(votes: DataFrame, titles: DataFrame) -> DataFrame:
    """Known valid votes with their title; unknown ids drop (stream-static inner join).

    The planner broadcasts the title side only when its estimated size is under
    the broadcast threshold; otherwise each micro-batch joins by shuffle.
    """
    names = titles.select("title_id", F.col("primary_title").alias("title"))
    return valid_votes(votes).join(names, "title_id").select(
        "vote_id", TIME_COL, "title_id", "title", "score"
    )


def known_votes(votes: DataFrame, titles: DataFrame) -> DataFrame:
    """Valid votes for catalogued titles, as a semi join on the title ids only.

    Jobs that only need to know that a title exists (the vote log, the live
    trend) join against the ids alone, a much smaller side than the names.
    """
    return valid_votes(votes).join(titles.select("title_id"), "title_id", "left_semi")


def log_rows(votes: DataFrame, length_seconds: int = 300) -> DataFrame:
    """Vote log rows: the window label (window end, to the minute) and the minute of arrival."""
    window = F.window(TIME_COL, seconds(length_seconds))
    return votes.select(
        window_end_label(window.end).alias("window_label"),
        "title_id",
        "score",
        minute_of_hour(TIME_COL).alias("minute"),
    )


def _window_cols() -> list:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def sliding_means(
    votes: DataFrame,
    length_seconds: int = 300,
    slide_seconds: int = 60,
    lateness: str | None = None,
    extra_keys: tuple = (),
) -> DataFrame:
    """Mean score and vote count per title in each sliding window.

    Each vote updates length/slide windows; partial aggregation runs before
    the shuffle, so a title with a tenth of all votes is summed by many tasks.
    """
    window = F.window(TIME_COL, seconds(length_seconds), seconds(slide_seconds))
    grouped = with_lateness(votes, lateness).groupBy(window.alias("window"), "title_id", *extra_keys)
    means = grouped.agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n"))
    return means.select(*_window_cols(), "title_id", *extra_keys, "mean_score", "n")


def pane_totals(votes: DataFrame, pane_seconds: int = 60, lateness: str | None = None) -> DataFrame:
    """Score sum and vote count per title in each tumbling pane.

    Sliding windows whose length and slide are multiples of the pane are
    assembled from these panes (``views.sliding_from_panes``), so each vote
    updates one state entry instead of length/slide of them.
    """
    window = F.window(TIME_COL, seconds(pane_seconds))
    grouped = with_lateness(votes, lateness).groupBy(window.alias("window"), "title_id")
    totals = grouped.agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n"))
    return totals.select(F.col("window.start").alias("pane_start"), "title_id", "score_sum", "n")


def tumbling_counts(
    votes: DataFrame, length_seconds: int = 360, lateness: str | None = None, extra_keys: tuple = ()
) -> DataFrame:
    """Votes per title in each tumbling window."""
    window = F.window(TIME_COL, seconds(length_seconds))
    grouped = with_lateness(votes, lateness).groupBy(window.alias("window"), "title_id", *extra_keys)
    counts = grouped.agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*_window_cols(), "title_id", *extra_keys, "n")


def score_counters(votes: DataFrame) -> DataFrame:
    """Valid votes per (title_id, score), with no window."""
    return valid_votes(votes).groupBy("title_id", "score").agg(F.count(F.lit(1)).alias("votes"))


def adjacent_window_counts(
    votes: DataFrame, length_seconds: int = 360, lateness: str | None = None, extra_keys: tuple = ()
) -> DataFrame:
    """Each title's count in a window and in the window just before it, in one aggregate.

    A vote falls into two windows of double length that slide by one length: in
    the second half of one it is "current", in the first half of the other it is
    "previous".  One aggregate over (window, title) so yields (n, prev) with no
    other state, and an idle window simply has no rows.  The watermark follows
    the arrival time itself, so a vote counts while it is at most ``lateness``
    behind.  Rows are kept where the title has votes in the window.
    """
    length = f"{length_seconds} seconds"
    if lateness:
        votes = votes.withWatermark(TIME_COL, lateness)
    both = F.window(TIME_COL, f"{2 * length_seconds} seconds", length)
    middle = F.col("_w.start") + F.expr(f"INTERVAL {length_seconds} SECONDS")
    rows = votes.select("title_id", *extra_keys, TIME_COL, both.alias("_w"))
    current = F.col(TIME_COL) >= middle
    counts = rows.groupBy("_w", "title_id", *extra_keys).agg(
        F.count_if(current).alias("n"), F.count_if(~current).alias("prev")
    )
    counts = counts.withColumn("window_start", middle)
    return counts.where(F.col("n") >= 1).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
        "title_id",
        *extra_keys,
        "n",
        "prev",
    )
