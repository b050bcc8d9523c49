"""Vote jobs over a catalogue root: logged-vote totals, refreshed ratings,
vote counters, and the per-vote tags used by the vote log.

Each job takes (spark, root) and returns a lazy DataFrame; the ``*_SQL``
constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import minute_of_hour, parse_vote_line, window_label
from marquee.operators import ratings as ops
from marquee.operators import shifts
from marquee.sources.catalog import Catalogue, read_table

VALID_VOTES_SQL = "SELECT * FROM votes WHERE title_id IS NOT NULL AND score IS NOT NULL"


def vote_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum and count of logged scores per title."""
    return ops.vote_totals(Catalogue(spark, root).vote_log)


VOTE_TOTALS_SQL = """
SELECT title_id, sum(score) AS score_sum, count(*)::BIGINT AS vote_count FROM vote_log GROUP BY title_id
"""


def ratings_with_vote_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every rating with its logged vote totals; unrated log titles drop."""
    c = Catalogue(spark, root)
    return ops.join_votes_to_ratings(c.vote_log, c.ratings)


RATINGS_WITH_VOTE_TOTALS_SQL = f"""
SELECT r.title_id, r.rating, r.num_votes, v.score_sum, v.vote_count
FROM ({VOTE_TOTALS_SQL}) v RIGHT JOIN ratings r ON v.title_id = r.title_id
"""


def _refresh_sql(rounded: bool, log_sql: str = "SELECT title_id, score FROM vote_log") -> str:
    numerator = "(CAST(round(r.rating * 10) AS BIGINT) * r.num_votes + v.s10)"
    denominator = "(r.num_votes + v.c)"
    if rounded:
        value = f"floor((2 * {numerator} + {denominator}) / (2 * {denominator})) / 10"
    else:
        value = f"(CAST({numerator} AS DOUBLE) / {denominator}) / 10"
    return f"""
    SELECT r.title_id,
           CASE WHEN v.c > 0 THEN CAST({value} AS DOUBLE) ELSE CAST(r.rating AS DOUBLE) END AS rating,
           CASE WHEN v.c > 0 THEN {denominator} ELSE r.num_votes END::BIGINT AS num_votes
    FROM ratings r LEFT JOIN (
      SELECT title_id, sum(CAST(round(score * 10) AS BIGINT)) AS s10, count(*) AS c
      FROM ({log_sql}) GROUP BY title_id
    ) v ON r.title_id = v.title_id
    """


def refreshed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with the whole vote log folded in, unrounded."""
    c = Catalogue(spark, root)
    return ops.refresh_ratings(c.ratings, c.vote_log, rounded=False)


REFRESHED_RATINGS_SQL = _refresh_sql(rounded=False)


def refreshed_ratings_rounded(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with the whole vote log folded in, rounded half-up to one decimal."""
    c = Catalogue(spark, root)
    return ops.refresh_ratings(c.ratings, c.vote_log, rounded=True)


REFRESHED_RATINGS_ROUNDED_SQL = _refresh_sql(rounded=True)


def rounded_mean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean logged score per title and its half-up rounding."""
    return ops.round_mean_scores(Catalogue(spark, root).vote_log)


ROUNDED_MEAN_SCORES_SQL = """
SELECT title_id, sum(score) / count(*) AS mean,
       floor((2 * sum(CAST(round(score * 10) AS BIGINT)) + count(*)) / (2 * count(*))) / 10 AS rounded
FROM vote_log GROUP BY title_id
"""


def zeroed_vote_counters(spark: SparkSession, root: str) -> DataFrame:
    """Ten zeroed vote counters per title."""
    return ops.histogram_dense(Catalogue(spark, root).titles)


ZEROED_VOTE_COUNTERS_SQL = """
SELECT title_id, CAST(s AS INTEGER) AS score, CAST(0 AS BIGINT) AS votes
FROM titles, range(1, 11) AS r(s)
"""


def vote_counters_after_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per-(title, score) counters after applying every valid vote."""
    c = Catalogue(spark, root)
    return ops.histogram_from_titles(c.titles, c.votes)


VOTE_COUNTERS_AFTER_VOTES_SQL = f"""
SELECT title_id, score, sum(votes)::BIGINT AS votes FROM (
  SELECT title_id, CAST(s AS DOUBLE) AS score, 0 AS votes FROM titles, range(1, 11) AS r(s)
  UNION ALL
  SELECT title_id, score, 1 AS votes FROM ({VALID_VOTES_SQL})
) GROUP BY title_id, score
"""


def vote_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per-title vote counts for scores 1..10 as columns q1..q10."""
    c = Catalogue(spark, root)
    return ops.histogram_wide(c.titles, c.votes)


VOTE_COUNTS_WIDE_SQL = (
    "SELECT title_id, "
    + ", ".join(f"count(CASE WHEN score = {s} THEN 1 END)::BIGINT AS q{s}" for s in ops.SCORES)
    + f"""
FROM (
  SELECT title_id, NULL::DOUBLE AS score FROM titles
  UNION ALL
  SELECT title_id, score FROM ({VALID_VOTES_SQL})
) GROUP BY title_id
"""
)


def vote_weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Vote-weighted mean score per title from its counters."""
    c = Catalogue(spark, root)
    return ops.histogram_score(c.titles, c.votes)


VOTE_WEIGHTED_SCORES_SQL = f"""
SELECT title_id, count(score)::BIGINT AS votes,
       CASE WHEN count(score) > 0 THEN sum(score) / count(score) END AS mean_score
FROM (
  SELECT title_id, NULL::DOUBLE AS score FROM titles
  UNION ALL
  SELECT title_id, score FROM ({VALID_VOTES_SQL})
) GROUP BY title_id
"""


def keyed_vote_counters(spark: SparkSession, root: str) -> DataFrame:
    """Vote counters keyed as 'title&score'."""
    return ops.keyed_counters(Catalogue(spark, root).votes)


KEYED_VOTE_COUNTERS_SQL = f"""
SELECT title_id || '&' || CASE WHEN score = floor(score) THEN CAST(CAST(score AS BIGINT) AS VARCHAR)
                               ELSE CAST(score AS VARCHAR) END AS key,
       title_id, score, count(*)::BIGINT AS votes
FROM ({VALID_VOTES_SQL}) GROUP BY title_id, score
"""


def vote_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minute of the hour (UTC) at which each vote arrived."""
    votes = Catalogue(spark, root).votes
    return votes.select("vote_id", minute_of_hour("received_at").alias("minute"))


VOTE_MINUTES_SQL = """
SELECT vote_id, CAST((floor(epoch_us(received_at) / 60000000)::BIGINT % 60) AS INTEGER) AS minute FROM votes
"""


def vote_window_labels(spark: SparkSession, root: str) -> DataFrame:
    """Log folder label (end of the 5-minute window) of each vote."""
    votes = Catalogue(spark, root).votes
    return votes.select("vote_id", window_label("received_at", 300).alias("window_label"))


VOTE_WINDOW_LABELS_SQL = """
SELECT vote_id,
       strftime(make_timestamp((floor(epoch_us(received_at) / 300000000)::BIGINT + 1) * 300000000),
                '%Y-%m-%dT%H_%M') AS window_label
FROM votes
"""


def parsed_feed_lines(spark: SparkSession, root: str, tab_runs: bool = False) -> DataFrame:
    """Raw feed lines split on tabs and typed; unreadable numbers become null."""
    feed = Catalogue(spark, root).vote_feed
    title_id, score = parse_vote_line("line", tab_runs)
    return feed.select("line_no", title_id.alias("title_id"), score.alias("score"))


PARSED_FEED_LINES_SQL = r"""
SELECT line_no,
       nullif(split_part(line, chr(9), 1), '') AS title_id,
       CASE WHEN regexp_matches(trim(list_extract(string_split(line, chr(9)), 2), ' ' || chr(13)),
                                '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN CAST(trim(list_extract(string_split(line, chr(9)), 2), ' ' || chr(13)) AS DOUBLE) END AS score
FROM vote_feed
"""



def rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose published rating moves when the whole vote log is folded in."""
    c = Catalogue(spark, root)
    return ops.rating_changes(c.ratings, c.vote_log, c.titles)


RATING_CHANGES_SQL = f"""
SELECT r.title_id, t.primary_title AS title, CAST(r.rating AS DOUBLE) AS old_rating, n.rating AS new_rating,
       r.num_votes AS old_num_votes, n.num_votes AS new_num_votes, n.rating - CAST(r.rating AS DOUBLE) AS change
FROM ratings r
JOIN ({REFRESHED_RATINGS_ROUNDED_SQL}) n ON r.title_id = n.title_id
LEFT JOIN titles t ON t.title_id = r.title_id
WHERE n.rating <> CAST(r.rating AS DOUBLE)
"""


def distinct_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes with the collector's repeated deliveries removed: one row per vote_id."""
    return ops.distinct_votes(Catalogue(spark, root).votes)


DISTINCT_VOTES_SQL = """
SELECT DISTINCT vote_id, title_id, score, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at
FROM votes
"""


def score_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a title's mean score departs from its earlier votes."""
    return shifts.score_shifts(read_table(spark, root, "votes"))


SCORE_SHIFTS_SQL = """
WITH counted AS (
  SELECT DISTINCT vote_id, title_id, score, CAST(received_at AS DATE) AS day FROM votes
  WHERE title_id IS NOT NULL AND score BETWEEN 1 AND 10
),
days AS (
  SELECT title_id, day, count(*)::BIGINT AS votes, avg(score) AS mean_score FROM counted GROUP BY title_id, day
)
SELECT d.title_id, d.day, d.votes, d.mean_score, count(e.vote_id)::BIGINT AS earlier_votes, avg(e.score) AS earlier_mean,
       CASE WHEN min(e.score) < max(e.score)
            THEN (d.mean_score - avg(e.score)) * sqrt(d.votes)
                 / sqrt(sum(e.score * e.score) / count(e.vote_id) - avg(e.score) * avg(e.score)) END AS shift
FROM days d LEFT JOIN counted e ON e.title_id = d.title_id AND e.day < d.day
GROUP BY d.title_id, d.day, d.votes, d.mean_score
"""
