"""Collector checks over a catalogue root, with SQL for what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import collector
from marquee.sources.catalog import read_table


def late_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes that arrive more than a minute late, per title and day."""
    return collector.late_votes(read_table(spark, root, "votes"), 60)


LATE_VOTES_SQL = """
WITH late AS (
  SELECT DISTINCT vote_id, title_id, CAST(received_at AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS lag
  FROM votes WHERE title_id IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 60000000
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title_id, day ORDER BY lag) AS place,
         count(*) OVER (PARTITION BY title_id, day) AS n
  FROM late
)
SELECT title_id, day, count(*)::BIGINT AS late_votes,
       CAST(min(lag) FILTER (WHERE 100 * place >= 50 * n) AS DOUBLE) AS p50_lag,
       CAST(min(lag) FILTER (WHERE 100 * place >= 90 * n) AS DOUBLE) AS p90_lag,
       CAST(min(lag) FILTER (WHERE 100 * place >= 99 * n) AS DOUBLE) AS p99_lag,
       CAST(max(lag) AS DOUBLE) AS max_lag
FROM ranked GROUP BY title_id, day
"""


def feed_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the vote feed by outcome, per day."""
    return collector.feed_line_quality(read_table(spark, root, "vote_feed"))


FEED_LINE_QUALITY_SQL = r"""
WITH parsed AS (
  SELECT CAST(received_at AS DATE) AS day, line, split_part(line, chr(9), 1) AS id,
         regexp_extract(split_part(line, chr(9), 2), '^[ \r]*([+-]?[0-9]+(\.[0-9]+)?)[ \r]*$', 1) AS score
  FROM vote_feed
),
judged AS (
  SELECT day, CASE WHEN NOT contains(line, chr(9)) THEN 'junk' WHEN id = '' THEN 'no_id'
                   WHEN score = '' THEN 'unreadable_score'
                   WHEN NOT CAST(score AS DOUBLE) BETWEEN 1 AND 10 THEN 'out_of_range' ELSE 'typed_votes' END AS outcome
  FROM parsed
)
SELECT day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE outcome = 'typed_votes')::BIGINT AS typed_votes,
       count(*) FILTER (WHERE outcome = 'no_id')::BIGINT AS no_id,
       count(*) FILTER (WHERE outcome = 'unreadable_score')::BIGINT AS unreadable_score,
       count(*) FILTER (WHERE outcome = 'out_of_range')::BIGINT AS out_of_range,
       count(*) FILTER (WHERE outcome = 'junk')::BIGINT AS junk
FROM judged GROUP BY day
"""
