"""Profile, report and end-to-end vote jobs over a catalogue root.

Each job takes (spark, root) and returns a lazy DataFrame of what it built or
published; written tables and files go to a fresh folder under the shared
working folder.  The ``*_SQL`` constants state each result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.cast import (
    CAST_SQL,
    COLLABORATORS_NUMBERED_SQL,
    CREDIT_INFO_SQL,
    FILMOGRAPHY_SQL,
    PEOPLE_BY_FILM_COUNT_SQL,
    _pairs_sql,
    _top_sql,
)
from marquee.jobs.streams import (
    ENRICHED_VOTES_SQL,
    TOP_TITLES_PER_WINDOW_SQL,
    TRENDING_LAST_SEEN_SQL,
    VOTE_LOG_STREAM_SQL,
)
from marquee.jobs.votes import _refresh_sql
from marquee.operators.cast import cast_credits, filmography
from marquee.plans import monitor, profiles, report
from marquee.plans.refresh import read_published_ratings, refresh_and_publish
from marquee.session import work_dir
from marquee.sources.catalog import REPLAY_BYTES_PER_TRIGGER, Catalogue, read_table_stream
from marquee.streaming import runner
from marquee.streaming.outputs import RunFolders, write_log_stream
from marquee.streaming.votes import known_votes


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Build the profile table once, keyed by person_id, and return it."""
    c = Catalogue(spark, root)
    built = profiles.person_profiles(c.people, c.credits, c.titles, c.ratings)
    return profiles.store_profiles(built, f"{work_dir(spark, 'profiles')}/profiles")


PERSON_PROFILES_SQL = f"""
WITH cnt AS (SELECT person_id, count(*)::BIGINT AS credit_count FROM ({CAST_SQL}) GROUP BY person_id),
top AS (
  SELECT person_id,
         list({{'rank': rank, 'title_id': title_id, 'title': title, 'rating': rating}} ORDER BY rank) AS top_titles
  FROM ({_top_sql(CREDIT_INFO_SQL, 3, require_rated=True)}) GROUP BY person_id
),
col AS (
  SELECT person_id,
         list({{'i': i, 'costar_id': costar_id, 'title_id': title_id, 'title': title}} ORDER BY i) AS collaborators
  FROM ({COLLABORATORS_NUMBERED_SQL}) GROUP BY person_id
),
ids AS (SELECT person_id FROM people UNION SELECT person_id FROM cnt)
SELECT ids.person_id, p.name, p.birth_year, p.death_year, cnt.credit_count, top.top_titles, col.collaborators
FROM ids
LEFT JOIN people p ON p.person_id = ids.person_id
LEFT JOIN cnt ON cnt.person_id = ids.person_id
LEFT JOIN top ON top.person_id = ids.person_id
LEFT JOIN col ON col.person_id = ids.person_id
"""


def person_pages(spark: SparkSession, root: str) -> DataFrame:
    """Profile pages of every person id named in the credits (repeats and unknown ids included)."""
    return profiles.person_pages(person_profiles(spark, root), Catalogue(spark, root).credits)


PERSON_PAGES_SQL = f"""
WITH wanted AS (
  SELECT * FROM ({PERSON_PROFILES_SQL}) WHERE person_id IN (SELECT person_id FROM credits)
)
SELECT person_id, 'name' AS section, 1 AS rank, name AS value FROM wanted
UNION ALL
SELECT person_id, 'status', 1, coalesce(CAST(death_year AS VARCHAR), 'Still alive!') FROM wanted
UNION ALL
SELECT person_id, 'film', t.rank, t.title || '%' || CAST(t.rating AS VARCHAR)
FROM (SELECT person_id, unnest(top_titles) AS t FROM wanted)
UNION ALL
SELECT person_id, 'collaborator', c.i, c.costar_id || '%' || c.title
FROM (SELECT person_id, unnest(collaborators) AS c FROM wanted)
"""


def actor_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranking by film count, top ten, top three titles and named co-stars from one shared join."""
    c = Catalogue(spark, root)
    film = filmography(cast_credits(c.credits), c.people, c.titles, c.ratings)
    return report.actor_report(film)


ACTOR_REPORT_SQL = f"""
WITH top AS (
  SELECT person_id,
         list({{'rank': rank, 'title_id': title_id, 'title': title, 'rating': rating}} ORDER BY rank) AS top_titles
  FROM ({_top_sql(FILMOGRAPHY_SQL, 3, require_rated=False)}) GROUP BY person_id
),
names AS (SELECT DISTINCT person_id AS costar_id, name AS costar_name FROM ({FILMOGRAPHY_SQL})),
col AS (
  SELECT p.person_id,
         list({{'costar_id': p.costar_id, 'costar_name': n.costar_name, 'title_id': p.title_id, 'title': p.title}}
              ORDER BY p.costar_id, p.title_id) AS collaborators
  FROM ({_pairs_sql(FILMOGRAPHY_SQL)}) p JOIN names n ON p.costar_id = n.costar_id
  GROUP BY p.person_id
)
SELECT r.rank, r.person_id, r.name, r.n AS film_count, r.rank <= 10 AS in_top_ten, top.top_titles, col.collaborators
FROM ({PEOPLE_BY_FILM_COUNT_SQL}) r
LEFT JOIN top ON top.person_id = r.person_id
LEFT JOIN col ON col.person_id = r.person_id
"""


def votes_to_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Log known live votes per 5-minute window, fold the whole log into the base
    ratings and publish the refreshed ratings as one file; return that file's rows."""
    c = Catalogue(spark, root)
    base = work_dir(spark, "votes_to_ratings")
    log = RunFolders(f"{base}/log", f"{base}/log_checkpoint")
    write_log_stream(known_votes(read_table_stream(spark, root, "votes"), c.titles), log)
    target = f"{base}/published/ratings.tsv"
    refresh_and_publish(spark, c.ratings, log.out, target)
    return read_published_ratings(spark, target)


VOTES_TO_RATINGS_SQL = _refresh_sql(rounded=True, log_sql=f"SELECT title_id, score FROM ({ENRICHED_VOTES_SQL})")


def stream_vote_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Run the vote monitor over the votes table and return the rows of its three outputs.

    ``value`` is a logged score, a window's mean score, or a trending title's count.
    """
    c = Catalogue(spark, root)
    folders = monitor.MonitorFolders.under(work_dir(spark, "vote_monitor"))
    votes = read_table_stream(spark, root, "votes", bytes_per_trigger=REPLAY_BYTES_PER_TRIGGER)
    log_votes = read_table_stream(spark, root, "votes")
    runner.wait_all(monitor.start_vote_monitor(votes, c.titles, folders, log_votes=log_votes))
    log, top, trending = monitor.read_vote_monitor(spark, votes, c.titles, folders)

    def rows(output: str, df: DataFrame, value: str, **known: str) -> DataFrame:
        kinds = {"window_label": "string", "window_start": "timestamp", "rank": "int"}
        where = [(F.col(known[c]) if c in known else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        return df.select(F.lit(output).alias("output"), *where, "title_id", F.col(value).cast("double").alias("value"))

    return (
        rows("vote_log", log, "score", window_label="window_label")
        .union(rows("top_titles", top, "mean_score", window_start="window_start", rank="rank"))
        .union(rows("trending", trending, "n", window_start="window_start"))
    )


STREAM_VOTE_MONITOR_SQL = f"""
SELECT 'vote_log' AS output, window_label, NULL::TIMESTAMP AS window_start, NULL::INTEGER AS rank,
       title_id, CAST(score AS DOUBLE) AS value FROM ({VOTE_LOG_STREAM_SQL})
UNION ALL
SELECT 'top_titles', NULL, window_start, rank, title_id, CAST(mean_score AS DOUBLE) FROM ({TOP_TITLES_PER_WINDOW_SQL})
UNION ALL
SELECT 'trending', NULL, window_start, NULL, title_id, CAST(n AS DOUBLE) FROM ({TRENDING_LAST_SEEN_SQL})
"""
