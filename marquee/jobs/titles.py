"""Title jobs over a catalogue root: genres, ratings attached to titles, best-rated titles.

Each job takes (spark, root) and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables named like the
catalogue tables; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import is_cast_exact
from marquee.operators import estimates
from marquee.operators import titles as ops
from marquee.sources.catalog import Catalogue

CAST_FILTER_SQL = "category IN ('actor', 'actress', 'self')"


def cast_rekeyed_by_person(spark: SparkSession, root: str) -> DataFrame:
    """A caller's predicate and projection: cast credits re-keyed by person."""
    c = Catalogue(spark, root)
    return ops.filter_project(c.credits, is_cast_exact(), ["person_id", "title_id"])


CAST_REKEYED_BY_PERSON_SQL = f"""
SELECT person_id, title_id FROM credits WHERE {CAST_FILTER_SQL}
"""


def titles_with_genres(spark: SparkSession, root: str) -> DataFrame:
    """Titles that list at least one genre."""
    return ops.filter_missing_genres(Catalogue(spark, root).titles)


TITLES_WITH_GENRES_SQL = "SELECT * FROM titles WHERE genres IS NOT NULL"


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per title and distinct genre."""
    return ops.explode_genres(Catalogue(spark, root).titles)


TITLE_GENRES_SQL = """
SELECT DISTINCT title_id, genre
FROM (SELECT title_id, unnest(string_split(genres, ',')) AS genre FROM titles WHERE genres IS NOT NULL)
WHERE genre <> ''
"""


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Titles per genre, a title counting under each of its genres."""
    return ops.genre_counts(Catalogue(spark, root).titles)


GENRE_COUNTS_SQL = f"""
SELECT genre, count(*)::BIGINT AS n FROM ({TITLE_GENRES_SQL}) GROUP BY genre
"""


def ratings_above_nine(spark: SparkSession, root: str) -> DataFrame:
    """Ratings strictly above 9.0."""
    return ops.filter_rating_above(Catalogue(spark, root).ratings, 9.0)


RATINGS_ABOVE_NINE_SQL = "SELECT title_id, rating, num_votes FROM ratings WHERE rating > 9.0"


def rated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles that have a rating, with the rating."""
    c = Catalogue(spark, root)
    return ops.title_rating(c.titles, c.ratings)


RATED_TITLES_SQL = """
SELECT t.title_id, t.primary_title AS title, r.rating
FROM titles t JOIN ratings r ON t.title_id = r.title_id
"""


def titles_with_rating_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Every title with its rating, 0.0 when unrated."""
    c = Catalogue(spark, root)
    return ops.title_rating_left(c.titles, c.ratings)


TITLES_WITH_RATING_OR_ZERO_SQL = """
SELECT t.title_id, t.primary_title AS title, coalesce(r.rating, CAST(0 AS DECIMAL(3,1))) AS rating
FROM titles t LEFT JOIN ratings r ON t.title_id = r.title_id
"""


def title_info(spark: SparkSession, root: str) -> DataFrame:
    """Every id in titles or ratings, with title ('' if none) and rating (0.0 if none)."""
    c = Catalogue(spark, root)
    return ops.title_info(c.titles, c.ratings)


TITLE_INFO_SQL = """
SELECT coalesce(t.title_id, r.title_id) AS title_id,
       coalesce(t.primary_title, '') AS title,
       coalesce(r.rating, CAST(0 AS DECIMAL(3,1))) AS rating
FROM titles t FULL OUTER JOIN ratings r ON t.title_id = r.title_id
"""


def best_rated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles rated strictly above 9.0, ranked best first."""
    c = Catalogue(spark, root)
    return ops.best_rated_titles(c.titles, c.ratings, 9.0)


BEST_RATED_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.rating DESC, t.title_id) AS INTEGER) AS rank,
       t.title_id, t.primary_title AS title, r.rating
FROM titles t JOIN ratings r ON t.title_id = r.title_id
WHERE r.rating > 9.0
"""


def genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Vote-weighted mean rating, rated titles and votes per genre."""
    c = Catalogue(spark, root)
    return ops.genre_ratings(c.titles, c.ratings)


GENRE_RATINGS_SQL = f"""
SELECT g.genre, count(*)::BIGINT AS titles, sum(r.num_votes)::BIGINT AS votes,
       CAST(sum(CAST(r.rating * 10 AS BIGINT) * r.num_votes) AS DOUBLE) / sum(r.num_votes) / 10 AS mean_rating
FROM ({TITLE_GENRES_SQL}) g JOIN ratings r ON g.title_id = r.title_id
GROUP BY g.genre
"""


def estimated_ratings(spark: SparkSession, root: str) -> DataFrame:
    """A rating for every unrated title, estimated from titles of similar type, year, genres and cast."""
    c = Catalogue(spark, root)
    return estimates.estimated_ratings(c.titles, c.ratings, c.credits)
