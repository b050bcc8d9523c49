"""Cast and people jobs over a catalogue root.

Each job takes (spark, root) and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in plain SQL; the shared fragments below
define cast credits, title info, credit info and the filmography once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import is_cast_exact, life_status
from marquee.jobs.titles import CAST_FILTER_SQL, TITLE_INFO_SQL
from marquee.operators import cast as ops
from marquee.operators import costars
from marquee.plans.credits import write_clean_credits
from marquee.session import work_dir
from marquee.sources.catalog import Catalogue, read_table

CAST_SQL = f"SELECT * FROM credits WHERE {CAST_FILTER_SQL}"

CREDIT_INFO_SQL = f"""
SELECT c.person_id, c.title_id, i.title, i.rating
FROM ({CAST_SQL}) c JOIN ({TITLE_INFO_SQL}) i ON c.title_id = i.title_id
"""

FILMOGRAPHY_SQL = f"""
SELECT c.person_id, p.name, c.title_id, t.primary_title AS title,
       coalesce(r.rating, CAST(0 AS DECIMAL(3,1))) AS rating
FROM ({CAST_SQL}) c
JOIN people p ON c.person_id = p.person_id
JOIN titles t ON c.title_id = t.title_id
LEFT JOIN ratings r ON c.title_id = r.title_id
"""


def _pairs_sql(rows_sql: str) -> str:
    return f"""
    SELECT a.person_id, b.person_id AS costar_id, a.title_id, a.title
    FROM (SELECT DISTINCT title_id, person_id, title FROM ({rows_sql})) a
    JOIN (SELECT DISTINCT title_id, person_id FROM ({rows_sql})) b
      ON a.title_id = b.title_id AND a.person_id <> b.person_id
    """


def _top_sql(rows_sql: str, k: int = 3, require_rated: bool = True) -> str:
    rated = (
        f"WHERE person_id IN (SELECT person_id FROM ({rows_sql}) GROUP BY person_id HAVING max(rating) > 0)"
        if require_rated
        else ""
    )
    return f"""
    SELECT person_id, CAST(rank AS INTEGER) AS rank, title_id, title, rating FROM (
      SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY rating DESC, title_id) AS rank
      FROM (SELECT DISTINCT person_id, title_id, title, rating FROM ({rows_sql})) {rated}
    ) WHERE rank <= {k}
    """


def _catalogue(spark: SparkSession, root: str) -> tuple[Catalogue, DataFrame]:
    c = Catalogue(spark, root)
    return c, ops.cast_credits(c.credits)


def _credit_info(spark: SparkSession, root: str) -> DataFrame:
    c, cast = _catalogue(spark, root)
    return ops.credit_info(cast, c.titles, c.ratings)


def _credited_films(spark: SparkSession, root: str) -> DataFrame:
    """The filmography for jobs that need no ratings."""
    c, cast = _catalogue(spark, root)
    return ops.filmography(cast, c.people, c.titles)


def _filmography(spark: SparkSession, root: str) -> DataFrame:
    c, cast = _catalogue(spark, root)
    return ops.filmography(cast, c.people, c.titles, c.ratings)


# --------------------------------------------------------------------------
# Filters


def credits_without_headers(spark: SparkSession, root: str) -> DataFrame:
    """Credits without the header lines left inside concatenated dumps."""
    return ops.drop_header_rows(Catalogue(spark, root).credits)


CREDITS_WITHOUT_HEADERS_SQL = "SELECT * FROM credits WHERE title_id <> 'tconst'"


def cast_exact(spark: SparkSession, root: str) -> DataFrame:
    """Cast credits: category exactly actor, actress or self."""
    return ops.cast_credits(Catalogue(spark, root).credits)


CAST_EXACT_SQL = CAST_SQL


def cast_contains(spark: SparkSession, root: str) -> DataFrame:
    """Cast credits by the looser test: actor, or a category containing actress or self."""
    return ops.cast_credits(Catalogue(spark, root).credits, contains=True)


CAST_CONTAINS_SQL = """
SELECT * FROM credits
WHERE category = 'actor' OR contains(category, 'actress') OR contains(category, 'self')
"""


def people_with_rated_film(spark: SparkSession, root: str) -> DataFrame:
    """Credit-info rows of the people with at least one rated title."""
    return ops.with_rated_film(_credit_info(spark, root))


PEOPLE_WITH_RATED_FILM_SQL = f"""
SELECT * FROM ({CREDIT_INFO_SQL})
WHERE person_id IN (SELECT person_id FROM ({CREDIT_INFO_SQL}) GROUP BY person_id HAVING max(rating) > 0)
"""


# --------------------------------------------------------------------------
# Joins


def credit_info(spark: SparkSession, root: str) -> DataFrame:
    """Each cast credit with its title name and rating; people not consulted."""
    return _credit_info(spark, root)


def filmography(spark: SparkSession, root: str) -> DataFrame:
    """Each cast credit of a known person in a known title, with name, title and rating."""
    return _filmography(spark, root)


def costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of different cast members sharing a title."""
    return ops.costar_pairs(_credit_info(spark, root))


COSTAR_PAIRS_SQL = _pairs_sql(CREDIT_INFO_SQL)


# --------------------------------------------------------------------------
# Counts


def credit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cast credits per person, with no join."""
    return ops.credit_counts(_catalogue(spark, root)[1])


CREDIT_COUNTS_SQL = f"SELECT person_id, count(*)::BIGINT AS n FROM ({CAST_SQL}) GROUP BY person_id"


def filmography_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filmography credits per person (credits that survive the joins)."""
    return ops.filmography_counts(_credited_films(spark, root))


FILMOGRAPHY_COUNTS_SQL = f"SELECT person_id, count(*)::BIGINT AS n FROM ({FILMOGRAPHY_SQL}) GROUP BY person_id"


def distinct_title_id_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct titles each person is cast in, with no join."""
    return ops.distinct_title_id_counts(_catalogue(spark, root)[1])


DISTINCT_TITLE_ID_COUNTS_SQL = f"""
SELECT person_id, count(DISTINCT title_id)::BIGINT AS n FROM ({CAST_SQL}) GROUP BY person_id
"""


def approx_distinct_title_id_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles per person (HyperLogLog++, well within 5%)."""
    return ops.approx_distinct_title_id_counts(_catalogue(spark, root)[1])


def distinct_title_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct title names per known person; same-named titles count once."""
    c, cast = _catalogue(spark, root)
    return ops.distinct_title_name_counts(cast, c.people, c.titles)


DISTINCT_TITLE_NAME_COUNTS_SQL = f"""
SELECT person_id, name, count(DISTINCT title)::BIGINT AS n FROM ({FILMOGRAPHY_SQL}) GROUP BY person_id, name
"""


# --------------------------------------------------------------------------
# Top titles per person


def top_titles_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each rated person's three best distinct titles, one row per rank."""
    return ops.top_titles(_credit_info(spark, root), 3, require_rated=True)


TOP_TITLES_PER_PERSON_SQL = _top_sql(CREDIT_INFO_SQL, 3, require_rated=True)


def top_titles_with_count(spark: SparkSession, root: str) -> DataFrame:
    """Each known person's film count and top three titles as a list."""
    return ops.top_titles_with_count(_filmography(spark, root), 3)


TOP_TITLES_WITH_COUNT_SQL = f"""
SELECT c.person_id, c.name, c.film_count, l.top_titles
FROM (SELECT person_id, name, count(*)::BIGINT AS film_count FROM ({FILMOGRAPHY_SQL}) GROUP BY person_id, name) c
LEFT JOIN (
  SELECT person_id,
         list({{'rank': rank, 'title_id': title_id, 'title': title, 'rating': rating}} ORDER BY rank) AS top_titles
  FROM ({_top_sql(FILMOGRAPHY_SQL, 3, require_rated=False)}) GROUP BY person_id
) l ON c.person_id = l.person_id
"""


def top_titles_wide(spark: SparkSession, root: str) -> DataFrame:
    """Each person's top three titles as columns r1..r3 ('title%rating'), with a credit count."""
    return ops.top_titles_wide(_credit_info(spark, root), 3)


TOP_TITLES_WIDE_SQL = f"""
SELECT c.person_id, w.r1, w.r2, w.r3, c.c
FROM (SELECT person_id, count(*)::BIGINT AS c FROM ({CREDIT_INFO_SQL}) GROUP BY person_id) c
LEFT JOIN (
  SELECT person_id,
         max(CASE WHEN rank = 1 THEN title || '%' || CAST(rating AS VARCHAR) END) AS r1,
         max(CASE WHEN rank = 2 THEN title || '%' || CAST(rating AS VARCHAR) END) AS r2,
         max(CASE WHEN rank = 3 THEN title || '%' || CAST(rating AS VARCHAR) END) AS r3
  FROM ({_top_sql(CREDIT_INFO_SQL, 3, require_rated=False)}) GROUP BY person_id
) w ON c.person_id = w.person_id
"""


def packed_top_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each rated person's top title ids packed into one '%'-joined string."""
    return ops.packed_top_titles(_credit_info(spark, root), 3)


PACKED_TOP_TITLES_SQL = f"""
SELECT person_id, string_agg(title_id, '%' ORDER BY rank) AS packed
FROM ({TOP_TITLES_PER_PERSON_SQL}) GROUP BY person_id
"""


# --------------------------------------------------------------------------
# Co-stars


def collaborators(spark: SparkSession, root: str) -> DataFrame:
    """Each known person's sorted list of (co-star, shared title) entries."""
    return ops.collaborators(_credited_films(spark, root))


COLLABORATORS_SQL = f"""
SELECT person_id,
       list({{'costar_id': costar_id, 'title_id': title_id, 'title': title}} ORDER BY costar_id, title_id)
         AS collaborators
FROM ({_pairs_sql(FILMOGRAPHY_SQL)}) GROUP BY person_id
"""


def collaborators_numbered(spark: SparkSession, root: str) -> DataFrame:
    """Each person's (co-star, title) entries numbered from 1."""
    return ops.collaborators_numbered(_credit_info(spark, root))


COLLABORATORS_NUMBERED_SQL = f"""
SELECT person_id,
       CAST(row_number() OVER (PARTITION BY person_id ORDER BY costar_id, title_id) AS INTEGER) AS i,
       costar_id, title_id, title
FROM ({COSTAR_PAIRS_SQL})
"""


# --------------------------------------------------------------------------
# People rankings


def people_by_film_count(spark: SparkSession, root: str) -> DataFrame:
    """All known cast members ranked by filmography credits."""
    return ops.people_by_film_count(_credited_films(spark, root))


PEOPLE_BY_FILM_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, person_id) AS INTEGER) AS rank, person_id, name, n
FROM (SELECT person_id, name, count(*)::BIGINT AS n FROM ({FILMOGRAPHY_SQL}) GROUP BY person_id, name)
"""


def top_people_by_credits(spark: SparkSession, root: str) -> DataFrame:
    """The ten known cast members with the most filmography credits."""
    return ops.top_people_by_credits(_credited_films(spark, root), 10)


TOP_PEOPLE_BY_CREDITS_SQL = f"SELECT * FROM ({PEOPLE_BY_FILM_COUNT_SQL}) WHERE rank <= 10"


def top_people_by_title_names(spark: SparkSession, root: str) -> DataFrame:
    """The ten known cast members credited in the most distinct title names."""
    c, cast = _catalogue(spark, root)
    return ops.top_people_by_title_names(cast, c.people, c.titles, 10)


TOP_PEOPLE_BY_TITLE_NAMES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, person_id) AS INTEGER) AS rank, person_id, name, n
  FROM ({DISTINCT_TITLE_NAME_COUNTS_SQL})
) WHERE rank <= 10
"""


def top_people_by_title_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ten people cast in the most distinct titles, with no join."""
    return ops.top_people_by_title_ids(_catalogue(spark, root)[1], 10)


TOP_PEOPLE_BY_TITLE_IDS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, person_id) AS INTEGER) AS rank, person_id, n
  FROM ({DISTINCT_TITLE_ID_COUNTS_SQL})
) WHERE rank <= 10
"""


def top_people_names_after_cut(spark: SparkSession, root: str) -> DataFrame:
    """Names of the ten people cast in the most distinct titles, looked up after the cut."""
    c, cast = _catalogue(spark, root)
    return ops.top_people_names_after_cut(cast, c.people, 10)


TOP_PEOPLE_NAMES_AFTER_CUT_SQL = f"""
SELECT t.rank, t.person_id, p.name, t.n
FROM ({TOP_PEOPLE_BY_TITLE_IDS_SQL}) t JOIN people p ON t.person_id = p.person_id
"""


def life_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Each person's death year as text, or 'Still alive!'."""
    people = Catalogue(spark, root).people
    return people.select("person_id", life_status("death_year").alias("status"))


LIFE_STATUSES_SQL = """
SELECT person_id, coalesce(CAST(death_year AS VARCHAR), 'Still alive!') AS status FROM people
"""



DISTANCES_FROM = "nm0000042"


def costar_distances(spark: SparkSession, root: str) -> DataFrame:
    """How many shared titles separate every cast member from one person, and through whom."""
    cast = read_table(spark, root, "credits").where(is_cast_exact())
    return costars.costar_distances(cast, DISTANCES_FROM)


def clean_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits sorted into a clean and a quarantine table, both read back."""
    tables = [read_table(spark, root, name) for name in ("credits", "titles", "people")]
    return write_clean_credits(*tables, f"{work_dir(spark, 'credits')}/credits")


CLEAN_CREDITS_SQL = """
SELECT c.title_id, c.ordering, c.person_id, lower(trim(c.category)) AS category, count(*)::BIGINT AS copies,
       CASE WHEN c.title_id = 'tconst' THEN 'header'
            WHEN c.title_id NOT IN (SELECT title_id FROM titles) THEN 'unknown title'
            WHEN c.person_id NOT IN (SELECT person_id FROM people) THEN 'unknown person' END AS problem
FROM credits c GROUP BY ALL
"""
